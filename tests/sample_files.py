"""Helpers that build small XLSX and PDF test files without using the library's own writer."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)
DOCUMENT_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_xlsx_package(
    sheets: Mapping[str, str], shared_strings: str = "", styles: str = ""
) -> bytes:
    """Build an XLSX package from each sheet's row XML.

    Worksheet parts are numbered in reverse, so readers must use tab order to find the first sheet.
    """

    def build_relationships_xml(*relationships: tuple[str, str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in relationships
        )
        return f'<Relationships xmlns="{PACKAGE_RELATIONSHIPS_NS}">{elements}</Relationships>'

    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1), strict=True))
    sheet_elements = "".join(
        f'<sheet name="{name}" sheetId="{sheet_id}" r:id="s{sheet_id}"/>'
        for name, sheet_id in sheet_ids.items()
    )
    workbook_rels = [
        (f"s{sheet_id}", "worksheet", f"worksheets/sheet{sheet_id}.xml")
        for sheet_id in sheet_ids.values()
    ]
    workbook_rels.append(("y", "styles", "styles.xml"))
    parts = {
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
        "_rels/.rels": build_relationships_xml(
            ("w", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELATIONSHIPS_NS}"><sheets>{sheet_elements}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            *workbook_rels, ("t", "sharedStrings", "/xl/sharedStrings.xml")
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for name, rows_xml in sheets.items():
        sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_ids[name]}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def build_workbook(**sheets: Sequence[Sequence[str | None]]) -> bytes:
    """Build a workbook that stores cell values as shared strings. Cells set to None are omitted."""
    shared_strings: dict[str, int] = {}

    def build_row_xml(row_number: int, values: Sequence[str | None]) -> str:
        cells = [
            f'<c r="{chr(ord("A") + column)}{row_number}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'
            for column, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>' if cells else ""

    xml_by_sheet = {
        name: "".join(
            build_row_xml(row_number, row) for row_number, row in enumerate(rows, 1)
        )
        for name, rows in sheets.items()
    }
    return build_xlsx_package(
        xml_by_sheet,
        "".join(
            f'<si><t xml:space="preserve">{escape(text)}</t></si>'
            for text in shared_strings
        ),
    )


def pdf(*lines: str) -> bytes:
    """Build a PDF fragment that displays the given lines, which must already be escaped."""
    return (
        "%PDF-1.4\nBT\n" + "".join(f"({line}) Tj\nT*\n" for line in lines) + "ET\n"
    ).encode("latin-1")
