"""Naive single-node reference implementations of logic SQL cannot express, using different parsers from the library."""

import io
import os
import re
import zipfile
from datetime import date, datetime
from html.parser import HTMLParser
from xml.dom import minidom
from xml.etree.ElementTree import Element, TreeBuilder

from claimloom.plans.reports.layout import CLAIM_LINE_COLUMNS

CLAIM_PATTERN = re.compile(r"\s?[0-9]+\s?-\s?[A-Z]")
DATE_PATTERN = "[0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
PATIENT_PATTERN = re.compile(
    r"([\w\s-]+), ([\w\s]+) \[([0-9]{3}-[0-9]{2}-[0-9]{4}\s?|None\s)/(\s?[0-9]+\s?)([^\n]*)"
)

Grid = dict[tuple[int, int], str]


def read_sheet_grid(content: bytes, sheet_name: str | None = None) -> Grid | None:
    """Return a sheet's non-empty cells keyed by (row, column), or None if the sheet is unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    package = zipfile.ZipFile(io.BytesIO(content))

    def find_nodes(part: str, tag: str) -> list:
        return (
            minidom.parseString(package.read(part)).getElementsByTagName(tag)
            if part in package.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    sheet_rel_ids = [
        sheet.getAttribute("r:id")
        for sheet in find_nodes("xl/workbook.xml", "sheet")
        if sheet_name in (None, sheet.getAttribute("name"))
    ]
    if not sheet_rel_ids:
        return None
    rel_targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_nodes("xl/_rels/workbook.xml.rels", "Relationship")
    }
    shared_strings = [
        get_text(item, "t") for item in find_nodes("xl/sharedStrings.xml", "si")
    ]
    grid = {}
    for cell in find_nodes(f"xl/{rel_targets[sheet_rel_ids[0]]}", "c"):
        value, address = get_text(cell, "v") or get_text(cell, "t"), cell.getAttribute(
            "r"
        )
        lookup = {"s": shared_strings, "b": ["False", "True"]}.get(
            cell.getAttribute("t")
        )
        grid[int(address[1:]) - 1, ord(address[0]) - ord("A")] = (
            lookup[int(value)] if lookup else value
        )
    return {position: value for position, value in grid.items() if value}


def read_folder_grids(
    files: list[tuple], folder: str, suffix: str = "", sheet_name: str | None = None
) -> dict[str, Grid | None]:
    """Return the cell grid of each workbook in `folder` (non-recursive), keyed by filename."""
    matching_files = [
        (path, content)
        for path, _, content in files
        if os.path.dirname(path) == folder and path.endswith(suffix)
    ]
    return {
        os.path.basename(path): read_sheet_grid(content, sheet_name)
        for path, content in matching_files
    }


def claim_lines(grid: Grid) -> list[tuple]:
    """Flatten a report into claim line rows."""

    def find_rows(column: int, predicate) -> list[int]:
        return sorted(
            row
            for (row, col_idx), text in grid.items()
            if col_idx == column and predicate(text)
        )

    def get_cells(row: int, *columns: int) -> list:
        return [grid.get((row, column)) for column in columns]

    headers = find_rows(12, CLAIM_PATTERN.match)

    def find_claim_rows(header: int, column: int, pattern: str) -> list[int]:
        matches = find_rows(column, re.compile(pattern).fullmatch)
        return [
            row
            for row in matches
            if max((start for start in headers if start <= row), default=None) == header
        ]

    records = []
    for header in headers:
        patient = PATIENT_PATTERN.match(grid.get((header, 0), ""))
        claim = [
            header,
            grid.get((header - 1, 0)) or grid.get((header - 2, 0)),
            *get_cells(header, 0, 4, 6, 14),
        ]
        claim += [
            bool(patient),
            grid[header, 12],
            *(patient.groups() if patient else [None] * 5),
        ]
        periods = [
            [
                row,
                grid[row, 9],
                *[
                    grid.get((row, column), grid.get((row - 1, column)))
                    for column in (4, 0)
                ],
            ]
            for row in find_claim_rows(
                header, 9, rf"\s?{DATE_PATTERN}\s?-\s?{DATE_PATTERN}\s?"
            )
        ]
        lines = [
            [
                grid.get((row, 1)),
                grid.get((row, 2), ""),
                *get_cells(row, 0, 14),
                row,
                *(periods or [[None] * 4])[0],
            ]
            for row in find_claim_rows(header, 0, DATE_PATTERN)
        ]
        records += [(*claim, *line) for line in lines or [[None] * 9]]
    return records


def expected_report_outcome(filename: str, grid: Grid | None) -> tuple:
    """Return the expected status row for a report workbook conversion."""
    if grid is None:
        return filename, "unreadable", None, None, None, None
    records = claim_lines(grid)
    patient_count, claim_count = (
        sum(
            col_idx == column and bool(pattern.search(text))
            for (_, col_idx), text in grid.items()
        )
        for column, pattern in [(0, PATIENT_PATTERN), (12, CLAIM_PATTERN)]
    )
    output_name = os.path.splitext(filename)[0] + "_processed.xlsx"
    return (
        filename,
        "done",
        output_name,
        len({row[0] for row in records}),
        len(records),
        patient_count == claim_count,
    )


def expected_handover_result(
    filename: str, grid: Grid | None
) -> tuple[tuple, list[tuple]]:
    """Return a handover workbook's expected status and the rows it adds to the staging table."""
    if grid is None:
        return (filename, "unreadable", None, None), []
    headers = {column: text.lower() for (row, column), text in grid.items() if row == 0}
    columns = {
        header: column
        for column, header in headers.items()
        if header in (*CLAIM_LINE_COLUMNS, "filename")
    }
    rows = {row for row, _ in grid} - {0}
    error_checks = {
        "empty": not rows,
        "bad_header": any(column not in columns.values() for _, column in grid),
        "too_long": any(len(text) > 4000 for text in grid.values()),
    }
    status = next((error for error, failed in error_checks.items() if failed), "ok")
    records = [
        (
            *[grid.get((row, columns.get(header))) for header in CLAIM_LINE_COLUMNS],
            filename,
        )
        for row in rows
    ]
    return (filename, status, len(rows), len(set(CLAIM_LINE_COLUMNS) - set(columns))), (
        records if status == "ok" else []
    )


class _TreeParser(HTMLParser):
    """Build an element tree from HTML. Every element must be explicitly closed, void, or open until end of input."""

    def __init__(self):
        super().__init__()
        self.builder = TreeBuilder()
        self.root = self.builder.start("page", {})

    def handle_starttag(self, tag, attributes):
        self.builder.start(tag, dict(attributes))
        if tag in ("br", "img", "input", "meta"):
            self.builder.end(tag)

    def handle_endtag(self, tag):
        self.builder.end(tag)

    def handle_data(self, text):
        if not self.cdata_elem:
            self.builder.data(text)


def parse_html(html: str | None) -> Element:
    """Parse an HTML page into an element tree."""
    parser = _TreeParser()
    parser.feed(html or "")
    return parser.root


def extract_text(element: Element | None) -> str | None:
    """Return an element's text with whitespace collapsed."""
    return None if element is None else " ".join("".join(element.itertext()).split())


def _find_by_attribute(
    parent: Element, tag: str, attribute: str, substring: str
) -> list[Element]:
    return [
        element
        for element in parent.iter(tag)
        if substring in element.get(attribute, "")
    ]


def extract_lookup_names(html: str | None) -> list[str]:
    """Extract patient names from a lookup results page."""
    cells = _find_by_attribute(parse_html(html), "td", "class", "patientName")
    return [
        extract_text(span)
        for cell in cells
        for span in _find_by_attribute(cell, "span", "id", "patientFName")
    ]


def _parse_visit_date(text: str | None) -> date | None:
    try:
        return (
            datetime.strptime(text, "%m/%d/%Y").date()
            if len(text or "") == 10
            else None
        )
    except ValueError:
        return None


def encounters(html: str | None) -> list[tuple]:
    """Extract a page's encounters as (number, status, type, date) tuples."""
    selectors = [
        ("span", "ng-bind", "enc.status"),
        ("td", "ng-click", "viewEncClick"),
        ("span", "ng-bind", "enc.date"),
    ]
    records = []
    for row in parse_html(html).findall(".//table[@id='Encounter-lookupTbl2']//tr"):
        status, visit_type, date_text = (
            extract_text(next(iter(_find_by_attribute(row, *selector)), None))
            for selector in selectors
        )
        if status is not None:
            records.append(
                (len(records) + 1, status, visit_type, _parse_visit_date(date_text))
            )
    return records


def extract_document_links(html: str | None) -> list[tuple]:
    """Extract a page's document links as (number, folder number, folder label, id, label) tuples."""
    root = parse_html(html)
    siblings = {child: list(parent) for parent in root.iter() for child in parent}
    folders = root.findall(".//a[@context-menu='menuOptions']")
    records = []
    for folder_no, folder in enumerate(folders, start=1):
        for sibling in siblings[folder][siblings[folder].index(folder) + 1 :]:
            if any(element in folders for element in sibling.iter()):
                break
            if sibling.tag == "ul" and "final-dox" in sibling.get("class", ""):
                for link in sibling.iter("a"):
                    labels = extract_text(folder.find(".//li")), extract_text(
                        link.find(".//li")
                    )
                    records.append(
                        (
                            len(records) + 1,
                            folder_no,
                            labels[0],
                            link.get("id"),
                            labels[1],
                        )
                    )
    return records


def slug(text: str) -> str:
    """Lowercase the text and join its ASCII alphanumeric runs with underscores."""
    return "_".join(re.findall("[a-z0-9]+", text.lower())) or "document"
