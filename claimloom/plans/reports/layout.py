"""Cell positions in a claim report and predicates for its three row types.

A claim header identifies the patient and the claim. It is followed by service lines, one per billed
procedure, and a range row with the service date range. A row can match more than one type.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    substring_index,
    when,
)

from claimloom.functions import ColumnOrName, evaluate_once
from claimloom.functions.dates import parse_iso_date
from claimloom.functions.strings import matches, trimmed

# Zero-based cell index of each field, by row type.
HEADER_CELLS = {
    "patientdetails": 0,
    "patientdob": 4,
    "policynumber": 6,
    "claimdetails": 12,
    "claimage": 14,
}
LINE_CELLS = {"dos": 0, "cpt": 1, "mods": 2, "reportingcode": 14}
RANGE_CELLS = {"location": 0, "renderingprovider": 4, "dosrange": 9}
CELLS = {"heading": 0, **HEADER_CELLS, **LINE_CELLS, **RANGE_CELLS}

# Regex patterns for claim IDs, service dates, service date ranges and patient details.
CLAIM_PATTERN = r"\s?[0-9]+\s?-\s?[A-Z]"
DATE_PATTERN = r"[0-9]{2}/[0-9]{2}/[0-9]{2}"
DATE_RANGE_PATTERN = rf"\s?{DATE_PATTERN}\s?-\s?{DATE_PATTERN}\s?"
WORD_CHARS = r"\p{L}\p{N}_"
PATIENT_PATTERN = rf"([{WORD_CHARS}\s-]+), ([{WORD_CHARS}\s]+) \[([0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}\s?|None\s)/(\s?[0-9]+\s?)([^\n]*)"

# Capture groups of PATIENT_PATTERN. The family name comes first and has always been staged as `firstname`.
PATIENT_FIELDS = ("firstname", "lastname", "ssn", "patientid", "otherdetails")

# Columns shared by the flattened report and the staging table.
CLAIM_LINE_COLUMNS = (
    "rownumber",
    "insurancedetails",
    "patientdetails",
    "patientdob",
    "policynumber",
    "claimage",
    "ispatientpatternmatch",
    "claimdetails",
    *PATIENT_FIELDS,
    "cpt",
    "mods",
    "dos",
    "reportingcode",
    "cptrownumber",
    "dosrangerownumber",
    "dosrange",
    "renderingprovider",
    "location",
)


def cell(field: str) -> Column:
    """Return the cell at the field's index, or null if the row is too short."""
    return get("cells", CELLS[field])


def cells(fields: Iterable[str]) -> list[Column]:
    """Return the cell for each field, aliased to the field name."""
    return [cell(field).alias(field) for field in fields]


def is_header() -> Column:
    """Return whether a grid row is a claim header."""
    return matches(cell("claimdetails"), rf"\A{CLAIM_PATTERN}")


def is_service_line() -> Column:
    """Return whether a grid row is a service line. Only the date's format is checked, not its validity."""
    return matches(cell("dos"), rf"\A{DATE_PATTERN}\z")


def is_range_row() -> Column:
    """Return whether a grid row contains a service date range."""
    return matches(cell("dosrange"), rf"\A{DATE_RANGE_PATTERN}\z")


def contains_patient(text: ColumnOrName) -> Column:
    """Return whether the patient pattern matches anywhere in the text."""
    # The lookbehind limits attempts to the start of each run of name characters, keeping this linear on long notes.
    return matches(text, rf"(?<![{WORD_CHARS}\s-]){PATIENT_PATTERN}")


def with_patient_fields(df: DataFrame, text: ColumnOrName) -> DataFrame:
    """Add the untrimmed patient fields and `ispatientpatternmatch` (whether `text` starts with the patient pattern)."""
    # Extract all five fields in one regex pass; only the last can contain '|'. A non-match yields empty fields.
    delimited_fields = regexp_replace(
        text, rf"(?Us)\A(?:{PATIENT_PATTERN})?.*", "$1|$2|$3|$4|$5"
    )
    fields = col("_patient")
    is_match = coalesce(fields[0] != "", lit(False))
    patient_columns = {
        name: when(is_match, fields[index]) for index, name in enumerate(PATIENT_FIELDS)
    }
    split_df = df.withColumn(
        "_patient", evaluate_once(split(delimited_fields, r"\|", len(PATIENT_FIELDS)))
    )
    return split_df.withColumns(
        {"ispatientpatternmatch": is_match, **patient_columns}
    ).drop("_patient")


def claim_id(claim_details: ColumnOrName) -> Column:
    """Extract the claim ID from the start of a header's claim cell, with whitespace removed."""
    return regexp_replace(
        regexp_extract(claim_details, rf"(?U)\A{CLAIM_PATTERN}", 0), r"(?U)\s", ""
    )


def age_days(claim_age: ColumnOrName) -> Column:
    """Parse the claim age as an integer, or return null unless the trimmed cell is one to nine digits."""
    age_text = trimmed(claim_age)
    return when(age_text.rlike(r"\A[0-9]{1,9}\z"), age_text.try_cast("int"))


def extract_date_text(source_file: ColumnOrName = "source_file") -> Column:
    """Extract the ten characters after the last '_' in a file name, where the date is expected."""
    return when(
        contains(source_file, lit("_")),
        substring(substring_index(source_file, "_", -1), 1, 10),
    )


def report_date(source_file: ColumnOrName = "source_file") -> Column:
    """Parse the report date from a file name, or return null if it has none."""
    return parse_iso_date(extract_date_text(source_file))


def office(source_file: ColumnOrName = "source_file") -> Column:
    """Extract the office from a dated file name: everything before the last '_'."""
    return left(
        source_file,
        length(source_file) - length(substring_index(source_file, "_", -1)) - 1,
    )
