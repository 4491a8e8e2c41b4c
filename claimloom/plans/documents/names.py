"""Build and parse the file names of fetched documents. The name is a file's only link to its account.

A progress note is `progress_notes_<account>_<n>.pdf`, and any other document is
`<base>_<search term>_<account>_<n>.pdf`.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, regexp_extract, substring, when

from claimloom.functions import ColumnOrName
from claimloom.functions.paths import path_basename
from claimloom.functions.strings import trim_to_null, null_if_empty, slugify
from claimloom.operators.series import assign_free_counters


class DocumentType(NamedTuple):
    """A document type's chart search term, folder label text, and default base name for unlabelled documents."""

    search_term: str
    folder_text: str
    default_base: str


# The five chart document types to fetch. The leading space in the last search term is intentional.
DOCUMENT_TYPES = (
    DocumentType("X-Ray Documents", "X-Ray Documents", "xraydocument"),
    DocumentType("Referrals", "Referrals", "referrals"),
    DocumentType("Lab Documents", "Lab Documents", "lab_documents"),
    DocumentType("Path Report", "Path Report", "path_report"),
    DocumentType(" IS_Radiology", "IS_Radiology", "is_radiology"),
)

PROGRESS_NOTES = "progress_notes"
MAX_BASE_LENGTH = 60

# The account and series pattern accepted on upload, and the stricter pattern for generated names.
ACCOUNT_AND_SERIES = r"_([0-9]+)_([^_]*)\.(?i:pdf)\z"
PREFIX_AND_COUNTER = r"(?s)\A(.*)_([1-9][0-9]*)\.pdf\z"


def extract_account(file_name: ColumnOrName) -> Column:
    """Extract the account from a file name, or return null if it is not a valid document name."""
    return null_if_empty(regexp_extract(file_name, ACCOUNT_AND_SERIES, 1))


def extract_series(file_name: ColumnOrName) -> Column:
    """Extract the series (the last token) from a document's file name. It may be non-numeric."""
    return regexp_extract(file_name, ACCOUNT_AND_SERIES, 2)


def base_name(label: ColumnOrName, default: Column) -> Column:
    """Return a truncated slug of a document's label, or `default` if the label is blank."""
    truncated = substring(slugify(label), 1, MAX_BASE_LENGTH)
    return when(trim_to_null(label).isNull(), default).otherwise(slugify(truncated))


def name_prefix(
    base: ColumnOrName, search_term: ColumnOrName, account: ColumnOrName
) -> Column:
    """Build the file name prefix that precedes the counter. A null search term yields a progress note prefix."""
    type_prefix = coalesce(concat(base, lit("_"), search_term), lit(PROGRESS_NOTES))
    return concat(type_prefix, lit("_"), account)


def assign_unique_file_names(
    documents: DataFrame,
    existing_files: DataFrame,
    order_by: Sequence[str],
    few_per_prefix: bool = False,
) -> DataFrame:
    """Assign each document, sorted by `order_by`, the first unused `series_no` and `file_name` for its `prefix`."""
    prefix, counter = (
        regexp_extract(path_basename("file_path"), PREFIX_AND_COUNTER, group)
        for group in (1, 2)
    )
    used = existing_files.select(
        prefix.alias("prefix"), counter.try_cast("long").alias("series_no")
    ).dropna()
    numbered = assign_free_counters(
        documents, used, "prefix", order_by, "series_no", few_per_key=few_per_prefix
    )
    return numbered.withColumn(
        "file_name", concat("prefix", lit("_"), "series_no", lit(".pdf"))
    )
