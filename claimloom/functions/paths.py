"""Functions for '/'-separated file paths. Paths are not URL-decoded: '%', '#' and '+' are literal characters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    substring_index,
)

from claimloom.functions import ColumnOrName, as_column

PROCESSED_SUFFIX = "_processed.xlsx"


def path_basename(path: ColumnOrName) -> Column:
    """Return the path component after the last '/'."""
    return substring_index(path, "/", -1)


def folder_of(path: ColumnOrName) -> Column:
    """Return the parent folder, or '' if the path contains no '/'."""
    return left(path, length(path) - length(path_basename(path)) - 1)


def extension_of(file_name: ColumnOrName) -> Column:
    """Return the file extension, from the last '.' onward. Leading dots, as in '.sync', do not start an extension."""
    return regexp_extract(file_name, r"(?s)\A\.*+.+(\.[^.]*)\z", 1)


def stem_of(file_name: ColumnOrName) -> Column:
    """Return the file name without its extension."""
    return left(file_name, length(file_name) - length(extension_of(file_name)))


def join_path(folder: str, file_name: ColumnOrName) -> Column:
    """Join a folder and a file name into a path."""
    return concat(lit(folder.rstrip("/") + "/" if folder else ""), file_name)


def processed_file_name(file_name: ColumnOrName) -> Column:
    """Return the output file name for a report's flattened workbook."""
    return concat(stem_of(file_name), lit(PROCESSED_SUFFIX))


def is_direct_child(path: ColumnOrName, *folders: str) -> Column:
    """Check whether a file is directly in one of the folders, excluding subfolders."""
    normalized_folders = sorted({folder.rstrip("/") for folder in folders})
    in_folder = folder_of(path).isin(normalized_folders)
    # Unlike the exact match, a prefix filter is pushed down to the Parquet scan and can skip row groups.
    return (
        as_column(path).startswith(normalized_folders[0]) & in_folder
        if len(normalized_folders) == 1
        else in_folder
    )


def is_pdf(path: ColumnOrName) -> Column:
    """Check whether the path ends in '.pdf' (case-insensitive)."""
    return as_column(path).rlike(r"(?i)\.pdf\z")
