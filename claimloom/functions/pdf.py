"""Text extraction from uncompressed PDFs, such as those printed by the chart system. Scanned PDFs have no text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    decode,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
)

from claimloom.functions import ColumnOrName

# Matches a full line with the `Tj` (show text) operator. Only a line feed counts as a line terminator.
TEXT_LINE = r"(?dm)^\((.*)\) Tj$"


def extract_pdf_text(content: ColumnOrName) -> Column:
    """Return the text lines in file order, unescaped and joined with line feeds, or null if there are none."""
    lines = regexp_extract_all(decode(content, "ISO-8859-1"), lit(TEXT_LINE))
    return regexp_replace(array_join(nullif(lines, array()), "\n"), r"\\([()\\])", "$1")
