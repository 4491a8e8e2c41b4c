"""Normalization and matching of keys and labels. Whitespace follows Unicode, including the no-break space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
)

from claimloom.functions import ColumnOrName, as_column

# Characters with the Unicode White_Space property. Excludes four separator control characters that `isspace` accepts.
WHITE_SPACE = "".join(
    char
    for char in map(chr, range(0x3001))
    if char.isspace() and not "\x1c" <= char <= "\x1f"
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's built-in `trim` removes only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return null_if_empty(trimmed(text))


def folded(text: ColumnOrName) -> Column:
    """Normalize a key by trimming and lowercasing it. Blank strings become null so that they never match."""
    return lower(trim_to_null(text))


def matches(text: ColumnOrName, pattern: str) -> Column:
    r"""Check whether the text contains a regex match, with `\s` matching Unicode whitespace. Returns false for null."""
    return coalesce(as_column(text).rlike(f"(?U){pattern}"), lit(False))


def escape_regex(literal: str) -> str:
    """Escape a string so that it matches literally in a regular expression."""
    return "".join(char if char.isalnum() else f"\\{char}" for char in literal)


def slugify(text: ColumnOrName, fallback: str = "document") -> Column:
    """Convert text to a filename-safe slug of lowercase letters and digits separated by single underscores."""
    slug = btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))
    return coalesce(null_if_empty(slug), when(as_column(text).isNotNull(), fallback))
