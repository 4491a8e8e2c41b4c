"""SQL fragments shared by the DuckDB reference queries in all domains.

The queries are deliberately naive, using explicit range joins and subqueries, so that they validate
the Spark plans independently. They read the raw tables through views with the same names.
"""

SPACE = r"\t-\r\x{85}\pZ"


def trim(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def trim_to_null(expr: str) -> str:
    """Return SQL that trims a string and converts blank values to null."""
    return f"nullif({trim(expr)}, '')"


def slug(expr: str) -> str:
    """Return SQL that slugifies a string."""
    return f"coalesce(nullif(trim(regexp_replace(lower({expr}), '[^a-z0-9]+', '_', 'g'), '_'), ''), 'document')"
