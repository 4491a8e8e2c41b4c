"""Column functions. Each takes columns or column names and returns a column."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, transform

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are literal."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(col: Column) -> Column:
    """Wrap an expression so that downstream filters do not recompute it. Must be used as a top-level column."""
    return explode(array(col))


def let(col: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return `func(col)`, evaluating `col` once per row even if `func` references it in a loop."""
    return transform(array(col), lambda x: func(x))[0]
