"""Rename and cast columns before loading a table."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnan, lit, when
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StructField

from claimloom.functions import named
from claimloom.functions.strings import null_if_empty


def apply_renames(
    names: Sequence[str], renames: Iterable[tuple[str, str]]
) -> list[str]:
    """Apply each (old, new) pair to the names in order, so that renames can chain."""
    names = list(names)
    for old, new in renames:
        names = [new if name == old else name for name in names]
    return names


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in mapping order. Unmapped columns pass through and unknown names are ignored.

    Old names follow Spark's column resolution, which is case-insensitive by default, as in databases.
    """
    result = df.withColumnsRenamed(dict(mapping))
    if len(set(result.columns)) < len(result.columns):
        raise ValueError(
            f"the mapping gives two columns the same name: {result.columns}"
        )
    return result


def cast_to_string(
    df: DataFrame, columns: Sequence[str] | None = None, missing_text: str | None = None
) -> DataFrame:
    """Cast the given columns (all by default) to strings for a string-only table.

    Booleans become 'True' or 'False'. Empty strings become null and whitespace is preserved. Nulls and
    NaN become `missing_text`; set it only if the consumer expects a placeholder such as 'nan'.
    """

    def cast_field(field: StructField) -> Column:
        value = named(field.name)
        if isinstance(field.dataType, BooleanType):
            value = when(value, "True").when(~value, "False")
        elif isinstance(field.dataType, FloatType | DoubleType):
            value = when(~isnan(value), value)
        text = value.cast("string")
        return null_if_empty(
            coalesce(text, lit(missing_text)) if missing_text else text
        )

    return df.withColumns(
        {
            field.name: cast_field(field)
            for field in df.schema
            if not columns or field.name in columns
        }
    )
