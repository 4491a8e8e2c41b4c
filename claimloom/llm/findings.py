"""Join per-text results back to their source rows, regardless of the rows' other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from claimloom.functions import named
from claimloom.operators.joins import lookup

TEXT_KEY = ["doc_id", "text_hash"]


def text_key() -> list[Column]:
    """Return the join key: `doc_id` plus a text hash that distinguishes texts with duplicate or null ids."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def struct_excluding(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except `excluded_cols` into a `row` struct to avoid name collisions with intermediate columns."""
    return struct(
        *[named(name) for name in df.columns if name.lower() not in excluded_cols]
    ).alias("row")


def join_findings(docs_df: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left join the documents to `findings_df`, which must have at most one row per text key. Unmatched rows get nulls."""
    finding_cols = [name for name in findings_df.columns if name not in TEXT_KEY]
    keyed_df = docs_df.select(struct_excluding(docs_df, *finding_cols), *text_key())
    return lookup(keyed_df, findings_df, TEXT_KEY, null_is_key=True).select(
        "row.*", *finding_cols
    )
