"""Collect a size-bounded sample of labelled documents for training a classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from claimloom.llm.scratch import ScratchDir


def collect_labelled_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
    *extra_cols: Column
) -> dict[str, pa.Array]:
    """Collect `text`, `label` and `extra_cols` for up to `max_examples` documents with at most `max_bytes` of total text.

    Labels 0 and 1 each get up to half of `max_examples`, selected by a hash of the id so that the sample does not
    depend on partitioning. Texts are never truncated, and identical examples are deduplicated. Other label values,
    null labels and labels with no matching document are ignored.
    """
    labels_df = labels_df.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    negatives_df, positives_df = (
        labels_df.where(col("label") == value)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples // 2)
        for value in (0, 1)
    )
    texts_df = docs_df.select(
        "doc_id", coalesce("text", lit("")).alias("text"), *extra_cols
    )
    examples_df = (
        texts_df.join(broadcast(negatives_df.union(positives_df)), "doc_id")
        .drop("doc_id")
        .distinct()
    )
    with ScratchDir(docs_df.sparkSession, "examples") as scratch:
        eligible_df = examples_df.where(octet_length("text") <= max_bytes)
        hashed_df = scratch.table(
            eligible_df.withColumn("draw", xxhash64(*examples_df.columns))
        )
        sizes = (
            hashed_df.select("draw", octet_length("text"))
            .orderBy("draw")
            .take(max_examples)
        )
        num_sampled = int(
            np.searchsorted(np.cumsum([size for _, size in sizes]), max_bytes, "right")
        )
        sample_df = (
            hashed_df.where(col("draw") <= sizes[num_sampled - 1].draw)
            if num_sampled
            else hashed_df.limit(0)
        )
        columns = _table_to_arrays(
            sample_df.toArrow().sort_by("draw").drop_columns("draw")
        )
    # Arrow's pool would otherwise retain the memory of the intermediate copies, which NumPy needs for training.
    pa.default_memory_pool().release_unused()
    return columns


def _table_to_arrays(table: pa.Table) -> dict[str, pa.Array]:
    return {name: table[name].combine_chunks() for name in table.column_names}
