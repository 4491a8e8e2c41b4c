"""Deduplicate and number rows without sorting a whole group or table in one task."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from claimloom.functions import ColumnOrName
from claimloom.session import truncate_lineage

# A quantile sketch of this size has a rank error below 0.1%.
SKETCH_SIZE = 4096


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in sort order. Each task shuffles only one candidate per key."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key in sort order. Each task shuffles only one candidate per key."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name not in keys])
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, struct(*order_by)).alias("_chosen")
    )
    return deduplicated_df.select(*keys, "_chosen.*").select(*df.columns)


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add consecutive row numbers from 1, sorted by `order_by` or in the existing order if it is empty.

    Range partitions are sorted and counted in parallel; only per-partition statistics are collected.
    Range boundaries are sampled, so the partitions are checkpointed to stop a retry from resampling them.
    """
    partitioned_df = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    partitioned_df = truncate_lineage(
        partitioned_df.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )
    offsets = np.zeros(
        partition_stats[-1][0] + 1 if partition_stats else 1, dtype=np.int64
    )
    next_number = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    return partitioned_df.withColumn(
        output_col, col(output_col) + get(lit(offsets), "_range")
    ).drop("_range")


def balanced_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Split a unique integer key into `num_ranges` ranges with similar row counts, whatever its distribution.

    Split points come from a mergeable quantile sketch of 64-bit integers; the reported bounds and counts are exact.
    """
    fractions = [i / num_ranges for i in range(1, num_ranges + 1)]
    sketch = kll_sketch_agg_bigint(col(key).cast("long"), SKETCH_SIZE)
    quantiles = when(
        count(key) > 0, kll_sketch_get_quantile_bigint(sketch, lit(fractions))
    )
    split_points = sorted(set(df.agg(quantiles).first()[0] or []))[:-1]
    range_no = sum(
        ((col(key) > split_point).cast("int") for split_point in split_points), lit(1)
    )
    return (
        df.where(col(key).isNotNull())
        .groupBy(range_no.alias("range_no"))
        .agg(
            F.min(key).alias("low_id"),
            F.max(key).alias("high_id"),
            count("*").alias("row_count"),
        )
    )
