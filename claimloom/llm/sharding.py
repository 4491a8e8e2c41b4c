"""Split rows into contiguous shards of nearly equal size using global prefix sums. Everything runs in the JVM."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from claimloom.functions import ColumnOrName, as_column, named
from claimloom.llm.findings import struct_excluding
from claimloom.session import truncate_lineage


def stored_size(text: ColumnOrName = "text") -> Column:
    """Return the UTF-8 byte length of a text (0 for null) plus one for its separator."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: ColumnOrName,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a zero-based `shard` ID and a `slot`, the row's consecutive zero-based index within that shard.

    Rows are sorted by `order_by`, their cumulative size is split into equal intervals, and each row is assigned
    to the interval containing its midpoint. A shard therefore differs from the mean size by at most one row's
    size, and may be empty. A null or negative size counts as 0. Nulls sort first; ties and duplicate rows get
    distinct slots in unspecified order.

    Rows are shuffled once, by range partitioning, and returned in sort order. Partition sizes are summed
    in parallel, and only one total per partition is collected to the driver.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    partitioned = _range_partition(df, size, order_by)
    offset = col("serial") - col("first_serial")
    assigned = partitioned.join(
        broadcast(_shard_segments(partitioned, num_shards)), "part"
    ).where(offset.between(0, col("length") - 1))
    return assigned.select("row.*", "shard", (col("first_slot") + offset).alias("slot"))


def write_shards(
    df: DataFrame,
    output_dir: str,
    num_shards: int,
    size: ColumnOrName,
    order_by: Sequence[str] = ("doc_id",),
) -> None:
    """Write a new Parquet dataset partitioned by shard. Reading a shard's files in name order yields slot order.

    Each range partition writes its own part of a shard, so large shards are written in parallel with no extra shuffle.
    """
    sharded = assign_shards(df, num_shards, size, order_by)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _range_partition(
    df: DataFrame, size: ColumnOrName, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort the rows, then checkpoint them so a retry cannot resample the partition bounds."""
    keyed = df.select(
        struct_excluding(df, "shard", "slot"),
        greatest(as_column(size).cast("long"), lit(0)).alias("size"),
        struct(*map(named, order_by)).alias("key"),
    )
    # A tiebreaker lets equal keys span partitions. It must be deterministic across task retries,
    # regardless of input order, or rows could be duplicated or lost.
    hash_sorted = keyed.sortWithinPartitions(xxhash64(col("row").cast("string")))
    with_tiebreaker = hash_sorted.withColumn("tie", monotonically_increasing_id())
    partitioned = with_tiebreaker.repartitionByRange("key", "tie").sortWithinPartitions(
        "key", "tie"
    )
    return truncate_lineage(
        partitioned.select(
            "row",
            "size",
            spark_partition_id().alias("part"),
            monotonically_increasing_id().alias("serial"),
        )
    )


def _shard_segments(partitioned: DataFrame, num_shards: int) -> DataFrame:
    """Return one segment per overlapping partition and `shard`, with its row count (`length`), `first_serial` and `first_slot`.

    Partitions and shards are ranges of the same ordering, so there are fewer segments than partitions plus shards.
    """
    totals = dict(partitioned.groupBy("part").agg(F.sum("size")).collect())
    partition_sizes = [
        totals.get(partition_id, 0)
        for partition_id in range(max(totals, default=0) + 1)
    ]
    running_window = (
        Window.partitionBy("part")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    doubled_midpoint = 2 * (
        _partition_offset(partition_sizes) + F.sum("size").over(running_window)
    ) - col("size")
    shard_id = expr(
        f"CAST(twice_middle AS DECIMAL(20)) * {num_shards} DIV {2 * max(sum(partition_sizes), 1)}"
    )
    return (
        partitioned.select("part", "serial", doubled_midpoint.alias("twice_middle"))
        .groupBy(
            "part", least(shard_id, lit(num_shards - 1)).cast("int").alias("shard")
        )
        .agg(F.min("serial").alias("first_serial"), count("*").alias("length"))
        .withColumn(
            "first_slot",
            F.sum("length").over(Window.partitionBy("shard").orderBy("part"))
            - col("length"),
        )
    )


def _partition_offset(partition_sizes: Sequence[int]) -> Column:
    """Return the total size of all partitions preceding the row's partition."""
    return get(
        expr(
            f"array({', '.join(f'{offset}L' for offset in accumulate(partition_sizes, initial=0))})"
        ),
        "part",
    )
