"""Aggregation over bands. A band runs from a start row up to, but excluding, the next start row.

Printed reports use this layout, and flattening one is a range join of each row to the nearest
preceding start row. Here that join is a running window within each block of rows. Only segments at
a block's boundaries can belong to a band that spans blocks, so only their partial aggregates are
merged across blocks. The rows themselves are shuffled once, and no single task has to process the
whole of a large file or band.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, coalesce, col, lead, when

from claimloom.operators.blocks import BLOCK

BAND = "band"
NEXT_BAND = "next_band"
OUTER_BANDS = "outer_bands"

BandAggregates = Mapping[str, Callable[[str], Column]]


def band_marker_columns(
    keys: Sequence[str], position_col: str, is_start: Column
) -> dict[str, Column]:
    """Build the window columns required by `aggregate_over_bands`.

    The expressions are returned rather than applied so that they can share one pass over the sorted
    blocks with the caller's own window functions. `position_col` must be unique within `keys`.
    """
    start_position = when(is_start, col(position_col))
    ordered_window = Window.partitionBy(*keys, BLOCK).orderBy(position_col)
    block_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        BAND: F.max(start_position).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        OUTER_BANDS: array(
            F.min(start_position).over(block_window),
            F.max(start_position).over(block_window),
        ),
    }


def aggregate_over_bands(
    marked_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: BandAggregates,
) -> DataFrame:
    """Assign each row to its band and attach the band-level aggregates.

    `band` and `next_band` hold the start positions of the current and next band, or null if there is
    none. Each column named in `aggregates` is replaced by its aggregate over the band. The aggregate
    function must be able to merge its own partial results, as `min`, `max` and `sum` can.
    """
    partition_cols = [*keys, BLOCK]
    next_row_band = lead(BAND).over(
        Window.partitionBy(*partition_cols).orderBy(position_col)
    )
    segments = marked_df.withColumn(
        NEXT_BAND, when(next_row_band > col(position_col), next_row_band)
    )
    aggregates = {**aggregates, NEXT_BAND: F.min}

    boundary_df = _merge_across_blocks(segments, keys, position_col, aggregates)
    boundary_df = boundary_df.toDF(*[f"_edge_{name}" for name in boundary_df.columns])
    # Equi-join on the block only and match the segment with a range condition to avoid reshuffling the rows.
    join_condition = [
        *[col(name) == col(f"_edge_{name}") for name in partition_cols],
        col(position_col).between(col("_edge_first"), col("_edge_last")),
    ]
    return (
        _merge_within_scope(segments, partition_cols, aggregates)
        .join(boundary_df, join_condition, "left")
        .withColumns(
            {name: coalesce(f"_edge_{name}", name) for name in (BAND, *aggregates)}
        )
        .drop(OUTER_BANDS, *boundary_df.columns)
    )


def _merge_across_blocks(
    segments: DataFrame,
    keys: Sequence[str],
    position_col: str,
    aggregates: BandAggregates,
) -> DataFrame:
    """Return each block's boundary segments (at most three) with their resolved band and its aggregates."""
    boundary_df = (
        segments.where(col(BAND).isNull() | array_contains(OUTER_BANDS, col(BAND)))
        .groupBy(*keys, BLOCK, BAND)
        .agg(
            F.min(position_col).alias("first"),
            F.max(position_col).alias("last"),
            *[agg_func(name).alias(name) for name, agg_func in aggregates.items()],
        )
    )
    ordered_window = Window.partitionBy(*keys).orderBy("first")
    band_cols = {
        BAND: F.max(BAND).over(ordered_window),
        NEXT_BAND: coalesce(NEXT_BAND, lead(BAND).over(ordered_window)),
    }
    return _merge_within_scope(boundary_df.withColumns(band_cols), keys, aggregates)


def _merge_within_scope(
    segments: DataFrame, partition_cols: Sequence[str], aggregates: BandAggregates
) -> DataFrame:
    band_window = Window.partitionBy(*partition_cols, BAND)
    return segments.withColumns(
        {
            name: agg_func(name).over(band_window)
            for name, agg_func in aggregates.items()
        }
    )
