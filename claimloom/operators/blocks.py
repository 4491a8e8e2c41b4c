"""Helpers for ordered window operations on groups too large for one task.

A window partitioned by file or folder sends the whole group to a single task. Splitting each group
by position into slightly overlapping blocks lets every block be its own window partition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, explode, lit, sequence

BLOCK = "block"
IS_OVERLAP = "borrowed"


def block_index(position: Column, block_size: int) -> Column:
    """Return the block index for an integer position. The index is non-decreasing in the position."""
    return call_function("div", position, lit(block_size))


def assign_overlapping_blocks(
    df: DataFrame, position: Column, block_size: int, behind: int = 0, ahead: int = 0
) -> DataFrame:
    """Assign each row to its `block` and replicate it to the neighbouring blocks that overlap it.

    Each block then includes all rows up to `behind` positions before and `ahead` positions after its
    own rows. Replicas are flagged as `borrowed`; drop them after applying the window functions.
    """
    block_indices = sequence(
        block_index(position - ahead, block_size),
        block_index(position + behind, block_size),
    )
    exploded_df = df.withColumn(BLOCK, explode(block_indices))
    return exploded_df.withColumn(
        IS_OVERLAP, col(BLOCK) != block_index(position, block_size)
    )
