"""Set operations on key columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, lit, when


def compare_key_sets(
    left: DataFrame, right: DataFrame, key_col: str, left_name: str, right_name: str
) -> DataFrame:
    """Compute five set operations on two key columns in one shuffle, returning one row per `set_name` and key.

    The sets are 'union', 'intersection', '<left_name>_only', '<right_name>_only' and
    'symmetric_difference'. Null keys are excluded.
    """
    tagged_keys = left.select(key_col, lit(True).alias("is_left")).union(
        right.select(key_col, lit(False))
    )
    membership = (
        tagged_keys.where(col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(
            bool_or("is_left").alias("in_left"),
            bool_or(~col("is_left")).alias("in_right"),
        )
    )
    set_names = (
        when(
            ~col("in_right"),
            lit(["union", f"{left_name}_only", "symmetric_difference"]),
        )
        .when(
            ~col("in_left"),
            lit(["union", f"{right_name}_only", "symmetric_difference"]),
        )
        .otherwise(lit(["union", "intersection"]))
    )
    return membership.select(explode(set_names).alias("set_name"), key_col)
