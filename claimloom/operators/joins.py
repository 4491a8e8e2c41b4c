"""Many-to-one joins that tolerate a hot key on the many side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

KEY_BUCKETS = 1 << 22


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_is_key: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per join key.

    Adaptive query execution can only split a skewed partition, or broadcast a side it has measured
    as small, when both sides come directly from a shuffle. A table just aggregated by the join key
    needs no shuffle, so a plain join would leave the hot key in one task. Null-safe equality gives
    the join its own shuffle keys, which keeps both optimisations available.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not null_is_key:
        lookup_df = lookup_df.dropna(subset=list(keys))
    join_condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in `other_df`. Either side may have any number of duplicate keys."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in `other_df`, including rows with a null key."""
    return lookup(df, other_df.select(*keys).distinct(), keys, "left_anti")


def prefilter_by_key(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to keys in `other_df` without shuffling it. Allows false positives, so follow with an exact join.

    Keys are hashed into a fixed number of buckets, which bounds the broadcast size however large `other_df` is.
    """
    bucket = pmod(
        xxhash64(col(key).try_cast(df.schema[key].dataType)), lit(KEY_BUCKETS)
    )
    buckets_df = other_df.select(bucket.alias("_bucket")).distinct()
    return df.join(broadcast(buckets_df), bucket == col("_bucket"), "left_semi")
