"""Search and edit operations on tables of integer arrays (`vec_id`, `items`) and string maps (`entries`).

Arrays are output as comma-separated strings for compatibility with spreadsheets and databases.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    concat,
    explode,
    flatten,
    lit,
    reverse,
    sort_array,
    transform,
    try_element_at,
)

from claimloom.functions import arrays, maps


def _arrays_to_strings(**array_columns: Column) -> list[Column]:
    return [
        array_join(column.cast("array<string>"), ",").alias(name)
        for name, column in array_columns.items()
    ]


def search_lists(df: DataFrame, head: int, counted: int, sought: int) -> DataFrame:
    """Return each array's first and last items, head, reversed and sorted forms, count of `counted` and first index of `sought`."""
    return df.select(
        "vec_id",
        arrays.item_at("items", 0).alias("first_item"),
        arrays.item_at("items", -1).alias("last_item"),
        *_arrays_to_strings(
            head_list=F.slice("items", 1, head),
            reversed_list=reverse("items"),
            sorted_list=sort_array("items"),
        ),
        arrays.count_of("items", counted).alias("occurrences"),
        arrays.position_of("items", sought).alias("found_at"),
    )


def edit_lists(
    df: DataFrame,
    append: int,
    prepend: int,
    extend: Sequence[int],
    remove: int,
    pop_at: int,
) -> DataFrame:
    """Apply append, prepend, extend, remove (first occurrence), pop and clear to each array, in that order."""
    extended_items = concat(
        arrays.insert_at(array_append("items", append), 0, prepend), lit(list(extend))
    )
    edited_df = df.withColumn("grown", extended_items).withColumn(
        "pruned", arrays.remove_first("grown", remove)
    )
    return edited_df.select(
        "vec_id",
        *_arrays_to_strings(grown_list=col("grown")),
        arrays.item_at("pruned", pop_at).alias("popped"),
        *_arrays_to_strings(
            shrunk_list=arrays.remove_at("pruned", pop_at),
            cleared_list=F.slice("pruned", 1, 0),
        ),
    )


def derive_lists(df: DataFrame, factor: int, partners: int) -> DataFrame:
    """Return each array's squares, scaled items, even items, and flattened pairs of even items with `range(partners)`."""
    pairs = arrays.paired_with("even_items", arrays.index_range(partners))
    return df.withColumn("even_items", arrays.multiples_of("items", 2)).select(
        "vec_id",
        *_arrays_to_strings(
            squares=transform("items", lambda item: item * item),
            scaled=arrays.scale("items", factor),
            evens=col("even_items"),
            flat_pairs=flatten(pairs),
        ),
    )


def edit_maps(
    df: DataFrame, look_up: str, put: Mapping[str, str], delete: str
) -> DataFrame:
    """Look up, set and delete keys in each map, merge in `overrides`, and return one row per resulting entry."""
    merged_map = maps.merge_maps(
        maps.delete_keys(maps.put_entries("entries", put), delete), "overrides"
    )
    exploded_df = df.withColumn(
        "looked_up", try_element_at("entries", lit(look_up))
    ).select("*", explode(merged_map).alias("entry_key", "entry_value"))
    return exploded_df.drop("entries", "overrides")
