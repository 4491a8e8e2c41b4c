"""Dictionary-style operations on map columns. Spark's built-in `map_concat` fails on duplicate keys."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
)

from claimloom.functions import ColumnOrName, as_column, let


def create_string_map(columns: Mapping[str, ColumnOrName]) -> Column:
    """Create a string-to-string map, omitting null values."""
    map_args = [
        arg
        for key, value in columns.items()
        for arg in (lit(key), as_column(value).cast("string"))
    ]
    return map_filter(create_map(*map_args), lambda _, value: value.isNotNull())


def delete_keys(map_col: ColumnOrName, *keys: object) -> Column:
    """Remove the given keys from the map, ignoring any that are missing."""
    return map_filter(map_col, lambda key, _: ~key.isin(*keys))


def put_entries(map_col: ColumnOrName, updates: Mapping[object, object]) -> Column:
    """Add entries to the map, overwriting existing keys."""
    updates_col = create_map(*[lit(arg) for entry in updates.items() for arg in entry])
    return map_concat(delete_keys(map_col, *updates), updates_col)


def merge_maps(map_col: ColumnOrName, overrides: ColumnOrName) -> Column:
    """Merge two maps, with `overrides` taking precedence on duplicate keys."""

    def apply_overrides(overrides_col: Column) -> Column:
        return map_concat(
            map_filter(map_col, lambda key, _: ~map_contains_key(overrides_col, key)),
            overrides_col,
        )

    return let(overrides, apply_overrides)
