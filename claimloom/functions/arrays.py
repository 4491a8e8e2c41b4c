"""Array functions missing from Spark's built-ins. Indexes are zero-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    concat,
    flatten,
    forall,
    get,
    least,
    lit,
    nullif,
    pmod,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from claimloom.functions import ColumnOrName, as_column, let


def item_at(array: ColumnOrName, index: int) -> Column:
    """Return the element at `index`, or null if out of bounds. Negative indexes count from the end."""
    return try_element_at(array, lit(index + 1 if index >= 0 else index))


def count_of(array: ColumnOrName, value: object) -> Column:
    """Count the occurrences of `value` in the array."""
    return array_size(array) - array_size(array_remove(array, value))


def position_of(array: ColumnOrName, value: object) -> Column:
    """Return the index of the first occurrence of `value`, or null if not found."""
    return nullif(array_position(array, value), lit(0)).cast("int") - 1


def index_range(stop: Column | int) -> Column:
    """Return the integers in [0, `stop`). Unlike `sequence`, this is empty rather than descending if `stop` <= 0."""
    return transform(array_repeat(lit(0), stop), lambda _, index: index)


def insert_at(array: ColumnOrName, index: int, value: object) -> Column:
    """Insert `value` at `index`. An index past the end appends rather than padding with nulls."""
    return array_insert(array, least(array_size(array), lit(index)) + 1, value)


def remove_at(array: ColumnOrName, index: Column | int) -> Column:
    """Remove the element at `index`. The array is unchanged if the index is null, negative or out of bounds."""

    def remove_element(args: Column) -> Column:
        array_col, index_col = args["held"], args["at"]
        remaining = concat(
            F.slice(array_col, 1, index_col),
            F.slice(array_col, index_col + 2, F.size(array_col)),
        )
        return when(index_col >= 0, remaining).otherwise(array_col)

    return let(
        struct(as_column(array).alias("held"), lit(index).alias("at")), remove_element
    )


def remove_first(array: ColumnOrName, value: object) -> Column:
    """Remove the first occurrence of `value`, unlike `array_remove`, which removes all occurrences."""
    return remove_at(array, position_of(array, value))


def multiples_of(array: ColumnOrName, divisor: int) -> Column:
    """Return the elements divisible by `divisor`."""
    return F.filter(array, lambda element: element % divisor == 0)


def paired_with(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Cartesian product of two arrays as two-element arrays, with `left` as the outer loop."""

    def build_pairs(right_col: Column) -> Column:
        return transform(left, lambda a: transform(right_col, lambda b: F.array(a, b)))

    return flatten(let(right, build_pairs))


def scale(vector: ColumnOrName, factor: float) -> Column:
    """Multiply each element by `factor`."""
    return transform(vector, lambda element: element * factor)


def add_vectors(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the element-wise sum, truncated to the length of the shorter vector."""
    return F.slice(
        zip_with(left, right, lambda a, b: a + b),
        1,
        least(array_size(left), array_size(right)),
    )


def scatter(
    values: ColumnOrName, indexes: ColumnOrName, fill_value: object = 0
) -> Column:
    """Place each value at its target index. Negative indexes count from the end.

    Duplicate indexes keep the last value, and unassigned positions get `fill_value`. Returns null if an
    index is out of bounds or the arrays differ in length. Sort-based, so it scales to large arrays.
    """
    size = array_size(values)
    # Encode each write as `index * stride + seq_no`. Sequence number 0 writes `fill_value`; n writes the n-th value.
    stride = size.cast("long") + 1
    fill_writes = transform(values, lambda _, index: index * stride)
    value_writes = transform(
        indexes, lambda index, position: pmod(index, size) * stride + position + 1
    )

    def decode_value(write: Column) -> Column:
        seq_no = (write % stride).cast("int")
        return when(seq_no > 0, get(values, seq_no - 1)).otherwise(fill_value)

    def keep_last_per_index(writes: Column) -> Column:
        return F.filter(
            writes, lambda _, i: coalesce(get(writes, i + 1) % stride == 0, lit(True))
        )

    is_valid = (array_size(indexes) == size) & forall(
        indexes, lambda index: index.between(-size, size - 1)
    )
    return when(
        is_valid,
        transform(
            let(sort_array(concat(fill_writes, value_writes)), keep_last_per_index),
            decode_value,
        ),
    )
