"""Functions for small matrices stored in a column as arrays of rows. For table-sized matrices, see `operators.gram`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    ceil,
    forall,
    get,
    lit,
    transform,
    when,
    zip_with,
)

from claimloom.functions import ColumnOrName, let
from claimloom.functions.arrays import index_range


def to_matrix(values: ColumnOrName, num_cols: Column | int) -> Column:
    """Reshape a flat array into rows of `num_cols` elements, in order. The last row may be shorter."""

    def split_into_rows(array: Column) -> Column:
        num_rows = ceil(array_size(array) / num_cols).cast("int")
        return transform(
            index_range(num_rows),
            lambda row_index: F.slice(array, row_index * num_cols + 1, num_cols),
        )

    return let(values, split_into_rows)


def is_square(matrix: ColumnOrName) -> Column:
    """Check whether every row's length equals the number of rows. An empty matrix is square."""
    return let(
        matrix,
        lambda rows: forall(rows, lambda row: array_size(row) == array_size(rows)),
    )


def trace(matrix: ColumnOrName) -> Column:
    """Return the sum of the diagonal, or null if the matrix is not square."""
    return when(
        is_square(matrix),
        _array_sum(transform(matrix, lambda row, row_index: get(row, row_index))),
    )


def transpose(matrix: ColumnOrName) -> Column:
    """Transpose a matrix. The first row sets the input width, and shorter rows are padded with nulls."""

    def extract_columns(rows: Column) -> Column:
        num_cols = when(array_size(rows) == 0, 0).otherwise(array_size(get(rows, 0)))
        return transform(
            index_range(num_cols),
            lambda col_index: transform(rows, lambda row: get(row, col_index)),
        )

    return let(matrix, extract_columns)


def multiply(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the matrix product in double precision. Elements are null where the inner dimensions differ."""

    def dot(row: Column, column: Column) -> Column:
        return _array_sum(zip_with(row, column, lambda a, b: a.cast("double") * b))

    return let(
        transpose(right),
        lambda columns: transform(
            left, lambda row: transform(columns, lambda column: dot(row, column))
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
