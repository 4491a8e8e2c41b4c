"""Arithmetic on tables of vectors and small matrices, keyed by `vec_id`. Results have one row per scalar value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    forall,
    min_by,
    posexplode,
    posexplode_outer,
    size,
)

from claimloom.functions import arrays, matrices
from claimloom.operators.joins import lookup


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows whose `embedding` has only finite values, replacing it with a double-precision `vector` column."""
    all_finite = forall("embedding", lambda element: F.abs(element) < float("inf"))
    return (
        embeddings.where(all_finite)
        .withColumn("vector", col("embedding").cast("array<double>"))
        .drop("embedding")
    )


def add_partner_vectors(vectors: DataFrame) -> DataFrame:
    """Return each `vector` doubled, and its sum with its partner (the lowest `vec_id` with the same `label`)."""
    partners = vectors.groupBy("label").agg(min_by("vector", "vec_id").alias("partner"))
    results = arrays_zip(
        arrays.scale("vector", 2).alias("doubled"),
        arrays.add_vectors("vector", "partner").alias("summed"),
    )
    joined_df = lookup(vectors, partners, ["label"], null_is_key=True)
    return joined_df.select(
        "vec_id", posexplode(results).alias("pos", "result")
    ).select("vec_id", "pos", "result.*")


def scatter_vectors(vectors: DataFrame) -> DataFrame:
    """Reorder each `vector` by its `indexes`. A vector with an out-of-range index yields one row with `slot` -1."""
    scattered_df = vectors.where(size("vector") > 0).select(
        "vec_id", arrays.scatter("vector", "indexes").alias("slots")
    )
    return scattered_df.select(
        "vec_id", posexplode_outer("slots").alias("slot", "element")
    ).fillna(-1, ["slot"])


def compute_traces(df: DataFrame) -> DataFrame:
    """Check whether each `matrix` is square and, if so, compute its trace."""
    trace_columns = {
        "is_square": matrices.is_square("matrix"),
        "trace": matrices.trace("matrix"),
    }
    return df.withColumns(trace_columns).drop("matrix")


def transpose_matrices(df: DataFrame) -> DataFrame:
    """Transpose each `matrix` and return one row per element."""
    return _explode_matrix(df, matrices.transpose("matrix"))


def multiply_matrices(df: DataFrame) -> DataFrame:
    """Multiply each row's `left` matrix by its `right` matrix and return one row per element."""
    return _explode_matrix(df, matrices.multiply("left", "right"))


def _explode_matrix(df: DataFrame, matrix: Column) -> DataFrame:
    matrix_rows = df.select("vec_id", posexplode(matrix).alias("row_no", "row"))
    return matrix_rows.select(
        "vec_id", "row_no", posexplode("row").alias("col_no", "element")
    )
