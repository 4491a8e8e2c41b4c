"""Predefined arithmetic queries over the `embeddings` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators.gram import gram_matrix
from claimloom.plans.vectors.algebra import add_partner_vectors, filter_finite_vectors
from claimloom.sources.datasets import read_table


def vector_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector doubled, and its sum with the first vector that has the same label."""
    return add_partner_vectors(
        filter_finite_vectors(read_table(spark, data_dir, "embeddings"))
    )


def large_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix `A^T A`, where the rows of `A` are the finite embedding vectors."""
    return gram_matrix(
        filter_finite_vectors(read_table(spark, data_dir, "embeddings")), "vector"
    )
