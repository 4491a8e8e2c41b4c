"""Distributed Gram matrix computation."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram_matrix(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute the Gram matrix `A.T @ A` as (`row_no`, `col_no`, `element`) rows.

    Each input row holds one row of `A`; shorter vectors are zero-padded. Each task computes a partial
    product, so only one small square matrix per task is shuffled, never the input vectors.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros((0, 0))
        for batch in batches:
            lengths = batch[0].value_lengths().to_numpy()
            width = max(lengths.max(initial=0), len(product))
            matrix = np.zeros((len(lengths), width))
            matrix[np.arange(width) < lengths[:, None]] = (
                batch[0].flatten().to_numpy(zero_copy_only=False)
            )
            product = np.pad(product, (0, width - len(product))) + matrix.T @ matrix
        row_no, col_no = np.indices(product.shape, dtype=np.int32)
        yield pa.record_batch(
            {
                "row_no": row_no.ravel(),
                "col_no": col_no.ravel(),
                "element": product.ravel(),
            }
        )

    partial_products = (
        df.select(vector_col)
        .dropna()
        .mapInArrow(compute_partial_gram, "row_no int, col_no int, element double")
    )
    return partial_products.groupBy("row_no", "col_no").agg(
        F.sum("element").alias("element")
    )
