"""Utilities for reading embedding tables."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``embedding`` per non-null ``vec_id``. Vectors with a null or non-finite component become null.

    Duplicate ids resolve to the lexicographically smallest finite vector.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    keyed_df = embeddings.filter(F.col("vec_id").isNotNull())
    return keyed_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.when(is_finite, F.col("embedding"))).alias("embedding")
    )


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as the rows of a matrix, zero-padding the shorter ones."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
