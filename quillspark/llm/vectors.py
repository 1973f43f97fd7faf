"""Whole-number vectors for jobs whose results must be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXACT = float(1 << 53)  # whole numbers up to here are exact in double precision


def scaled_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and ``vector``: each component of ``embedding`` times ``scale``, rounded down.

    Rows with a null or empty vector, or with null or non-finite components, are
    left out, and so are vectors of another length than the most common one.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = vectors.select("vec_id", "label", "embedding").where("size(embedding) > 0").where(finite)
    usual = good.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return good.where(F.size("embedding") == (usual["n"] if usual else 0)).select("vec_id", "label", whole.alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column as rows of one array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number arrays; they must fit in 64 bits."""
    size = [np.sqrt((x.astype(float) ** 2).sum(1).max(initial=0)) for x in (a, b)]
    if size[0] * size[1] < EXACT:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T
