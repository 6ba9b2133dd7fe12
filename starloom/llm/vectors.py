"""Helpers shared by the two vector operators: vector validation and bucket probe ordering."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, sqrt, when


def with_norms(vectors: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``vec_id``, ``embedding``, any extra columns, and an L2 ``norm`` that is null for invalid vectors.

    A vector is invalid if it has no id, is null, empty or zero, or has a null or non-finite component.
    """
    dtype = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    values = col("embedding").cast("array<double>")
    norm = sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))
    df = vectors.select(
        col("vec_id").cast("bigint"),
        col("embedding").cast(dtype),
        *extra_cols,
        norm.alias("norm"),
    )
    is_valid = (
        col("vec_id").isNotNull() & (col("norm") > 0) & (col("norm") < float("inf"))
    )
    return df.withColumn("norm", when(is_valid, col("norm")))


def to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row each, zero-padding shorter vectors."""
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


def lowest_cost_buckets(
    costs: np.ndarray, codes: np.ndarray, num_probes: int
) -> np.ndarray:
    """Return the ``num_probes`` lowest-cost buckets for each row, in ascending order of cost.

    The last two input axes are hash function and alternative. A bucket picks one alternative per hash function and
    sums their costs and codes. The best buckets extend the best prefixes, so a beam of ``num_probes`` is enough.
    """
    batch_shape = costs.shape[:-2]
    total_costs = np.zeros((*batch_shape, 1), np.float32)
    buckets = np.zeros((*batch_shape, 1), np.int64)
    for hash_index in range(costs.shape[-2]):
        shape = (*batch_shape, total_costs.shape[-1] * costs.shape[-1])
        total_costs = (
            costs[..., hash_index, :, None] + total_costs[..., None, :]
        ).reshape(shape)
        buckets = (codes[..., hash_index, :, None] + buckets[..., None, :]).reshape(
            shape
        )
        top_k = np.argsort(total_costs, kind="stable")[..., :num_probes]
        total_costs = np.take_along_axis(total_costs, top_k, -1)
        buckets = np.take_along_axis(buckets, top_k, -1)
    return buckets
