"""Iterative block-wise graph processing that converges without needing one pass per edge of a long path."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from starloom.graph import blocks
from starloom.graph.components import connected_components
from starloom.graph.model import NODE_KEY, SOURCE_KEY, Graph
from starloom.operators.aggregates import union_all
from starloom.operators.joins import Lookup, enrich
from starloom.scratch import materialize, release

# Reaching this many passes means paths often cross block boundaries, so repartitioning is worth the cost.
PASSES_BEFORE_REPARTITION = 8
MAX_LAYERS = 6


def repartition_if_slow(edges: DataFrame, passes: int) -> DataFrame:
    """At pass ``PASSES_BEFORE_REPARTITION``, give each connected component that fits in a block its own ``locality``.

    Computing the components takes few passes regardless of path length, and no path crosses components.
    """
    if passes != PASSES_BEFORE_REPARTITION:
        return edges
    labels = connected_components(
        Graph(edges.select(SOURCE_KEY).distinct().toDF(*NODE_KEY), edges)
    ).toDF(*SOURCE_KEY, "piece")
    labelled_edges = materialize(enrich(edges, Lookup(labels, SOURCE_KEY)))
    component_key = ["graph_id", "piece"]
    oversized_components = (
        labelled_edges.groupBy(component_key)
        .count()
        .filter(col("count") > blocks.BLOCK_ROWS)
    )
    locality = when(isnull("count"), col("piece")).otherwise(col("locality"))
    edges_with_size = enrich(
        labelled_edges, Lookup(oversized_components, component_key, "left")
    )
    return materialize(
        edges_with_size.withColumn("locality", locality).select(edges.columns)
    )


def relax_until_converged(
    edges: DataFrame,
    initial: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    generate_candidates: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Minimize ``value_cols`` per key until no candidate improves on them, and return the final rows.

    ``generate_candidates(edges, improved, best)`` derives candidates from the rows improved in the previous pass.
    Each pass writes only its improved rows as a delta layer. Layers are periodically compacted and their tables released.
    """

    def min_per_key(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key_cols)
            .agg(F.min(struct(*value_cols, "is_new")).alias("least"))
            .select(*key_cols, "least.*")
        )

    def union_layers() -> DataFrame:
        return union_all(
            layer.select(*key_cols, *value_cols) for layer in layers
        ).withColumn("is_new", lit(False))

    layers = [initial.select(*key_cols, *value_cols)]
    for passes in count():
        edges = repartition_if_slow(edges, passes)
        candidates = generate_candidates(
            edges, layers[-1], min_per_key(union_layers()).drop("is_new")
        ).withColumn("is_new", lit(True))
        improved = materialize(
            min_per_key(union_layers().unionByName(candidates))
            .filter("is_new")
            .drop("is_new")
        )
        if improved.isEmpty():
            release(improved)
            break
        if len(layers) == MAX_LAYERS:
            compacted = materialize(min_per_key(union_layers()).drop("is_new"))
            release(*layers)
            layers = [compacted]
        layers.append(improved)
    return min_per_key(union_layers()).drop("is_new")
