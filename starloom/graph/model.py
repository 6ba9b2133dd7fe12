"""Input data model for the graph algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.operators.joins import Lookup, enrich
from starloom.scratch import materialize

NODE_KEY = ["graph_id", "node_id"]
SOURCE_KEY = ["graph_id", "src"]
TARGET_KEY = ["graph_id", "dst"]


@dataclass(frozen=True)
class Graph:
    """A collection of independent directed graphs, keyed by ``graph_id`` and processed together.

    ``nodes`` has one row per ``graph_id`` and ``node_id``. ``edges`` has ``graph_id``, ``src``, ``dst`` and
    ``locality``, a partitioning hint shared by nearby edges. The hint affects performance, never results.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def single(cls, node_ids: DataFrame, edge_list: DataFrame) -> Graph:
        """Build a single graph from a column of distinct node ids and a two-column list of edges between them."""
        graph_id = lit(0).cast("bigint").alias("graph_id")
        edges = (
            edge_list.toDF("src", "dst")
            .distinct()
            .select(graph_id, "src", "dst", col("src").alias("locality"))
        )
        return cls(
            node_ids.toDF("node_id").select(graph_id, "node_id"), materialize(edges)
        )

    @classmethod
    def declared(cls, nodes: DataFrame, edges: DataFrame, merged: bool) -> Graph:
        """Build graphs from ``dep_nodes`` and ``dep_edges`` rows, combining them into one if ``merged`` is true.

        Duplicate and parallel edges are deduplicated, and dangling edges are dropped.
        """
        graph_id = (lit(0).cast("bigint") if merged else col("graph_id")).alias(
            "graph_id"
        )
        nodes = nodes.select(graph_id, "node_id").distinct()
        edges = enrich(
            edges.select(graph_id, "src", "dst", col("graph_id").alias("locality")),
            Lookup(nodes, SOURCE_KEY, "left_semi", to=NODE_KEY),
            Lookup(nodes, TARGET_KEY, "left_semi", to=NODE_KEY),
        )
        distinct_edges = edges.groupBy("graph_id", "src", "dst").agg(
            F.min("locality").alias("locality")
        )
        return cls(nodes, materialize(distinct_edges))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse each edge by swapping ``src`` and ``dst``."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})
