"""Merge multiple declared graphs into one. On conflict, the lowest ``graph_id`` takes precedence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    posexplode,
    struct,
)

from starloom.operators.joins import enrich, membership_lookup
from starloom.sources.tables import parquet_tables

_EDGE_KEY_COLUMNS = ["src", "dst", "edge_key"]


def union_nodes(nodes: DataFrame) -> DataFrame:
    """Return one row per node and attribute name, with the highest-precedence value and its source graph.

    If a name repeats within an attribute list, the last entry is used. A node with no attributes gets a single
    row with null attribute columns.
    """
    exploded_attrs = nodes.select(
        "node_id", "graph_id", posexplode("attrs").alias("place", "attr")
    )
    named_attrs = exploded_attrs.select("*", "attr.*").dropna(subset="attr_name")
    preferred_attr = F.min(struct("graph_id", -col("place"), "attr_value"))
    attributes = named_attrs.groupBy("node_id", "attr_name").agg(
        preferred_attr.alias("winner")
    )
    attributes = attributes.select(
        "node_id", "attr_name", "winner.attr_value", "winner.graph_id"
    )

    has_attribute = array_size(array_compact("attrs.attr_name")) > 0
    summary = nodes.groupBy("node_id").agg(
        F.min("graph_id").alias("graph_id"),
        count_if(has_attribute).alias("filled_lists"),
    )
    nodes_without_attrs = summary.filter(col("filled_lists") == 0).drop("filled_lists")
    return attributes.unionByName(nodes_without_attrs, allowMissingColumns=True)


def union_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges on ``src``, ``dst`` and ``edge_key``, with the lowest ``graph_id`` and distinct graph count."""
    by_edge = edges.groupBy(_EDGE_KEY_COLUMNS)
    return by_edge.agg(
        F.min("graph_id").alias("graph_id"), count_distinct("graph_id").alias("graphs")
    )


def find_parallel_edges(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst)`` pairs with multiple distinct edge keys, counted in ``edges``. Null counts as a key."""
    pairs = (
        edges.select(_EDGE_KEY_COLUMNS)
        .distinct()
        .groupBy("src", "dst")
        .agg(count("*").alias("edges"))
    )
    return pairs.filter(col("edges") > 1)


def find_dangling_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return distinct edges with an endpoint that no graph declares, flagging which endpoints are missing."""
    enriched_edges = enrich(
        edges,
        membership_lookup(nodes, "node_id", "src", "src_known"),
        membership_lookup(nodes, "node_id", "dst", "dst_known"),
    )
    flagged_edges = enriched_edges.select(
        *edges.columns,
        isnull("src_known").alias("src_missing"),
        isnull("dst_known").alias("dst_missing"),
    )
    return flagged_edges.filter(col("src_missing") | col("dst_missing")).distinct()


def graph_union_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the nodes of all graphs with their attributes merged."""
    return union_nodes(parquet_tables(spark, source_dir)["dep_nodes"])


def graph_union_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the edges of all graphs, distinguishing parallel edges by key."""
    return union_edges(parquet_tables(spark, source_dir)["dep_edges"])


def graph_parallel_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return node pairs connected by more than one edge in the merged graph."""
    return find_parallel_edges(parquet_tables(spark, source_dir)["dep_edges"])


def graph_dangling_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return dependencies that reference a node not declared in any graph."""
    tables = parquet_tables(spark, source_dir)
    return find_dangling_edges(tables["dep_nodes"], tables["dep_edges"])
