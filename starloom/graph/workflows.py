"""Queries on workflow dependency graphs, where ``dst`` depends on ``src``. Paths may have any length.

Unless noted otherwise, queries use the merged graph, where a step declared by several workflows is a single node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from starloom.concurrency import run_concurrently
from starloom.graph.components import connected_components, components
from starloom.graph.model import NODE_KEY, Graph
from starloom.graph.ordering import peel_edges
from starloom.graph.reachability import cycle_groups, find_nearest_sources
from starloom.graph.reduction import find_redundant_edges
from starloom.operators.ranking import number_rows
from starloom.sources.tables import Tables, parquet_tables

FAILED = "Failed"


def merged_graph(tables: Tables) -> Graph:
    return Graph.declared(tables["dep_nodes"], tables["dep_edges"], merged=True)


def validate_graphs(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Validate each graph independently. A valid graph is connected, acyclic and has no dangling edges."""
    graphs = Graph.declared(nodes, edges, merged=False)
    analyses = [
        lambda: connected_components(graphs),
        lambda: peel_edges(graphs.edges).stuck,
    ]
    labels, blocked_edges = run_concurrently(
        nodes.sparkSession, lambda analysis: analysis(), analyses
    )

    pair_key = ["graph_id", "src", "dst"]
    pair_counts = (
        edges.select(*pair_key, "edge_key")
        .distinct()
        .groupBy(pair_key)
        .count()
        .join(graphs.edges, pair_key, "left")
    )
    edge_counts = pair_counts.groupBy("graph_id").agg(
        F.sum("count").alias("edges"),
        F.sum(when(isnull("locality"), col("count"))).alias("dangling_edges"),
    )
    node_counts = labels.groupBy("graph_id").agg(
        count("*").alias("nodes"),
        (F.min("label") == F.max("label")).alias("is_connected"),
    )
    cyclic_graphs = blocked_edges.select(
        "graph_id", lit(False).alias("is_acyclic")
    ).distinct()

    defaults = {
        "nodes": 0,
        "edges": 0,
        "dangling_edges": 0,
        "is_acyclic": True,
        "is_connected": False,
    }
    results = (
        node_counts.join(cyclic_graphs, "graph_id", "left")
        .join(edge_counts, "graph_id", "full")
        .fillna(defaults)
    )
    is_valid = col("is_acyclic") & col("is_connected") & (col("dangling_edges") == 0)
    return results.select("graph_id", *defaults, is_valid.alias("is_valid"))


def graph_validate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each individual workflow is connected, acyclic and has no dangling dependencies."""
    tables = parquet_tables(spark, source_dir)
    return validate_graphs(tables["dep_nodes"], tables["dep_edges"])


def graph_workflow_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ``steps`` and ``blocked_steps`` counts, depth and width of each individual workflow.

    Runnable steps need at least ``stages`` sequential stages, and ``widest_stage`` workers to run each stage fully in parallel.
    """
    tables = parquet_tables(spark, source_dir)
    graphs = Graph.declared(tables["dep_nodes"], tables["dep_edges"], merged=False)
    stages = (
        peel_edges(graphs.edges)
        .levels(graphs.nodes)
        .groupBy("graph_id", "level")
        .count()
    )
    runnable_count = when(isnotnull("level"), col("count")).otherwise(0)
    return stages.groupBy("graph_id").agg(
        F.sum("count").alias("steps"),
        F.sum(col("count") - runnable_count).alias("blocked_steps"),
        count("level").alias("stages"),
        F.max(runnable_count).alias("widest_stage"),
    )


def graph_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each step not blocked by a cycle, with its depth and topological order (by level, then id)."""
    graph = merged_graph(parquet_tables(spark, source_dir))
    runnable = peel_edges(graph.edges).levels(graph.nodes).filter(~col("blocked"))
    return number_rows(
        runnable.select("node_id", col("level").cast("int")),
        ["level", "node_id"],
        "run_order",
    )


def graph_cycle_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether each step is blocked (on or downstream of a cycle) and whether the whole graph is acyclic."""
    graph = merged_graph(parquet_tables(spark, source_dir))
    peel_result = peel_edges(graph.edges)
    is_acyclic = lit(peel_result.stuck.isEmpty())
    return peel_result.levels(graph.nodes).select(
        "node_id", "blocked", is_acyclic.alias("graph_is_acyclic")
    )


def graph_cycle_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the groups of steps with circular dependencies, each identified by its smallest step id."""
    return cycle_groups(merged_graph(parquet_tables(spark, source_dir)).edges).drop(
        "graph_id"
    )


def graph_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each step with the smallest node id and the size of its weakly connected component."""
    node_components = components(merged_graph(parquet_tables(spark, source_dir)))
    return node_components.select("node_id", "group_id", "group_size").toDF(
        "node_id", "component_id", "component_size"
    )


def graph_rerun_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the steps to rerun (failed steps and everything downstream), with the nearest failure as the cause."""
    tables = parquet_tables(spark, source_dir)
    graph = merged_graph(tables)
    failures = (
        tables["dep_nodes"].filter(col("status") == FAILED).select("node_id").distinct()
    )
    reachable = find_nearest_sources(
        graph.edges, graph.nodes.join(failures, "node_id", "left_semi").select(NODE_KEY)
    )
    return reachable.select(
        "node_id", col("hops").cast("int"), col("source_id").alias("cause_id")
    )


def graph_redundant_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dependencies implied by a longer path. Removing all of them preserves every step's ancestors."""
    return find_redundant_edges(merged_graph(parquet_tables(spark, source_dir))).drop(
        "graph_id"
    )
