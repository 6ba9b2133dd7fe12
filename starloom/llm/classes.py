"""Cluster near-duplicates using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from starloom.graph.components import connected_components
from starloom.graph.model import Graph
from starloom.operators.aggregates import assign_group_ids
from starloom.scratch import materialize


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``edges`` a ``component_id``: the minimum ``first_id`` in its connected component.

    ``nodes`` has one row per ``node``, and ``edges`` has two columns of node IDs.
    """
    endpoints = edges.select(explode(array(*edges.columns))).distinct()
    labels = connected_components(Graph.single(endpoints, edges)).select(
        col("node_id").alias("node"), "label"
    )
    members = materialize(labels.join(nodes.select("node", "first_id"), "node"))
    return assign_group_ids(members, ["label"], "first_id").select(
        "node", col("group_id").alias("component_id")
    )
