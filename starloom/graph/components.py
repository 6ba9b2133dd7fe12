"""Connected components by randomized contraction.

Each node picks a leader, the node with the lowest random rank among those known to be connected to it, and edge
endpoints are replaced by their leaders. Each pass removes a constant fraction of the nodes even if no two edges
share a block, so long chains and hubs take few passes. See Bögeholz, Brand and Todor, "In-Database Connected
Component Analysis", ICDE 2020.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from starloom.graph import kernels
from starloom.graph.blocks import map_blocks
from starloom.graph.model import NODE_KEY, SOURCE_KEY, TARGET_KEY, Graph
from starloom.operators.aggregates import assign_group_ids
from starloom.operators.joins import lookup
from starloom.operators.skew import HotKeys
from starloom.scratch import materialize, release


def connected_components(graph: Graph) -> DataFrame:
    """Return each node with a ``label`` that identifies its weakly connected component."""
    leaders_by_pass, edges = [], graph.edges
    while not edges.isEmpty():
        leaders = materialize(_pick_leaders(edges, seed=len(leaders_by_pass)))
        leaders_by_pass.append(leaders)
        hot_keys = HotKeys(edges, SOURCE_KEY, TARGET_KEY)
        relabeled_edges = _replace_with_leaders(
            _replace_with_leaders(edges, "src", leaders, hot_keys),
            "dst",
            leaders,
            hot_keys,
        ).filter("src <> dst")
        endpoints = (
            least("src", "dst").alias("src"),
            greatest("src", "dst").alias("dst"),
        )
        contracted_edges = materialize(
            relabeled_edges.select("graph_id", *endpoints)
            .distinct()
            .withColumn("locality", col("src"))
        )
        if edges is not graph.edges:
            release(edges)
        edges = contracted_edges

    labels = graph.nodes.withColumn("label", col("node_id"))
    if not leaders_by_pass:
        return labels
    # Compose the leader mappings in reverse order, so that each join is bounded by the size of its pass.
    final_leaders = leaders_by_pass.pop()
    for leaders in reversed(leaders_by_pass):
        final_leaders = _replace_with_leaders(
            leaders, "leader", final_leaders, HotKeys(leaders, ["graph_id", "leader"])
        )
    return _replace_with_leaders(labels, "label", final_leaders)


def components(graph: Graph) -> DataFrame:
    """Return each node with its component's ``group_id`` (the smallest node id) and ``group_size``."""
    return assign_group_ids(
        materialize(connected_components(graph)), ["graph_id", "label"], "node_id"
    ).drop("label")


def _pick_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(seed), column)

    ranked_edges = edges.withColumns(
        {"src_rank": hash_node("src"), "dst_rank": hash_node("dst")}
    )
    block_leaders = map_blocks(
        ranked_edges,
        kernels.find_leaders,
        "graph_id bigint, node_id bigint, leader bigint",
    )
    return block_leaders.groupBy(NODE_KEY).agg(
        min_by("leader", hash_node("leader")).alias("leader")
    )


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace each node id in ``column`` with its leader, if it has one."""
    joined_df = lookup(
        df,
        leaders.toDF("graph_id", column, "_leader"),
        ["graph_id", column],
        "left",
        hot=hot_keys,
    )
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")
