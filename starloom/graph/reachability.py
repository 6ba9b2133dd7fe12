"""Directed reachability: nearest sources and strongly connected components (SCCs)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lit, struct, xxhash64

from starloom.concurrency import run_concurrently
from starloom.graph import kernels
from starloom.graph.blocks import map_blocks
from starloom.graph.model import NODE_KEY, SOURCE_KEY, TARGET_KEY, reverse_edges
from starloom.graph.ordering import peel_edges
from starloom.graph.passes import relax_until_converged
from starloom.operators.aggregates import assign_group_ids, union_all
from starloom.operators.joins import Lookup, enrich, lookup
from starloom.operators.skew import HotKeys
from starloom.scratch import materialize


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the sources and all reachable nodes, with the minimum ``hops`` and the smallest source id at that distance."""
    start = materialize(sources.select(*NODE_KEY, col("node_id").alias("label")))
    return _propagate_labels(edges, start, hop_cost=1, from_few=True).withColumnRenamed(
        "label", "source_id"
    )


def _propagate_labels(
    edges: DataFrame, start: DataFrame, hop_cost: int, from_few: bool = False
) -> DataFrame:
    """Assign each node the minimum ``(hops, label)`` over the labelled nodes that reach it.

    Set ``from_few`` for a small start set: each pass then processes only localities where an improved node has an edge.
    """
    hot_keys = HotKeys(edges, SOURCE_KEY, "locality")

    def generate_candidates(
        edges: DataFrame, improved: DataFrame, best: DataFrame
    ) -> DataFrame:
        frontier = improved.withColumnRenamed("node_id", "src")
        if from_few:
            active_localities = lookup(
                edges,
                frontier.select(SOURCE_KEY),
                SOURCE_KEY,
                "left_semi",
                hot=hot_keys,
            ).select("locality")
            edges = lookup(
                edges,
                materialize(active_localities.distinct()),
                "locality",
                "left_semi",
                hot=hot_keys,
            )
        seeded = lookup(edges, frontier, SOURCE_KEY, "left", hot=hot_keys)
        seeded = seeded.withColumn("is_seed", isnotnull("label")).fillna(0)
        kernel = partial(kernels.spread, hop_cost=hop_cost)
        return map_blocks(
            seeded, kernel, "graph_id bigint, node_id bigint, hops bigint, label bigint"
        )

    return relax_until_converged(
        edges,
        start.withColumn("hops", lit(0).cast("bigint")),
        NODE_KEY,
        ["hops", "label"],
        generate_candidates,
    )


def cycle_groups(edges: DataFrame) -> DataFrame:
    """Return the nodes that lie on a cycle, with the ``group_id`` and ``group_size`` of their SCC.

    Peeling from both ends leaves only cycles and the paths between them. Each remaining node is labelled with
    the minimum random rank upstream and downstream of it. If the two match, the node belongs to that rank's
    SCC. An edge whose endpoints have different labels cannot be on a cycle and is dropped before the next pass.
    """
    edges = peel_edges(reverse_edges(peel_edges(edges).stuck)).stuck
    member_dfs = [edges.select("graph_id", "src", col("src").alias("group")).limit(0)]
    while not edges.isEmpty():
        ranks = _min_reachable_ranks(edges, seed=len(member_dfs))
        ranked_edges = enrich(
            edges,
            Lookup(ranks.toDF(*SOURCE_KEY, "ranks"), SOURCE_KEY),
            Lookup(ranks.toDF(*TARGET_KEY, "dst_ranks"), TARGET_KEY),
        )
        same_rank_edges = materialize(
            ranked_edges.filter(col("ranks") == col("dst_ranks")).drop("dst_ranks")
        )
        is_in_group = col("ranks.upstream") == col("ranks.downstream")
        member_dfs.append(
            same_rank_edges.filter(is_in_group).select(
                "graph_id", "src", col("ranks.upstream").alias("group")
            )
        )
        edges = same_rank_edges.filter(~is_in_group).drop("ranks")
    members = union_all(member_dfs).distinct().withColumnRenamed("src", "node_id")
    return assign_group_ids(members, ["graph_id", "group"], "node_id").drop("group")


def _min_reachable_ranks(edges: DataFrame, seed: int) -> DataFrame:
    nodes = edges.select(
        "graph_id", explode(array("src", "dst")).alias("node_id")
    ).distinct()
    # For a fixed seed, xxHash permutes the 64-bit integers, so ranks never collide.
    start = nodes.withColumn("label", xxhash64(lit(seed), "node_id"))
    upstream, downstream = run_concurrently(
        edges.sparkSession,
        lambda edges_df: _propagate_labels(edges_df, start, hop_cost=0).drop("hops"),
        [edges, reverse_edges(edges)],
    )
    joined = upstream.toDF(*NODE_KEY, "upstream").join(
        downstream.toDF(*NODE_KEY, "downstream"), NODE_KEY
    )
    return joined.select(*NODE_KEY, struct("upstream", "downstream").alias("ranks"))
