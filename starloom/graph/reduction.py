"""Transitive reduction: find edges implied by a longer path without building the transitive closure.

An edge can only be redundant if it skips a level and its source has another outgoing edge. A search runs upstream
from the target of such edges (the *origin*) until it has reached all their sources (the *goals*), and never goes
below the level of the lowest goal.

A barrier (a node with very high fan-in) would be expanded by every search that passes through it. To avoid this,
searches stop at the highest fan-in barriers, each barrier is searched once separately, and the distances are summed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    posexplode,
)

from starloom.graph import kernels
from starloom.graph.blocks import map_blocks
from starloom.graph.model import NODE_KEY, SOURCE_KEY, TARGET_KEY, Graph, reverse_edges
from starloom.graph.ordering import peel_edges
from starloom.graph.passes import relax_until_converged
from starloom.operators.joins import Lookup, enrich, lookup
from starloom.operators.skew import HotKeys
from starloom.scratch import materialize

BARRIER_WIDTH = 256
# Searching from a barrier may traverse the whole graph. Barriers beyond this limit are treated as regular nodes.
MAX_BARRIERS = 64
# Maximum visits a task holds at once, regardless of the number or depth of the searches in its block.
VISIT_BUDGET = 4_000_000

_SEARCH_KEY = ["graph_id", "origin"]
_VISIT_KEY = ["graph_id", "origin", "node_id"]
_INFINITY = 2**62


def find_redundant_edges(graph: Graph) -> DataFrame:
    """Return redundant edges between unblocked nodes, with the shortest alternative path length as ``detour_hops``."""
    upstream = materialize(_upstream_edges(graph))
    first_hops = upstream.withColumnsRenamed(
        {"src": "origin", "dst": "node_id"}
    ).withColumn("hops", lit(1))
    goals = first_hops.filter("is_goal").select(*_VISIT_KEY, "dst_level")
    searches = goals.groupBy(_SEARCH_KEY).agg(
        F.min("dst_level").alias("floor"), count("*").alias("goals")
    )
    first_hops = first_hops.select(*_VISIT_KEY, "hops")
    goals = goals.select(_VISIT_KEY)

    high_fan_in_nodes = (
        upstream.groupBy(SOURCE_KEY).count().filter(col("count") > BARRIER_WIDTH)
    )
    if high_fan_in_nodes.isEmpty():
        detours = _search(upstream, first_hops, searches, goals).join(goals, _VISIT_KEY)
    else:
        barriers = materialize(
            high_fan_in_nodes.orderBy(desc("count"))
            .limit(MAX_BARRIERS)
            .select(SOURCE_KEY)
        )
        visits = _search(
            upstream.join(barriers, SOURCE_KEY, "left_anti"),
            first_hops,
            searches,
            goals,
        )
        barrier_detours = _search_through_barriers(
            upstream, barriers, visits.unionByName(first_hops), goals
        )
        detours = visits.join(goals, _VISIT_KEY).unionByName(barrier_detours)
    by_edge = detours.groupBy(
        "graph_id", col("node_id").alias("src"), col("origin").alias("dst")
    )
    return by_edge.agg(F.min("hops").cast("int").alias("detour_hops"))


def _upstream_edges(graph: Graph) -> DataFrame:
    """Reverse the edges between unblocked nodes, add ``dst``'s level and edge count, and flag those that may be redundant."""
    peel_result = peel_edges(graph.edges)
    levels = (
        peel_result.levels(graph.nodes)
        .filter(~col("blocked"))
        .select(*NODE_KEY, "level")
    )
    edges = reverse_edges(peel_result.peeled).withColumnRenamed("level", "dst_level")
    endpoints = edges.select(
        "graph_id", posexplode(array("src", "dst")).alias("enters", "dst")
    )
    degrees = endpoints.groupBy(TARGET_KEY).agg(
        (F.sum("enters") > 1).alias("forks"),
        count_if(col("enters") == 0).alias("dst_edges"),
    )
    edges = enrich(
        edges,
        Lookup(levels.toDF(*SOURCE_KEY, "src_level"), SOURCE_KEY),
        Lookup(degrees, TARGET_KEY),
    )
    is_goal = col("forks") & (col("src_level") - col("dst_level") > 1)
    return edges.select(
        "graph_id",
        "src",
        "dst",
        "locality",
        "dst_level",
        "dst_edges",
        is_goal.alias("is_goal"),
    )


def _search(
    edges: DataFrame, start: DataFrame, searches: DataFrame, goals: DataFrame
) -> DataFrame:
    """Return the nodes each search reaches beyond ``start``. For goal nodes, ``hops`` is the shortest distance."""
    hot_keys = HotKeys(edges, SOURCE_KEY)

    def expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
        seeded = lookup(
            edges,
            frontier.withColumnRenamed("node_id", "src"),
            SOURCE_KEY,
            "left",
            hot=hot_keys,
        )
        seeded = seeded.withColumns(
            {"is_seed": isnotnull("origin"), "hops": col("hops").cast("bigint")}
        )
        schema = "graph_id bigint, node_id bigint, origin bigint, hops bigint"
        return map_blocks(
            seeded.fillna(0), partial(kernels.search, visit_budget=VISIT_BUDGET), schema
        )

    def generate_candidates(
        edges: DataFrame, improved: DataFrame, best: DataFrame
    ) -> DataFrame:
        progress = (
            best.join(goals, _VISIT_KEY)
            .groupBy(_SEARCH_KEY)
            .agg(count("*").alias("met"), F.max("hops").alias("longest"))
        )
        frontier = lookup(
            improved, searches.join(progress, _SEARCH_KEY, "left"), _SEARCH_KEY
        )
        can_improve = ~col("goals").eqNullSafe(col("met")) | (
            col("hops") + 1 < col("longest")
        )
        return expand_frontier(
            edges, frontier.filter(can_improve).drop("met", "longest")
        )

    visits = (
        expand_frontier(edges, lookup(start, searches, _SEARCH_KEY))
        .groupBy(_VISIT_KEY)
        .agg(F.min("hops").alias("hops"))
    )
    return relax_until_converged(
        edges, materialize(visits), _VISIT_KEY, ["hops"], generate_candidates
    )


def _search_through_barriers(
    edges: DataFrame, barriers: DataFrame, visits: DataFrame, goals: DataFrame
) -> DataFrame:
    """Return the goals reachable through a barrier their search visited, summing the hops to and from the barrier."""
    origins = barriers.toDF(*_SEARCH_KEY)
    start = origins.withColumns({"node_id": col("origin"), "hops": lit(0)})
    from_barriers = _search(
        edges,
        start,
        origins.withColumns({"floor": lit(0), "goals": lit(_INFINITY)}),
        goals.limit(0),
    )
    from_barriers = from_barriers.withColumnsRenamed(
        {"origin": "barrier", "hops": "onward_hops"}
    )

    to_barriers = visits.join(barriers.toDF(*NODE_KEY), NODE_KEY).withColumnRenamed(
        "node_id", "barrier"
    )
    paths = lookup(goals, to_barriers, _SEARCH_KEY).join(
        from_barriers, ["graph_id", "barrier", "node_id"]
    )
    return paths.select(*_VISIT_KEY, (col("hops") + col("onward_hops")).alias("hops"))
