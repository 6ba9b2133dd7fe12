"""Topological levels and cycle detection by repeatedly peeling zero in-degree nodes (Kahn's algorithm)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, stack, when

from starloom.graph import kernels
from starloom.graph.blocks import map_blocks
from starloom.graph.model import NODE_KEY, SOURCE_KEY
from starloom.graph.passes import repartition_if_slow
from starloom.operators.aggregates import union_all
from starloom.operators.joins import lookup
from starloom.operators.skew import HotKeys
from starloom.scratch import materialize, release

_EDGE_COLUMNS = ["graph_id", "src", "dst", "locality"]
_PASS_SCHEMA = "graph_id bigint, src bigint, dst bigint, locality bigint, level bigint, peeled boolean"


@dataclass(frozen=True)
class PeelResult:
    """The ``peeled`` edges, with the ``level`` of their ``src``, and the remaining ``stuck`` edges.

    An edge is in ``stuck`` if and only if its ``src`` is blocked: on a cycle or reachable from one.
    """

    peeled: DataFrame
    stuck: DataFrame

    def levels(self, nodes: DataFrame) -> DataFrame:
        """Return each node with a ``blocked`` flag and its ``level`` (longest incoming path length, null if blocked)."""
        is_blocked, default_level = lit(True), lit(0)
        candidate_levels = union_all(
            df.toDF(*NODE_KEY, "level", "blocked")
            for df in (
                nodes.select(*NODE_KEY, default_level, ~is_blocked),
                self.peeled.select("graph_id", "dst", col("level") + 1, ~is_blocked),
                self.stuck.select("graph_id", "dst", default_level, is_blocked),
            )
        )
        blocked = bool_or("blocked")
        return candidate_levels.groupBy(NODE_KEY).agg(
            blocked.alias("blocked"), when(~blocked, F.max("level")).alias("level")
        )


def peel_edges(edges: DataFrame) -> PeelResult:
    """Peel edges in topological order. Edges must be distinct. Each pass processes only the remaining edges."""
    peeled_by_pass = []
    hot_keys = HotKeys(edges, SOURCE_KEY)
    current_edges = edges.select(
        *_EDGE_COLUMNS, lit(0).cast("bigint").alias("level"), lit(False).alias("peeled")
    )
    while True:
        remaining_edges = repartition_if_slow(
            current_edges.filter(~col("peeled")).select(_EDGE_COLUMNS),
            passes=len(peeled_by_pass),
        )
        edges_with_state = lookup(
            remaining_edges, _node_states(current_edges), SOURCE_KEY, hot=hot_keys
        )
        previous_edges, (current_edges, is_last) = current_edges, _run_pass(
            edges_with_state
        )
        if len(peeled_by_pass) > 1:
            # Each pass's output also includes all unpeeled edges. After the first pass, retain only the peeled ones.
            peeled_by_pass[-1] = materialize(peeled_by_pass[-1])
            release(previous_edges, remaining_edges)
        peeled_by_pass.append(current_edges.filter("peeled").drop("peeled"))
        if is_last:
            return PeelResult(
                union_all(peeled_by_pass),
                current_edges.filter(~col("peeled")).select(_EDGE_COLUMNS),
            )


def _run_pass(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return one pass's materialized result and whether it peeled all edges or none (unaffected by task retries)."""
    observation = Observation()
    result = map_blocks(edges, kernels.peel, _PASS_SCHEMA)
    is_last = F.min("peeled").eqNullSafe(F.max("peeled")).alias("is_last")
    return materialize(result.observe(observation, is_last)), observation.get["is_last"]


def _node_states(edges: DataFrame) -> DataFrame:
    """Return each node's remaining in-degree (``waiting``) and current ``level``, with the node id as ``src``."""
    is_peeled = col("peeled")
    source_state = (col("src"), lit(False), col("level"))
    target_state = (
        col("dst"),
        ~is_peeled,
        when(is_peeled, col("level") + 1).otherwise(0),
    )
    endpoints = edges.select(
        "graph_id",
        stack(lit(2), *source_state, *target_state).alias("src", "waits", "level"),
    )
    return endpoints.groupBy(SOURCE_KEY).agg(
        count_if("waits").alias("waiting"), F.max("level").alias("level")
    )
