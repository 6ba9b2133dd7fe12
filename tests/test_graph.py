"""Compare graph queries with in-memory reference implementations, using one or many edge blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starloom import scratch
from starloom.graph import blocks, kernels, reachability, reduction, workflows
from starloom.graph.passes import relax_until_converged
from starloom.sources import files
from tests.brute_force import SmallGraph
from tests.support import (
    FORCE_SHUFFLE_CONF,
    for_each_folder,
    collect_rows,
    settings,
    sql_rows,
    write_tables,
)


def write_edge_case_graphs(folder) -> str:
    """Write edge-case and random graphs, assigning their edges to arbitrary graph IDs."""
    rng = Random(7)
    diamond_with_shortcut = [(1, 2), (1, 3), (2, 4), (3, 4), (1, 4)]
    chained_cycles = [
        (10, 11),
        (11, 12),
        (12, 11),
        (12, 13),
        (13, 14),
        (14, 15),
        (15, 16),
        (16, 14),
        (16, 17),
    ]
    self_loop_and_dangling = [(20, 20), (20, 21), (404, 22), (22, 405)]
    extreme_ids = [(-(2**63), 2**63 - 1), (2**63 - 1, 2**63 - 2), (-(2**63), 2**63 - 2)]
    fan_in_fan_out = [
        edge for n in range(31, 39) for edge in [(n, 30), (30, n + 10), (n, n + 10)]
    ] + [(31, 32)]
    acyclic = [tuple(sorted(rng.sample(range(100, 125), 2))) for _ in range(55)]
    cyclic = [(rng.randrange(200, 220), rng.randrange(200, 220)) for _ in range(26)]
    edges = (
        diamond_with_shortcut
        + chained_cycles
        + self_loop_and_dangling
        + extreme_ids
        + fan_in_fan_out
        + acyclic
        + cyclic
    )
    nodes = sorted({5, *(endpoint for edge in edges for endpoint in edge)} - {404, 405})
    return write_tables(
        folder,
        dep_nodes=[
            (node, node // 10 % 30, None, "Failed" if node % 9 == 1 else "failed", None)
            for node in nodes
        ],
        dep_edges=[
            (src, dst, None, rng.choice([src, dst, 77]) // 10 % 30)
            for src, dst in edges + edges[:9]
        ],
    )


def write_deep_graphs(folder, graph_per_edge: bool = False) -> str:
    """Write a long chain with an end-to-end shortcut and a long cycle, both with random node IDs."""
    ids = Random(8).sample(range(10**6), 1200)
    chain, cycle = ids[:700], ids[700:]
    edges_by_graph = {
        1: [*pairwise(chain), (chain[0], chain[-1])],
        2: [*pairwise(cycle), (cycle[-1], cycle[0])],
    }
    return write_tables(
        folder,
        dep_nodes=[
            (
                n,
                1 + (n in cycle),
                None,
                "Failed" if n in (chain[1], cycle[9]) else None,
                None,
            )
            for n in ids
        ],
        dep_edges=[
            (*edge, None, edge[0] if graph_per_edge else graph_id)
            for graph_id in edges_by_graph
            for edge in edges_by_graph[graph_id]
        ],
    )


def load_merged_graph(folder: str) -> SmallGraph:
    nodes = [node for (node,) in sql_rows(folder, "SELECT node_id FROM dep_nodes")]
    return SmallGraph(nodes, sql_rows(folder, "SELECT src, dst FROM dep_edges"))


def load_declared_graphs(folder: str) -> Iterator[tuple[int, SmallGraph, list]]:
    """Yield each declared graph's ID, graph and edge list, including parallel and dangling edges."""
    all_nodes = sql_rows(folder, "SELECT DISTINCT graph_id, node_id FROM dep_nodes")
    all_edges = sql_rows(
        folder, "SELECT DISTINCT graph_id, src, dst, edge_key FROM dep_edges"
    )
    for graph_id in {row[0] for row in all_nodes + all_edges}:
        edges = [
            (src, dst)
            for row_graph_id, src, dst, _ in all_edges
            if row_graph_id == graph_id
        ]
        yield graph_id, SmallGraph(
            (node for row_graph_id, node in all_nodes if row_graph_id == graph_id),
            edges,
        ), edges


def expected_levels(folder: str) -> list[tuple]:
    topological_order = sorted(
        (level, node) for node, level in load_merged_graph(folder).levels().items()
    )
    return [
        (node, level, position)
        for position, (level, node) in enumerate(topological_order, 1)
    ]


def expected_cycle_check(folder: str) -> list[tuple]:
    graph = load_merged_graph(folder)
    blocked_nodes = graph.blocked()
    return [(node, node in blocked_nodes, not blocked_nodes) for node in graph.nodes]


def expected_rerun_set(folder: str) -> list[tuple]:
    failed_nodes = sql_rows(
        folder, "SELECT node_id FROM dep_nodes WHERE status = 'Failed'"
    )
    return load_merged_graph(folder).nearest(node for (node,) in failed_nodes)


def expected_validation(folder: str) -> Iterator[tuple]:
    for graph_id, graph, edges in load_declared_graphs(folder):
        dangling_count = sum(edge not in graph.edges for edge in edges)
        is_acyclic = not graph.blocked()
        is_connected = (
            len({component_id for _, component_id, _ in graph.components()}) == 1
        )
        is_valid = is_acyclic and is_connected and not dangling_count
        yield graph_id, len(graph.nodes), len(
            edges
        ), dangling_count, is_acyclic, is_connected, is_valid


def expected_shapes(folder: str) -> Iterator[tuple]:
    for graph_id, graph, _ in load_declared_graphs(folder):
        if graph.nodes:
            widths = Counter(graph.levels().values()).values()
            yield graph_id, len(graph.nodes), len(graph.blocked()), len(widths), max(
                widths, default=0
            )


EXPECTED = {
    workflows.graph_components: lambda folder: load_merged_graph(folder).components(),
    workflows.graph_levels: expected_levels,
    workflows.graph_cycle_check: expected_cycle_check,
    workflows.graph_cycle_groups: lambda folder: load_merged_graph(
        folder
    ).cycle_groups(),
    workflows.graph_rerun_set: expected_rerun_set,
    workflows.graph_redundant_edges: lambda folder: load_merged_graph(folder).detours(),
    workflows.graph_validate_job: expected_validation,
    workflows.graph_workflow_shapes: expected_shapes,
}
parametrize_queries = pytest.mark.parametrize(
    "query", EXPECTED, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_brute_force(spark, sample_dir, empty_dir, tmp_path, query):
    def assert_matches_expected(session, folder):
        assert collect_rows(query(session, folder)) == collect_rows(
            EXPECTED[query](folder)
        )

    generated_dirs = [
        write_deep_graphs(tmp_path / "deep"),
        write_edge_case_graphs(tmp_path / "tangled"),
    ]
    for_each_folder(
        spark, [sample_dir, empty_dir, *generated_dirs], assert_matches_expected
    )


@parametrize_queries
def test_query_matches_brute_force_when_paths_cross_many_blocks(
    spark, tmp_path, monkeypatch, query
):
    folder = write_edge_case_graphs(tmp_path)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 20)
    with settings(
        spark,
        FORCE_SHUFFLE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"},
    ):
        assert collect_rows(query(spark, folder)) == collect_rows(
            EXPECTED[query](folder)
        )


@pytest.mark.parametrize("query", [workflows.graph_levels, workflows.graph_rerun_set])
def test_long_path_across_workflows_converges_in_few_passes(
    spark, tmp_path, monkeypatch, query
):
    def partial_spy(*args):
        passes.append(args)
        return partial(*args)

    folder = write_deep_graphs(tmp_path, graph_per_edge=True)
    passes = []
    monkeypatch.setattr(blocks, "partial", partial_spy)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_rows(query(spark, folder)) == collect_rows(
            EXPECTED[query](folder)
        )
    assert len(passes) < 25


def test_redundant_edges_across_barriers(spark, tmp_path, monkeypatch):
    folder = write_edge_case_graphs(tmp_path)
    monkeypatch.setattr(reduction, "BARRIER_WIDTH", 2)
    monkeypatch.setattr(reduction, "MAX_BARRIERS", 7)
    assert collect_rows(workflows.graph_redundant_edges(spark, folder)) == collect_rows(
        load_merged_graph(folder).detours()
    )


def test_high_degree_barrier_is_searched_once(spark, tmp_path):
    """Expanding the barrier node once per predecessor would take 400 million visits."""
    predecessors = range(1, 20_001)
    folder = write_tables(
        tmp_path,
        dep_nodes=[(node, 1, None, None, None) for node in range(-20_000, 20_001)],
        dep_edges=[
            (*edge, None, 1)
            for node in predecessors
            for edge in [(node, 0), (0, -node), (node, -node)]
        ],
    )
    assert collect_rows(workflows.graph_redundant_edges(spark, folder)) == collect_rows(
        (node, -node, 2) for node in predecessors
    )


def test_redundant_edges_are_exact_for_long_overlapping_paths(spark, tmp_path):
    num_nodes = 4_000
    shortcuts = [(node, node + num_nodes // 2) for node in range(num_nodes // 2)]
    folder = write_tables(
        tmp_path,
        dep_nodes=[(node, 1, None, None, None) for node in range(num_nodes)],
        dep_edges=[
            (*edge, None, 1) for edge in [*pairwise(range(num_nodes)), *shortcuts]
        ],
    )
    assert collect_rows(workflows.graph_redundant_edges(spark, folder)) == collect_rows(
        (*edge, num_nodes // 2) for edge in shortcuts
    )


@pytest.mark.parametrize(
    ("goals", "reported"),
    [(1, 100), (2, sum(range(99, 199)))],
    ids=["known", "elsewhere"],
)
def test_search_respects_visit_budget_and_emits_only_rows_other_blocks_need(
    goals, reported
):
    src, dst = np.array(
        [*pairwise(range(200)), *((node, node + 100) for node in range(100))]
    ).T
    constants = {"graph_id": 0, "floor": 0, "dst_level": 0, "hops": 1, "goals": goals}
    edges = {
        "src": src,
        "dst": dst,
        "dst_edges": np.bincount(src, minlength=200)[dst],
        "is_goal": dst - src > 1,
    }
    seeds = {"origin": src - 1, "is_seed": (src > 0) & (src <= 100)}
    block = kernels.Block(
        pa.table(
            edges
            | seeds
            | {name: np.full(len(src), n) for name, n in constants.items()}
        )
    )
    batch_sizes = [
        len(batch["hops"]) for batch in kernels.search(block, visit_budget=1_000)
    ]
    assert max(batch_sizes) <= 1_000 and sum(batch_sizes) == reported


def test_rerun_search_skips_unreachable_workflows(spark, tmp_path, monkeypatch):
    def map_blocks_spy(edges_df, *args):
        searched_graph_ids.update(row.locality for row in edges_df.collect())
        return blocks.map_blocks(edges_df, *args)

    searched_graph_ids = set()
    edges = [(1, 2, None, 10), (2, 3, None, 20), (4, 3, None, 30), (5, 6, None, 40)]
    nodes = [
        (node, 10, None, "Failed" if node == 1 else None, None) for node in range(1, 7)
    ]
    monkeypatch.setattr(reachability, "map_blocks", map_blocks_spy)
    rerun_df = workflows.graph_rerun_set(
        spark, write_tables(tmp_path, dep_nodes=nodes, dep_edges=edges)
    )
    assert collect_rows(rerun_df) == collect_rows(
        [(1, 0, 1), (2, 1, 1), (3, 2, 1)]
    ) and searched_graph_ids == {10, 20}


def test_relaxation_cleans_up_intermediate_tables(spark):
    def decrement(edges_df, frontier_df, best_df):
        return frontier_df.filter("left > 0").selectExpr("id", "left - 1 AS left")

    with scratch.scope(spark):
        converged_df = relax_until_converged(
            spark.range(0),
            spark.sql("SELECT 1 AS id, 7 AS left"),
            ["id"],
            ["left"],
            decrement,
        )
        assert collect_rows(converged_df) == collect_rows([(1, 0)])
        assert (
            len(
                files.list_names(
                    spark, scratch.new_folder(spark, "any").rpartition("/")[0]
                )
            )
            <= 3
        )
