"""NumPy kernels that traverse a graph within a single block of edges.

Each kernel is correct on any subset of a graph's edges; Spark joins propagate its results to other blocks. This
module is pickled by value for the executors, so it must not import anything else from this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

Columns = dict[str, np.ndarray]


class Block:
    """Edge rows (``graph_id``, ``src``, ``dst``) with zero-based node indices and an adjacency index."""

    def __init__(self, table: pa.Table) -> None:
        self.columns = {name: table[name].to_numpy() for name in table.column_names}
        graph_ids = np.tile(self.columns["graph_id"], 2)
        endpoints = np.concatenate([self.columns["src"], self.columns["dst"]])
        unique_idx, codes = factorize_pairs(graph_ids, endpoints)
        self.graph_id = graph_ids[unique_idx]
        self.node_id = endpoints[unique_idx]
        self.size = len(unique_idx)
        self.src, self.dst = np.split(codes, 2)
        self._edges, _ = factorize_pairs(self.src, self.dst)
        self._starts = np.searchsorted(self.src[self._edges], np.arange(self.size + 1))

    def leaving(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct outgoing edges of ``nodes`` as (source positions in ``nodes``, row indices)."""
        counts = self._starts[nodes + 1] - self._starts[nodes]
        positions = np.repeat(np.arange(len(nodes)), counts)
        offsets = np.arange(len(positions)) - (np.cumsum(counts) - counts)[positions]
        return positions, self._edges[self._starts[nodes][positions] + offsets]

    def edge_counts(self) -> np.ndarray:
        """Return each node's out-degree within this block, counting distinct edges."""
        return np.diff(self._starts)

    def of_sources(self, column: str) -> np.ndarray:
        """Reindex a ``src`` attribute column by node. Nodes with no outgoing edge in this block get 0."""
        values = np.zeros(self.size, np.int64)
        values[self.src] = self.columns[column]
        return values


# A kernel returns either a single result or an iterator of result batches.
Step = Callable[[Block], Columns | Iterator[Columns]]


def factorize_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode pairs as integer codes in sort order. Return one index per distinct pair, and each input pair's code."""
    order = np.lexsort((minor, major))
    is_new = np.ones(len(order), bool)
    is_new[1:] = (np.diff(major[order]) != 0) | (np.diff(minor[order]) != 0)
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_new) - 1
    return order[is_new], codes


def run_in_blocks(
    step: Step, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the ``step`` kernel to a partition in blocks of approximately ``block_rows`` rows."""

    def process_block(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = step(Block(pa.Table.from_batches(buffer)))
        return map(pa.record_batch, [result] if isinstance(result, dict) else result)

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= block_rows:
            yield from process_block(buffer)
            buffer = []
    if buffer:
        yield from process_block(buffer)


def union_groups(root: np.ndarray, nodes: np.ndarray, other: np.ndarray) -> None:
    """Merge each pair's union-find sets in place. On entry and exit, ``root`` maps each node to its set's minimum."""
    while (is_disjoint := root[nodes] != root[other]).any():
        nodes = root[nodes[is_disjoint]]
        other = root[other[is_disjoint]]
        np.minimum.at(root, np.maximum(nodes, other), np.minimum(nodes, other))
        while (root[root] != root).any():
            root[:] = root[root]


def find_leaders(block: Block) -> Columns:
    """Return each node's ``leader``: the lowest-ranked node in its connected component within the block."""
    rank = block.of_sources("src_rank")
    rank[block.dst] = block.columns["dst_rank"]
    by_rank, positions = factorize_pairs(rank, np.arange(block.size))
    root = np.arange(block.size)
    union_groups(root, positions[block.src], positions[block.dst])
    return {
        "graph_id": block.graph_id,
        "node_id": block.node_id,
        "leader": block.node_id[by_rank[root[positions]]],
    }


def peel(block: Block) -> Columns:
    """Run Kahn's algorithm on the block, repeatedly marking edges from zero in-degree nodes as ``peeled``.

    ``waiting`` is the in-degree of a row's ``src``, counting unpeeled edges across all blocks; ``level`` is the
    length of the longest peeled path to that node.
    """
    in_degree = block.of_sources("waiting")
    level = block.of_sources("level")
    is_peeled = np.zeros(block.size, bool)
    frontier = np.unique(block.src[block.columns["waiting"] == 0])
    while frontier.size:
        is_peeled[frontier] = True
        _, rows = block.leaving(frontier)
        neighbors = block.dst[rows]
        np.maximum.at(level, neighbors, level[block.src[rows]] + 1)
        np.subtract.at(in_degree, neighbors, 1)
        frontier = np.unique(neighbors[in_degree[neighbors] == 0])
    edges = {
        name: block.columns[name] for name in ("graph_id", "src", "dst", "locality")
    }
    return {**edges, "level": level[block.src], "peeled": is_peeled[block.src]}


def spread(block: Block, hop_cost: int) -> Columns:
    """Propagate the minimum ``(hops, label)`` from the ``src`` of each ``is_seed`` row, returning updated nodes."""
    seed_rows = np.flatnonzero(block.columns["is_seed"])
    labels, label_ranks = np.unique(
        block.columns["label"][seed_rows], return_inverse=True
    )
    base = max(1, len(labels))
    unreached = np.iinfo(np.int64).max
    costs = np.full(block.size, unreached)
    costs[block.src[seed_rows]] = block.columns["hops"][seed_rows] * base + label_ranks
    initial_costs = costs.copy()
    frontier = np.unique(block.src[seed_rows])
    while frontier.size:
        positions, rows = block.leaving(frontier)
        neighbors = block.dst[rows]
        candidate_costs = costs[frontier][positions] + hop_cost * base
        frontier = np.unique(neighbors[candidate_costs < costs[neighbors]])
        np.minimum.at(costs, neighbors, candidate_costs)
    updated = np.flatnonzero(costs < initial_costs)
    hops, ranks = np.divmod(costs[updated], base)
    return {
        "graph_id": block.graph_id[updated],
        "node_id": block.node_id[updated],
        "hops": hops,
        "label": labels[ranks],
    }


def search(block: Block, visit_budget: int) -> Iterator[Columns]:
    """Resume one breadth-first search per ``origin`` from the ``src`` of each ``is_seed`` row.

    A search skips nodes whose level is below its ``floor``. It stops once it has reached all its ``goals``: the
    destinations of its origin's outgoing edges marked ``is_goal``. Searches run in batches small enough to stay
    within ``visit_budget`` visits, with at least one search per batch. If the block contains all of a search's goals,
    it emits only those goals and the boundary nodes, whose out-degree in this block is less than ``dst_edges``.
    """
    columns, size = block.columns, block.size
    seed_rows = np.flatnonzero(columns["is_seed"])
    goal_rows = np.flatnonzero(columns["is_goal"])
    origins = np.concatenate([columns["origin"][seed_rows], columns["src"][goal_rows]])
    unique_idx, codes = factorize_pairs(
        columns["graph_id"][np.concatenate([seed_rows, goal_rows])], origins
    )
    seed_searches, goal_searches = np.split(codes, [len(seed_rows)])
    min_level, goals_left = np.zeros((2, len(unique_idx)), np.int64)
    min_level[seed_searches], goals_left[seed_searches] = (
        columns["floor"][seed_rows],
        columns["goals"][seed_rows],
    )

    # Encode each (search, node) visit as the single integer ``search * size + node``.
    goals, starts = (
        np.unique(goal_searches * size + block.dst[goal_rows]),
        seed_searches * size + block.src[seed_rows],
    )
    starts, start_hops = np.sort(starts), columns["hops"][seed_rows[np.argsort(starts)]]
    has_all_goals = np.bincount(goals // size, minlength=len(unique_idx)) == goals_left
    is_boundary = np.zeros(size, bool)
    is_boundary[block.dst] = block.edge_counts()[block.dst] < columns["dst_edges"]

    span = size * min(max(1, visit_budget // size), max(1, len(unique_idx)))
    is_visited, is_goal = np.zeros((2, span), bool)
    for offset in np.unique(starts // span) * span:
        start_slice, goal_slice = (
            slice(*np.searchsorted(visits, [offset, offset + span]))
            for visits in (starts, goals)
        )
        pending = starts[start_slice]
        pending_hops = start_hops[start_slice]
        is_goal[goals[goal_slice] - offset] = True
        visits, visit_hops = [], []
        while pending.size:
            hops = pending_hops.min()
            search_ids, nodes = np.divmod(
                np.unique(pending[pending_hops == hops]), size
            )
            search_ids, nodes = (
                search_ids[goals_left[search_ids] > 0],
                nodes[goals_left[search_ids] > 0],
            )
            positions, rows = block.leaving(nodes)
            candidates = (search_ids[positions] * size + block.dst[rows])[
                columns["dst_level"][rows] >= min_level[search_ids[positions]]
            ]
            new_visits = np.unique(candidates[~is_visited[candidates - offset]])
            is_visited[new_visits - offset] = True
            np.subtract.at(
                goals_left, new_visits[is_goal[new_visits - offset]] // size, 1
            )
            visits.append(new_visits)
            visit_hops.append(np.full(len(new_visits), hops + 1))
            is_deferred = pending_hops > hops
            pending = np.append(pending[is_deferred], new_visits)
            pending_hops = np.append(pending_hops[is_deferred], visit_hops[-1])

        visits, visit_hops = np.concatenate(visits), np.concatenate(visit_hops)
        should_emit = (
            is_goal[visits - offset]
            | is_boundary[visits % size]
            | ~has_all_goals[visits // size]
        )
        is_visited[visits - offset] = is_goal[goals[goal_slice] - offset] = False
        search_ids, nodes = np.divmod(visits[should_emit], size)
        result = {
            "graph_id": block.graph_id[nodes],
            "node_id": block.node_id[nodes],
            "origin": origins[unique_idx[search_ids]],
        }
        yield {**result, "hops": visit_hops[should_emit]}
