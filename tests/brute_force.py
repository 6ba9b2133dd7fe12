"""Brute-force reference implementations of the algorithms, for small inputs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from graphlib import TopologicalSorter

Edge = tuple[int, int]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


class SmallGraph:
    """An in-memory directed graph. Edges with an endpoint that is not in ``nodes`` are ignored."""

    def __init__(self, nodes: Iterable[int], edges: Iterable[Edge]) -> None:
        self.nodes = set(nodes)
        self.edges = {edge for edge in edges if self.nodes.issuperset(edge)}
        self.after = defaultdict(set)
        self.before = defaultdict(set)
        for src, dst in self.edges:
            self.after[src].add(dst)
            self.before[dst].add(src)

    def distances(self, sources: Iterable[int]) -> dict[int, int]:
        hops = dict.fromkeys(sources, 0)
        for node in (queue := list(hops)):
            for successor in self.after[node] - hops.keys():
                hops[successor] = hops[node] + 1
                queue.append(successor)
        return hops

    def components(self) -> list[tuple[int, int, int]]:
        undirected = SmallGraph(
            self.nodes, self.edges | {(dst, src) for src, dst in self.edges}
        )
        assignments = {}
        for node in sorted(self.nodes):
            if node not in assignments:
                component = undirected.distances([node])
                assignments |= {
                    member: (member, node, len(component)) for member in component
                }
        return list(assignments.values())

    def cycle_groups(self) -> list[tuple[int, int, int]]:
        reachable = {node: self.distances(self.after[node]) for node in self.nodes}
        sccs = {
            node: [other for other in reachable[node] if node in reachable[other]]
            for node in self.nodes
        }
        return [(node, min(scc), len(scc)) for node, scc in sccs.items() if scc]

    def blocked(self) -> set[int]:
        return set(self.distances(node for node, _, _ in self.cycle_groups()))

    def levels(self) -> dict[int, int]:
        levels = {}
        for node in TopologicalSorter(
            {n: self.before[n] for n in self.nodes - self.blocked()}
        ).static_order():
            levels[node] = max(
                (levels[predecessor] + 1 for predecessor in self.before[node]),
                default=0,
            )
        return levels

    def nearest(self, sources: Iterable[int]) -> list[tuple[int, int, int]]:
        candidates_by_node = defaultdict(list)
        for source in sources:
            for node, hops in self.distances([source]).items():
                candidates_by_node[node].append((hops, source))
        return [
            (node, *min(candidates)) for node, candidates in candidates_by_node.items()
        ]

    def detours(self) -> list[tuple[int, int, int]]:
        dag = SmallGraph(self.nodes - self.blocked(), self.edges)
        transitive_edges = []
        for src in dag.nodes:
            hops = dag.distances(
                grandchild
                for child in dag.after[src]
                for grandchild in dag.after[child]
            )
            transitive_edges += [
                (src, dst, hops[dst] + 2) for dst in dag.after[src] if dst in hops
            ]
        return transitive_edges
