"""Exact binary labelling with a smoothness term via max flow (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


class _ResidualGraph:
    """A residual graph. Arcs `2i` and `2i + 1` are the two directions of an edge.

    The source and sink are implicit: a positive `supply` is residual capacity from the source to a
    node, and a negative one is residual capacity from the node to the sink.
    """

    def __init__(self, supply: Sequence[int], edges: Iterable[tuple[int, int, int]]):
        self.supply = list(supply)
        self.arcs: list[list[int]] = [[] for _ in supply]
        self.head: list[int] = []
        self.room: list[int] = []
        for u, v, capacity in edges:
            for tail, head in ((u, v), (v, u)):
                self.arcs[tail].append(len(self.head))
                self.head.append(head)
                self.room.append(capacity)

    def levels(self) -> dict[int, int]:
        """Return the BFS level of each node still reachable from the source."""
        queue = [node for node, supply in enumerate(self.supply) if supply > 0]
        levels = dict.fromkeys(queue, 0)
        for node in queue:
            for arc in self.arcs[node]:
                if self.room[arc] and self.head[arc] not in levels:
                    levels[self.head[arc]] = levels[node] + 1
                    queue.append(self.head[arc])
        return levels

    def _path(self, start: int, level_graph: dict[int, list[int]]) -> list[int]:
        path, node = [], start
        while self.supply[node] >= 0:
            out_arcs = level_graph[node]
            while out_arcs and not self.room[out_arcs[-1]]:
                out_arcs.pop()
            if out_arcs:
                path.append(out_arcs[-1])
                node = self.head[path[-1]]
            elif path:
                node = self.head[path.pop() ^ 1]
                level_graph[node].pop()
            else:
                break
        return path

    def saturate(self, levels: dict[int, int]) -> None:
        """Run one phase of Dinic's algorithm: push a blocking flow through the level graph."""
        level_graph = {
            node: [
                arc
                for arc in self.arcs[node]
                if levels.get(self.head[arc]) == level + 1
            ]
            for node, level in levels.items()
        }
        for start in levels:
            while self.supply[start] > 0 and (path := self._path(start, level_graph)):
                end = self.head[path[-1]]
                flow = min(
                    self.supply[start],
                    -self.supply[end],
                    *(self.room[arc] for arc in path),
                )
                self.supply[start] -= flow
                self.supply[end] += flow
                for arc in path:
                    self.room[arc] -= flow
                    self.room[arc ^ 1] += flow


def find_min_cut_source_set(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the node set that maximizes total gain minus the weight of the cut edges.

    Edges are (u, v, weight) tuples. If several sets are optimal, the smallest is returned.
    """
    graph = _ResidualGraph(gains, edges)
    while True:
        levels = graph.levels()
        if all(graph.supply[node] >= 0 for node in levels):
            return [node in levels for node in range(len(gains))]
        graph.saturate(levels)
