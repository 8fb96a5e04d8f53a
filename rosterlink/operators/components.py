"""Connected components by iterative graph contraction.

In each iteration every node merges into the member of its neighbourhood with the lowest hash. The
hash seed changes between iterations, so that even a long chain shrinks by a constant factor each
time (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from collections.abc import Hashable, Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlink.operators.frames import aggregate
from rosterlink.operators.joins import lookup_join, materialize_with_size
from rosterlink.sources.scratch import materialize_and_coalesce

# Once at most this many edges remain after contraction, finish with union-find in a single task.
MAX_UNION_FIND_EDGES = 100_000


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"node": list(parents), "component": list(map(find_root, parents))}
        )


def _contract_edges(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction, returning each node's component and the edges between components."""

    def rank_sql(endpoint: str) -> str:
        return f"struct(xxhash64({seed}, {endpoint}) AS rank, {endpoint} AS name)"

    endpoints = edges.selectExpr("a", "b", "explode(array(a, b)) AS node")
    min_neighbour_sql = f"min(least({rank_sql('a')}, {rank_sql('b')})).name"
    mapping = materialize_with_size(
        aggregate(endpoints, ["node"], component=min_neighbour_sql)
    )
    labelled = lookup_join(endpoints, mapping, ["node"], ["a", "b"], "inner")
    contracted = aggregate(
        labelled, ["a", "b"], lower="min(component)", higher="max(component)"
    )
    remaining_edges = contracted.where("lower <> higher").selectExpr(
        "lower AS a", "higher AS b"
    )
    return mapping.rows, remaining_edges.distinct()


def connected_components(
    edges: DataFrame, max_union_find_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Return (node, component) for every node in a materialized edge list.

    Nodes are strings or longs. Edges are undirected and self-loops are allowed. Each component is
    identified by one of its nodes.
    """
    edges = edges.toDF("a", "b")
    mappings = []
    for seed in count():
        mapping, remaining_edges = _contract_edges(edges, seed)
        mappings.append(mapping)
        edges, edge_count = materialize_and_coalesce(remaining_edges)
        if edge_count <= max_union_find_edges:
            break
    if edge_count:
        mappings.append(edges.coalesce(1).mapInArrow(_union_find, mapping.schema))

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = components.toDF("component", "final")
        joined = lookup_join(mapping, final_mapping, ["component"], ["node"])
        components = joined.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components
