"""Set containment join that avoids enumerating all subsets.

A superset must contain a subset's two rarest elements, so that pair is the join key and the join
condition verifies the rest. Subsets of one or two elements therefore only produce true matches,
and an element shared by a third of all sets triggers no comparisons on its own.
"""

from pyspark.sql import DataFrame

from rosterlink.operators.frames import aggregate
from rosterlink.operators.joins import Side, block_join, lookup_join
from rosterlink.sources.scratch import materialize

# Larger supersets have too many pairs to enumerate, so they join on a subset's rarest element only.
MAX_PAIRED_MEMBERS = 16

_PAIR_HASHES_SQL = """flatten(transform(whole, (one, at) -> transform(
    slice(whole, at + 1, size(whole)), other -> xxhash64(least(one, other), greatest(one, other))
)))"""


def _build_subset_signatures(subsets: Side, supersets: DataFrame) -> Side:
    """Emit a row per subset and join signature, dropping subsets with an element in no superset.

    The rarest-element signature is added only if all the subset's elements occur in large supersets.
    """
    is_large = f"size(whole) > {MAX_PAIRED_MEMBERS} AS is_large"
    superset_elements = supersets.selectExpr("explode(whole) AS member", is_large)
    frequencies = aggregate(
        superset_elements, ["member"], n="count(*)", in_large="bool_or(is_large)"
    )
    other_columns = subsets.rows.drop("part").columns
    elements = subsets.rows.selectExpr(
        *other_columns, "size(part) AS _size", "explode(part) AS member"
    )
    ranked = aggregate(
        lookup_join(elements, frequencies, ["member"], subsets.identity, "inner"),
        [*other_columns, "_size"],
        part="sort_array(collect_list(struct(n, member))).member",
        _fits_large="bool_and(in_large)",
    )
    rarest_pair = "slice(part, 1, 2)"
    pair_hash = f"xxhash64(array_min({rarest_pair}), array_max({rarest_pair}))"
    signatures = (
        f"if(_fits_large, array({pair_hash}, xxhash64(part[0])), array({pair_hash}))"
    )
    signature_rows = ranked.where("size(part) = _size").selectExpr(
        *subsets.rows.columns, f"explode({signatures}) AS _signature"
    )
    return Side(materialize(signature_rows), subsets.identity)


def containment_join(subsets: Side, supersets: Side) -> DataFrame:
    """Return each pair of rows where `part` is a subset of `whole`, exactly once.

    Both columns are arrays of distinct, non-null values. An empty `part` matches nothing. Both
    sides are read several times, so they should be materialized. In the output, `part` is sorted
    rarest element first.
    """
    element_hashes = "transform(whole, one -> xxhash64(one))"
    signatures = f"array_distinct(if(size(whole) <= {MAX_PAIRED_MEMBERS}, {_PAIR_HASHES_SQL}, {element_hashes}))"
    return block_join(
        _build_subset_signatures(subsets, supersets.rows),
        supersets.adding(f"explode({signatures}) AS _signature"),
        ["_signature"],
        "size(array_except(part, whole)) = 0",
    ).drop("_signature")
