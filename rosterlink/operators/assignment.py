"""One-to-one matching: within a roster file, each entry is assigned to at most one name.

Pairs are accepted greedily, best first. Homonyms would multiply the number of pairs, so the
algorithm operates on claims: matches between a name and a catalog key. The names that claim a key
within a file form a queue. They all rank that key's entries in the same order, so a queue of n
names only needs the key's top n entries.

Files with few claims are processed in parallel, each in a single pass. Larger files are split into
connected components (the `contest` column), which share no names or keys with each other.
Components that are still too large are reduced in distributed passes, each of which accepts the
longest conflict-free prefix of every queue.
"""

import heapq
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.operators.catalog import prepare_catalog_entries
from rosterlink.operators.components import connected_components
from rosterlink.operators.frames import aggregate, max_group_size
from rosterlink.operators.joins import lookup_join
from rosterlink.operators.matching import (
    MATCH_RANK_ORDER,
    find_matches,
    prepare_searchable_names,
)
from rosterlink.operators.running import with_row_number
from rosterlink.schemas import MATCH_THRESHOLD
from rosterlink.sources.scratch import materialize

MAX_CLAIMS_PER_TASK = 500_000

_NAME_KEYS = ["source_file", "nom"]
_QUEUE_KEYS = ["source_file", "candidate_key"]
_ACCEPTED_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "nom": pa.string(),
        "candidate_id": pa.int64(),
        "score": pa.float64(),
    }
)


def _assign_component(source_file: str, claims: Iterable[dict]) -> Iterator[dict]:
    pending = defaultdict(deque)
    available = defaultdict(deque)
    for claim in claims:
        pending[claim["candidate_key"]].append((-claim["score"], claim["nom"]))
        if claim["candidate_id"] is not None:
            available[claim["candidate_key"]].append(
                (-claim["market_value"], claim["candidate_id"])
            )

    def peek_best_pair(key: str) -> tuple:
        return pending[key][0][0], available[key][0], key

    heap = sorted(map(peek_best_pair, available))
    assigned_names = set()
    while heap:
        negated_score, (_, candidate_id), key = heapq.heappop(heap)
        _, name = pending[key].popleft()
        if name not in assigned_names:
            assigned_names.add(name)
            available[key].popleft()
            yield dict(
                zip(
                    _ACCEPTED_SCHEMA.names,
                    (source_file, name, candidate_id, -negated_score),
                )
            )
        if pending[key] and available[key]:
            heapq.heappush(heap, peek_best_pair(key))


def _assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    claims = (claim for batch in batches for claim in batch.to_pylist())
    components = groupby(claims, itemgetter("source_file", "contest"))
    accepted = (
        pair
        for (file, _), group in components
        for pair in _assign_component(file, group)
    )
    while chunk := list(islice(accepted, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, _ACCEPTED_SCHEMA)


def _assign_entries(claims: DataFrame, entries: DataFrame) -> DataFrame:
    """Run greedy assignment on components already known to fit in a task.

    The n-th claim in each queue is joined to the n-th unassigned entry for its key.
    """
    window = "PARTITION BY source_file, candidate_key ORDER BY score DESC, nom"
    ranked = claims.selectExpr("*", f"taken + row_number() OVER ({window}) - 1 AS rank")
    joined = lookup_join(ranked, entries, ["candidate_key", "rank"], ["source_file"])
    ordered = joined.repartition("contest").sortWithinPartitions(
        "contest", "source_file", "rank"
    )
    return ordered.mapInArrow(_assign_partition, from_arrow_schema(_ACCEPTED_SCHEMA))


def _with_component_ids(claims: DataFrame) -> DataFrame:
    """Label claims with their connected component. A hash collision only merges two components."""
    name_hash, queue_hash = (
        f"xxhash64('{keys[1]}', {', '.join(keys)})"
        for keys in (_NAME_KEYS, _QUEUE_KEYS)
    )
    components = connected_components(claims.selectExpr(name_hash, queue_hash)).toDF(
        "node", "contest"
    )
    nodes = claims.selectExpr("* EXCEPT (contest)", f"{name_hash} AS node")
    return materialize(
        lookup_join(nodes, components, ["node"], ["candidate_key"]).drop("node")
    )


def _accept_undisputed(
    claims: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Run one distributed pass and return the accepted pairs and the remaining claims.

    Assuming all earlier claims are accepted, the n-th claim in a queue is paired with the n-th
    unassigned entry. The pair is final if it outranks the name's best option in every other queue.
    """
    best_available = entries.withColumnRenamed("rank", "taken")
    bounds = lookup_join(
        claims, best_available, ["candidate_key", "taken"], _NAME_KEYS, "inner"
    )
    bounds = bounds.selectExpr(
        *claims.columns, f"struct({MATCH_RANK_ORDER}) AS hope", "-score AS gap"
    )
    ranked = materialize(with_row_number(bounds, _QUEUE_KEYS, ["gap", "nom"], "place"))
    choice_rank = (
        "row_number() OVER (PARTITION BY source_file, nom ORDER BY hope DESC) AS choice"
    )
    second_best = ranked.selectExpr(*_NAME_KEYS, "hope AS rival", choice_rank).where(
        "choice = 2"
    )

    pairs = lookup_join(ranked, second_best, _NAME_KEYS, ["candidate_key"])
    pairs = pairs.selectExpr("*", "taken + place AS rank")
    pairs = materialize(
        lookup_join(pairs, entries, ["candidate_key", "rank"], ["source_file"])
    )
    is_final = f"candidate_id IS NOT NULL AND (rival IS NULL OR struct({MATCH_RANK_ORDER}) > rival)"
    cutoffs = aggregate(
        pairs, _QUEUE_KEYS, head=f"coalesce(min(if({is_final}, NULL, place)), count(*))"
    )
    joined = lookup_join(pairs, cutoffs, _QUEUE_KEYS, ["nom"])

    accepted = materialize(joined.where("place < head").select(*_ACCEPTED_SCHEMA.names))
    assigned = accepted.selectExpr(*_NAME_KEYS, "true AS served")
    unassigned = lookup_join(joined, assigned, _NAME_KEYS, ["candidate_key"]).where(
        "served IS NULL"
    )
    remaining = unassigned.selectExpr(
        *_QUEUE_KEYS, "nom", "score", "contest", "taken + head AS taken"
    )
    return accepted, materialize(remaining)


def assign_one_to_one(
    roster: DataFrame,
    catalog: DataFrame,
    threshold: float = MATCH_THRESHOLD,
    max_claims_per_task: int = MAX_CLAIMS_PER_TASK,
) -> DataFrame:
    """Return (source_file, nom, candidate_id, score) for each distinct name in each file.

    Pairs are accepted by highest score, then highest market value, then lowest candidate_id, then
    ascending name. Unmatched names have a null candidate_id and score.
    """
    entries = prepare_catalog_entries(catalog).selectExpr(
        "*", "-market_value AS cheapness"
    )
    entries = with_row_number(
        entries, ["candidate_key"], ["cheapness", "candidate_id"], "rank"
    )
    entries = materialize(entries.drop("cheapness"))
    keys = entries.where("rank = 0").select("candidate_id", "candidate_key")
    matches = find_matches(prepare_searchable_names(roster), keys, threshold)
    matches = matches.selectExpr("nom", "candidate_key", "score", "0L AS taken")

    names = materialize(roster.select(*_NAME_KEYS).where("nom IS NOT NULL").distinct())
    claims = lookup_join(names, matches, ["nom"], ["source_file"], "inner")
    claims = materialize(claims.selectExpr("*", "xxhash64(source_file) AS contest"))
    has_oversized_file = max_group_size(claims, "contest") > max_claims_per_task
    if has_oversized_file:
        claims = _with_component_ids(claims)
    accepted = []
    while (
        has_oversized_file and max_group_size(claims, "contest") > max_claims_per_task
    ):
        assignments, claims = _accept_undisputed(claims, entries)
        accepted.append(assignments)
    accepted.append(_assign_entries(claims, entries))
    return names.join(reduce(DataFrame.union, accepted), _NAME_KEYS, "left")
