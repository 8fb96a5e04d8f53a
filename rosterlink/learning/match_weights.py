"""Unsupervised estimation of match weights for agreement on name, club and position.

This is the two-class Fellegi-Sunter model, fitted by expectation-maximization (EM). Pairs with the
same agreement pattern are interchangeable, so Spark counts the eight patterns and the EM iterations
run on those counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterlink.operators.catalog import prepare_catalog_entries, deduplicate_homonyms
from rosterlink.operators.frames import aggregate
from rosterlink.operators.joins import lookup_join
from rosterlink.operators.matching import (
    find_matches,
    prepare_searchable_names,
    join_on_shared_tokens,
)
from rosterlink.operators.names import filter_searchable, with_match_key
from rosterlink.operators.scoring import with_words
from rosterlink.schemas import MATCH_THRESHOLD
from rosterlink.sources.scratch import materialize_with_counts

FEATURES = ("name", "club", "poste")

# Names with more tokens than this have too many subsets, so their pairs are counted with a join.
MAX_SUBSET_TOKENS = 12

_WEIGHTS_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "m_prob": pa.float64(),
        "u_prob": pa.float64(),
        "match_share": pa.float64(),
    }
)


def _exceeds_subset_limit(key: str) -> str:
    return f"size({key}_words) > {MAX_SUBSET_TOKENS}"


def _count_pair_agreements(pairs: DataFrame, on_name: bool) -> DataFrame:
    """Count each pair once for every subset of the fields on which it agrees."""
    return pairs.selectExpr(
        f"{on_name} AS name",
        "explode(if(typed_club = club, array(false, true), array(false))) AS club",
        "explode(if(typed_poste = poste, array(false, true), array(false))) AS poste",
        "CAST(1 AS decimal(38)) AS pairs",
    )


def _count_agreements_by_subset(typed: DataFrame, entries: DataFrame) -> DataFrame:
    """Count agreements for all pairs that share a token, without materializing the pairs.

    The totals match those of `_count_pair_agreements`. The number of pairs sharing a token subset
    is the product of the number of rows containing it on each side. By inclusion-exclusion, adding
    odd-sized subsets and subtracting even-sized ones counts each pair once.
    """

    def explode_token_subsets(
        df: DataFrame, key: str, club_col: str, position_col: str
    ) -> DataFrame:
        df = df.selectExpr("*", f"array_distinct({key}_words) AS words")
        df = df.selectExpr(
            "*", "explode(sequence(1, shiftleft(1, size(words)) - 1)) AS chosen"
        )
        return df.selectExpr(
            f"{key == 'match_key'} AS is_typed",
            "array_join(filter(words, (word, place) -> getbit(chosen, place) = 1), ' ') AS subset",
            "if(bit_count(chosen) % 2 = 1, 1, -1) AS sign",
            f"explode(array_distinct(array({club_col}, NULL))) AS same_club",
            f"explode(array_distinct(array({position_col}, NULL))) AS same_poste",
        )

    token_subsets = explode_token_subsets(
        typed, "match_key", "typed_club", "typed_poste"
    ).union(explode_token_subsets(entries, "candidate_key", "club", "poste"))
    subset_pair_counts = aggregate(
        token_subsets,
        ["subset", "sign", "same_club", "same_poste"],
        product="CAST(count_if(is_typed) AS decimal(18)) * count_if(NOT is_typed)",
    )
    return subset_pair_counts.selectExpr(
        "false", "same_club IS NOT NULL", "same_poste IS NOT NULL", "sign * product"
    )


def count_agreement_patterns(
    roster: DataFrame, catalog: DataFrame, threshold: float = MATCH_THRESHOLD
) -> dict[tuple[bool, ...], int]:
    """Count the (roster player, candidate) pairs for each agreement pattern over `FEATURES`."""
    players = roster.selectExpr(
        "nom", "club AS typed_club", "poste AS typed_poste"
    ).distinct()
    players, player_counts = materialize_with_counts(
        with_words(filter_searchable(with_match_key(players)), "match_key"),
        long=_exceeds_subset_limit("match_key"),
    )
    entries = deduplicate_homonyms(prepare_catalog_entries(catalog, "club", "poste"))
    entries, entry_counts = materialize_with_counts(
        with_words(entries, "candidate_key"),
        long=_exceeds_subset_limit("candidate_key"),
    )
    identity_cols = ("nom", "typed_club", "typed_poste")
    short_name_players = players.where(f"NOT {_exceeds_subset_limit('match_key')}")

    matches = find_matches(
        prepare_searchable_names(roster), entries.drop("candidate_key_words"), threshold
    )
    name_match_pairs = lookup_join(
        players, matches.select("nom", "club", "poste"), ["nom"], identity_cols, "inner"
    )
    partial_counts = _count_pair_agreements(name_match_pairs, on_name=True).union(
        _count_agreements_by_subset(
            short_name_players,
            entries.where(f"NOT {_exceeds_subset_limit('candidate_key')}"),
        )
    )
    if player_counts["long"]:
        pairs = join_on_shared_tokens(
            players.where(_exceeds_subset_limit("match_key")), entries, identity_cols
        )
        partial_counts = partial_counts.union(
            _count_pair_agreements(pairs, on_name=False)
        )
    if entry_counts["long"]:
        pairs = join_on_shared_tokens(
            short_name_players,
            entries.where(_exceeds_subset_limit("candidate_key")),
            identity_cols,
        )
        partial_counts = partial_counts.union(
            _count_pair_agreements(pairs, on_name=False)
        )

    # Up to here, false holds the marginal total. Subtract the agreeing pairs to get disagreements.
    counts = np.zeros((2,) * len(FEATURES), dtype=object)
    for *pattern, pairs in aggregate(
        partial_counts, FEATURES, pairs="sum(pairs)"
    ).collect():
        counts[tuple(map(int, pattern))] = int(pairs)
    for axis in range(len(FEATURES)):
        marginal_counts, agreement_counts = np.moveaxis(counts, axis, 0)
        marginal_counts -= agreement_counts
    return {
        tuple(map(bool, pattern)): pairs
        for pattern, pairs in np.ndenumerate(counts)
        if pairs
    }


def fit_weights(
    pattern_counts: dict[tuple[bool, ...], int], iterations: int = 20
) -> pa.Table:
    """Estimate each feature's agreement probability in matches (m_prob) and non-matches (u_prob)."""
    if not pattern_counts:
        return _WEIGHTS_SCHEMA.empty_table()
    patterns = np.array(list(pattern_counts))
    pair_counts = np.array(list(pattern_counts.values()), dtype=float)

    def compute_likelihood(agreement_probs: np.ndarray) -> np.ndarray:
        return np.where(patterns, agreement_probs, 1 - agreement_probs).prod(axis=1)

    def estimate_agreement_probs(
        weights: np.ndarray, previous_probs: np.ndarray
    ) -> np.ndarray:
        return (
            np.clip(weights @ patterns / weights.sum(), 0, 1)
            if weights.sum()
            else previous_probs
        )

    match_share = 0.1
    m_prob = np.full(len(FEATURES), 0.9)
    u_prob = np.full(len(FEATURES), 0.1)
    for _ in range(iterations):
        joint_match = match_share * compute_likelihood(m_prob)
        joint_non_match = (1 - match_share) * compute_likelihood(u_prob)
        expected_matches = pair_counts * (joint_match / (joint_match + joint_non_match))
        expected_non_matches = pair_counts * (
            joint_non_match / (joint_match + joint_non_match)
        )
        match_share = expected_matches.sum() / pair_counts.sum()
        m_prob = estimate_agreement_probs(expected_matches, m_prob)
        u_prob = estimate_agreement_probs(expected_non_matches, u_prob)
    return pa.table(
        [list(FEATURES), m_prob, u_prob, [match_share] * len(FEATURES)],
        schema=_WEIGHTS_SCHEMA,
    )
