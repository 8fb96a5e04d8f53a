"""Tests that matching optimizations drop no matches. Names are synthetic, with deliberate typos."""

import random
from itertools import product
from unittest.mock import Mock

import pyarrow as pa
import pytest

from rosterlink.functions import bounds, fragments
from rosterlink.learning import match_weights
from rosterlink.operators import assignment, blocking, closest, matching, near_names
from rosterlink.operators.assignment import assign_one_to_one
from rosterlink.operators.linking import link_by_birth_date
from rosterlink.operators.matching import explain_matches, find_matches
from rosterlink.operators.near_names import find_fuzzy_candidates, find_similar_texts
from rosterlink.operators.screening import (
    could_match,
    max_unaligned_fraction,
    with_summary,
)
from rosterlink.operators.squads import find_duplicate_players
from rosterlink.queries.settings import LOOSE_RECALL
from rosterlink.sources.tables import read_tables
from tests.builders import catalog, random_word, add_typos, roster
from tests.model import Model, rules
from tests.model.base import group
from tests.odd_tables import write_tables
from tests.support import assert_rows_equal, collect_rows, collect_plan_metrics


def generate_name_keys(rng, count, *shared_tokens):
    token_counts = rng.choices([0, 1, 1, 1, 1, 2, 2, 3, 5, 11], k=count)
    names = [
        [*shared_tokens, *(random_word(rng) for _ in range(size))]
        for size in token_counts
    ]
    return [" ".join(rng.sample(tokens, len(tokens))) for tokens in names if tokens]


def generate_similar_pairs(seed, count):
    rng = random.Random(seed)
    pairs = (
        (add_typos(rng, key), add_typos(rng, key))
        for key in generate_name_keys(rng, count)
    )
    return [pair for pair in pairs if all(map(str.split, pair))]


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_prefers_higher_value_longer_name_over_exact_match_and_ignores_homonyms(spark):
    players = [("Émile Varnier", 2), ("Emile Varnier", 50), ("Émile Varnier Junior", 5)]
    players += [("Émile Paul Varnier", 5), ("Émile Vernier", 90), ("Émile Dubois", 99)]
    result_df = explain_matches(
        roster(spark, "Emile Varnier", "Emile"), catalog(spark, *players)
    )
    assert_rows_equal(
        result_df, [("Emile Varnier", 2, "Émile Varnier Junior", 100.0, 5.0, 3, True)]
    )


def test_duplicate_players_include_names_missing_from_catalog(spark):
    roster_df = roster(
        spark, "Luc Marre", "MARRE luc", "Ana Belmont", "BELMONT Ana", *"ЯЯЖ", " ", " "
    )
    result_df = find_duplicate_players(roster_df, catalog(spark, "Luc Marre"))
    expected = [(0, "Luc Marre", 2), (None, "Ana Belmont", 2), (None, "Я", 1)]
    assert_rows_equal(
        result_df.select("candidate_id", "player_name", "spellings"), expected
    )


@pytest.mark.parametrize("threshold", [60, 80, 90, 100])
def test_screening_has_no_false_negatives(spark, threshold):
    pairs = generate_similar_pairs(1, 3000)
    pairs += [(a, b) for (a, _), (_, b) in zip(pairs[:500], pairs[1:])]
    keys_df = make_df(spark, a=[a for a, _ in pairs], b=[b for _, b in pairs])
    summarized_df = with_summary(with_summary(keys_df, "a", threshold), "b", threshold)
    rejected_pairs = collect_rows(
        summarized_df.where(~could_match("a", "b", threshold)).select("a", "b")
    )
    assert rejected_pairs
    assert [
        pair for pair in rejected_pairs if rules.key_scores(*pair)[3] >= threshold
    ] == []


def collect_fragments(keys, token_choices, threshold=90):
    """Return the `asked` (probe) and `offered` (index) fragment sets for each key, or None."""
    choices = pa.array(token_choices, pa.list_(pa.list_(pa.string())))
    key_fragments = fragments.compute_key_fragments(
        pa.array(keys, pa.string()), choices, max_unaligned_fraction(threshold)
    )
    return [
        row and (set(row["asked"]), set(row["offered"]))
        for row in key_fragments.to_pylist()
    ]


def fragments_overlap(left, right):
    return bool(left[0] & right[1] or right[0] & left[1])


@pytest.mark.parametrize("threshold", [80, 90, 95])
def test_matching_names_always_share_a_fragment(threshold):
    rng, checked_count = random.Random(2), 0
    for pair in generate_similar_pairs(1, 3000):
        if rules.key_scores(*pair)[3] < threshold:
            continue
        token_lists = [sorted(key.split()) for key in pair]
        token_choices = [
            [rng.sample(tokens, rng.randint(1, len(tokens)))] for tokens in token_lists
        ]
        if all(pair_fragments := collect_fragments(pair, token_choices, threshold)):
            assert fragments_overlap(*pair_fragments), (pair, token_choices)
            checked_count += 1
    assert checked_count > 500


def test_fragments_stay_selective_for_name_with_many_tokens():
    rng = random.Random(10)
    surnames = [random_word(rng, 8, 12) for _ in range(600)]
    entries = collect_fragments(
        [f"manuel {surname}" for surname in surnames],
        [[[surname]] for surname in surnames],
    )
    (long_name_fragments,) = collect_fragments(
        [" ".join(["manuel", *surnames[:20]])], [[surnames[:20]]]
    )
    assert all(fragments_overlap(long_name_fragments, entry) for entry in entries[:20])
    assert (
        sum(fragments_overlap(long_name_fragments, entry) for entry in entries[20:])
        < 300
    )


def test_key_fragments_are_independent_of_batching():
    rng = random.Random(11)
    oversized_key = " ".join(random_word(rng, 8, 12) for _ in range(200))
    keys = [*generate_name_keys(rng, 600), "", "a b c d e f", oversized_key]
    choices = [[[], key.split()] for key in keys]
    batch_fragments = collect_fragments(keys, choices)
    assert batch_fragments == [
        collect_fragments([key], [key_choices])[0]
        for key, key_choices in zip(keys, choices)
    ]
    assert batch_fragments[-3:] == [None] * 3
    assert collect_fragments([], []) == []


def test_skewed_token_gives_same_matches_as_brute_force(cluster_like, monkeypatch):
    monkeypatch.setattr(blocking, "MAX_PAIRS_PER_MEMBER", 8)
    rng = random.Random(3)
    players = generate_name_keys(rng, 70, "manuel") + generate_name_keys(
        rng, 40, "manuel", "de"
    )
    roster_keys, catalog_keys = (
        sorted({add_typos(rng, key, 2) for key in players}) for _ in range(2)
    )
    names_df = make_df(cluster_like, nom=roster_keys, match_key=roster_keys)
    candidates_df = make_df(
        cluster_like, candidate_id=range(len(catalog_keys)), candidate_key=catalog_keys
    )
    materialized_dfs = []
    monkeypatch.setattr(
        blocking,
        "materialize",
        lambda df: materialized_dfs.append(df) or df.checkpoint(),
    )

    result_df = find_matches(names_df, candidates_df).select(
        "nom", "candidate_key", "score"
    )
    shared_token_pairs = (
        pair
        for pair in product(roster_keys, catalog_keys)
        if rules.words(pair[0]) & rules.words(pair[1])
    )
    scored_pairs = [(*pair, rules.key_scores(*pair)[3]) for pair in shared_token_pairs]
    assert materialized_dfs
    assert_rows_equal(result_df, [pair for pair in scored_pairs if pair[2] >= 90])


def test_skewed_birth_date_links_match_reference_model(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(blocking, "MAX_PAIRS_PER_MEMBER", 8)
    rng = random.Random(4)
    players = generate_name_keys(rng, 90)
    tables = {
        "report_rows": [
            {"nom": add_typos(rng, key), "dob": "1/1/2000"} for key in players
        ],
        "player_catalog": [
            {"player_name": key, "birth_date": "1 janv. 2000"} for key in players
        ],
    }
    folder = write_tables(tmp_path, tables)
    result_df = link_by_birth_date(*read_tables(spark, folder, *tables))
    assert_rows_equal(result_df, Model(folder).link_reports_to_catalog())


@pytest.mark.parametrize("threshold", [75, 85, 90, 100])
def test_finds_all_similar_texts_at_any_length(spark, threshold):
    pairs = [
        [" ".join(sorted(key.split())) for key in pair]
        for pair in generate_similar_pairs(5, 250)
    ]
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789" * 2
    for size in range(20, 60):
        with_deletions = "".join(
            c for i, c in enumerate(alphabet[:size]) if i % 11 not in (4, 10)
        )
        pairs += [(alphabet[:size], with_deletions), (with_deletions, alphabet[:size])]
    left_texts, right_texts = (sorted(set(side)) for side in zip(*pairs))
    result_df = find_similar_texts(
        make_df(spark, a=left_texts), make_df(spark, b=right_texts), threshold
    )
    scored_pairs = (
        (a, b, rules.similarity_ratio(a, b))
        for a, b in product(left_texts, right_texts)
    )
    assert_rows_equal(
        result_df, [pair for pair in scored_pairs if pair[2] >= threshold]
    )


@pytest.mark.parametrize("slips", [["c", "f", "g", "h", "p"], ["", "{}v", "", "{}w"]])
def test_approximate_search_meets_recall_near_threshold_at_every_length(spark, slips):
    rng, pairs = random.Random(7), []
    while len(pairs) < 600:
        edited_chars = list(name := random_word(rng, 15, 60))
        for i in rng.sample(range(len(name)), len(name)):
            edited_chars[i] = rng.choice(slips).format(name[i])
            if rules.similarity_ratio(name, "".join(edited_chars)) <= 87:
                break
        if rules.similarity_ratio(name, "".join(edited_chars)) >= 85:
            pairs.append((name, "".join(edited_chars)))
    left_df, right_df = (make_df(spark, text=side) for side in zip(*pairs))
    matched_pairs = set(
        collect_rows(
            find_similar_texts(left_df, right_df, 85, LOOSE_RECALL).drop("sort_score")
        )
    )
    for length_bucket in group(pairs, lambda pair: min(len(pair[0]) // 10, 5)).values():
        assert len(matched_pairs & set(length_bucket)) >= 0.9 * len(length_bucket)


def test_candidate_pairs_scale_linearly_for_long_names(spark):
    rng = random.Random(8)
    vocabulary = [random_word(rng, 6, 9) for _ in range(300)]
    token_lists = (
        sorted(rng.sample(vocabulary, rng.randint(5, 8))) for _ in range(3000)
    )
    names = sorted(set(map(" ".join, token_lists)))
    sample_dfs = (make_df(spark, text=sample) for sample in (names[::10], names))
    small_count, large_count = (
        find_fuzzy_candidates(df, df, 90).count() for df in sample_dfs
    )
    assert large_count < 20 * small_count


def test_approximate_search_does_not_shuffle_one_row_per_signature(spark):
    rng = random.Random(11)
    names = sorted({random_word(rng, 16, 22) for _ in range(4000)})
    left_df = make_df(spark, text=names[::2])
    right_df = make_df(spark, text=names)
    assert collect_plan_metrics(
        find_fuzzy_candidates(left_df, right_df, 85, LOOSE_RECALL)
    ).rows_shuffled < 20 * len(names)


def test_partitions_scale_with_signature_count_and_skew_drops_no_pairs(
    spark, monkeypatch
):
    rng = random.Random(12)
    parallelism = spark.sparkContext.defaultParallelism
    names = sorted(
        {f"manuel {''.join(rng.choices('abcé名', k=6))}" for _ in range(400)}
    )
    left_df = make_df(spark, text=names[::2])
    right_df = make_df(spark, text=names)
    # A 13-character name has 31 signatures.
    monkeypatch.setattr(
        near_names, "SIGNATURES_PER_TASK", 31 * len(names) // (3 * parallelism)
    )
    monkeypatch.setattr(near_names, "TILE_SIDE", 10)
    result_df = find_similar_texts(left_df, right_df, 85, LOOSE_RECALL).checkpoint()
    assert result_df.rdd.getNumPartitions() > 4 * parallelism
    scored_pairs = (
        (a, b, rules.similarity_ratio(a, b)) for a, b in product(names[::2], names)
    )
    assert_rows_equal(result_df, [pair for pair in scored_pairs if pair[2] >= 85])


def test_suggestions_prune_pairs_in_skewed_block(spark, monkeypatch, tmp_path):
    rng = random.Random(9)
    names = [f"manuel {random_word(rng, 6, 8)}" for _ in range(560)]
    tables = {
        "rosters": [{"nom": name} for name in names[:60]],
        "player_catalog": [{"player_name": name} for name in names[60:]],
    }
    tables["rosters"].append({"nom": "manuel wxqywxqywxqy"})
    folder = write_tables(tmp_path, tables)
    monkeypatch.setattr(matching, "MAX_PAIRS_SCORED_OUTRIGHT", 1_000)
    monkeypatch.setattr(closest, "MIN_TILE_SIDE", 40)
    score_spy = Mock(wraps=matching.with_score)
    monkeypatch.setattr(matching, "with_score", score_spy)
    result_df = matching.suggest_entries(*read_tables(spark, folder, *tables))
    assert_rows_equal(result_df, Model(folder).review_suggestions())
    assert score_spy.call_args.args[0].count() < 5 * len(tables["rosters"])


@pytest.mark.parametrize("pairs_of_a_word", [0, 10**9])
def test_bounds_contain_score_and_retain_top_candidates(monkeypatch, pairs_of_a_word):
    monkeypatch.setattr(bounds, "_MAX_PAIRS_OF_A_WORD", pairs_of_a_word)
    rng = random.Random(4)
    keys = generate_name_keys(rng, 150, "van") + generate_name_keys(
        rng, 100, "van", "der"
    )
    keys += ["van van", " van\N{NO-BREAK SPACE}a  b ", "van " + "qw" * 70]
    names = [
        *rng.sample(keys, 12),
        *keys[-3:],
        *generate_name_keys(rng, 25, "van", "der"),
    ]
    scores = [[rules.key_scores(name, entry)[3] for entry in keys] for name in names]

    all_pairs = list(zip(*bounds.find_top_candidates(names, keys, "van", len(keys))))
    assert len(all_pairs) == len(names) * len(keys)
    assert all(
        200 * lower - 1e-9 <= scores[a][b] <= 200 * upper + 1e-9
        for a, b, lower, upper in all_pairs
    )
    candidate_pairs = set(zip(*bounds.find_top_candidates(names, keys, "van", 3)[:2]))
    for name_index, name_scores in enumerate(scores):
        top_indices = sorted(range(len(keys)), key=name_scores.__getitem__)[-3:]
        assert {(name_index, key_index) for key_index in top_indices} <= candidate_pairs


def test_candidate_pairs_scale_subquadratically_with_block_size():
    def count_candidate_pairs(size):
        rng = random.Random(size)
        keys = [f"de la {random_word(rng, 6, 9)}" for _ in range(2 * size)]
        return len(
            bounds.find_top_candidates(
                [*keys[:size], "de la wxqywxqy"], keys[size:], "la", 3
            )[0]
        )

    small_count = count_candidate_pairs(400)
    large_count = count_candidate_pairs(1_600)
    assert large_count < 6 * small_count and large_count < 10 * 1_600


def test_assignment_with_many_homonyms_converges_in_few_iterations(spark, monkeypatch):
    names = [f"manuel sorantino {number:03d}" for number in range(1000)]
    catalog_df = catalog(
        spark, *(("Manuel Sorantino", 200 - rank) for rank in range(200))
    )
    accept_spy = Mock(wraps=assignment._accept_undisputed)
    monkeypatch.setattr(assignment, "_accept_undisputed", accept_spy)
    result_df = assign_one_to_one(
        roster(spark, *names), catalog_df, max_claims_per_task=20
    )
    expected = [(name, rank if rank < 200 else None) for rank, name in enumerate(names)]
    assert_rows_equal(result_df.select("nom", "candidate_id"), expected)
    assert 1 <= accept_spy.call_count <= 2


@pytest.fixture(scope="module")
def contested(tmp_path_factory):
    """Write tables where many roster spellings match a few identical or similar catalog names."""
    rng = random.Random(6)
    players = [
        "manuel sorantino",
        "manuel sorantini",
        "manuel",
        "ilda de la mar",
        "sorantino de la",
    ]

    def sample_attributes():
        return {
            "club": rng.choice(["A", "B", None]),
            "poste": rng.choice(["X", "", None]),
        }

    roster_rows = [
        {
            "source_file": rng.choice("aab"),
            "nom": add_typos(rng, name, 1),
            **sample_attributes(),
        }
        for name in players * 8
    ]
    catalog_rows = [
        {
            "player_name": add_typos(rng, name, 1),
            "value_text": f"{i % 3} K",
            **sample_attributes(),
        }
        for i, name in enumerate(players * 5)
    ]
    tables = {"rosters": roster_rows, "player_catalog": catalog_rows}
    return write_tables(tmp_path_factory.mktemp("contested"), tables)


@pytest.mark.parametrize("max_claims_per_task", [50, 10_000])
def test_assignment_is_greedy_regardless_of_task_size_limit(
    spark, contested, max_claims_per_task
):
    inputs = read_tables(spark, contested, "rosters", "player_catalog")
    result_df = assign_one_to_one(*inputs, max_claims_per_task=max_claims_per_task)
    assert_rows_equal(result_df, Model(contested).assign_one_to_one())


def test_subset_and_pairwise_counting_give_same_weights(spark, contested, monkeypatch):
    monkeypatch.setattr(match_weights, "MAX_SUBSET_TOKENS", 3)
    inputs = read_tables(spark, contested, "rosters", "player_catalog")
    weights = match_weights.fit_weights(match_weights.count_agreement_patterns(*inputs))
    assert_rows_equal(weights, Model(contested).estimate_match_weights())
