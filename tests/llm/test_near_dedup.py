"""Test near-duplicate detection on synthetic duplicates created by editing generated text."""

import random
from itertools import combinations

import numpy as np
import pytest

from rosterlink.llm import near_dedup
from rosterlink.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rosterlink.llm.sketches import JaccardSimilarity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    with_clashing_columns,
    words,
)
from tests.model.base import families
from tests.support import assert_rows_equal


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force(rows):
    shingle_sets = [shingles(text) for _, text in rows]

    def union_size(a: int, b: int) -> int:
        return (
            len(shingle_sets[a])
            + len(shingle_sets[b])
            - len(shingle_sets[a] & shingle_sets[b])
        )

    pairs = combinations(
        [i for i, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 4 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * union_size(a, b)
    ]
    for i, component in families(range(len(rows)), edges).items():
        min_id = min({rows[member][0] for member in component} - {None}, default=None)
        yield rows[i][0], len(shingle_sets[i]), min_id, rows[i][0] == min_id


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    tokens = list(tokens)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return tokens


def build_corpus() -> list[tuple]:
    """Build a large cluster, a chain of edits, texts sharing a passage, and near-threshold pairs."""
    rng = random.Random(1)
    original, passage, chain_text = (words(rng, size) for size in (150, 70, 100))
    texts = [apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(120)]
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(25)]
    texts += [passage + words(rng, rng.randint(1, 60)) for _ in range(90)]
    for size in (4, 8, 48, 60, 64, 68, 400, 4000):
        for overlap in (size * 3 // 4, size * 3 // 4 - 1):
            full_text = [f"w{size}-{overlap}-{n}" for n in range(size + 4)]
            texts += [full_text, full_text[: overlap + 4]]
    rows = list(zip(rng.sample(range(800), len(texts)), map(" ".join, texts)))
    short_rows = [
        (801, "Kaki\tMONA  rito"),
        (802, "kaki mona"),
        (803, "É"),
        (804, "é"),
        (None, "é"),
    ]
    return (
        rows
        + short_rows
        + EDGE_CASE_ROWS
        + [(805, f"{LONG_TEXT} end"), (806, "a " * 9), (807, "a " * 5)]
    )


@pytest.mark.parametrize("chunk_bytes", [near_dedup.CHUNK_BYTES, 100_000])
def test_components_match_brute_force(cluster_like, chunk_bytes):
    docs_df = with_clashing_columns(documents(cluster_like, build_corpus()))
    result_df = find_near_duplicates(docs_df, chunk_bytes=chunk_bytes)
    assert_rows_equal(result_df.drop("row_key"), brute_force(build_corpus()))


def test_similarity_estimate_counts_shared_values_in_bottom_k_of_union():
    similarity = JaccardSimilarity(sketch_size=16, miss_rate=0.1)
    rng = random.Random(2)
    for _ in range(500):
        a, b = (set(rng.sample(range(24), rng.randint(12, 24))) for _ in range(2))
        bottom_k = set(sorted(a | b)[:16])
        min_overlap = (
            similarity.least_overlap if len(bottom_k) == 16 else 0.75 * len(bottom_k)
        )
        padded_sketch = np.array([[*sorted(b), *[2**63 - 1] * 16][:16]])
        (is_candidate,) = similarity._estimated_alike(
            np.array(sorted(a)[:16]), padded_sketch
        )
        assert is_candidate == (len(bottom_k & a & b) >= min_overlap)


def test_work_is_linear_for_large_component_and_shared_passage_adds_none(
    spark, monkeypatch
):
    rng = random.Random(3)
    row_counts = []
    link_tiles = near_dedup._link_tiles
    original = words(rng, 200)
    passage = words(rng, 60)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1000)]
    texts += [passage + words(rng, 300) for _ in range(1000)]

    def link_tiles_spy(rows, similarity):
        row_counts.append(rows.count())
        return link_tiles(rows, similarity)

    monkeypatch.setattr(near_dedup, "_link_tiles", link_tiles_spy)
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    result_df = find_near_duplicates(docs_df, chunk_bytes=400_000)
    assert_rows_equal(
        result_df["doc_id", "component_id"],
        [(n, n if n >= 1000 else 0) for n in range(2000)],
    )
    assert sum(row_counts) < 6 * 1000


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    row_counts = []
    link_tiles = near_dedup._link_tiles
    template = words(rng, 130)
    texts = [template + words(rng, 70) for _ in range(1000)]
    texts += [apply_random_edits(rng, text, 4) for text in texts[:500]]

    def link_tiles_spy(rows, similarity):
        row_counts.append(rows.count())
        return link_tiles(rows, similarity)

    monkeypatch.setattr(near_dedup, "_link_tiles", link_tiles_spy)
    result_df = find_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts))), chunk_bytes=400_000
    )
    assert_rows_equal(
        result_df["doc_id", "component_id"], [(n, n % 1000) for n in range(1500)]
    )
    first_pass_count, *later_pass_counts = row_counts
    assert first_pass_count < 8 * len(texts) and sum(later_pass_counts) < 2 * len(texts)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (906, f"start {LONG_TEXT}")])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df["doc_id", "text"], set(EDGE_CASE_ROWS))
