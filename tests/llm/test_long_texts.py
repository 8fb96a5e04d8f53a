"""Test that processing long texts in chunks bounds memory usage without changing results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlink.llm.decontamination import _WindowSet
from rosterlink.llm.quality import _compute_statistics
from rosterlink.llm.sketches import JaccardSimilarity

FRAGMENTS = [
    "a ",
    "A ",
    "b ",
    "é ",
    "c",
    "語",
    "longer-word",
    "\n",
    " " * 9,
    ". ",
    "7!",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
PART_BYTES = st.integers(1, 40)
NO_MATCHES = pa.array([{"item_ids": [], "spans": []}])


def window_set(*items: str, window_size: int = 3) -> _WindowSet:
    texts = pa.array(items, pa.string())
    return _WindowSet.of(pa.table({"item_id": texts, "text": texts}), window_size)


@settings(max_examples=200)
@given(TEXTS, PART_BYTES)
def test_statistics_and_sketches_are_independent_of_chunk_size(text, part_bytes):
    texts = pa.array([text])
    assert _compute_statistics(texts, part_bytes)[0].as_py() == pytest.approx(
        _compute_statistics(texts)[0].as_py()
    )
    assert JaccardSimilarity(part_bytes=part_bytes).sketch(
        texts
    ) == JaccardSimilarity().sketch(texts)


@settings(max_examples=100)
@given(TEXTS, TEXTS, PART_BYTES, st.integers(1, 100))
def test_long_texts_are_linked_by_exact_jaccard_similarity(
    text, suffix, part_bytes, percent
):
    def get_shingles(text: str) -> set:
        words = text.encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    pair = [f"x {text}", f"x {text}{suffix}"]
    left, right = map(get_shingles, pair)
    are_linked = JaccardSimilarity(percent=percent, part_bytes=part_bytes)._exact_test(
        pa.array(pair)
    )
    assert are_linked(0, 1) == (100 * len(left & right) >= percent * len(left | right))


@settings(max_examples=200)
@given(TEXTS, st.lists(TEXTS, max_size=3), PART_BYTES)
def test_benchmark_passages_are_matched_across_chunk_boundaries(
    text, items, part_bytes
):
    texts = pa.array([text])
    previous_matches = window_set("a b", "é").scan(texts, NO_MATCHES)
    unchunked, chunked = (
        window_set(*items).scan(texts, previous_matches, limit)[0].as_py()
        for limit in (10**6, part_bytes)
    )
    assert set(chunked.pop("item_ids")) == set(unchunked.pop("item_ids"))
    assert chunked == unchunked


@pytest.mark.parametrize(
    "kernel",
    [
        _compute_statistics,
        JaccardSimilarity(part_bytes=256 * 1024).sketch,
        lambda texts: window_set("the very end").scan(texts, NO_MATCHES),
    ],
    ids=["statistics", "sketch", "scan"],
)
def test_peak_memory_is_small_multiple_of_line_size(kernel):
    alphabet = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz     ", np.uint8)
    line = np.random.default_rng(0).choice(alphabet, 16_000_000).tobytes().decode()
    texts = pa.array([f"{line} the very end"])
    tracemalloc.start()
    try:
        kernel(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * len(line)
