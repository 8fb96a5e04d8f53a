import random
import re
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from rosterlink.llm import decontamination
from rosterlink.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from rosterlink.llm.texts import Words
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import assert_rows_equal, get_query_plan, collect_rows

WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def split(text):
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def brute_force(rows, items):
    ids_by_ngram = {}
    for item_id, text in items:
        for start in range(max(len(split(text)) - 9, bool(split(text)))):
            ids_by_ngram.setdefault(tuple(split(text)[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        doc_words = split(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, ids_by_ngram)):
            for start in range(len(doc_words) - size + 1):
                if item_ids := ids_by_ngram.get(tuple(doc_words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(doc_words), sorted(map(str, matched_ids - {None})), sorted(
            matched_positions
        )


@pytest.mark.parametrize("block_bytes", [decontamination.MAX_BLOCK_BYTES, 700])
def test_find_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(1)
    passages = [words(rng, size) for size in (30, 30, 12, 10, 9, 3)]
    items = [(8 + i, " ".join(passage)) for i, passage in enumerate(passages)]
    items += [
        items[0],
        (1, items[1][1]),
        (2, None),
        (3, "?!"),
        (4, "É😀"),
        (None, "tori naku"),
    ]
    items.append((5, LONG_TEXT[-200:]))
    rows = [(100, "é😀"), (101, "_É😀_"), (102, "tori"), (103, "naku"), *EDGE_CASE_ROWS]
    for doc_id in range(80):
        excerpt = rng.choice(passages)[rng.choice([0, 0, 1, 5]) :][: rng.randint(8, 30)]
        text = rng.choice([" ", ", ", "_\n"]).join(
            words(rng, doc_id % 3) + excerpt * (1 + doc_id % 2)
        )
        rows.append((doc_id, text.upper() if doc_id % 5 == 0 else text))

    docs_df = with_clashing_columns(documents(spark, rows))
    result_df = find_contamination(
        docs_df, benchmark(spark, items), block_bytes=block_bytes
    )
    positions_expr = "flatten(transform(spans, span -> sequence(span.first_word, span.end_word - 1)))"
    assert_rows_equal(
        result_df.selectExpr("doc_id", "n_words", "item_ids", positions_expr),
        brute_force(rows, items),
    )


def test_ignores_hash_collisions_and_cross_document_matches(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda self: np.ones(len(self.starts), np.uint64)
    )
    windows = decontamination._WindowSet.of(
        pa.table({"item_id": ["1"], "text": ["ab cd"]}), 10
    )
    texts = pa.array(["ab ce", "abc d", "x ab", "cd x", "x AB-cd"])
    matches = windows.scan(
        texts, pa.array([{"item_ids": [], "spans": []}] * len(texts))
    )
    assert matches.field("item_ids").to_pylist() == [[], [], [], [], ["1"]]


def test_window_shared_by_many_items_is_verified_once_per_occurrence():
    prompt = "answer the following question with one of the four letters"
    items = {"item_id": list(map(str, range(10_000)))}
    items["text"] = [f"{prompt} {item_id}" for item_id in items["item_id"]]
    windows = decontamination._WindowSet.of(pa.table(items), 10)
    texts = pa.array([f"{prompt}. " * 50])
    occurrences = windows.occurrences(Words.split(texts, decontamination.SEPARATORS))
    assert sum(len(batch) for batch, _, _ in occurrences) == 50
    matches = windows.scan(texts, pa.array([{"item_ids": [], "spans": []}]))
    assert len(matches[0]["item_ids"]) == 10_000


def test_additional_blocks_do_not_materialize_document_text(cluster_like, monkeypatch):
    materialize_spy = Mock(wraps=decontamination.materialize)
    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    benchmark_df = benchmark(cluster_like, [(n, f"leak number {n}") for n in range(20)])
    contaminated_rows = [
        (n, "a leak number 3 b leak number 11 c leak number 19") for n in (1, 2)
    ]
    docs_df = with_clashing_columns(
        documents(cluster_like, [*contaminated_rows, (3, "clean"), (4, None)])
    )
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df, block_bytes=200)
    assert cleaned_df.columns == docs_df.columns
    assert_rows_equal(
        cleaned_df["doc_id", "text"],
        [(1, "a  b  c "), (2, "a  b  c "), (3, "clean"), (4, None)],
    )
    assert [call.args[0].columns[1:] for call in materialize_spy.call_args_list] == [
        ["found"]
    ] * 4


def test_removes_contaminated_spans_or_documents(spark):
    benchmark_df = benchmark(spark, [(1, "one two three")])
    contaminated_row = (1, "é😀 One, two three! Stays: one two; one-two-three")
    docs_df = with_clashing_columns(
        documents(spark, [contaminated_row, *EDGE_CASE_ROWS])
    )
    cleaned_df = remove_contaminated_spans(docs_df, benchmark_df)
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert cleaned_df.columns == filtered_df.columns == docs_df.columns
    assert_rows_equal(
        cleaned_df["doc_id", "text"], [(1, "é😀 ! Stays: one two; "), *EDGE_CASE_ROWS]
    )
    assert_rows_equal(filtered_df["doc_id", "text"], EDGE_CASE_ROWS)
    assert get_query_plan(filtered_df).count("in_slices(") == get_query_plan(
        filtered_df
    ).count("ArrowEvalPython")


def test_handles_empty_inputs(spark):
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_rows(result_df) == [(1, 2, [], [])]
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
