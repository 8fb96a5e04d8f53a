import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from rosterlink.llm.corpus import deduplicate_by_marks, row_key, sanitize_text
from rosterlink.llm.texts import PhraseHasher, Words, iter_slices
from rosterlink.llm.training import balanced_sample, clean_binary_labels, in_fold
from tests.llm.corpora import documents, labels
from tests.support import assert_rows_equal, get_query_plan, collect_rows

TEXTS = st.lists(st.text("aAbé \n\0\xa0😀", max_size=40), max_size=8)


@settings(max_examples=200)
@given(TEXTS)
def test_phrase_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = Words.split(pa.array(["skipped", *texts])[1:])
    expected = [re.findall("[^ \n]+", text.replace("A", "a")) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    all_words = [word for doc_words in expected for word in doc_words]
    _, starts, ends = tokenized.windows(2)
    phrases = [tuple(all_words[start:end]) for start, end in zip(starts, ends)]
    hashes = PhraseHasher(tokenized.hashes())(starts, ends).tolist()
    assert len(set(phrases)) == len(set(hashes)) == len(set(zip(phrases, hashes)))


@settings(max_examples=100)
@given(TEXTS)
def test_slices_cover_all_texts_within_byte_limit(texts):
    batches = [
        texts[batch_slice]
        for batch_slice in iter_slices(pa.array(texts, pa.string()), 30)
    ]
    assert sum(batches, []) == texts
    assert all(
        len(batch) == 1 or len("".join(batch).encode()) <= 30 for batch in batches
    )


def test_invalid_utf8_is_replaced(spark):
    # Deliberately invalid UTF-8 bytes.
    assert (
        spark.sql("SELECT string(X'61FF') AS text").select(sanitize_text()).first()[0]
        == "a�"
    )


@pytest.mark.parametrize(
    "limit, join", [(0, "ShuffledHashJoin"), (100, "BroadcastHashJoin")]
)
@pytest.mark.parametrize("stays", ["text <> 'b'", "text IN ('a', 'b')"])
def test_deduplicate_keeps_one_row_per_marked_key(cluster_like, limit, join, stays):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (2, "d"), (3, "e"), (4, "f")]
    docs_df = documents(cluster_like, rows)
    deduped_df = deduplicate_by_marks(
        docs_df, row_key(), docs_df.select(row_key(), expr(stays)), limit
    )
    assert_rows_equal(deduped_df, collect_rows(docs_df.where(stays).distinct()))
    assert join in get_query_plan(deduped_df)


def test_folds_are_assigned_by_crc32_of_id(spark):
    ids = [*range(-5, 20), None]
    result_df = documents(spark, [(n,) for n in ids]).select("doc_id", in_fold(2, 4))
    assert_rows_equal(
        result_df, [(n, n is not None and zlib.crc32(b"%d" % n) % 4 == 2) for n in ids]
    )


def test_drops_invalid_and_conflicting_labels(spark):
    rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 7),
        (5, 0),
        (5, None),
    ]
    assert_rows_equal(
        clean_binary_labels(labels(spark, rows), "label"), [(1, 1), (5, 0)]
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = [(n, int(n < 20)) for n in range(2000)]
    sample = collect_rows(balanced_sample(labels(spark, rows), "doc_id", 200, "doc_id"))
    label_counts = Counter(label for _, label in sample)
    assert (
        label_counts[1] >= 18 and 140 <= label_counts[0] and label_counts.total() <= 200
    )
    shuffled_df = labels(spark, random.Random(1).sample(rows, len(rows))).repartition(5)
    assert collect_rows(balanced_sample(shuffled_df, "doc_id", 200, "doc_id")) == sample


def test_sample_deduplicates_rows(spark):
    rows = [(1, 0)] * 50 + [(2, 0), (3, 1)]
    assert_rows_equal(
        balanced_sample(labels(spark, rows), "doc_id", 60, "doc_id"), set(rows)
    )
