import hashlib
import random
import re
from unittest.mock import Mock

import pytest

from rosterlink.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from rosterlink.llm.hash_index import KEY_BITS, Bucket, Directory, HashIndex
from rosterlink.sources.filesystem import list_child_names
from rosterlink.sources.scratch import get_scratch_root
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.model.base import group
from tests.support import assert_rows_equal, fail_on_read, collect_rows


def normalised(row) -> str:
    return re.sub("[ \t-\r]+", " ", row[1] or "")


def brute_force(rows):
    for text, duplicates in group(rows, normalised).items():
        ids = sorted(
            (row[0] for row in duplicates), key=lambda doc_id: (doc_id is None, doc_id)
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


def build_corpus(count: int) -> list[tuple]:
    rng = random.Random(1)
    texts = [generate_text(rng, 20) for _ in range(count // 2)]
    sampled_texts = (
        texts[0] if n % 3 == 0 else rng.choice(texts) for n in range(count)
    )
    return list(
        enumerate(
            text.replace(" ", rng.choice([" ", "\t ", "\r\v"]))
            for text in sampled_texts
        )
    )


def test_directory_doubles_and_split_buckets_share_page_until_written():
    directory = Directory([Bucket(0, 0, "old")])
    directory.install(Bucket(0b101, 3, "new"))
    expected_buckets = [
        (0b0, 1, "old"),
        (0b100, 3, "old"),
        (0b101, 3, "new"),
        (0b11, 2, "old"),
    ]
    assert (directory.depth, directory.buckets()) == (3, expected_buckets)
    assert directory.lookup(0b011 << KEY_BITS - 3) == (0b0, 1, "old")


def test_directory_shard_allocates_slots_only_for_its_key_range():
    prefix = 2**40 - 3
    shard = Directory([Bucket(prefix, 40, "old")], shard_bits=40)
    shard.install(Bucket(2 * prefix + 1, 41, "new"))
    assert shard.buckets() == [(2 * prefix, 41, "old"), (2 * prefix + 1, 41, "new")]
    assert shard.lookup(prefix << KEY_BITS - 40).page == "old"


def test_incremental_batches_match_brute_force_and_buckets_partition_key_space(
    spark, tmp_path
):
    index, seen = HashIndex(f"file:{tmp_path}", page_bytes=2_000), []
    for batch, size in enumerate([30, 400, 0, 5]):
        rows = [(len(seen) + n, f"text {n}") for n in range(size)]
        expected = [row for row in brute_force(seen + rows) if row[0] >= len(seen)]
        assert_rows_equal(
            find_exact_duplicates(documents(spark, rows), index, batch).drop("row_key"),
            expected,
        )
        seen += rows
        directory_df, num_buckets = index.directory(spark, batch)
        key_ranges = sorted(
            (p << KEY_BITS - d, p + 1 << KEY_BITS - d)
            for p, d, _ in collect_rows(directory_df)
        )
        starts, ends = zip(*key_ranges)
        assert (*starts, 2**KEY_BITS) == (0, *ends) and len(key_ranges) == num_buckets


def test_temporary_index_is_deleted_before_result_is_read(spark):
    result_df = find_exact_duplicates(documents(spark, [(1, "a"), (2, "a")]))
    assert not [
        name
        for name in list_child_names(spark, get_scratch_root(spark))
        if "text-index" in name
    ]
    assert_rows_equal(result_df["doc_id", "kept"], [(1, True), (2, False)])


@pytest.mark.parametrize("hash_bits", [KEY_BITS, 4])
def test_duplicates_are_matched_by_content_despite_hash_collisions(
    cluster_like, tmp_path, hash_bits
):
    near_misses = [
        (-1, "a b"),
        (-2, " a b"),
        (-3, "a\xa0b"),
        (-4, "A b"),
        (None, "a\fb"),
    ]
    rows = build_corpus(600) + EDGE_CASE_ROWS + near_misses
    index = HashIndex(f"file:{tmp_path}", page_bytes=2_000)
    docs_df = with_clashing_columns(documents(cluster_like, rows))
    assert_rows_equal(
        find_exact_duplicates(docs_df, index, hash_bits=hash_bits).drop("row_key"),
        brute_force(rows),
    )
    assert (
        len(
            {depth for _, depth, _ in collect_rows(index.directory(cluster_like, 0)[0])}
        )
        > 1
    )


def test_new_batch_deduplicates_against_earlier_batches_and_is_idempotent(
    spark, tmp_path
):
    index = HashIndex(f"file:{tmp_path}", page_bytes=4_000)
    find_exact_duplicates(
        documents(spark, [(n + 10, f"text {n}") for n in range(200)]), index
    )
    new_batch_df = documents(spark, [(1, "text  7"), (3, "new"), (2, "new")])
    with pytest.raises(Exception, match="made-up failure"):
        find_exact_duplicates(fail_on_read(new_batch_df), index, batch=1)
    for _ in range(2):
        result_df = find_exact_duplicates(new_batch_df, index, batch=1).drop(
            "row_key", "text_sha256"
        )
        assert_rows_equal(
            result_df, [(1, 17, 2, False), (2, 2, 2, True), (3, 2, 2, False)]
        )
    pages_before, pages_after = (
        {page for *_, page in collect_rows(index.directory(spark, n)[0])}
        for n in (0, 1)
    )
    assert len(pages_after - pages_before) <= 4 < len(pages_before)
    with pytest.raises(ValueError, match="cannot follow"):
        find_exact_duplicates(new_batch_df, index, batch=0)


def test_hot_key_is_sent_to_index_once_per_partition(spark, tmp_path):
    index_spy = Mock(wraps=HashIndex(f"file:{tmp_path}"))
    result_df = find_exact_duplicates(
        documents(spark, [(n, "hot") for n in range(3000)]), index_spy
    )
    assert_rows_equal(result_df.select("keep_id", "group_size").distinct(), [(0, 3000)])
    assert index_spy.insert.call_args.kwargs["count"] == 3


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        documents(spark, [*EDGE_CASE_ROWS, (905, "other"), (906, "other")])
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df["doc_id", "text"], {*EDGE_CASE_ROWS, (905, "other")} - {(901, "")}
    )
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()
