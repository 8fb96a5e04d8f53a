import base64
import gzip
import hashlib
import random
import re
from datetime import timedelta
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, make_dt_interval

from rosterlink.llm.capture_index import (
    build_capture_histories,
    merge_runs,
    url_key,
    write_cdxj,
)
from rosterlink.llm.warc import (
    read_manifest,
    read_records,
    restore_pages,
    write_archives,
)
from tests.builders import NOON, evaluate
from tests.llm.corpora import LONG_TEXT, pages, with_clashing_columns
from tests.model.base import group
from tests.support import assert_rows_equal, collect_rows

HOME = "http://a.example/"
# The third payload deliberately mimics WARC record headers.
PAYLOADS = [
    "<p>é😀\0</p>",
    LONG_TEXT,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    "",
    None,
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@settings(max_examples=300)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(merge_runs(runs)) == sorted(sum(runs, []))


def test_loser_tree_makes_one_comparison_per_level():
    comparisons = []

    class CountingInt(int):
        def __lt__(self, other):
            comparisons.append(self)
            return int(self) < int(other)

    merged = merge_runs([map(CountingInt, range(run, 6400, 64)) for run in range(64)])
    assert list(merged) == list(range(6400)) and len(comparisons) <= 6 * 6400 + 63


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://www.Example.org:443/A/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://user@m.example.org:8080": "org,example,m:8080)/",
        "example.org/a//b": "org,example)/a//b",
    }
    assert evaluate(spark, url_key, list(expected_keys)) == list(expected_keys.values())


@pytest.mark.parametrize("min_revisit_bytes", [0, 20])
def test_pages_round_trip_with_duplicates_as_revisit_records(
    cluster_like, tmp_path, min_revisit_bytes
):
    rows = [(n, f"{HOME}{n}", PAYLOADS[n % 5]) for n in range(12)] + [
        (None, HOME, PAYLOADS[1])
    ]
    pages_df = with_clashing_columns(pages(cluster_like, rows))
    write_archives(pages_df, str(tmp_path), NOON, min_revisit_bytes, archive_bytes=1000)
    (tmp_path / "left-by-a-lost-task.warc.gz").write_bytes(b"made-up junk")
    records_df = read_records(read_manifest(cluster_like, str(tmp_path))).checkpoint()

    expected = []
    for html, duplicates in group(rows, lambda row: row[2] or "").items():
        size = len(html.encode())
        max_id = max(row[0] or 0 for row in duplicates)
        for page_id, _, _ in duplicates:
            is_revisit = page_id != max_id and size >= min_revisit_bytes
            type_and_ref = ("revisit", max_id) if is_revisit else ("response", None)
            expected.append((page_id, size, digest(html), *type_and_ref))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert_rows_equal(records_df[columns], expected)
    expected_pages = [
        (page_id, url, "2025-01-08T12:00:00Z", html or "")
        for page_id, url, html in rows
    ]
    assert_rows_equal(restore_pages(records_df), expected_pages)
    for archive, offset, length in collect_rows(
        records_df["archive", "offset", "length"]
    ):
        compressed = Path(archive.removeprefix("file:")).read_bytes()[
            offset : offset + length
        ]
        header, _, block = gzip.decompress(compressed).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4


def test_handles_invalid_urls_duplicate_rows_and_empty_input(spark, tmp_path):
    rows = [
        (1, None, "a"),
        (2, f"{HOME}é x\r\nWARC-Type: x", "b"),
        (3, HOME, "c"),
        (3, HOME, "c"),
    ]
    records_df = read_records(
        write_archives(pages(spark, rows), f"{tmp_path}/odd", NOON)
    )
    expected_urls = ["about:blank", f"{HOME}%C3%A9%20x%0D%0AWARC-Type:%20x", HOME, HOME]
    result_df = build_capture_histories(records_df).select(
        "url", "record_type", "visit"
    )
    assert_rows_equal(result_df, zip(expected_urls, ["response"] * 4, [1, 1, 1, 2]))
    empty_manifest = write_archives(pages(spark, []), f"{tmp_path}/none", NOON)
    assert build_capture_histories(read_records(empty_manifest)).isEmpty()


@pytest.mark.parametrize(
    "damage",
    # Simulated corruption: a truncated file, and a payload that no longer matches its digest.
    [
        lambda data: data[:-9],
        lambda data: gzip.compress(gzip.decompress(data).replace(b"<p>", b"<b>")),
    ],
)
def test_corrupt_archive_raises_error(spark, tmp_path, damage):
    manifest = write_archives(pages(spark, [(1, HOME, "<p>")]), str(tmp_path), NOON)
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(Exception, match="DamagedArchiveError"):
        read_records(manifest).collect()


def test_histories_are_globally_sorted_when_url_spans_multiple_ranges(
    cluster_like, tmp_path
):
    rng = random.Random(1)
    hosts = rng.choices("abcdefg", [1, 1, 9, 1, 1, 1, 1], k=400)
    rows = [
        (page_id, f"http://{host}.example", rng.choice("xxy"))
        for page_id, host in enumerate(hosts)
    ]
    captured_at = lit(NOON) + make_dt_interval(days=col("page_id") * 7 % 50)
    manifest = write_archives(
        pages(cluster_like, rows), f"{tmp_path}/warc", captured_at
    )
    histories_df = build_capture_histories(
        read_records(manifest), captures_per_range=25
    )

    captures = sorted(
        (
            f"example,{host})/",
            f"{NOON + timedelta(page_id * 7 % 50):%Y%m%d%H%M%S}",
            page_id,
            html,
        )
        for host, (page_id, _, html) in zip(hosts, rows)
    )
    expected = []
    for url_captures in group(captures, lambda capture: capture[0]).values():
        for visit, (*capture, html) in enumerate(url_captures):
            changed = visit == 0 or html != url_captures[visit - 1][3]
            expected.append((*capture, len(expected), visit + 1, changed))
    columns = "url_key", "timestamp", "page_id", "position", "visit", "changed"
    assert collect_rows(histories_df[columns]) == expected

    write_cdxj(histories_df, f"{tmp_path}/index")
    part_files = sorted((tmp_path / "index").glob("part-*"))
    lines = [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]
    assert [tuple(line.split()[:2]) for line in lines] == [
        capture[:2] for capture in captures
    ]
