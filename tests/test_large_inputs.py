"""Tests for reading large sheets and flat folders in batches. The corrupt files are synthetic."""

import io
import resource
import tracemalloc
import zipfile
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pyarrow as pa
import pytest
from pyarrow import fs

from rosterlink.schemas import ROSTER_HEADERS
from rosterlink.sources import folders, sheet_decoding, workbooks
from rosterlink.sources.folders import list_folder, list_in_pages
from rosterlink.sources.workbooks import WorkbookDecoder, read_workbooks
from tests.builders import workbook
from tests.support import assert_rows_equal


def make_workbook_from_xml(chunks):
    """Build a workbook with a NOM header row followed by the given XML chunks."""
    content = io.BytesIO()
    template = zipfile.ZipFile(io.BytesIO(workbook(["NOM"])))
    with zipfile.ZipFile(
        content, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        for name in template.namelist():
            before, closing_tag, after = template.read(name).partition(b"</sheetData>")
            with archive.open(name, "w") as part:
                part.writelines(
                    [
                        before,
                        *(map(str.encode, chunks) if closing_tag else ()),
                        closing_tag,
                        after,
                    ]
                )
    return content.getvalue()


def make_row_xml_chunks(count):
    return [
        "".join(f"<row><c><v>{number}</v></c></row>" for number in range(1000))
    ] * count


def decode_workbook(content):
    file_batch = pa.record_batch({"file_path": ["a.xlsx"], "file_bytes": [content]})
    return WorkbookDecoder(["NOM"]).decode([file_batch])


def rows_and_growth(content):
    """Decode a workbook and return the record count and the increase in peak RSS, in kilobytes."""
    list(decode_workbook(make_workbook_from_xml(make_row_xml_chunks(1))))
    baseline_rss = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    record_count = sum(map(len, decode_workbook(content)))
    return (
        record_count,
        resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - baseline_rss,
    )


def test_reads_million_rows_in_bounded_memory():
    with ProcessPoolExecutor(1, get_context("forkserver")) as pool:
        record_count, rss_growth_kb = pool.submit(
            rows_and_growth, make_workbook_from_xml(make_row_xml_chunks(1000))
        ).result()
    assert record_count == 1_000_001 and rss_growth_kb < 50_000


@pytest.mark.parametrize(
    "damage", ['<row><c t="s"><v>7</v></c></row>', "<row>", '<row r="0"/>']
)
def test_corruption_at_end_of_large_sheet_quarantines_entire_file(monkeypatch, damage):
    monkeypatch.setattr(workbooks, "MAX_HELD_BYTES", 1000)
    (batch,) = decode_workbook(
        make_workbook_from_xml([*make_row_xml_chunks(30), damage])
    )
    (record,) = batch.to_pylist()
    assert record["error_text"] and record["row_count"] == 0


@pytest.mark.parametrize("held_bytes", [0, 10**6])
def test_decodes_out_of_order_rows(monkeypatch, held_bytes):
    monkeypatch.setattr(workbooks, "MAX_HELD_BYTES", held_bytes)
    xml_rows = [f'<row r="{number}"><c><v>{number}</v></c></row>' for number in (5, 2)]
    (batch,) = decode_workbook(make_workbook_from_xml([*xml_rows, '<row r="9"/>']))
    rows = {record["row_index"]: record["cells"] for record in batch.to_pylist()}
    assert rows == {-1: None, 0: ["2"], 1: [None], 2: [None], 3: ["5"]}


@pytest.mark.parametrize("limit", ["MAX_SHARED_STRING_BYTES", "MAX_ELEMENT_BYTES"])
def test_quarantines_workbook_exceeding_memory_limit(monkeypatch, limit):
    monkeypatch.setattr(sheet_decoding, limit, 100_000)
    (batch,) = decode_workbook(workbook(["NOM"], ["x" * 500_000]))
    assert "100000 bytes" in batch["error_text"][0].as_py()


def test_batch_size_stays_bounded_with_long_shared_strings():
    # Rewrite the numeric cells as references to the long shared string, which is at index 2.
    template = workbook(["NOM"], ["x" * 30_000], *[[2]] * 999)
    source = zipfile.ZipFile(io.BytesIO(template))
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name in source.namelist():
            untyped_xml = source.read(name).replace(b' t="s"', b"")
            archive.writestr(name, untyped_xml.replace(b"><v>", b' t="s"><v>'))
    batch_sizes = [batch.nbytes for batch in decode_workbook(content.getvalue())]
    assert sum(batch_sizes) > 30_000_000 and max(batch_sizes) < 5_000_000


def test_reads_large_files_directly_from_storage(spark, tmp_path, monkeypatch):
    small = workbook(["NOM"], ["Luc"])
    large = workbook(["NOM"], ["Noé" * 500])
    monkeypatch.setattr(workbooks, "MAX_LOADED_BYTES", len(small))
    for name, content in {"small": small, "large": large, "cut": large[:-30]}.items():
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    scan, counts = read_workbooks(str(tmp_path), ROSTER_HEADERS).materialized()
    assert_rows_equal(
        scan.rows(), [("small.xlsx", 0, "Luc"), ("large.xlsx", 0, "Noé" * 500)]
    )
    assert counts == {"files_read": 2, "files_failed": 1}


@pytest.fixture(scope="module")
def flat_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("flat")
    file_sizes = {
        f"{'._a'[number % 3]}{number}.xlsx": number % 2 for number in range(5_000)
    }
    for name, size in file_sizes.items():
        (folder / name).write_bytes(b"x" * size)
    return folder, file_sizes


def list_file_pages(folder):
    return list_in_pages(f"file:{folder}", 100, [pa.record_batch({"file_path": [""]})])


def test_flat_folder_listing_is_paginated(flat_folder):
    next(list_file_pages(flat_folder[0]))
    tracemalloc.start()
    page_sizes = list(map(len, list_file_pages(flat_folder[0])))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert page_sizes == [100] * 50 and peak_bytes < 200_000


def test_non_local_filesystem_listing_is_paginated_with_file_metadata(
    flat_folder, monkeypatch
):
    folder, file_sizes = flat_folder
    filesystem = fs.SubTreeFileSystem(str(folder.parent), fs.LocalFileSystem())
    monkeypatch.setattr(folders, "in_task", lambda _: (filesystem, folder.name))
    pages = list(list_file_pages(folder))
    assert max(map(len, pages)) == 100
    assert_rows_equal(
        pa.Table.from_batches(pages).select(["file_path", "size_bytes"]),
        file_sizes.items(),
    )


def test_flat_folder_files_are_distributed_across_partitions(spark, flat_folder):
    folder, file_sizes = flat_folder
    files_df = list_folder(spark, str(folder), page_size=500).files
    assert_rows_equal(files_df.select("file_path", "size_bytes"), file_sizes.items())
    partition_counts = (
        files_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(count for _, count in partition_counts) < 700
