"""Tests that batch encoding of many small workbooks assigns each workbook only its own rows."""

import pyarrow as pa
import pytest

from rosterlink.schemas import COLUMN_PADDING
from rosterlink.sources import sheet_encoding
from rosterlink.sources.sheet_decoding import TEXT
from rosterlink.sources.workbook_sink import write_workbooks
from tests.support import assert_rows_equal, read_sheet_rows

SHEETS_SCHEMA = """workbook string, volume long, file_name string, headers array<string>, position long,
            cells array<string>, cell_types array<int>, highlighted boolean"""


def test_small_sheets_are_encoded_in_single_pass(monkeypatch):
    calls = []
    original_rows_xml = sheet_encoding._rows_xml
    monkeypatch.setattr(
        sheet_encoding,
        "_rows_xml",
        lambda *args: calls.append(args) or original_rows_xml(*args),
    )
    rows = [
        {
            "cells": [f"[{i}]"],
            "cell_types": [TEXT],
            "highlighted": False,
            "sheet": i // 2,
        }
        for i in range(400)
    ]
    sheets = list(
        map(b"".join, sheet_encoding.encode_sheets(pa.Table.from_pylist(rows)))
    )
    assert (len(calls), len(sheets)) == (1, 200)
    assert sheets[199] == sheets[0].replace(b"[0]", b"[398]").replace(b"[1]", b"[399]")


@pytest.mark.parametrize("rows_per_batch", [1, 4, 10_000])
def test_workbooks_are_complete_across_arrow_batch_boundaries(
    spark, tmp_path, rows_per_batch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    rows = []
    expected_files = {}
    expected_manifest = []
    for index in range(40):
        workbook, column_count, row_count = (
            str(index) if index else None,
            1 + index % 3,
            index % 7,
        )
        headers = list("ABC"[:column_count])
        sheet_rows = [
            [f"{index:02}{header}{i}" for header in headers] for i in range(row_count)
        ]
        metadata = (workbook, 0, f"{index}.xlsx", headers)
        rows += [
            (*metadata, i, row, [TEXT] * column_count, i == 1)
            for i, row in enumerate(sheet_rows)
        ]
        rows.append((*metadata, None, None, None, None))
        expected_files[f"{index}.xlsx"] = [headers, *sheet_rows]
        widths = [(4 if sheet_rows else 1) + COLUMN_PADDING] * column_count
        expected_manifest.append((workbook, row_count, int(row_count > 1), widths))

    manifest_df = write_workbooks(
        session.createDataFrame(rows[::-1], SHEETS_SCHEMA), f"{tmp_path}/out"
    )
    assert_rows_equal(manifest_df.drop("volume", "output_path"), expected_manifest)
    paths = (tmp_path / "out").glob("*.xlsx")
    assert {
        path.name: read_sheet_rows(path.read_bytes()) for path in paths
    } == expected_files
