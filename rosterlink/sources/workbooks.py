"""Read directories of workbooks into DataFrames.

Workbooks are decoded in parallel on executors. Each file is either read in full or quarantined with
a reason; a bad file never fails the job. To guarantee this, no rows are emitted until the whole
sheet has been read. Small sheets are buffered in memory, while large ones are decoded twice.
"""

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, substring, when
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.schemas import ORIGIN_COLUMNS
from rosterlink.sources.filesystem import in_task
from rosterlink.sources.folders import list_folder
from rosterlink.sources.scratch import materialize_with_counts
from rosterlink.sources.sheet_decoding import (
    LEGACY_SIGNATURE,
    ZIP_SIGNATURE,
    Row,
    Sheet,
    cell_text,
    cell_type,
    open_first_sheet,
)
from rosterlink.sources.tables import HEAVY_WORK_BYTES, repartition_if_needed

# Row index of each file's summary record, which holds its headers and row count, or its error.
HEADER_ROW = -1
QUARANTINE_COLUMNS = ("file_path", "reason", "missing_columns", "error_text")
# Maximum uncompressed XML size of a sheet that is buffered in memory.
MAX_HELD_BYTES = 8 * 1024 * 1024
# In a directory scan, larger files are read directly from storage instead of loaded into a row.
MAX_LOADED_BYTES = 16 * 1024 * 1024

_RECORD_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "row_index": pa.int64(),
        "cells": pa.list_(pa.string()),
        "cell_types": pa.list_(pa.int8()),
        "headers": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "missing_columns": pa.string(),
        "error_text": pa.string(),
    }
)
_BYTES_PER_BATCH = 4 * 1024 * 1024
_BYTES_PER_RECORD, _BYTES_PER_CELL = 400, 50


def is_workbook() -> Column:
    """Return whether `file_path` ends in .xls or .xlsx (case-insensitive)."""
    return col("file_path").rlike(r"(?i)\.xlsx?\z")


def container() -> Column:
    """Detect the format of `file_bytes` from its magic bytes, since extensions are unreliable."""
    content = col("file_bytes")

    def starts_with(signature: bytes) -> Column:
        return substring(content, 1, len(signature)) == lit(signature)

    return (
        when(length(content) == 0, "empty")
        .when(starts_with(ZIP_SIGNATURE), "zip")
        .when(starts_with(LEGACY_SIGNATURE), "legacy")
        .otherwise("other")
    )


def as_file_table(files: DataFrame | str) -> DataFrame:
    """Load a directory as a file table, opening only workbooks. DataFrames are returned as is."""
    if isinstance(files, str):
        return list_folder(SparkSession.active(), files).load(is_workbook())
    return files


def discover_workbooks(files: DataFrame | str) -> DataFrame:
    """List each workbook's path, size and container format ("unreadable" for a locked file).

    When given a directory, reads only the magic bytes of each workbook.
    """
    if isinstance(files, str):
        files = list_folder(SparkSession.active(), files).load(
            is_workbook(), len(LEGACY_SIGNATURE)
        )
    columns = {
        "size_bytes": length("file_bytes").cast("bigint"),
        "container": container(),
    }
    if "open_error" in files.columns:
        file_format = when(col("open_error").isNull(), container()).otherwise(
            "unreadable"
        )
        columns = {"container": file_format}
    workbooks = files.where(is_workbook()).withColumns(columns)
    return workbooks.select("file_path", "size_bytes", "container")


def _prescan_sheet(sheet: Sheet) -> tuple[Row, int, Iterable[tuple[int, Row]]]:
    """Scan a sheet and return its header row, last row number and rows. Raise if it is corrupt."""
    buffered = list(sheet.rows()) if sheet.unpacked_bytes <= MAX_HELD_BYTES else None
    header_row, last = {}, 1
    for row_number, row in sheet.rows() if buffered is None else buffered:
        header_row = row if row_number == 1 else header_row
        last = max(last, row_number)
    return header_row, last, sheet.rows() if buffered is None else buffered


def _iter_data_rows(
    rows: Iterable[tuple[int, Row]], last: int
) -> Iterator[tuple[int, Row]]:
    """Yield (row index, cells) for the sheet's stored data rows, then for its blank rows."""
    is_stored = bytearray(last + 1)
    for row_number, row in rows:
        is_stored[row_number] = True
        if row_number > 1:
            yield row_number - 2, row
    yield from (
        (row_number - 2, {})
        for row_number in range(2, last)
        if not is_stored[row_number]
    )


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        cells = record.get("cells", ())
        batch.append(record)
        batch_bytes += _BYTES_PER_RECORD + _BYTES_PER_CELL * len(cells)
        batch_bytes += sum(map(len, filter(None, cells)))
        if batch_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _RECORD_SCHEMA)


@dataclass(frozen=True)
class WorkbookDecoder:
    """Decodes workbooks into records. Files flagged `in_place` are read directly from `root`."""

    required: Sequence[str]
    keep_all: bool = False
    legacy: bool = False
    root: str | None = None

    def decode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return _batch_records(
            record for file in files for record in self._of_file(file)
        )

    def _open(self, file: dict) -> BinaryIO:
        if not file.get("in_place"):
            return io.BytesIO(file["file_bytes"] or b"")
        filesystem, path = in_task(f"{self.root}/{file['file_path']}")
        return filesystem.open_input_file(path)

    def _of_file(self, file: dict) -> Iterator[dict]:
        summary = {
            "source_file": file["file_path"],
            "row_index": HEADER_ROW,
            "row_count": 0,
        }
        if file.get("open_error"):
            yield summary | {"error_text": file["open_error"]}
            return
        with ExitStack() as stack:
            try:
                source = stack.enter_context(self._open(file))
                sheet = _prescan_sheet(open_first_sheet(source, self.legacy))
            except Exception as error:
                # Corruption can surface in the archive, its compression, the XML or any cell value.
                # Memory and storage errors don't imply a bad file, so re-raise to retry the task.
                is_storage_error = file.get("in_place") and type(error) is OSError
                if is_storage_error or isinstance(error, MemoryError):
                    raise
                yield summary | {"error_text": f"{type(error).__name__}: {error}"}
            else:
                yield from self._of_sheet(summary, *sheet)

    def _of_sheet(
        self, summary: dict, header_row: Row, last: int, rows: Iterable[tuple[int, Row]]
    ) -> Iterator[dict]:
        column_names = {
            column: cell_text(value) for column, value in sorted(header_row.items())
        }
        first_index = {
            header: column for column, header in reversed(column_names.items())
        }
        if missing := ",".join(
            header for header in self.required if header not in first_index
        ):
            yield summary | {
                "missing_columns": missing,
                "error_text": f"Missing headers: {missing}",
            }
            return

        if self.keep_all:
            columns = [
                column for column, header in column_names.items() if header is not None
            ]
        else:
            columns = [first_index[header] for header in self.required]
        headers = (
            [column_names[column] for column in columns] if self.keep_all else None
        )
        header_types = [cell_type(header_row[column]) for column in columns]
        yield summary | {
            "headers": headers,
            "cell_types": header_types,
            "row_count": last - 1,
        }
        for row_index, row in _iter_data_rows(rows, last):
            values = list(map(row.get, columns))
            yield {
                "source_file": summary["source_file"],
                "row_index": row_index,
                "cells": list(map(cell_text, values)),
                "cell_types": list(map(cell_type, values)),
                "headers": headers,
            }


@dataclass(frozen=True)
class Workbooks:
    """The decoded first sheet of each workbook. `columns` names the columns they all share."""

    records: DataFrame
    columns: Sequence[str]

    def materialized(self) -> tuple["Workbooks", dict[str, int]]:
        """Return a materialized copy and file counts, for jobs that need both rows and status."""
        records, counts = materialize_with_counts(
            self.records,
            files_read=f"row_index = {HEADER_ROW} AND error_text IS NULL",
            files_failed="error_text IS NOT NULL",
        )
        return replace(self, records=records), counts

    def rows(self, *extra_columns: str) -> DataFrame:
        """Return all data rows with their lineage columns, including interior blank rows."""
        cells = [f"cells[{index}] AS {name}" for index, name in enumerate(self.columns)]
        return self.records.where(f"row_index > {HEADER_ROW}").selectExpr(
            *ORIGIN_COLUMNS, *cells, *extra_columns
        )

    def sheets(self) -> DataFrame:
        """Return rows as arrays, plus one row per valid file with null cells and header types."""
        valid_records = self.records.where("error_text IS NULL")
        return valid_records.select(*ORIGIN_COLUMNS, "headers", "cells", "cell_types")

    def status(self) -> DataFrame:
        """Return one row per workbook with its read status, row count and any failure reason."""
        return self.records.where(f"row_index = {HEADER_ROW}").selectExpr(
            "source_file AS file_path",
            "error_text IS NULL AS ok",
            """CASE WHEN missing_columns IS NOT NULL THEN 'missing_columns'
                    WHEN error_text IS NOT NULL THEN 'unreadable' END AS reason""",
            "missing_columns",
            "row_count",
            "error_text",
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined workbooks with their failure reasons."""
        return self.status().where("NOT ok").select(*QUARANTINE_COLUMNS)


def _scan_workbooks(files: DataFrame | str, decoder: WorkbookDecoder) -> DataFrame:
    if isinstance(files, str):
        listing = list_folder(SparkSession.active(), files)
        decoder = replace(decoder, root=listing.root)
        in_place = col("size_bytes") > MAX_LOADED_BYTES
        files = listing.load(is_workbook(), later=in_place).withColumn(
            "in_place", in_place
        )
    else:
        files = files[
            [c for c in files.columns if c in ("file_path", "file_bytes", "open_error")]
        ]
    workbooks = repartition_if_needed(files.where(is_workbook()), HEAVY_WORK_BYTES)
    return workbooks.mapInArrow(decoder.decode, from_arrow_schema(_RECORD_SCHEMA))


def read_workbooks(
    files: DataFrame | str, headers: Mapping[str, str], legacy: bool = False
) -> Workbooks:
    """Read workbooks from a file table or directory. `headers` maps column names to sheet headers.

    Binary .xls files are treated as unreadable unless `legacy` enables the optional xlrd package.
    """
    return Workbooks(
        _scan_workbooks(files, WorkbookDecoder(list(headers.values()), legacy=legacy)),
        list(headers),
    )


def read_whole_sheets(files: DataFrame | str, required: Sequence[str]) -> Workbooks:
    """Read every column that has a header from the workbooks with the required headers."""
    return Workbooks(
        _scan_workbooks(files, WorkbookDecoder(required, keep_all=True)), []
    )


def read_legacy_workbooks(
    files: DataFrame | str, headers: Mapping[str, str]
) -> DataFrame:
    """Return the rows of .xls workbooks (by extension or content), plus one row per failed file.

    The binary format requires the optional xlrd package; without it those files fail.
    """
    is_legacy = col("file_path").rlike(r"(?i)\.xls\z") | (container() == "legacy")
    legacy_files = as_file_table(files).where(is_legacy)
    workbooks, _ = read_workbooks(legacy_files, headers, legacy=True).materialized()
    failures = workbooks.quarantine().selectExpr(
        "file_path AS source_file", "error_text"
    )
    return workbooks.rows().unionByName(failures, allowMissingColumns=True)
