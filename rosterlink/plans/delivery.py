"""Handing tables over to people: under their headers, in order, as Parquet, CSV or workbooks."""

import json
import logging
import posixpath
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, monotonically_increasing_id
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampType,
)

from rosterlink.operators.frames import (
    aggregate,
    conform_columns,
    sort_by_input_order,
    max_group_size,
    quoted,
    require_columns,
)
from rosterlink.operators.joins import lookup_join
from rosterlink.operators.report import IS_FLAGGED
from rosterlink.operators.running import with_row_number
from rosterlink.schemas import (
    REPORT_HEADERS_WITH_ORIGIN,
    ORIGIN_COLUMNS,
    REPORT_HEADERS,
)
from rosterlink.sources.filesystem import write_text
from rosterlink.sources.scratch import materialize
from rosterlink.sources.sheet_decoding import BOOLEAN, DATE, NUMBER, TEXT
from rosterlink.sources.tables import read_csv, text_schema, write_table
from rosterlink.sources.workbook_sink import (
    MAX_DATA_ROWS,
    is_valid_file_name,
    upsert_workbooks,
    make_unique_file_name,
    write_workbooks,
)
from rosterlink.sources.workbooks import Workbooks

FILE_FORMATS = ("parquet", "csv", "xlsx")

Metrics = dict[str, float | list[str] | None]

logger = logging.getLogger("rosterlink")


@dataclass(frozen=True)
class JobResult:
    """A job's main table, with its working columns, and the figures that it reports."""

    rows: DataFrame
    figures: Metrics


def finish_job(job: str, output: str, rows: DataFrame, figures: Metrics) -> JobResult:
    """Report a job's figures: in the log, in `<output>/<job>.json` and to the caller."""
    text = json.dumps(figures)
    logger.info("%s: %s", job, text)
    write_text(rows.sparkSession, f"{output}/{job}.json", f"{text}\n")
    return JobResult(rows, figures)


def quarantine(workbooks: Workbooks, output: str) -> tuple[Workbooks, dict[str, int]]:
    """Decode the workbooks now and write the skipped ones to `<output>/quarantine`."""
    decoded, counts = workbooks.materialized()
    write_table(decoded.quarantine(), f"{output}/quarantine")
    return decoded, counts


def _cell_type(kind: DataType) -> int:
    types = {
        NumericType: NUMBER,
        DateType: DATE,
        TimestampType: DATE,
        BooleanType: BOOLEAN,
    }
    return next(
        (cell for family, cell in types.items() if isinstance(kind, family)), TEXT
    )


def _to_cells(rows: DataFrame, columns: Collection[str], **place: Column) -> DataFrame:
    """Lay rows out for `write_workbooks`, at the given workbook, file_name and position."""
    cells = [col(quoted(column)).cast("string") for column in columns]
    types = [_cell_type(rows.schema[column].dataType) for column in columns]
    return rows.select(
        *(column.alias(name) for name, column in place.items()),
        array(*cells).alias("cells"),
        lit(types).alias("cell_types"),
        expr(IS_FLAGGED if "controle" in columns else "false").alias("highlighted"),
    )


def _split_into_volumes(
    sheets: DataFrame, width: int, rows_per_sheet: int
) -> DataFrame:
    """Put what a sheet cannot hold into further volumes, which share their columns' widths."""
    if max_group_size(sheets, "workbook") <= rows_per_sheet:
        return sheets.selectExpr("*", "0L AS volume")
    lengths = ", ".join(f"coalesce(max(length(cells[{at}])), 0)" for at in range(width))
    longest = aggregate(sheets, ["workbook"], longest=f"array({lengths})")
    numbered = with_row_number(sheets, ["workbook"], ["position"], "place")
    volumes = numbered.selectExpr(
        *sheets.columns, f"place div {rows_per_sheet} AS volume"
    )
    return lookup_join(volumes, longest, ["workbook"], ["position"])


def deliver(
    rows: DataFrame,
    headers: Mapping[str, str],
    path: str,
    file_format: str = "parquet",
    max_width: int | None = None,
    workbook_name: str | None = None,
    rows_per_sheet: int = MAX_DATA_ROWS,
) -> Metrics:
    """Write these columns under their headers, keeping the order that the rows are in.

    A workbook is named after the folder at `path` unless it has a `workbook_name`. It gets sized
    columns, up to `max_width`, and highlighted review rows, and the figures list all its volumes.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"The format must be one of {', '.join(FILE_FORMATS)}: {file_format!r}"
        )
    if file_format != "xlsx":
        titled = (
            f"{quoted(column)} AS {quoted(header)}"
            for column, header in headers.items()
        )
        write_table(rows.selectExpr(*titled), path, file_format)
        return {}

    table = posixpath.basename(path)
    name = lit(workbook_name or f"{table}.xlsx")
    named = {"workbook": name, "file_name": name}
    heading = rows.sparkSession.sql("SELECT 0L AS volume").withColumns(named)
    if workbook_name and heading.where(is_valid_file_name(name)).isEmpty():
        raise ValueError(f"No workbook can be named {workbook_name!r} inside {path}")
    position = monotonically_increasing_id()
    sheets = materialize(_to_cells(rows, headers, **named, position=position))
    if sheets.isEmpty():
        sheets = sheets.unionByName(heading, allowMissingColumns=True)
    else:
        sheets = _split_into_volumes(sheets, len(headers), rows_per_sheet)
    volumes = write_workbooks(sheets, path, list(headers.values()), max_width)
    paths = sorted(volumes.select("volume", "output_path").collect())
    return {f"{table}_workbooks": [path for _, path in paths]}


def _select_report_columns(reports: DataFrame) -> DataFrame:
    require_columns(reports, ORIGIN_COLUMNS)
    return conform_columns(reports, [*REPORT_HEADERS, *ORIGIN_COLUMNS])


def export_csv(reports: DataFrame, output: str) -> DataFrame:
    """Write report rows and their origin to `<output>/csv` in input order, and read them back."""
    path = f"{output}/csv"
    deliver(
        sort_by_input_order(_select_report_columns(reports)),
        REPORT_HEADERS_WITH_ORIGIN,
        path,
        "csv",
    )
    schema = text_schema([*REPORT_HEADERS, "source_file"]).add("row_index", "long")
    return read_csv(reports.sparkSession, path, schema).select(
        *ORIGIN_COLUMNS, *REPORT_HEADERS
    )


def _build_report_sheets(reports: DataFrame) -> DataFrame:
    source, position = map(col, ORIGIN_COLUMNS)
    place = {
        "workbook": source,
        "file_name": make_unique_file_name(source),
        "position": position,
    }
    return _to_cells(_select_report_columns(reports), REPORT_HEADERS, **place)


def publish_reports(reports: DataFrame, sources: DataFrame, folder: str) -> DataFrame:
    """Put a workbook for each source_file of `sources` into a shared folder, and describe those.

    Each report must fit into one sheet, as does that of a roster workbook. Its name follows from
    its source alone, so it replaces that source's earlier report even if it has no rows.
    """
    source = col("source_file")
    headings = sources.select(
        source.alias("workbook"), make_unique_file_name(source).alias("file_name")
    )
    sheets = _build_report_sheets(reports).unionByName(
        headings, allowMissingColumns=True
    )
    volumes = sheets.selectExpr("*", "0L AS volume")
    return upsert_workbooks(volumes, folder, list(REPORT_HEADERS.values()))


def export_workbooks(
    reports: DataFrame, output: str, rows_per_sheet: int = MAX_DATA_ROWS
) -> DataFrame:
    """Write one workbook per source file to `<output>/workbooks`, listed in `<output>/manifest`.

    A report with more rows than a sheet can hold goes on in numbered volumes. The manifest has a
    row for each; the result has one per report, with the totals and the path of the first volume.
    """
    sheets = _split_into_volumes(
        _build_report_sheets(reports), len(REPORT_HEADERS), rows_per_sheet
    )
    volumes = write_workbooks(
        sheets, f"{output}/workbooks", list(REPORT_HEADERS.values())
    )
    write_table(volumes, f"{output}/manifest")
    return aggregate(
        volumes,
        [col("workbook").alias("source_file")],
        row_count="sum(row_count)",
        highlighted_rows="sum(highlighted_rows)",
        nom_width="max(widths[0])",
        output_path="min_by(output_path, volume)",
    )
