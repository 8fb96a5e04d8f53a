"""Test helpers for comparing rows, inspecting query plans and reading job output."""

import csv
import io
import math
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st

from rosterlink.sources.sheet_decoding import cell_text, open_first_sheet


def batches_of(elements: st.SearchStrategy) -> st.SearchStrategy:
    """Batch many values into each Hypothesis example, since each example costs a Spark job."""
    return st.lists(elements, min_size=60, max_size=100)


def fail_on_read(df):
    """Wrap the DataFrame so that any task reading one of its rows fails."""
    failing_predicate = (
        "assert_true(spark_partition_id() < 0, 'made-up failure') IS NULL"
    )
    return df.repartition(1).where(failing_predicate)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


class PlanMetrics(NamedTuple):
    files_read: int
    rows_read: int
    rows_shuffled: int


def collect_plan_metrics(df) -> PlanMetrics:
    """Execute the full query and sum the physical plan's file scan and shuffle metrics."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    stack, nodes = [execution.executedPlan()], []
    while stack:
        node = stack.pop()
        nodes.append((node_type := node.getClass().getSimpleName(), node))
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))

    def sum_metric(wanted: str, metric: str) -> int:
        return sum(
            node.metrics().apply(metric).value()
            for node_type, node in nodes
            if node_type == wanted
        )

    scan_metrics = (
        sum_metric("FileSourceScanExec", metric)
        for metric in ("numFiles", "numOutputRows")
    )
    return PlanMetrics(
        *scan_metrics, sum_metric("ShuffleExchangeExec", "shuffleRecordsWritten")
    )


def read_parquet_rows(folder: Path, headers: list[str]) -> list[tuple]:
    """Read Parquet rows in filename order, asserting that each file has exactly these columns."""
    parts = [pq.read_table(path) for path in sorted(folder.glob("*.parquet"))]
    assert all(part.column_names == headers for part in parts)
    return [row for part in parts for row in collect_rows(part)]


def read_csv_rows(folder: Path, headers: list[str]) -> list[tuple]:
    """Read CSV data rows in filename order, asserting that each file has this header row."""
    contents = (path.read_bytes().decode() for path in sorted(folder.glob("*.csv")))
    parts = [list(csv.reader(io.StringIO(text, newline=""))) for text in contents]
    assert all(part[0] == headers for part in parts)
    return [tuple(row) for part in parts for row in part[1:]]


def read_first_sheet_cells(content: bytes, legacy: bool = False) -> dict:
    """Return the first sheet's non-empty cells, keyed by 1-based row and column index."""
    return dict(open_first_sheet(io.BytesIO(content), legacy).rows())


def read_sheet_rows(content: bytes, legacy: bool = False) -> list[list]:
    """Return the first sheet's rows as lists of cell text, without trailing empty cells."""
    sheet = read_first_sheet_cells(content, legacy)
    rows = (sheet.get(row_idx + 1, {}) for row_idx in range(max(sheet, default=0)))
    return [
        [cell_text(row.get(col_idx + 1)) for col_idx in range(max(row, default=0))]
        for row in rows
    ]


def list_files_recursive(folder: Path) -> list[str]:
    """Return the sorted relative paths of all files under a folder, including hidden files."""
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def collect_rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving timestamp time zones."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def _row_sort_key(row: tuple) -> list[str]:
    def format_value(value) -> str:
        if isinstance(value, float):
            return f"{value + 0.0:.6g}"
        return repr(value.timestamp() if isinstance(value, datetime) else value)

    return [format_value(value) for value in row]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual_rows = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_row_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :][:3],
        expected_rows[len(actual_rows) :][:3],
    )
