"""Consolidate reports into a deduplicated five-column table at `<output>/consolidated`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlink.functions.dates import parse_date
from rosterlink.operators.consolidation import (
    add_to_history,
    to_workbook_values,
    consolidate,
    exclude_existing,
)
from rosterlink.operators.frames import aggregate, union_tables
from rosterlink.operators.joins import materialize_with_size
from rosterlink.plans.delivery import (
    Metrics,
    JobResult,
    deliver,
    finish_job,
    quarantine,
)
from rosterlink.plans.enrichment import Run, enrich_from_catalog
from rosterlink.schemas import (
    CONSOLIDATED_COLUMNS,
    CONSOLIDATED_HEADERS,
    MAX_COLUMN_WIDTH,
    ORIGIN_COLUMNS,
)
from rosterlink.sources.layout import PartitionLayout
from rosterlink.sources.scratch import materialize_with_counts
from rosterlink.sources.tables import text_schema
from rosterlink.sources.versioned import VersionedTable
from rosterlink.sources.workbooks import as_file_table, is_workbook, read_workbooks

# run_date is part of the deduplication key, so a load only touches its own monthly partitions.
HISTORY_LAYOUT = PartitionLayout(CONSOLIDATED_COLUMNS, "run_date", parse_date)


def _publish(
    sorted_df: DataFrame,
    output: str,
    file_format: str,
    workbook_name: str | None,
    metrics: Metrics,
) -> JobResult:
    rows, counts = materialize_with_counts(sorted_df, final_rows="true")
    write_options = file_format, MAX_COLUMN_WIDTH, workbook_name
    write_metrics = deliver(
        rows, CONSOLIDATED_HEADERS, f"{output}/consolidated", *write_options
    )
    return finish_job("consolidation", output, rows, metrics | counts | write_metrics)


def consolidate_tables(
    tables: Sequence[DataFrame],
    output: str,
    file_format: str = "parquet",
    lenient: bool = False,
    workbook_name: str | None = None,
) -> JobResult:
    """Union decoded reports by column name, deduplicate, and write in first-occurrence order."""
    normalized = (
        to_workbook_values(df) if ("valeur", "double") in df.dtypes else df
        for df in tables
    )
    reports = union_tables(normalized, [*CONSOLIDATED_COLUMNS, *ORIGIN_COLUMNS])
    sorted_df = consolidate(reports, lenient).orderBy(*ORIGIN_COLUMNS)
    return _publish(sorted_df, output, file_format, workbook_name, {})


def consolidate_workbooks(
    files: DataFrame | str,
    output: str,
    file_format: str = "parquet",
    lenient: bool = False,
    workbook_name: str | None = None,
) -> JobResult:
    """Consolidate a folder or file table of report workbooks, quarantining unusable files."""
    workbooks, file_counts = quarantine(
        read_workbooks(files, CONSOLIDATED_HEADERS), output
    )
    sorted_df = consolidate(workbooks.rows(), lenient).orderBy(*ORIGIN_COLUMNS)
    return _publish(sorted_df, output, file_format, workbook_name, file_counts)


def summarize_merge(files: DataFrame | str) -> DataFrame:
    """Return one row of file and row counts for a consolidation, without writing output."""
    files = as_file_table(files)
    workbooks, _ = read_workbooks(files, CONSOLIDATED_HEADERS).materialized()
    metric_rows = (
        workbooks.status()
        .selectExpr("if(ok, 'read', 'failed') AS kind", "row_count")
        .union(files.where(~is_workbook()).selectExpr("'ignored'", "0"))
        .union(consolidate(workbooks.rows()).selectExpr("'final'", "0"))
    )
    return aggregate(
        metric_rows,
        [],
        files_read="count_if(kind = 'read')",
        files_failed="count_if(kind = 'failed')",
        files_ignored="count_if(kind = 'ignored')",
        rows_read="coalesce(sum(row_count), 0)",
        final_rows="count_if(kind = 'final')",
    )


def get_loads_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the versioned table that `merge_load` maintains at `<output>/loads`."""
    schema = text_schema([*CONSOLIDATED_COLUMNS, "source_file"])
    schema = schema.add("row_index", "long").add("load_number", "integer")
    return VersionedTable(spark, f"{output}/loads", schema, layout=HISTORY_LAYOUT)


def find_new_rows(history: VersionedTable, consolidated: DataFrame) -> DataFrame:
    """Return rows not yet in a `HISTORY_LAYOUT` table, reading only the relevant partitions."""
    if not history.exists():
        return consolidated
    incoming = materialize_with_size(consolidated)
    return exclude_existing(incoming, history.lookup(incoming.rows))


def merge_load(reports: DataFrame, output: str, load_number: int) -> DataFrame:
    """Append a load's new rows to the loads table and return the full table.

    Only new rows are written. The merge is idempotent and atomic: replaying a load adds nothing,
    and an interrupted merge leaves the table unchanged.
    """
    table = get_loads_table(reports.sparkSession, output)
    new_rows = find_new_rows(table, consolidate(reports))
    table.append(new_rows.withColumn("load_number", lit(load_number)))
    return table.read()


def refresh_history(
    roster: DataFrame, catalog: DataFrame, history: DataFrame, config: Run
) -> JobResult:
    """Enrich the current rosters, then consolidate their report with the historical reports."""
    enriched = enrich_from_catalog(roster, catalog, config)
    sorted_df = add_to_history(history, enriched.rows).orderBy(
        "is_new", *ORIGIN_COLUMNS
    )
    return _publish(
        sorted_df, config.output, config.file_format, None, enriched.figures
    )
