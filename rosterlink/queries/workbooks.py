"""Queries on the roster and report workbook folders."""

from pyspark.sql import DataFrame, SparkSession

from rosterlink.plans import consolidation, reordering
from rosterlink.plans.delivery import quarantine
from rosterlink.schemas import CONSOLIDATED_HEADERS, ROSTER_HEADERS
from rosterlink.sources import workbooks
from rosterlink.sources.scratch import new_scratch_path
from rosterlink.sources.tables import read_table, read_tables


def _with_folder_column(rows: DataFrame, folder: str) -> DataFrame:
    return rows.selectExpr(f"'{folder}' AS folder", "*")


def discover_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the workbooks in both folders with their size and detected format."""
    file_dfs = read_tables(spark, sf_dir, "roster_files", "report_files")
    rosters_df, reports_df = map(workbooks.discover_workbooks, file_dfs)
    return _with_folder_column(rosters_df, "rosters").union(
        _with_folder_column(reports_df, "reports")
    )


def read_legacy_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows of the .xls workbooks in both folders, along with any read errors."""
    roster_files_df, report_files_df = read_tables(
        spark, sf_dir, "roster_files", "report_files"
    )
    rosters_df = workbooks.read_legacy_workbooks(roster_files_df, ROSTER_HEADERS)
    reports_df = workbooks.read_legacy_workbooks(report_files_df, CONSOLIDATED_HEADERS)
    return _with_folder_column(reports_df, "reports").unionByName(
        _with_folder_column(rosters_df, "rosters"), allowMissingColumns=True
    )


def read_report_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the five consolidated columns of readable report workbooks as text, with row lineage."""
    files_df = read_table(spark, sf_dir, "report_files")
    return workbooks.read_workbooks(files_df, CONSOLIDATED_HEADERS).rows()


def quarantine_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each report workbook's validation status and rejection reason, if any."""
    scan = workbooks.read_workbooks(
        read_table(spark, sf_dir, "report_files"), CONSOLIDATED_HEADERS
    )
    decoded, _ = quarantine(scan, new_scratch_path(spark, "validate"))
    return decoded.status()


def consolidate_report_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the report workbooks into one deduplicated table with standardized birth dates."""
    files_df = read_table(spark, sf_dir, "report_files")
    result = consolidation.consolidate_workbooks(
        files_df, new_scratch_path(spark, "consolidate")
    )
    return result.rows.drop("copies")


def merge_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the files read, failed and ignored, and the rows before and after consolidation."""
    return consolidation.summarize_merge(read_table(spark, sf_dir, "report_files"))


def reorder_names_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the names in the roster workbooks, reformatted as "FAMILY Given"."""
    files_df = read_table(spark, sf_dir, "roster_files")
    return reordering.reorder_names_only(
        files_df, new_scratch_path(spark, "reorder")
    ).rows


def append_reordered_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cells of the roster workbooks with NOM_INVERSE inserted after NOM."""
    files_df = read_table(spark, sf_dir, "roster_files")
    return reordering.add_reordered_name_to_workbooks(
        files_df, new_scratch_path(spark, "reorder")
    ).rows


def deliver_roster_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write reordered copies to "inverses", preserving paths, and return their typed cells."""
    files_df = read_table(spark, sf_dir, "roster_files")
    return reordering.export_workbook_copies(
        files_df, new_scratch_path(spark, "reorder"), "inverses"
    ).rows
