"""Queries that clean, consolidate, audit and export historical report rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterlink.operators import consolidation, report
from rosterlink.plans.consolidation import consolidate_tables, merge_load
from rosterlink.plans.delivery import export_csv, export_workbooks
from rosterlink.plans.repair import repair_reports
from rosterlink.queries.settings import SECOND_LOAD_FROM
from rosterlink.schemas import ORIGIN_COLUMNS, REPORT_HEADERS
from rosterlink.sources.scratch import new_scratch_path
from rosterlink.sources.tables import read_table, read_tables


def _read_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "report_rows")


def standardize_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each row's birth date as a parsed date and in the standard French format."""
    parsed_df = consolidation.with_birth_dates(_read_reports(spark, sf_dir))
    return parsed_df.select(*ORIGIN_COLUMNS, "birth_date", "standard_dob")


def standardize_dates_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each distinct birth date string by whether strict or lenient parsing accepts it."""
    return consolidation.classify_date_formats(_read_reports(spark, sf_dir))


def conflicting_birth_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find names reported with multiple birth dates, flagging day/month swaps."""
    return consolidation.find_conflicting_birth_dates(_read_reports(spark, sf_dir))


def consolidate_report_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the reports into one deduplicated five-column table with standardized birth dates."""
    return consolidate_tables(
        [_read_reports(spark, sf_dir)], new_scratch_path(spark, "consolidate")
    ).rows


def consolidate_report_rows_lenient(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consolidate the reports, keeping birth dates that only lenient parsing accepts."""
    output_path = new_scratch_path(spark, "consolidate")
    return consolidate_tables(
        [_read_reports(spark, sf_dir)], output_path, lenient=True
    ).rows


def consolidate_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the consolidated table in two loads, where the second inserts only new rows."""
    reports_df = _read_reports(spark, sf_dir)
    output_path = new_scratch_path(spark, "consolidate")
    in_second_load = col("received_at") >= lit(SECOND_LOAD_FROM)
    merge_load(reports_df.where(~in_second_load), output_path, load_number=1)
    return merge_load(reports_df.where(in_second_load), output_path, load_number=2)


def report_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize flagged rows, lost dates, unparseable values and duplicates per report file."""
    return consolidation.report_quality(_read_reports(spark, sf_dir))


def review_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows that need manual review, indicating recurring names."""
    return report.review_queue(_read_reports(spark, sf_dir))


def repair_review_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each flagged row to a player and that player's point-in-time market value."""
    inputs = read_tables(
        spark, sf_dir, "report_rows", "player_catalog", "reviewed_pairs"
    )
    return repair_reports(*inputs, new_scratch_path(spark, "repair")).rows


def column_width_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the maximum text length and required width of each report column."""
    return report.compute_column_widths(_read_reports(spark, sf_dir), REPORT_HEADERS)


def export_report_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the reports as eight-column CSV and read them back."""
    return export_csv(_read_reports(spark, sf_dir), new_scratch_path(spark, "export"))


def export_report_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one workbook per report, with auto-sized columns and flagged rows highlighted."""
    return export_workbooks(
        _read_reports(spark, sf_dir), new_scratch_path(spark, "export")
    )
