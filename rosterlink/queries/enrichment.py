"""Queries that enrich rosters and produce reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterlink.plans import enrichment
from rosterlink.plans.consolidation import refresh_history
from rosterlink.plans.results_folder import enrich_into_folder, merge_folder
from rosterlink.plans.store import build_catalog
from rosterlink.queries.settings import (
    FIRST_RUN_TIME,
    RERUN_ROSTERS_FROM,
    RUN_TIME,
    SITE,
)
from rosterlink.schemas import ORIGIN_COLUMNS
from rosterlink.sources.scratch import new_scratch_path
from rosterlink.sources.tables import read_tables


def _create_run(spark: SparkSession) -> enrichment.Run:
    return enrichment.Run(new_scratch_path(spark, "enrich"), RUN_TIME)


def enrich_roster_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every row of the roster workbooks from captured pages."""
    inputs = read_tables(spark, sf_dir, "roster_files", "search_pages", "profile_pages")
    return enrichment.enrich_workbooks(*inputs, SITE, _create_run(spark)).rows


def enrich_roster_from_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every roster row from captured pages."""
    inputs = read_tables(spark, sf_dir, "rosters", "search_pages", "profile_pages")
    return enrichment.enrich_from_pages(*inputs, SITE, _create_run(spark)).rows


def enrich_roster_from_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every roster row from its best fuzzy match in the catalog."""
    inputs = read_tables(spark, sf_dir, "rosters", "player_catalog")
    return enrichment.enrich_from_catalog(*inputs, _create_run(spark)).rows


def enrich_roster_from_captured_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every roster row from all captured players, regardless of which search found them."""
    roster, *pages = read_tables(
        spark, sf_dir, "rosters", "search_pages", "profile_pages"
    )
    run = _create_run(spark)
    catalog = build_catalog(*pages, SITE, run.output)
    return enrichment.enrich_from_catalog(roster, catalog, run).rows


def enrich_roster_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every roster row, matching only names without a result from the last hour."""
    inputs = read_tables(spark, sf_dir, "rosters", "player_catalog", "result_store")
    return enrichment.enrich_incrementally(*inputs, _create_run(spark)).rows


def report_from_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report for every roster row using only stored results."""
    inputs = read_tables(spark, sf_dir, "rosters", "result_store")
    return enrichment.enrich_from_store(*inputs, _create_run(spark)).rows


def resolve_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each distinct name from captured pages, returning its result and lookup outcome."""
    inputs = read_tables(spark, sf_dir, "rosters", "search_pages", "profile_pages")
    results, _ = enrichment.resolve_and_upsert_names(*inputs, SITE, _create_run(spark))
    return results.rows


def log_roster_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log each roster row's lookup, from captured pages or reused, with its outcome and reason."""
    tables = "rosters", "search_pages", "profile_pages", "result_store"
    *inputs, stored = read_tables(spark, sf_dir, *tables)
    run = _create_run(spark)
    enrichment.enrich_from_pages(*inputs, SITE, run, stored)
    return enrichment.write_lookup_summaries(spark, run.output)


def rerun_and_merge_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge a results folder after a second run has replaced some of the first run's reports."""
    files, *pages = read_tables(
        spark, sf_dir, "roster_files", "search_pages", "profile_pages"
    )
    base_dir = new_scratch_path(spark, "cycle")
    first_run_time = lit(FIRST_RUN_TIME)
    folder = f"{base_dir}/results"
    modified_at = col("modified_at")

    first_run_pages = [
        captures.where(col("fetched_at") < first_run_time) for captures in pages
    ]
    run = enrichment.Run(f"{base_dir}/first", FIRST_RUN_TIME)
    enrich_into_folder(
        files.where(modified_at < first_run_time), *first_run_pages, SITE, run, folder
    )
    run = enrichment.Run(f"{base_dir}/second", RUN_TIME)
    enrich_into_folder(
        files.where(modified_at >= RERUN_ROSTERS_FROM), *pages, SITE, run, folder
    )
    return merge_folder(folder, f"{base_dir}/final").rows.drop(*ORIGIN_COLUMNS)


def enrich_and_consolidate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add today's report to the consolidated history, marking the newly added rows."""
    inputs = read_tables(spark, sf_dir, "rosters", "player_catalog", "report_rows")
    return refresh_history(*inputs, _create_run(spark)).rows.drop(*ORIGIN_COLUMNS)
