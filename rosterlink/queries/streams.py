"""Streaming queries that replay a stored table in micro-batches, with restarts in between."""

from pyspark.sql import DataFrame, SparkSession

from rosterlink.sources.scratch import new_scratch_path
from rosterlink.sources.tables import read_table, read_tables, repartition_if_needed
from rosterlink.streaming.consolidation import WorkbookConsolidation
from rosterlink.streaming.enrichment import RosterEnrichment
from rosterlink.streaming.lookups import LookupProgress, ResultUpserts
from rosterlink.streaming.players import ProfileDetails, ValueHistory
from rosterlink.streaming.replay import replay


def stream_enrich_roster(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the report incrementally by matching incoming roster rows against the catalogue."""
    roster_df, catalog_df = read_tables(spark, sf_dir, "rosters", "player_catalog")
    return replay(
        RosterEnrichment(spark, new_scratch_path(spark, "stream"), catalog_df),
        roster_df,
    )


def stream_consolidate_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the consolidated table incrementally as report workbooks arrive."""
    files_df = repartition_if_needed(read_table(spark, sf_dir, "report_files"))
    return replay(
        WorkbookConsolidation(spark, new_scratch_path(spark, "stream")), files_df
    )


def stream_upsert_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert streamed lookups, including late and duplicate ones, and return the final store."""
    log_df, store_df = read_tables(spark, sf_dir, "result_log", "result_store")
    return replay(
        ResultUpserts(spark, new_scratch_path(spark, "stream"), initial=store_df),
        log_df,
    )


def stream_lookup_progress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain hourly lookup and outcome counts per run as lookups arrive."""
    log_df = read_table(spark, sf_dir, "result_log")
    return replay(LookupProgress(spark, new_scratch_path(spark, "stream")), log_df)


def stream_profile_details(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each profile's last known birth date and contract end as page captures arrive."""
    pages_df = repartition_if_needed(read_table(spark, sf_dir, "profile_pages"))
    return replay(ProfileDetails(spark, new_scratch_path(spark, "stream")), pages_df)


def stream_value_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each player's market value periods, correcting them for late-arriving reports."""
    reports_df = repartition_if_needed(read_table(spark, sf_dir, "report_rows"))
    return replay(ValueHistory(spark, new_scratch_path(spark, "stream")), reports_df)
