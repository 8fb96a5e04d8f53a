"""Queries on the lookup log and the result store."""

from pyspark.sql import DataFrame, SparkSession

from rosterlink.operators import groups, results, slips
from rosterlink.plans.store import merge_log
from rosterlink.queries.settings import RUN_TIME
from rosterlink.sources.scratch import new_scratch_path
from rosterlink.sources.tables import read_table, read_tables


def latest_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest completed lookup and the lookup count for each name."""
    return results.get_latest_results_with_counts(
        read_table(spark, sf_dir, "result_log")
    )


def upsert_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the logged lookups into the result store and return the updated store."""
    log_df, store_df = read_tables(spark, sf_dir, "result_log", "result_store")
    return merge_log(log_df, new_scratch_path(spark, "upsert"), initial=store_df)


def fresh_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify roster names by whether they have a fresh stored result or need a new lookup."""
    return results.classify_stored_results(
        *read_tables(spark, sf_dir, "rosters", "result_store"), RUN_TIME
    )


def outdated_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find stored results whose player or market value no longer matches the catalogue."""
    return results.find_outdated_results(
        *read_tables(spark, sf_dir, "result_store", "player_catalog")
    )


def unprocessed_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return failed lookups with their error messages."""
    return results.find_failed_lookups(read_table(spark, sf_dir, "result_log"))


def enrichment_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count processed, updated, matched, flagged and failed names per run."""
    return results.summarize_runs(read_table(spark, sf_dir, "result_log"))


def match_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lookups where the matched player name changed for the same input name."""
    return results.find_match_changes(read_table(spark, sf_dir, "result_log"))


def slipped_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lookups with results off by one row, and the adjacent row with the correct player."""
    return slips.find_misaligned_lookups(read_table(spark, sf_dir, "result_log"))


def alias_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group names connected by past lookups to help detect incorrect matches."""
    return groups.find_alias_groups(
        *read_tables(spark, sf_dir, "result_log", "result_store")
    )
