"""Queries on roster names that require no player lookup."""

from pyspark.sql import DataFrame, SparkSession

from rosterlink.operators import estimates, groups, names
from rosterlink.plans.reordering import add_reordered_name_to_table
from rosterlink.sources.scratch import new_scratch_path
from rosterlink.sources.tables import read_table, repartition_if_needed


def normalize_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct name's match key and row count, flagging names too short to search."""
    return names.get_distinct_names(read_table(spark, sf_dir, "rosters"))


def name_order_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each roster row's name in the three word orders used by reports."""
    return names.build_name_order_forms(
        repartition_if_needed(read_table(spark, sf_dir, "rosters"))
    )


def append_reordered_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the roster table with a "FAMILY Given" column inserted after the name."""
    roster_df = read_table(spark, sf_dir, "rosters")
    return add_reordered_name_to_table(
        roster_df, new_scratch_path(spark, "reorder")
    ).rows


def expand_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the numbered search variants of each distinct name."""
    names_df = read_table(spark, sf_dir, "rosters").select("nom").dropna().distinct()
    return names.expand_variants(repartition_if_needed(names_df))


def cluster_name_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster similar spellings and map each name to its cluster's canonical spelling."""
    return groups.cluster_spellings(read_table(spark, sf_dir, "rosters"))


def approx_frequent_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the match keys in at least 0.2% of roster rows, whose results are worth refreshing."""
    return estimates.find_frequent_names(read_table(spark, sf_dir, "rosters"))
