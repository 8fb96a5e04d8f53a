"""Queries on market values over time."""

from pyspark.sql import DataFrame, SparkSession

from rosterlink.operators import estimates, history
from rosterlink.sources.tables import read_table, read_tables


def daily_player_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one value per player and run date, flagging dates with conflicting reports."""
    return history.get_daily_values(read_table(spark, sf_dir, "report_rows"))


def latest_player_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each player's latest and peak market values."""
    return history.get_latest_values(daily_player_values(spark, sf_dir))


def value_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the periods during which each player's market value was unchanged."""
    return history.build_value_periods(daily_player_values(spark, sf_dir))


def top_value_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each month's ten largest increases and decreases in market value."""
    return history.find_top_movers(daily_player_values(spark, sf_dir))


def roster_values_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest reported value for each roster row's name as of the row's arrival time."""
    return history.get_values_as_of(
        *read_tables(spark, sf_dir, "rosters", "report_rows")
    )


def approx_distinct_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct names in the reports, per month and cumulatively."""
    return estimates.approx_distinct_names_by_month(
        read_table(spark, sf_dir, "report_rows")
    )


def approx_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles and upper-tail quantiles of reported values by age."""
    return estimates.approx_value_quantiles_by_age(
        read_table(spark, sf_dir, "report_rows")
    )
