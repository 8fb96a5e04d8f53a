"""Market value history parsed from past reports.

Reports are first reduced to one row per player and day. Downstream window partitions therefore hold
at most one row per calendar day, however often a player was reported.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, trunc

from rosterlink.functions.amounts import plain_number
from rosterlink.functions.dates import parse_date
from rosterlink.functions.names import match_key
from rosterlink.functions.text import has_token
from rosterlink.operators.frames import (
    aggregate,
    compute_once,
    hash_prefixed_keys,
    keep_max_by,
)
from rosterlink.operators.joins import lookup_join
from rosterlink.operators.running import with_preceding_aggregate
from rosterlink.schemas import ORIGIN_COLUMNS
from rosterlink.sources.scratch import materialize
from rosterlink.sources.tables import repartition_if_needed

_PLAYER_KEY = "match_key || '|' || coalesce(string({born}), '') AS player_key"


def observations(reports: DataFrame) -> DataFrame:
    """Return the report rows that have a name, a numeric value and a parseable run date.

    Adds match_key, run_day, market_value, birth_date and player_key. The player key combines the
    match key with the birth date to distinguish players with the same name.
    """
    parsed = compute_once(
        repartition_if_needed(reports),
        match_key=match_key("nom"),
        run_day=parse_date("run_date", lenient=True),
        market_value=plain_number("valeur"),
    )
    valid_rows = parsed.where("run_day IS NOT NULL AND market_value IS NOT NULL")
    return (
        valid_rows.where(has_token("match_key"))
        .withColumn("birth_date", parse_date("dob", lenient=True))
        .selectExpr("*", _PLAYER_KEY.format(born="birth_date"))
    )


def get_daily_values(reports: DataFrame) -> DataFrame:
    """Return the last received value per player and run day. Also supports streaming input."""
    daily_values = aggregate(
        observations(reports),
        hash_prefixed_keys(["player_key", "run_day"]),
        last="max(struct(received_at, source_file, row_index, nom, market_value))",
        observations="count(*)",
        conflicting="min(market_value) <> max(market_value)",
    )
    return daily_values.select(
        "player_key",
        "run_day",
        "last.nom",
        "last.market_value",
        "observations",
        "conflicting",
    )


def get_latest_values(daily_values: DataFrame) -> DataFrame:
    """Return each player's latest and peak values from the output of `get_daily_values`."""
    peak_sql = (
        "min(if(market_value > 0, struct(-market_value AS negated, run_day), NULL))"
    )
    return keep_max_by(
        daily_values.select("player_key", "nom", "market_value", "run_day"),
        ["player_key"],
        "run_day",
        first_day="min(run_day)",
        last_day="max(run_day)",
        days_seen="count(*)",
        peak_value=f"-{peak_sql}.negated",
        peak_day=f"{peak_sql}.run_day",
    ).drop("run_day")


def build_value_periods(daily_values: DataFrame) -> DataFrame:
    """Collapse `get_daily_values` output into periods of constant value per player (SCD type 2)."""
    day_window = "PARTITION BY player_key ORDER BY run_day"
    unbounded_window = (
        f"{day_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    numbered_days = daily_values.selectExpr(
        "player_key",
        "run_day",
        "market_value",
        f"lag(market_value) OVER ({day_window}) AS previous_value",
        f"row_number() OVER ({day_window}) AS day_number",
        f"count(*) OVER ({unbounded_window}) AS days",
    )
    return numbered_days.where("NOT market_value <=> previous_value").selectExpr(
        "player_key",
        "run_day AS valid_from",
        f"lead(run_day) OVER ({day_window}) AS valid_to",
        "market_value",
        "previous_value",
        f"coalesce(lead(day_number) OVER ({day_window}), days + 1) - day_number AS days_seen",
    )


def find_top_movers(daily_values: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the largest increases and decreases in closing value between consecutive months."""
    closing_values = aggregate(
        daily_values.where("market_value > 0"),
        ["player_key", trunc("run_day", "month").alias("month_start")],
        new_value="max_by(market_value, run_day)",
    )
    month_window = "PARTITION BY player_key ORDER BY month_start"
    changes = (
        closing_values.selectExpr(
            "*",
            f"lag(month_start) OVER ({month_window}) AS old_month",
            f"lag(new_value) OVER ({month_window}) AS old_value",
        )
        .selectExpr("*", "round(new_value - old_value, 6) AS value_change")
        .where("old_month = add_months(month_start, -1) AND value_change <> 0")
        .selectExpr("*", "if(value_change > 0, 'up', 'down') AS direction")
    )
    # Spark applies the rank limit both before and after the shuffle.
    rank_window = Window.partitionBy("month_start", "direction").orderBy(
        F.abs("value_change").desc(), "player_key"
    )
    ranked = changes.withColumn("mover_rank", row_number().over(rank_window))
    return ranked.where(col("mover_rank") <= top_n).select(
        "month_start",
        "direction",
        "mover_rank",
        "player_key",
        "old_value",
        "new_value",
        "value_change",
    )


def with_value_as_of(df: DataFrame, daily_values: DataFrame) -> DataFrame:
    """Add value_day and market_value from the player's latest daily value on or before run_date.

    `daily_values` comes from `get_daily_values`. `df` must have the origin columns and identify the
    player by the string columns player_name and birth_date. Both new columns are null if the player
    or run date is unknown, or if there is no value by that date.
    """
    keyed = compute_once(
        df,
        match_key=match_key("player_name"),
        born=parse_date("birth_date", lenient=True),
        run_day=parse_date("run_date", lenient=True),
    )
    keyed = materialize(keyed.selectExpr("*", _PLAYER_KEY.format(born="born")))
    join_keys = ["player_key", "run_day"]
    lookups = (
        keyed.select(*join_keys).dropna().distinct().selectExpr("*", "NULL AS known")
    )
    timeline = daily_values.selectExpr(
        *join_keys, "struct(run_day AS value_day, market_value) AS known"
    )
    forward_fill_sql = (
        "max(known) OVER (PARTITION BY player_key ORDER BY run_day) AS latest"
    )
    as_of_values = (
        timeline.union(lookups).selectExpr("*", forward_fill_sql).where("known IS NULL")
    )
    joined = lookup_join(
        keyed, as_of_values.select(*join_keys, "latest.*"), join_keys, ORIGIN_COLUMNS
    )
    return joined.select(*df.columns, "value_day", "market_value")


def get_values_as_of(roster: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the latest reported value for each roster row's name as of the row's received_at.

    Roster rows and reports are unioned into one timeline per name and the latest report is
    forward-filled, so no roster row is ever paired with more than one report.
    """
    report_events = aggregate(
        observations(reports),
        hash_prefixed_keys(["match_key", "received_at"]),
        best="max(struct(run_day, source_file, row_index, market_value))",
    ).selectExpr(
        "match_key",
        "received_at",
        "false AS is_roster",
        "struct(best.run_day, received_at, best.market_value) AS report",
    )
    roster_events = roster.select(
        match_key("nom").alias("match_key"),
        "received_at",
        lit(True).alias("is_roster"),
        *ORIGIN_COLUMNS,
    )
    timeline = materialize(
        report_events.unionByName(roster_events, allowMissingColumns=True)
    )
    order_by = ["received_at", "is_roster", *ORIGIN_COLUMNS]
    filled = with_preceding_aggregate(
        timeline, ["match_key"], order_by, F.max, col("report"), "known"
    )
    return filled.where("is_roster").select(
        *ORIGIN_COLUMNS, "known.run_day", "known.market_value"
    )
