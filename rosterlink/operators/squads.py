"""Roster analytics: market valuation, expiring contracts and duplicate players."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, datediff, isnull, lit, when

from rosterlink.functions.dates import completed_years, parse_date
from rosterlink.functions.similarity import sorted_text
from rosterlink.functions.text import has_token
from rosterlink.operators.catalog import get_matchable_entries
from rosterlink.operators.frames import aggregate, compute_once
from rosterlink.operators.joins import lookup_join
from rosterlink.operators.matching import find_best_matches, match_roster
from rosterlink.operators.names import get_distinct_names
from rosterlink.schemas import ORIGIN_COLUMNS, RETIRED_VALUE
from rosterlink.sources.scratch import materialize


def compute_roster_valuation(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the distinct player count and the total and median market value per roster file.

    Retired players and unknown values are excluded from the total and the median.
    """
    best_matches = match_roster(roster, catalog).select(
        "nom", "candidate_id", "market_value"
    )
    joined = lookup_join(
        roster.select(*ORIGIN_COLUMNS, "nom"), best_matches, ["nom"], ORIGIN_COLUMNS
    )

    # Derive the median from value counts, so even large files sort only their distinct values.
    value_counts = aggregate(
        joined,
        ["source_file", "market_value"],
        rows_at_price="count(*)",
        players_at_price="count(DISTINCT candidate_id)",
    ).selectExpr("*", "if(market_value > 0, players_at_price, 0) AS valued")
    cumulative_counts = value_counts.selectExpr(
        "*",
        "sum(valued) OVER (PARTITION BY source_file ORDER BY market_value) AS up_to",
        "sum(valued) OVER (PARTITION BY source_file) / 2 AS half",
    )
    is_median_row = "valued > 0 AND half BETWEEN up_to - valued AND up_to"
    return aggregate(
        cumulative_counts,
        ["source_file"],
        roster_rows="sum(rows_at_price)",
        matched_rows="sum(if(market_value IS NULL, 0, rows_at_price))",
        players="sum(players_at_price)",
        retired_players=f"sum(if(market_value = {RETIRED_VALUE}, players_at_price, 0))",
        valued_players="sum(valued)",
        total_value="sum(if(valued > 0, valued * market_value, 0))",
        median_value=f"avg(if({is_median_row}, market_value, NULL))",
    )


def find_expiring_contracts(
    roster: DataFrame, catalog: DataFrame, today: date, months: int = 6
) -> DataFrame:
    """Return active roster players whose contract ends between `today` and `months` months later."""
    best_matches = match_roster(
        roster, catalog, "player_name", "birth_date", "contract_end"
    )
    as_of_date = lit(today)
    expiring = compute_once(
        best_matches.where(col("market_value") != RETIRED_VALUE),
        ends_on=parse_date("contract_end", lenient=True),
    ).where(col("ends_on").between(as_of_date, add_months(as_of_date, months)))
    joined = lookup_join(
        roster.select(*ORIGIN_COLUMNS, "nom"),
        expiring,
        ["nom"],
        ORIGIN_COLUMNS,
        "inner",
    )
    players = aggregate(
        joined,
        ["candidate_id", "player_name", "ends_on", "birth_date", "market_value"],
        roster_count="count(DISTINCT source_file)",
    )
    return compute_once(players, born=parse_date("birth_date", lenient=True)).select(
        "candidate_id",
        "player_name",
        "ends_on",
        datediff("ends_on", as_of_date).alias("days_left"),
        completed_years("born", as_of_date).alias("age"),
        "market_value",
        "roster_count",
    )


def find_duplicate_players(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return players listed more than once in a roster file, including spelling variants.

    Unmatched names have a null candidate_id and use the lexicographically smallest spelling as
    player_name. They count as one player if their keys have the same tokens or, for keys without
    tokens, if the names are identical. Blank cells are ignored.
    """
    names = materialize(get_distinct_names(roster).where(has_token("nom")))
    best_matches = find_best_matches(
        names, get_matchable_entries(catalog, "player_name")
    )
    normalized_name = when(has_token("match_key"), sorted_text("match_key")).otherwise(
        col("nom")
    )
    fallback_key = when(isnull("candidate_id"), normalized_name).alias("typed")
    players = names.join(best_matches, "nom", "left").select(
        "nom", "candidate_id", "player_name", fallback_key
    )
    joined = lookup_join(
        roster.select(*ORIGIN_COLUMNS, "nom"), players, ["nom"], ORIGIN_COLUMNS, "inner"
    )
    player_counts = aggregate(
        joined,
        ["source_file", "candidate_id", "typed"],
        player_name="min(coalesce(player_name, nom))",
        roster_rows="count(*)",
        spellings="count(DISTINCT nom)",
        first_row="min(row_index)",
        last_row="max(row_index)",
    )
    return player_counts.where("roster_rows > 1").drop("typed")
