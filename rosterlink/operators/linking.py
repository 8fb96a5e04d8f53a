"""Record linkage using club, birth date or manual review verdicts in addition to the name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterlink.functions.dates import parse_date
from rosterlink.functions.names import match_key
from rosterlink.functions.text import has_token, null_to_empty
from rosterlink.operators.blocking import generate_candidate_pairs
from rosterlink.operators.catalog import prepare_catalog_entries, get_matchable_entries
from rosterlink.operators.frames import aggregate, compute_once, keep_max_by
from rosterlink.operators.joins import Side, lookup_join
from rosterlink.operators.matching import (
    ENTRY_RANK_ORDER,
    MATCH_RANK_ORDER,
    find_best_matches,
    match_roster,
    find_matches,
    prepare_searchable_names,
)
from rosterlink.operators.names import get_distinct_names
from rosterlink.operators.scoring import with_score
from rosterlink.operators.screening import with_summary
from rosterlink.schemas import MATCH_THRESHOLD, ORIGIN_COLUMNS
from rosterlink.sources.scratch import materialize

_VERDICT_ORDER = "reviewed_at, review_id"


def match_with_club(
    roster: DataFrame, catalog: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Match each roster row to a catalog entry, preferring the same club to disambiguate names.

    Names are matched once per catalog key. Among entries that share a key, only the best overall
    and the best at each club can be selected, so duplicate names never cause join fan-out.
    """
    entries = prepare_catalog_entries(catalog, "club").withColumn(
        "club", match_key("club")
    )
    best_per_club = materialize(
        keep_max_by(entries, ["candidate_key", "club"], ENTRY_RANK_ORDER)
    )
    best_overall = keep_max_by(
        best_per_club.drop("club"), ["candidate_key"], ENTRY_RANK_ORDER
    )
    matches = find_matches(
        prepare_searchable_names(roster), materialize(best_overall), threshold
    )

    rows = roster.select(*ORIGIN_COLUMNS, "nom", null_to_empty("club").alias("club"))
    name_clubs = rows.select("nom", "club").distinct()
    candidates = lookup_join(
        name_clubs, matches.drop("match_key", "roster_rows"), ["nom"], ["club"], "inner"
    )
    candidates = candidates.withColumn("club_key", match_key("club"))
    club_entries = best_per_club.where("club <> ''").selectExpr(
        "candidate_key",
        "club AS club_key",
        "struct(candidate_id, market_value) AS clubmate",
    )
    candidates = lookup_join(
        candidates, club_entries, ["candidate_key", "club_key"], ["nom"]
    ).selectExpr(
        "nom",
        "club",
        "coalesce(clubmate.candidate_id, candidate_id) AS candidate_id",
        "coalesce(clubmate.market_value, market_value) AS market_value",
        "score",
        "clubmate IS NOT NULL AS same_club",
    )
    best_matches = keep_max_by(
        candidates, ["nom", "club"], f"same_club, {MATCH_RANK_ORDER}"
    )
    linked = lookup_join(rows, best_matches, ["nom", "club"], ORIGIN_COLUMNS)
    return linked.select(*ORIGIN_COLUMNS, "candidate_id", "score", "same_club")


def find_club_mismatches(roster: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return roster rows whose club differs from their matched entry's, where both are known.

    If another entry matches both name and club, it is returned as alternative_id and the original
    match is probably wrong. Otherwise the player may have transferred.
    """
    best_matches = match_roster(roster, catalog, "player_name", "club")
    best_matches = best_matches.selectExpr(
        "nom", "candidate_id", "player_name", "club AS listed", "score"
    )
    linked = lookup_join(
        roster.select(*ORIGIN_COLUMNS, "nom", "club"),
        best_matches,
        ["nom"],
        ORIGIN_COLUMNS,
        "inner",
    )
    keyed = compute_once(linked, own=match_key("club"), other=match_key("listed"))
    mismatches = materialize(keyed.where("own <> '' AND other <> '' AND own <> other"))
    club_matches = match_with_club(mismatches, catalog).where("same_club")
    alternatives = club_matches.selectExpr(
        *ORIGIN_COLUMNS, "candidate_id AS alternative_id"
    ).distinct()
    return mismatches.join(alternatives, list(ORIGIN_COLUMNS), "left").selectExpr(
        *ORIGIN_COLUMNS,
        "nom",
        "club AS roster_club",
        "candidate_id",
        "player_name",
        "listed AS catalog_club",
        "score",
        "alternative_id",
        "if(alternative_id IS NULL, 'possible_transfer', 'wrong_match') AS likely_cause",
    )


def link_by_birth_date(
    reports: DataFrame, catalog: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Link each reported name and birth date to the most similar entry with that birth date."""

    def parse_valid_birth_dates(df: DataFrame, date_column: str) -> DataFrame:
        parsed = compute_once(df, born=parse_date(date_column, lenient=True))
        return parsed.where("born IS NOT NULL").drop(date_column)

    spellings = aggregate(
        reports.where("nom IS NOT NULL"), ["nom", "dob"], copies="count(*)"
    )
    players = aggregate(
        parse_valid_birth_dates(spellings, "dob"),
        ["nom", "born"],
        row_count="sum(copies)",
    )
    players = materialize(players.withColumn("match_key", match_key("nom")))
    entries = parse_valid_birth_dates(
        prepare_catalog_entries(catalog, "birth_date"), "birth_date"
    )
    entries = materialize(
        keep_max_by(entries, ["born", "candidate_key"], ENTRY_RANK_ORDER)
    )

    candidate_pairs = generate_candidate_pairs(
        Side(
            with_summary(players.where(has_token("match_key")), "match_key", threshold),
            ["nom"],
        ),
        Side(with_summary(entries, "candidate_key", threshold), ["candidate_id"]),
        "born",
        threshold,
    )
    matches = with_score(candidate_pairs).where(col("score") >= threshold)
    matches = matches.select("nom", "born", "candidate_id", "market_value", "score")
    best_matches = keep_max_by(matches, ["nom", "born"], MATCH_RANK_ORDER)
    return players.join(best_matches, ["nom", "born"], "left").selectExpr(
        "nom", "born AS birth_date", "row_count", "candidate_id", "score"
    )


def get_latest_verdicts(verdicts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest verdict per (nom, candidate_id) for entries still in the catalog."""
    decided = verdicts.where(
        "is_match IS NOT NULL AND input_name IS NOT NULL"
    ).selectExpr(
        "input_name AS nom", "candidate_id", "is_match", "reviewed_at", "review_id"
    )
    catalog_ids = catalog.select("candidate_id")
    valid_verdicts = lookup_join(
        decided, catalog_ids, ["candidate_id"], ["review_id"], "inner"
    )
    return keep_max_by(valid_verdicts, ["nom", "candidate_id"], _VERDICT_ORDER)


def apply_verdicts(
    roster: DataFrame, catalog: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return each name's catalog entry and link source after applying manual review verdicts.

    A confirmed pair overrides automatic matching. If the best match was rejected, the name is left
    without an entry, since the next-best candidate has not been reviewed.
    """
    names = materialize(get_distinct_names(roster))
    best_matches = find_best_matches(names, get_matchable_entries(catalog)).select(
        "nom", "candidate_id"
    )
    latest_verdicts = materialize(get_latest_verdicts(verdicts, catalog))
    matches_with_verdicts = best_matches.join(
        latest_verdicts, ["nom", "candidate_id"], "left"
    )
    confirmed = aggregate(
        latest_verdicts.where("is_match"),
        ["nom"],
        confirmed_id=f"max_by(candidate_id, struct({_VERDICT_ORDER}))",
    )
    return (
        names.join(matches_with_verdicts, "nom", "left")
        .join(confirmed, "nom", "left")
        .selectExpr(
            "nom",
            "coalesce(confirmed_id, if(is_match IS NULL, candidate_id, NULL)) AS candidate_id",
            """CASE WHEN confirmed_id IS NOT NULL THEN 'confirmed'
                    WHEN NOT is_match THEN 'rejected'
                    WHEN candidate_id IS NOT NULL THEN 'automatic'
                    ELSE 'unmatched' END AS link_source""",
        )
    )
