"""Queries that match names against the player catalog."""

from pyspark.sql import DataFrame, SparkSession

from rosterlink.operators import (
    assignment,
    evaluation,
    linking,
    matching,
    near_names,
    squads,
)
from rosterlink.operators.catalog import (
    find_dropped_homonyms,
    get_matchable_entries,
    with_market_values,
)
from rosterlink.plans.store import correct_links
from rosterlink.queries.settings import LOOSE_RECALL, LOOSE_THRESHOLD, RUN_TIME
from rosterlink.sources.scratch import new_scratch_path
from rosterlink.sources.tables import read_table, read_tables, repartition_if_needed


def _read_roster_and_catalog(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return read_tables(spark, sf_dir, "rosters", "player_catalog")


def parse_market_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each catalog entry's amount in millions, player status and market value."""
    parsed = with_market_values(read_table(spark, sf_dir, "player_catalog"))
    return parsed.select("candidate_id", "amount", "player_status", "market_value")


def catalog_homonyms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the entries excluded from matching because an earlier entry has the same match key."""
    return find_dropped_homonyms(read_table(spark, sf_dir, "player_catalog"))


def token_block_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the comparisons per blocking token, to estimate the cost of a matching run."""
    return matching.compute_token_block_sizes(*_read_roster_and_catalog(spark, sf_dir))


def candidates_from_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each searchable name against every catalog entry that shares a token with it."""
    roster, catalog = _read_roster_and_catalog(spark, sf_dir)
    pairs = matching.score_candidates(
        matching.prepare_searchable_names(roster), get_matchable_entries(catalog)
    )
    return pairs.select(
        "nom", "candidate_id", "shared_tokens", "homonyms_dropped", "score"
    )


def match_names_to_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each name's best match, and whether ties or homonyms make it ambiguous."""
    return matching.explain_matches(*_read_roster_and_catalog(spark, sf_dir))


def match_with_club(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each roster row to a catalog entry, using the club to disambiguate homonyms."""
    return linking.match_with_club(*_read_roster_and_catalog(spark, sf_dir))


def roster_club_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find roster rows whose club differs from their entry's, due to a transfer or false match."""
    return linking.find_club_mismatches(*_read_roster_and_catalog(spark, sf_dir))


def assign_one_to_one(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match names so that each catalog entry is assigned to at most one name per file."""
    return assignment.assign_one_to_one(*_read_roster_and_catalog(spark, sf_dir))


def review_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three closest catalog entries for each unmatched name."""
    return matching.suggest_entries(*_read_roster_and_catalog(spark, sf_dir))


def apply_review_decisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each name's catalog entry after applying reviewers' confirmations and rejections."""
    inputs = read_tables(spark, sf_dir, "rosters", "player_catalog", "reviewed_pairs")
    return correct_links(*inputs, new_scratch_path(spark, "links"))


def similar_name_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all near-identical (name, entry) pairs, whether or not they share a token."""
    return near_names.find_similar_entries(*_read_roster_and_catalog(spark, sf_dir))


def approx_similar_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find loosely similar (name, entry) pairs; a few of the least similar may be missed."""
    inputs = _read_roster_and_catalog(spark, sf_dir)
    return near_names.find_similar_entries(*inputs, LOOSE_THRESHOLD, LOOSE_RECALL).drop(
        "shares_token"
    )


def link_reports_to_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link players in historical reports to catalog entries by birth date and name similarity."""
    return linking.link_by_birth_date(
        *read_tables(spark, sf_dir, "report_rows", "player_catalog")
    )


def score_name_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the three similarity scores, and their maximum, for each reviewed pair."""
    scored = evaluation.score_verdicts(
        repartition_if_needed(read_table(spark, sf_dir, "reviewed_pairs"))
    )
    return scored.select("review_id", *evaluation.SCORE_COLUMNS)


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision and recall for each score and threshold against review verdicts."""
    return evaluation.threshold_sweep(
        repartition_if_needed(read_table(spark, sf_dir, "reviewed_pairs"))
    )


def roster_valuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the player count and the total and median market value for each roster file."""
    return squads.compute_roster_valuation(*_read_roster_and_catalog(spark, sf_dir))


def repeated_players(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate players within each roster file, even under different spellings."""
    return squads.find_duplicate_players(*_read_roster_and_catalog(spark, sf_dir))


def expiring_contracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find active players on any roster whose contract expires within six months."""
    return squads.find_expiring_contracts(
        *_read_roster_and_catalog(spark, sf_dir), RUN_TIME.date()
    )
