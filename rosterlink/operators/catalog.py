"""Prepare the player catalog for matching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from rosterlink.functions.amounts import amount_in_millions
from rosterlink.functions.dates import parse_date
from rosterlink.functions.names import match_key
from rosterlink.functions.text import has_token, null_to_empty
from rosterlink.functions.urls import Site
from rosterlink.operators.frames import compute_once, keep_least
from rosterlink.operators.joins import lookup_join, materialize_with_size
from rosterlink.schemas import (
    ACTIVE,
    NO_PROFILE_MESSAGE,
    RETIRED,
    RETIRED_CONTRACT,
    RETIRED_VALUE,
    UNKNOWN_CONTRACT,
    UNKNOWN_VALUE,
    VALUE_TOLERANCE,
)
from rosterlink.sources.scratch import materialize


def with_market_values(players: DataFrame) -> DataFrame:
    """Add amount, player_status and market_value from status_text and value_text."""
    is_retired = F.col("status_text").contains(RETIRED)
    amount = amount_in_millions("value_text")
    return players.withColumns(
        {
            "amount": amount,
            "player_status": when(is_retired, RETIRED).otherwise(ACTIVE),
            "market_value": when(is_retired, RETIRED_VALUE).otherwise(amount),
        }
    )


def normalize_contract_end(column: str) -> Column:
    """Replace a null, empty or dash contract end with "?", leaving other values unchanged."""
    return when(null_to_empty(column).isin("", "-"), UNKNOWN_CONTRACT).otherwise(
        F.col(column)
    )


def contract_end_or_retired(contract_end: str) -> Column:
    """The contract end, or "fin de carriere" where player_status says so."""
    is_retired = F.col("player_status") == RETIRED
    return when(is_retired, RETIRED_CONTRACT).otherwise(F.col(contract_end))


def prepare_catalog_entries(catalog: DataFrame, *extra_columns: str) -> DataFrame:
    """Select candidate_id, candidate_key, market_value and `extra_columns` for valid names.

    Catalogs built from captured pages already have market values. The optional `failure` column
    explains why an entry cannot be used in a report, and is set if its profile was never captured.
    """
    if "market_value" not in catalog.columns:
        catalog = with_market_values(catalog)
    failure_expr = "string(NULL)"
    if "profile_captured" in catalog.columns:
        failure_expr = (
            f"if(profile_captured, NULL, '{NO_PROFILE_MESSAGE}' || profile_url)"
        )
    catalog = catalog.withColumn("failure", expr(failure_expr))
    keyed = compute_once(catalog, candidate_key=match_key("player_name"))
    valid = keyed.where(has_token("candidate_key"))
    return valid.select("candidate_id", "candidate_key", "market_value", *extra_columns)


def deduplicate_homonyms(entries: DataFrame) -> DataFrame:
    """Keep the entry with the lowest candidate_id per key, counting the rest in homonyms_dropped.

    Homonyms cannot be distinguished by name alone, so the first entry is treated as canonical.
    """
    return keep_least(
        entries, ["candidate_key"], "candidate_id", homonyms_dropped="count(*) - 1"
    )


def get_matchable_entries(catalog: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate catalog entries by key and materialize them for reuse across matching passes."""
    return materialize(
        deduplicate_homonyms(prepare_catalog_entries(catalog, *extra_columns))
    )


def find_dropped_homonyms(catalog: DataFrame) -> DataFrame:
    """Return entries dropped by `deduplicate_homonyms`, each compared with its canonical entry."""
    entries = materialize(prepare_catalog_entries(catalog, "birth_date"))
    canonical = deduplicate_homonyms(entries).where("homonyms_dropped > 0")
    canonical = canonical.selectExpr("candidate_key", "struct(*) AS kept")
    joined = lookup_join(
        entries, canonical, ["candidate_key"], ["candidate_id"], "inner"
    )
    dob, canonical_dob = (
        parse_date(col, lenient=True) for col in ("birth_date", "kept.birth_date")
    )
    return (
        joined.where("candidate_id <> kept.candidate_id")
        .withColumn("same_birth_date", dob == canonical_dob)
        .selectExpr(
            "candidate_id",
            "candidate_key AS match_key",
            "kept.candidate_id AS kept_id",
            "kept.homonyms_dropped + 1 AS group_size",
            "market_value > kept.market_value AS worth_more",
            "same_birth_date",
        )
    )


def upsert_captured_entries(
    catalog: DataFrame, captured: DataFrame, site: Site
) -> DataFrame:
    """Upsert `catalog_from_pages` output into the catalog, using profile_url as the join key.

    Captured data takes precedence, but an unknown value or date never overwrites a known one.
    Existing entries keep their id, club and position; these are null for inserted players.
    merge_action is kept (not on any page), confirmed, updated or inserted.
    """
    profile_url = when(F.col("href") != "", site.resolve("href"))
    entries = compute_once(with_market_values(catalog), profile_url=profile_url)
    pages = materialize_with_size(
        captured.selectExpr("profile_url", "struct(*) AS page")
    )
    has_value = f"page.market_value <> {UNKNOWN_VALUE}"
    update_when = {
        "player_name": "page IS NOT NULL",
        "player_status": has_value,
        "market_value": has_value,
        "birth_date": f"page.birth_date NOT IN ('', '{UNKNOWN_CONTRACT}')",
        "contract_end": f"page.contract_end NOT IN ('', '{UNKNOWN_CONTRACT}')",
    }
    differs = {field: f"NOT page.{field} <=> {field}" for field in update_when}
    differs["market_value"] = (
        f"abs(page.market_value - market_value) > {VALUE_TOLERANCE}D"
    )
    has_changed = " OR ".join(
        f"{update_when[field]} AND {differs[field]}" for field in update_when
    )
    existing = lookup_join(
        entries, pages, ["profile_url"], ["candidate_id"]
    ).selectExpr(
        *("candidate_id", "profile_url", "club", "poste", "page.last_seen"),
        *(
            f"if({cond}, page.{field}, {field}) AS {field}"
            for field, cond in update_when.items()
        ),
        "market_value AS previous_value",
        f"""CASE WHEN page IS NULL THEN 'kept' WHEN {has_changed} THEN 'updated'
                 ELSE 'confirmed' END AS merge_action""",
    )
    unmatched = pages.rows.join(
        entries.select("profile_url").distinct(), "profile_url", "left_anti"
    )
    inserted = unmatched.selectExpr("page.*", "'inserted' AS merge_action")
    return existing.unionByName(inserted, allowMissingColumns=True).select(
        *(
            "candidate_id",
            "profile_url",
            "player_name",
            "club",
            "poste",
            "player_status",
        ),
        *("market_value", "birth_date", "contract_end", "previous_value", "last_seen"),
        "merge_action",
    )
