"""Name lookup against captured pages.

A lookup is a series of joins: name variants to search URLs, search pages to candidates, and the
best candidate's link to its profile. Only the latest capture of each required URL is parsed, and
only once. The `names` arguments are the output of `get_distinct_names`.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterlink.functions.names import match_key
from rosterlink.functions.urls import Site
from rosterlink.operators.captures import (
    CAPTURE_ORDER,
    get_latest_captures,
    extract_profile_details,
    extract_search_rows,
)
from rosterlink.operators.catalog import get_matchable_entries, with_market_values
from rosterlink.operators.frames import aggregate, keep_max_by, keep_least
from rosterlink.operators.joins import (
    SizedTable,
    lookup_join,
    materialize_with_size,
    bloom_filter_rows,
)
from rosterlink.operators.matching import find_best_matches
from rosterlink.operators.names import expand_variants, filter_searchable
from rosterlink.operators.orderings import find_captured_orderings
from rosterlink.operators.results import build_result_records
from rosterlink.operators.scoring import with_score
from rosterlink.schemas import MATCH_THRESHOLD, NO_PROFILE_MESSAGE, VALUE_TOLERANCE
from rosterlink.sources.scratch import materialize
from rosterlink.sources.tables import repartition_if_needed


def build_search_requests(names: DataFrame, site: Site) -> DataFrame:
    """Build the search URLs for each searchable name, numbered by variant_pos."""
    keys = repartition_if_needed(filter_searchable(names).select("nom", "match_key"))
    variants = expand_variants(keys, "match_key", site.max_expanded_tokens)
    return variants.withColumn("url", site.search_url("variant_text")).drop("reduced")


def get_distinct_requests(names: DataFrame, site: Site) -> DataFrame:
    """Return each distinct search URL with the number of names that need it."""
    return aggregate(
        build_search_requests(names, site),
        ["url", "variant_text"],
        name_count="count(*)",
        first_pos="min(variant_pos)",
    )


def _deduplicate_candidates(players: DataFrame) -> DataFrame:
    return keep_least(players, ["nom", "candidate_key"], "variant_pos, row_pos")


def _candidates(
    requests: SizedTable, search_pages: DataFrame, site: Site, threshold: float | None
) -> DataFrame:
    search_results = extract_search_rows(get_latest_captures(search_pages, requests))
    search_results = with_market_values(search_results).select(
        "url",
        "row_pos",
        "player_name",
        match_key("player_name").alias("candidate_key"),
        site.resolve("href").alias("profile_url"),
        "player_status",
        "market_value",
    )
    searches = requests.rows.select("nom", "match_key", "variant_pos", "url")
    candidates = lookup_join(searches, search_results, ["url"], ["nom"], "inner").drop(
        "url"
    )
    if threshold is None:
        return with_score(_deduplicate_candidates(candidates))
    # Homonyms have equal scores, so the threshold filter can run before the deduplication shuffle.
    return _deduplicate_candidates(
        with_score(candidates).where(col("score") >= threshold).drop("match_key")
    )


def _select_best_candidate(candidates: DataFrame) -> DataFrame:
    players = candidates.drop("candidate_key")
    return keep_max_by(players, ["nom"], "score, market_value, -variant_pos, -row_pos")


def find_page_candidates(
    names: DataFrame,
    search_pages: DataFrame,
    site: Site,
    threshold: float | None = None,
) -> DataFrame:
    """Score the players on each name's search pages, keeping the first occurrence of each key.

    If `threshold` is set, return only players that meet it and drop the name's match_key.
    """
    if site.every_ordering:
        requests = find_captured_orderings(
            names, search_pages.select("url").distinct(), site
        )
    else:
        requests = build_search_requests(names, site)
    searches = materialize_with_size(requests.drop("variant_text"), "url")
    if not (searches.is_small or site.every_ordering):
        # Uncaptured variants yield no candidates, so filter them out before shuffling by URL.
        searches = materialize_with_size(
            bloom_filter_rows(searches.rows, search_pages, "url"), "url"
        )
    return _candidates(searches, search_pages, site, threshold)


def find_best_page_matches(
    names: DataFrame,
    search_pages: DataFrame,
    site: Site,
    threshold: float = MATCH_THRESHOLD,
) -> SizedTable:
    """Return each name's best candidate that meets the threshold.

    Candidates are ranked by score, then market value, then first occurrence.
    """
    best_matches = _select_best_candidate(
        find_page_candidates(names, search_pages, site, threshold)
    )
    return materialize_with_size(
        best_matches.selectExpr(
            "nom", "profile_url AS url", "player_name", "player_status", "market_value"
        )
    )


def trace_searches(
    names: DataFrame,
    search_pages: DataFrame,
    site: Site,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Return each name's searches from `find_captured_orderings`, numbered by visit_pos.

    Player columns are populated only for the search where the name's best match first appears.
    """
    latest_capture_id = f"max_by(capture_id, struct({CAPTURE_ORDER}))"
    latest_captures = aggregate(
        search_pages.where("html IS NOT NULL"), ["url"], capture_id=latest_capture_id
    )
    searches = materialize_with_size(
        find_captured_orderings(names, latest_captures, site), "url"
    )
    best_matches = _select_best_candidate(
        _candidates(searches, search_pages, site, threshold)
    )
    return searches.rows.join(
        best_matches.hint("merge"), ["nom", "variant_pos"], "left"
    ).selectExpr(
        *("nom", "variant_pos AS visit_pos", "variant_text", "capture_id"),
        *("player_name", "profile_url", "market_value", "score"),
    )


def resolve_on_pages(
    names: DataFrame,
    search_pages: DataFrame,
    profile_pages: DataFrame,
    site: Site,
    run_time: datetime,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Build result records for the names, flagging matches with no captured profile for review."""
    best_matches = find_best_page_matches(names, search_pages, site, threshold)
    details = extract_profile_details(get_latest_captures(profile_pages, best_matches))
    if best_matches.is_small:
        enriched = best_matches.rows.join(details.hint("merge"), "url", "left")
    else:
        enriched = lookup_join(best_matches.rows, details, ["url"], ["nom"])
    enriched = enriched.selectExpr(
        "*", f"if(contract_end IS NULL, '{NO_PROFILE_MESSAGE}' || url, NULL) AS failure"
    )
    return build_result_records(names, enriched, run_time)


def find_pages_to_fetch(
    names: DataFrame, search_pages: DataFrame, profile_pages: DataFrame, site: Site
) -> DataFrame:
    """Return required URLs with no successful capture, with failure and waiting-name counts."""

    def build_url_events(
        page_kind: str, requests: DataFrame, pages: DataFrame
    ) -> DataFrame:
        key_exprs = (f"'{page_kind}' AS page_kind", "url")
        captures = pages.selectExpr(
            *key_exprs, "if(html IS NULL, 'failed', 'captured') AS event"
        )
        return captures.union(requests.selectExpr(*key_exprs, "'needed'"))

    search_events = build_url_events(
        "search", build_search_requests(names, site), search_pages
    )
    profile_events = build_url_events(
        "profile", find_best_page_matches(names, search_pages, site).rows, profile_pages
    )
    url_stats = aggregate(
        search_events.union(profile_events),
        ["page_kind", "url"],
        failed_captures="count_if(event = 'failed')",
        waiting_names="count_if(event = 'needed')",
        captured="bool_or(event = 'captured')",
    )
    return url_stats.where("waiting_names > 0 AND NOT captured").drop("captured")


def compare_sources(
    names: DataFrame,
    search_pages: DataFrame,
    profile_pages: DataFrame,
    catalog: DataFrame,
    site: Site,
) -> DataFrame:
    """Check whether pages and catalog resolve each name to the same profile and market value."""
    names = materialize(names)
    captured_urls = profile_pages.where("html IS NOT NULL").select("url").distinct()
    best_matches = find_best_page_matches(names, search_pages, site).rows
    page_matches = lookup_join(
        best_matches, captured_urls, ["url"], ["nom"], "inner"
    ).selectExpr("nom", "url AS page_url", "market_value AS page_value")
    catalog_matches = find_best_matches(
        names, get_matchable_entries(catalog, "href")
    ).select("nom", site.resolve("href").alias("catalog_url"), "market_value")
    value_differs = f"abs(page_value - market_value) > {VALUE_TOLERANCE}D"
    return (
        names.join(page_matches, "nom", "left")
        .join(catalog_matches, "nom", "left")
        .selectExpr(
            "nom",
            "page_url",
            "catalog_url",
            """CASE WHEN page_url = catalog_url THEN 'same'
                    WHEN page_url <> catalog_url THEN 'different'
                    WHEN page_url IS NOT NULL THEN 'pages_only'
                    WHEN catalog_url IS NOT NULL THEN 'catalog_only'
                    ELSE 'neither' END AS agreement""",
            f"if(page_url = catalog_url, {value_differs}, NULL) AS value_differs",
        )
    )
