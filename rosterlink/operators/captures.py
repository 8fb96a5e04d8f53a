"""Extract data from captured search and profile pages, independently of any roster."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, when

from rosterlink.functions.dates import parse_date, utc_day
from rosterlink.functions.pages import profile_fields, search_rows
from rosterlink.functions.urls import Site
from rosterlink.operators.catalog import (
    normalize_contract_end,
    contract_end_or_retired,
    with_market_values,
)
from rosterlink.operators.frames import aggregate, compute_once, keep_max_by
from rosterlink.operators.joins import SizedTable, lookup_join, bloom_filter_rows
from rosterlink.operators.running import with_row_number, with_previous_row
from rosterlink.schemas import UNKNOWN_CONTRACT
from rosterlink.sources.scratch import materialize
from rosterlink.sources.tables import HEAVY_WORK_BYTES, repartition_if_needed

CAPTURE_ORDER = "fetched_at, capture_id"


def get_latest_captures(
    pages: DataFrame, url_filter: SizedTable | None = None
) -> DataFrame:
    """Return (url, html) for each url's latest successful capture, limited to `url_filter` if set.

    The filter is applied as captures are read, and superseded captures are dropped before parsing.
    """

    def keep_latest(captures: DataFrame) -> DataFrame:
        latest_html = f"max_by(html, struct({CAPTURE_ORDER}))"
        return aggregate(captures.where("html IS NOT NULL"), ["url"], html=latest_html)

    if url_filter is None:
        return keep_latest(pages)
    urls = url_filter.rows.select("url")
    if url_filter.is_small:
        return keep_latest(pages.join(broadcast(urls), "url", "left_semi"))
    prefiltered = keep_latest(bloom_filter_rows(pages, urls, "url"))
    return prefiltered.join(urls.distinct().hint("merge"), "url")


def with_search_rows(pages: DataFrame) -> DataFrame:
    """Replace html with `players`, an array of the page's parsed search results."""
    # Skip parsing pages without a table, since they cannot contain results.
    html = when(col("html").rlike("(?i)<table"), col("html"))
    return compute_once(
        repartition_if_needed(pages, HEAVY_WORK_BYTES), players=search_rows(html)
    ).drop("html")


def extract_search_rows(pages: DataFrame) -> DataFrame:
    """Return one row per search result, keeping all page columns except html."""
    return with_search_rows(pages).selectExpr("*", "inline(players)").drop("players")


def extract_profile_details(pages: DataFrame) -> DataFrame:
    """Replace html with birth_date and contract_end, which are null for failed captures."""
    parsed = compute_once(
        repartition_if_needed(pages, HEAVY_WORK_BYTES), shown=profile_fields("html")
    )
    is_parsed = col("shown.contract_end").isNotNull()
    return parsed.withColumns(
        {
            "birth_date": col("shown.birth_date"),
            "contract_end": when(
                is_parsed, normalize_contract_end("shown.contract_end")
            ),
        }
    ).drop("html", "shown")


def get_last_known_details(pages: DataFrame) -> DataFrame:
    """Return the latest known birth date and contract end for each profile url.

    Failed or incomplete captures never overwrite known values. Supports streaming DataFrames.
    """

    def last_known(field: str, placeholder: str) -> str:
        return f"max(if({field} <> '{placeholder}', struct({CAPTURE_ORDER}, {field}), NULL)).{field}"

    return aggregate(
        extract_profile_details(pages),
        ["url"],
        birth_date=last_known("birth_date", ""),
        contract_end=f"coalesce({last_known('contract_end', UNKNOWN_CONTRACT)}, '{UNKNOWN_CONTRACT}')",
        captures="count(*)",
        last_fetched_at="max(fetched_at)",
    )


def resolve_links(
    catalog: DataFrame, profile_pages: DataFrame, site: Site
) -> DataFrame:
    """Return each entry's absolute profile_url and whether that page has been captured."""
    links = catalog.select("candidate_id", site.resolve("href").alias("profile_url"))
    captured = profile_pages.where("html IS NOT NULL")
    captured = captured.selectExpr("url AS profile_url", "true AS captured").distinct()
    return lookup_join(links, captured, ["profile_url"], ["candidate_id"]).selectExpr(
        "candidate_id", "profile_url", "captured IS NOT NULL AS captured"
    )


def catalog_from_pages(
    search_pages: DataFrame, profile_pages: DataFrame, site: Site
) -> DataFrame:
    """Build one row per profile linked from a search page, using its latest listing and capture.

    profile_captured indicates whether the profile page itself has been captured.
    """
    listings = extract_search_rows(search_pages.drop("url")).where("href <> ''")
    listings = compute_once(listings, url=site.resolve("href")).drop("href")
    players = keep_max_by(
        listings,
        ["url"],
        f"{CAPTURE_ORDER}, -row_pos",
        captures="count(DISTINCT capture_id)",
    )
    details = extract_profile_details(get_latest_captures(profile_pages))
    return (
        with_market_values(players)
        .join(details, "url", "left")
        .withColumn("profile_captured", col("contract_end").isNotNull())
        .withColumn("contract_end", contract_end_or_retired("contract_end"))
        .selectExpr(
            "url AS profile_url",
            "player_name",
            "player_status",
            "market_value",
            "birth_date",
            "contract_end",
            "fetched_at AS last_seen",
            "captures",
            "profile_captured",
        )
    )


def with_candidate_ids(catalog: DataFrame) -> DataFrame:
    """Add candidate_id, the tiebreaker between homonyms, to `catalog_from_pages` output.

    Ids are ordered by the number of search pages listing the player (descending), then by url.
    """
    ranked = catalog.withColumn("obscurity", -col("captures"))
    numbered = with_row_number(
        materialize(ranked), [], ["obscurity", "profile_url"], "candidate_id"
    )
    return numbered.drop("obscurity")


def find_contract_changes(profile_pages: DataFrame) -> DataFrame:
    """Return captures whose contract end differs from the profile's previous valid end date."""
    details = extract_profile_details(profile_pages)
    dated = compute_once(details, ends_on=parse_date("contract_end", lenient=True))
    dated = dated.where("ends_on IS NOT NULL").select(
        "capture_id", "url", "fetched_at", "ends_on"
    )
    lagged = with_previous_row(
        materialize(dated), ["url"], ["fetched_at", "capture_id"], ["ends_on"]
    )
    return lagged.where("ends_on <> previous.ends_on").selectExpr(
        "capture_id",
        "url",
        "fetched_at",
        "previous.ends_on AS old_end",
        "ends_on AS new_end",
        "datediff(ends_on, previous.ends_on) AS days_added",
    )


def summarize_capture_health(
    search_pages: DataFrame, profile_pages: DataFrame
) -> DataFrame:
    """Count captures that failed, yielded data or yielded nothing, by page kind and UTC day."""

    def label_captures(pages: DataFrame, kind: str) -> DataFrame:
        return pages.selectExpr(
            f"'{kind}' AS page_kind",
            "url",
            "fetched_at",
            "html IS NULL AS is_failed",
            "html",
        )

    common_columns = ("page_kind", "url", "fetched_at", "is_failed")
    searches = with_search_rows(label_captures(search_pages, "search")).selectExpr(
        *common_columns, "size(players) > 0 AS is_useful"
    )
    profiles = extract_profile_details(
        label_captures(profile_pages, "profile")
    ).selectExpr(
        *common_columns,
        f"(birth_date <> '' OR contract_end <> '{UNKNOWN_CONTRACT}') IS TRUE",
    )
    return aggregate(
        searches.union(profiles),
        ["page_kind", utc_day("fetched_at").alias("fetch_day")],
        captures="count(*)",
        urls="count(DISTINCT url)",
        failed="count_if(is_failed)",
        useful="count_if(is_useful)",
        barren="count_if(NOT is_failed AND NOT is_useful)",
    )
