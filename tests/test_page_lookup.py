"""Tests that page lookups filter out non-matching rows early. Names and pages are synthetic."""

from rosterlink.operators import page_lookup
from rosterlink.operators.names import get_distinct_names
from rosterlink.queries.settings import SITE
from tests.builders import roster, search_page, table
from tests.model.rules import SITE_ROOT, search_url
from tests.support import assert_rows_equal


def get_edge_case_best_matches(spark):
    first_page = search_page(
        ("Zoe Quix", "/p/0", "9 mio. €"), ("Ana Belcor", "/p/1", "1 mio. €")
    )
    later_page = search_page(("Ana Bélcor", "/p/2", "5 mio. €"), ("???", "/p/3", "-"))
    pages = [
        {"url": search_url("ana belcor"), "html": first_page},
        *[{"url": search_url("belcor"), "html": later_page, "capture_id": 9}] * 2,
        {"url": search_url("ana"), "html": None},
        {"url": search_url("dua"), "html": ""},
        {"url": None, "html": first_page},
    ]
    names = get_distinct_names(
        roster(spark, "Ana Belcor", "Ana Belcor", "Dua Elifan", "", None)
    )
    best_matches = page_lookup.find_best_page_matches(
        names, table(spark, "search_pages", pages), SITE
    )
    return best_matches.rows.select("nom", "url", "market_value")


def capture_helper_inputs(monkeypatch, helper_name: str) -> list:
    """Patch a `page_lookup` helper and return a list that records each call's input DataFrame."""
    original = getattr(page_lookup, helper_name)
    captured_dfs = []

    def spy(df, *args):
        captured_dfs.append(df)
        return original(df, *args)

    monkeypatch.setattr(page_lookup, helper_name, spy)
    return captured_dfs


def test_filters_players_below_threshold_before_grouping_homonyms(spark, monkeypatch):
    grouping_inputs = capture_helper_inputs(monkeypatch, "keep_least")
    assert_rows_equal(
        get_edge_case_best_matches(spark), [("Ana Belcor", f"{SITE_ROOT}/p/1", 1.0)]
    )
    assert_rows_equal(
        grouping_inputs[0].select("player_name"), [("Ana Belcor",), ("Ana Bélcor",)]
    )


def test_filters_uncaptured_searches_before_join(cluster_like, monkeypatch):
    join_inputs = capture_helper_inputs(monkeypatch, "lookup_join")
    assert_rows_equal(
        get_edge_case_best_matches(cluster_like),
        [("Ana Belcor", f"{SITE_ROOT}/p/1", 1.0)],
    )
    captured_queries = "ana belcor", "belcor", "ana", "dua"
    assert_rows_equal(
        join_inputs[0].select("url"),
        [(search_url(query),) for query in captured_queries],
    )


def test_returns_no_candidates_without_captured_pages(cluster_like):
    names = get_distinct_names(roster(cluster_like, "Ana Belcor"))
    pages = table(cluster_like, "search_pages", [])
    assert page_lookup.find_page_candidates(names, pages, SITE).isEmpty()
