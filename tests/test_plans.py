"""Check physical plans for column pruning, predicate pushdown and other optimizations."""

import re
from threading import get_ident

import pytest

from rosterlink.operators.captures import get_latest_captures
from rosterlink.operators.catalog import get_matchable_entries
from rosterlink.operators.joins import SizedTable
from rosterlink.operators.matching import find_matches, prepare_searchable_names
from rosterlink.queries.index import get_queries_by_name
from rosterlink.sources.tables import read_tables
from tests.support import get_query_plan


@pytest.fixture
def plan(spark, data_folder):
    return lambda name: get_query_plan(
        get_queries_by_name()[name](spark, f"{data_folder}/sf0.001")
    )


def test_matching_uses_single_prefiltered_equi_join_and_scores_once(spark, data_folder):
    roster_df, catalog_df = read_tables(
        spark, f"{data_folder}/sf0.001", "rosters", "player_catalog"
    )
    plan_text = get_query_plan(
        find_matches(
            prepare_searchable_names(roster_df), get_matchable_entries(catalog_df)
        )
    )
    (join_node,) = re.findall(r".*(?:Join|Cartesian).*", plan_text)
    assert "SortMergeJoin [token" in join_node and "bit_count" in join_node
    assert plan_text.count("window_ratios") == 1
    assert "BatchEvalPython" not in plan_text


@pytest.mark.parametrize(
    "name, columns",
    [
        ("normalize_names", "nom"),
        ("standardize_dates", "source_file row_index dob"),
        ("approx_distinct_players", "nom received_at"),
        ("parse_market_values", "candidate_id status_text value_text"),
    ],
)
def test_scan_prunes_unused_columns(plan, name, columns):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan(name))
    assert re.findall(r"(\w+):", schema) == columns.split()


def test_review_filter_is_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: .*Equal\w+\(controle,A verifier\)", plan("review_queue")
    )


@pytest.mark.parametrize("is_small", [True, False])
def test_semi_join_filters_pages_before_aggregation(
    cluster_like, data_folder, is_small
):
    (pages_df,) = read_tables(cluster_like, f"{data_folder}/sf0.001", "profile_pages")
    urls_df = (
        pages_df.where("html IS NOT NULL")
        .select("url")
        .distinct()
        .limit(5)
        .checkpoint()
    )
    latest_df = get_latest_captures(pages_df, SizedTable(urls_df, is_small))
    assert "LeftSemi" in get_query_plan(latest_df).partition("partial_max_by")[2]
    assert latest_df.count() == 5


def test_enrichment_from_pages_checkpoints_four_times(plan, spark, monkeypatch):
    dataframe_cls = type(spark.range(1))
    caller_thread_ids = []
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: caller_thread_ids.append(get_ident()) or checkpoint(df),
    )
    plan("enrich_roster_from_pages")
    assert caller_thread_ids.count(get_ident()) == 4


def test_window_group_limit_is_applied_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("top_value_movers"))


@pytest.mark.parametrize("name", ["expand_variants", "value_history", "report_quality"])
def test_text_and_date_queries_avoid_python_udfs(plan, name):
    assert not re.search("Python|Arrow|Pandas", plan(name))
