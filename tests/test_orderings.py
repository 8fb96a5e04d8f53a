"""Tests comparing the captured-ordering lookup with exhaustive enumeration. Names are synthetic."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest

from rosterlink.operators import containment
from rosterlink.operators.containment import containment_join
from rosterlink.operators.joins import Side
from rosterlink.operators.names import get_distinct_names
from rosterlink.operators.orderings import find_captured_orderings
from rosterlink.operators.page_lookup import build_search_requests
from rosterlink.plans.enrichment import Run, enrich_from_pages
from rosterlink.queries.settings import SITE
from tests.builders import NOON, evaluate, profile_page, roster, search_page, table
from tests.model.base import group
from tests.model.rules import SITE_ROOT, search_url
from tests.support import assert_rows_equal, collect_rows

TOKENS = "ana bel cor dua eli fan gil hua ira jon kim lou".split()


def make_join_inputs(spark, subsets, supersets):
    def make_side(name, sets):
        arrow_table = pa.table(
            {f"{name}_id": range(len(sets)), name: list(map(list, sets))}
        )
        return Side(spark.createDataFrame(arrow_table), [f"{name}_id"])

    return make_side("part", subsets), make_side("whole", supersets)


def test_containment_join_matches_sets_of_any_size_to_their_supersets(cluster_like):
    rng = random.Random(0)
    subsets = [rng.sample(range(32), rng.randint(0, 4)) for _ in range(300)]
    supersets = [rng.sample(range(30), rng.randint(0, 25)) for _ in range(100)]
    pairs = [
        (a, b)
        for a, subset in enumerate(subsets)
        for b, superset in enumerate(supersets)
        if subset
    ]
    expected = [(a, b) for a, b in pairs if set(subsets[a]) <= set(supersets[b])]
    result_df = containment_join(*make_join_inputs(cluster_like, subsets, supersets))
    assert_rows_equal(result_df.select("part_id", "whole_id"), expected)


def test_elements_common_to_all_sets_add_no_candidate_pairs(spark, monkeypatch):
    original_join = containment.block_join
    monkeypatch.setattr(
        containment,
        "block_join",
        lambda left, right, on, _: original_join(left, right, on),
    )
    sets = [
        ["van", "der", f"a{number % 40}", f"b{number // 40}"] for number in range(1600)
    ]
    assert containment_join(*make_join_inputs(spark, sets, sets)).count() == len(sets)


def test_join_input_excludes_url_and_duplicates_searches_only_for_long_names(
    spark, monkeypatch
):
    original_join = containment.block_join
    left_dfs = []
    monkeypatch.setattr(
        containment,
        "block_join",
        lambda *args: left_dfs.append(args[0].rows) or original_join(*args),
    )
    long_name = " ".join(
        f"w{number}" for number in range(containment.MAX_PAIRED_MEMBERS + 1)
    )
    names_df = get_distinct_names(
        roster(spark, "Ana Bel", "Ana Bel", long_name, "", None)
    )
    urls = [*map(search_url, ["bel ana", "w3 w1", "ana w1", "ana zed", ""]), None]

    result_df = find_captured_orderings(
        names_df, spark.createDataFrame(pa.table({"url": urls})), SITE
    )
    assert_rows_equal(
        result_df.select("nom", "url"), [("Ana Bel", urls[0]), (long_name, urls[1])]
    )
    assert "url" not in left_dfs[0].columns
    expected_texts = ["bel ana", "ana w1", "w3 w1", "w3 w1"]
    assert_rows_equal(
        left_dfs[0].select("variant_text"), [(text,) for text in expected_texts]
    )


def test_captured_orderings_match_full_expansion_in_order(spark):
    raw_names = [
        " ".join(TOKENS[:8]),
        "Ana Bel Ana Cor Bel Ana",
        "-Bél  Ana\tCor-",
        "Cor Ana",
        "Bel",
    ]
    names_df = get_distinct_names(roster(spark, *raw_names))
    expanded_df = build_search_requests(names_df, replace(SITE, max_expanded_tokens=8))
    requests = sorted(collect_rows(expanded_df.select("nom", "variant_pos", "url")))
    rng = random.Random(1)
    urls = {
        url for name, _, url in requests if name != raw_names[0] or rng.random() < 0.02
    }
    edge_case_queries = ["ana ana ana ana", "ana  bel", " ana", "Ana", "ana zed", ""]
    urls |= {
        *map(search_url, edge_case_queries),
        search_url("ana") + "+bel",
        f"{SITE_ROOT}/ana",
    }

    result_df = find_captured_orderings(
        names_df, spark.createDataFrame(pa.table({"url": list(urls)})), SITE
    )
    requests_by_name = group(
        (row for row in requests if row[2] in urls), lambda row: row[0]
    )
    expected = [
        (name, position, row[2])
        for name in requests_by_name
        for position, row in enumerate(requests_by_name[name])
    ]
    assert_rows_equal(result_df.select("nom", "variant_pos", "url"), expected)


def test_extracts_search_text_only_from_canonical_urls(spark):
    urls = [
        search_url("é b/c"),
        *(search_url("") + suffix for suffix in ("a+b", "%c3%a9", "%FF", "%")),
    ]
    assert evaluate(spark, SITE.searched_text, [*urls, "a"]) == ["é b/c", *[None] * 5]


@pytest.mark.parametrize("every_ordering, matched", [(False, 0), (True, 1)])
def test_twelve_token_name_matches_five_token_search_only_with_every_ordering(
    spark, tmp_path, every_ordering, matched
):
    page = search_page(("Lou Kim Ana", "/p/1", "2 mio. €"))
    searches = [{"url": search_url("lou ana fan kim bel"), "html": page}]
    profiles = [{"url": f"{SITE_ROOT}/p/1", "html": profile_page("1 mai 1990", None)}]
    page_dfs = table(spark, "search_pages", searches), table(
        spark, "profile_pages", profiles
    )
    site = replace(SITE, every_ordering=every_ordering)
    run_config = Run(str(tmp_path), NOON)
    metrics = enrich_from_pages(
        roster(spark, " ".join(TOKENS)), *page_dfs, site, run_config
    ).figures
    assert (metrics["matched"], metrics["reduced_names"]) == (matched, 1 - matched)
