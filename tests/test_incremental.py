"""Test that incremental updates read and write only a small fraction of a large table."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, lit, timestamp_seconds

from rosterlink.operators.results import classify_stored_results
from rosterlink.plans import consolidation, enrichment, store
from rosterlink.plans.enrichment import Run
from rosterlink.sources.layout import MAX_BUCKETS, compute_bucket_count
from tests.builders import NOON, catalog, roster, table
from tests.support import (
    assert_rows_equal,
    get_query_plan,
    collect_rows,
    collect_plan_metrics,
)

STORED_ROW_COUNT = 200_000


def get_parquet_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def count_parquet_rows(paths):
    return sum(pq.read_metadata(path).num_rows for path in paths)


def results(spark):
    """Generate one result per minute, going back about five months from NOON."""
    return spark.range(STORED_ROW_COUNT).select(
        format_string("Joueur %d", "id").alias("input_name"),
        lit("Ancien").alias("matched_name"),
        lit(1.0).alias("market_value"),
        *(
            lit("").alias(name)
            for name in ("player_status", "contract_end", "birth_date")
        ),
        *(lit(None).cast("string").alias(name) for name in ("review", "error_text")),
        timestamp_seconds(int(NOON.timestamp()) - 60 * col("id")).alias("resolved_at"),
    )


def report_rows(
    spark, start, end, run_date_expr="format_string('01/%02d/2024', id % 10 + 1)"
):
    return spark.range(start, end).selectExpr(
        *("'a.xlsx' AS source_file", "id AS row_index", "'Joueur ' || id AS nom"),
        *(
            "string(NULL) AS dob",
            f"{run_date_expr} AS run_date",
            "'1' AS valeur",
            "'' AS nom2",
        ),
    )


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("history"))
    consolidation.merge_load(report_rows(spark, 0, STORED_ROW_COUNT), output_dir, 1)
    return output_dir


def test_bucket_count_scales_with_row_count():
    bucket_counts = [
        compute_bucket_count(num_rows) for num_rows in (0, 10, 10**6, 10**9, 10**15)
    ]
    assert bucket_counts == [1, 1, 16, 512, MAX_BUCKETS]


def test_small_upsert_writes_only_changed_rows(spark, tmp_path):
    result_store = store.result_store(spark, str(tmp_path))
    store.initialize_store(result_store, results(spark))
    before = get_parquet_mtimes(tmp_path)
    names = [f"Joueur {i}" for i in range(STORED_ROW_COUNT - 5, STORED_ROW_COUNT + 5)]
    log_df = table(
        spark,
        "result_log",
        [{"input_name": name, "matched_name": "-"} for name in names],
    )
    merged_df = store.merge_log(log_df, str(tmp_path))

    after = get_parquet_mtimes(tmp_path)
    assert (
        before.items() <= after.items()
        and count_parquet_rows(after.keys() - before.keys()) == 10
    )
    expected_counts = [
        ("Ancien", "kept", STORED_ROW_COUNT - 5),
        ("-", "replaced", 5),
        ("-", "inserted", 5),
    ]
    assert_rows_equal(
        merged_df.groupBy("matched_name", "merge_action").count(), expected_counts
    )
    assert collect_plan_metrics(merged_df).rows_shuffled == 0

    point_lookup_df = result_store.lookup(log_df.limit(1))
    assert [row.matched_name for row in point_lookup_df.collect()] == ["-"]
    metrics = collect_plan_metrics(point_lookup_df)
    assert (
        metrics.files_read <= len(before) / compute_bucket_count(STORED_ROW_COUNT) + 2
    )
    assert metrics.rows_read < STORED_ROW_COUNT / 25


def test_result_reuse_does_not_shuffle_or_rewrite_stale_rows(spark, tmp_path):
    result_store = store.result_store(spark, str(tmp_path))
    store.initialize_store(result_store, results(spark))
    stale_row = {"input_name": "Joueur 3", "resolved_at": NOON - timedelta(days=400)}
    store.merge_log(table(spark, "result_log", [stale_row]), str(tmp_path))
    before = get_parquet_mtimes(tmp_path / "store")

    fresh_df = store.read_fresh_results(result_store, NOON).select("input_name")
    assert_rows_equal(fresh_df, [(f"Joueur {i}",) for i in range(61) if i != 3])
    metrics = collect_plan_metrics(fresh_df)
    assert metrics.files_read < len(before) / 4
    assert metrics.rows_read < STORED_ROW_COUNT / 15 and metrics.rows_shuffled <= 62

    roster_df = roster(spark, "Joueur 2", "Joueur 3", "Joueur 61")
    catalog_df = catalog(spark, "Joueur 61")
    config = Run(str(tmp_path), NOON, threshold=100)
    report_df = enrichment.enrich_incrementally(
        roster_df, catalog_df, None, config
    ).rows
    expected = [("Ancien", True), ("Joueur 3", False), ("Joueur 61", False)]
    assert_rows_equal(report_df.select("nom", "from_store"), expected)
    after = get_parquet_mtimes(tmp_path / "store")
    assert (
        before.items() <= after.items()
        and count_parquet_rows(after.keys() - before.keys()) == 2
    )
    assert result_store.read().count() == STORED_ROW_COUNT


def test_upserts_only_fresh_input_results_into_existing_store(spark, tmp_path):
    def make_results(**ages_days):
        rows = [
            {"input_name": name, "resolved_at": NOON - timedelta(age)}
            for name, age in ages_days.items()
        ]
        return table(spark, "result_store", rows)

    result_store = store.result_store(spark, str(tmp_path))
    store.initialize_store(result_store, make_results(a=5, b=0))
    inputs = roster(spark), catalog(spark), make_results(a=0, b=9, c=0)
    enrichment.enrich_incrementally(*inputs, Run(str(tmp_path), NOON))
    assert_rows_equal(result_store.read(), collect_rows(make_results(a=0, b=0, c=0)))


def test_shuffles_only_results_for_requested_names(cluster_like):
    roster_df = roster(cluster_like, "Joueur 1", "Joueur 99", "?")
    classified_df = classify_stored_results(roster_df, results(cluster_like), NOON)
    assert_rows_equal(
        classified_df.select("store_state"), [("fresh",), ("stale",), ("missing",)]
    )
    assert collect_plan_metrics(classified_df).rows_shuffled < 20


def test_small_load_prunes_history_scan_and_avoids_shuffle(spark, history):
    load_df = report_rows(spark, STORED_ROW_COUNT - 3, STORED_ROW_COUNT + 2)
    new_rows_df = consolidation.find_new_rows(
        consolidation.get_loads_table(spark, history), load_df
    )
    assert_rows_equal(
        new_rows_df.select("row_index"), [(STORED_ROW_COUNT,), (STORED_ROW_COUNT + 1,)]
    )
    assert not re.search(r"\bExchange", get_query_plan(new_rows_df))
    metrics = collect_plan_metrics(new_rows_df)
    assert metrics.files_read < len(get_parquet_mtimes(history)) / 3
    assert metrics.rows_read < STORED_ROW_COUNT / 25 and metrics.rows_shuffled == 0


def test_large_load_prunes_by_month_and_semi_joins_before_shuffle(
    cluster_like, history
):
    load_df = report_rows(cluster_like, 0, 20_000, "'01/03/2024'")
    new_rows_df = consolidation.find_new_rows(
        consolidation.get_loads_table(cluster_like, history), load_df
    )
    assert new_rows_df.count() == 18_000
    metrics = collect_plan_metrics(new_rows_df)
    assert metrics.rows_read == STORED_ROW_COUNT / 10
    assert (
        "LeftSemi"
        in get_query_plan(new_rows_df)
        .partition("FileScan")[0]
        .rpartition("Exchange hash")[2]
    )
