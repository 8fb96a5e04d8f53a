"""Test that skew-aware operators return the same results as their standard equivalents."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rosterlink.operators.components import connected_components
from rosterlink.operators.joins import (
    Side,
    block_join,
    lookup_join,
    estimate_join_stats,
)
from rosterlink.operators.running import (
    with_row_number,
    with_previous_row,
    with_preceding_aggregate,
)
from tests.model.base import families, group
from tests.support import assert_rows_equal, get_query_plan, collect_rows


def make_skewed_df(spark, num_rows: int, id_col: str = "id"):
    """Build a DataFrame where 50% of rows have key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 97 END AS key"
    return spark.range(num_rows).selectExpr(key_expr, f"id AS {id_col}")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_distributes_hot_key_across_partitions(cluster_like, how):
    skewed_df = make_skewed_df(cluster_like, 6000)
    lookup_df = cluster_like.range(50).selectExpr(
        "id AS key", "explode(array(id, -1)) AS found"
    )
    joined_df = lookup_join(
        skewed_df, lookup_df, ["key"], ["id"], how, rows_per_task=100
    )
    assert_rows_equal(joined_df, collect_rows(skewed_df.join(lookup_df, "key", how)))
    key_partition_counts = Counter(
        collect_rows(joined_df.select("key", spark_partition_id()))
    )
    assert (
        max(count for (key, _), count in key_partition_counts.items() if key == 0)
        < 0.7 * 6000
    )


def test_broadcast_decision_uses_actual_size_not_estimate(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    df = session.range(10).toDF("key")
    for max_key, expected_strategy in (
        (10, "BroadcastHashJoin"),
        (10_000, "SortMergeJoin"),
    ):
        lookup_df = session.range(1).selectExpr(
            f"explode(sequence(id, {max_key})) AS key"
        )
        assert expected_strategy in get_query_plan(
            lookup_join(df, lookup_df, ["key"], ["key"])
        )


def test_block_join_splits_large_block_across_partitions(cluster_like):
    left = Side(make_skewed_df(cluster_like, 900, "a"), ["a"])
    right = Side(make_skewed_df(cluster_like, 700, "b"), ["b"])
    estimated_rows, (largest_block,) = estimate_join_stats(
        [left, right], ["key"], 50_000
    )
    assert estimated_rows == pytest.approx(1600, rel=0.3)
    assert largest_block.sizes == pytest.approx([450, 350], rel=0.5)
    joined_df = block_join(left, right, ["key"], "(a + b) % 7 = 0", min_tile_side=50)
    assert_rows_equal(
        joined_df,
        collect_rows(left.rows.join(right.rows, "key").where("(a + b) % 7 = 0")),
    )
    partition_sizes = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert max(partition_sizes.values()) < 0.6 * partition_sizes.total()


def test_running_totals_carry_across_partitions(cluster_like):
    skewed_df = make_skewed_df(cluster_like, 500)
    windowed_df = with_preceding_aggregate(
        skewed_df, ["key"], ["id"], F.sum, col("id"), "total"
    )
    windowed_df = with_previous_row(
        with_row_number(windowed_df, ["key"], ["id"], "place"), ["key"], ["id"], []
    )
    expected = []
    for key, group_rows in group(collect_rows(skewed_df), lambda row: row[0]).items():
        ids = sorted(row[1] for row in group_rows)
        expected += zip(
            [key] * len(ids), ids, [None, *accumulate(ids)], range(500), [None, *ids]
        )
    assert_rows_equal(
        windowed_df.select("key", "id", "total", "place", "previous.id"), expected
    )


@pytest.mark.parametrize("max_leftover_links", [0, 1000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, max_leftover_links
):
    chain = [f"c{i}" for i in random.Random(3).sample(range(150), 150)]
    edges = [*zip(chain, chain[1:]), *(("hub", f"s{i}") for i in range(150))]
    edges += [("alone", "alone"), ("x", "y"), ("y", "x"), ("x", "y")]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    components = group(
        collect_rows(connected_components(edges_df, max_leftover_links)),
        lambda row: row[1],
    )
    expected = families({node for edge in edges for node in edge}, edges)
    assert sum(map(len, components.values())) == len(expected)
    assert all(
        {node for node, _ in members} == expected[label]
        for label, members in components.items()
    )
