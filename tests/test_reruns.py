"""Tests for diffing and restoring archived output versions. Crashes are simulated."""

import json
from collections import Counter

import pytest

from rosterlink.cli import main
from rosterlink.plans.delivery import export_workbooks
from rosterlink.plans.reruns import diff_rows, restore_previous_version
from rosterlink.sources.replacement import SUPERSEDED_SETTING, list_archived_versions
from rosterlink.sources.tables import read_parquet, write_table
from tests.support import assert_rows_equal, collect_plan_metrics
from tests.test_replacement import (
    SimulatedCrash,
    reports,
    crash_at_rename,
    read_workbook_values,
)


def test_diff_returns_multiset_difference(spark):
    old_rows = [("a", "?"), ("a", "?"), ("b", None), (None, None), ("c", "")]
    new_rows = [("a", "?"), ("b", None), (None, None), (None, None), ("c", None)]
    old_df, new_df = (
        spark.createDataFrame(rows, ["NOM", "FIN-CONTRAT"])
        for rows in (old_rows, new_rows)
    )
    old_counts = Counter(old_rows)
    new_counts = Counter(new_rows)
    expected = [
        (*row, old_counts[row], new_counts[row])
        for row in old_counts | new_counts
        if old_counts[row] != new_counts[row]
    ]
    assert_rows_equal(diff_rows(old_df, new_df.select("FIN-CONTRAT", "NOM")), expected)
    assert diff_rows(
        old_df, old_df.selectExpr("*", "string(NULL) AS `new.column`")
    ).isEmpty()


def test_diff_aggregates_duplicates_before_shuffle(spark):
    dfs = (spark.range(row_count, numPartitions=4) for row_count in (50_000, 50_001))
    old_df, new_df = (df.selectExpr("id % 2 AS odd") for df in dfs)
    assert_rows_equal(diff_rows(old_df, new_df), [(0, 25_000, 25_001)])
    assert collect_plan_metrics(diff_rows(old_df, new_df)).rows_shuffled <= 16


def test_cli_compares_and_restores_versions(spark, tmp_path, capsys):
    def run_cli(command, *options):
        main([command, "--output", str(tmp_path), "--name", "report", *options])
        return json.loads(capsys.readouterr().out or "null")

    for start, end in ((0, 1), (0, 5), (2, 6)):
        write_table(spark.range(start, end), f"{tmp_path}/report")
        write_table(spark.range(100), f"{tmp_path}/report-2")
    assert run_cli("compare") == {"rows_added": 1, "rows_removed": 2}
    changes_df = read_parquet(spark, f"{tmp_path}/report_changes")
    assert_rows_equal(changes_df, [(0, 1, 0), (1, 1, 0), (5, 0, 1)])
    for options, expected_count in (((), 5), ((), 4), (("--back", "2"), 1)):
        run_cli("restore", *options)
        assert spark.read.parquet(f"{tmp_path}/report").count() == expected_count
    archived_versions = list_archived_versions(spark, f"{tmp_path}/report")
    assert [spark.read.parquet(version).count() for version in archived_versions] == [
        5,
        4,
    ]
    with pytest.raises(SystemExit):
        run_cli("restore", "--back", "3")


def test_outputs_with_same_name_do_not_collide_in_shared_archive(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SUPERSEDED_SETTING, f"{tmp_path}/ours/_superseded")
    for output_dir, row_count in (
        ("ours", 1),
        ("ours", 2),
        ("theirs", 10),
        ("theirs", 20),
    ):
        write_table(session.range(row_count), f"{tmp_path}/{output_dir}/report")
    for output_dir, row_count in (("ours", 1), ("theirs", 10)):
        restore_previous_version(session, f"{tmp_path}/{output_dir}", "report")
        assert (
            spark.read.parquet(f"{tmp_path}/{output_dir}/report").count() == row_count
        )


@pytest.mark.parametrize("renames, value", [(0, "new"), (1, "new"), (2, "old")])
def test_restore_crash_at_any_rename_loses_no_data(spark, tmp_path, renames, value):
    for exported_value in ("old", "new"):
        export_workbooks(reports(spark, exported_value), str(tmp_path))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_at_rename(patch, renames)
        restore_previous_version(spark, str(tmp_path), "workbooks")
    assert_rows_equal(read_workbook_values(tmp_path), [("a", value)])
    assert len(list(tmp_path.rglob("*.xlsx"))) == 2
