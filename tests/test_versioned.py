from pathlib import Path
from types import SimpleNamespace

import pytest

from rosterlink.sources import filesystem, layout, versioned
from rosterlink.sources.layout import PartitionLayout
from rosterlink.sources.scratch import get_scratch_root
from rosterlink.sources.versioned import VersionedTable
from tests.support import (
    assert_rows_equal,
    fail_on_read,
    get_query_plan,
    collect_plan_metrics,
)


@pytest.fixture
def pairs(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS t(key, value)"
    ).coalesce(1)


def test_new_table_is_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "new"), "key int, value int")
    assert not table.exists()
    assert table.read().columns == ["key", "value"] and table.read().isEmpty()


def test_append_is_idempotent_per_batch_id(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), "key int, value int")
    table.append(pairs("(1, 1), (1, 1)"), batch_id=1)
    table.append(pairs("(2, 2)"), batch_id=11)
    assert_rows_equal(table.append(pairs("(9, 9)"), batch_id=1), [(1, 1), (1, 1)])
    assert_rows_equal(table.read(), [(1, 1), (1, 1), (2, 2)])


def test_upserts_replace_all_rows_per_key_and_are_compacted(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_UNMERGED_VERSIONS", 2)
    table = VersionedTable(spark, str(tmp_path), "key int, value int", key=["key"])
    table.upsert(pairs("(1, 1), (1, 2), (2, 1), (2, 2)"))
    table.upsert(pairs("(1, 3)"))
    snapshot_df = table.read()
    assert table.obsolete_folders() == []
    table.upsert(pairs("(3, 1)"))
    assert_rows_equal(table.read(), [(1, 3), (2, 1), (2, 2), (3, 1)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert len(table.obsolete_folders()) == 3
    assert_rows_equal(snapshot_df, [(1, 3), (2, 1), (2, 2)])


def test_small_upserts_do_not_rewrite_base_files(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), "key int, value int", key=["key"])
    table.replace(spark.range(50_000).selectExpr("int(id) AS key", "hash(id) AS value"))
    base_files = set(table.read().inputFiles())
    for batch in range(20):
        table.upsert(pairs(f"({batch % 15}, {batch})"))
    current_files = set(table.read().inputFiles())
    assert (
        base_files < current_files
        and len(current_files - base_files) <= versioned.MAX_UNMERGED_VERSIONS
    )
    assert spark.read.parquet(f"{tmp_path}/*").count() < 50_100
    assert_rows_equal(
        table.read().where("key < 15"), [(batch % 15, batch) for batch in range(5, 20)]
    )


@pytest.mark.parametrize("pushed, step", [(10, "In(_hash"), (1, "LeftSemi")])
def test_lookup_filters_before_shuffle(
    spark, tmp_path, pairs, monkeypatch, pushed, step
):
    monkeypatch.setattr(layout, "MAX_PUSHED_VALUES", pushed)
    table = VersionedTable(
        spark, str(tmp_path), "key int, value int", ["key"], PartitionLayout(["key"])
    )
    table.replace(pairs("(1, 1), (2, 1), (3, 1), (NULL, 1)"))
    table.upsert(pairs("(1, 2), (3, 2)"))
    result_df = table.lookup(pairs("(1, 0), (NULL, 0), (9, 0)"))
    assert (
        step in get_query_plan(result_df)
        and collect_plan_metrics(result_df).rows_shuffled == 0
    )
    assert_rows_equal(result_df, [(1, 2), (None, 1)])


def test_lookup_includes_versions_without_partition_layout(spark, tmp_path, pairs):
    table_args = spark, str(tmp_path), "key int, value int", ["key"]
    VersionedTable(*table_args).replace(pairs("(1, 1), (2, 1), (3, 1)"))
    table = VersionedTable(*table_args, PartitionLayout(["key"]))
    table.upsert(pairs("(1, 2)"))
    table.upsert(pairs("(1, 3)").limit(0))
    assert_rows_equal(table.lookup(pairs("(1, 0), (2, 0)")), [(1, 2), (2, 1)])


def test_uncommitted_writes_are_not_visible(spark, tmp_path, pairs):
    table = VersionedTable(spark, str(tmp_path), "key int, value int")
    table.replace(pairs("(1, 1)"))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(fail_on_read(table.read()))
    # Simulate a job that crashes after writing its data files but before committing the version.
    (data_file,) = (tmp_path / "00000001-whole").glob("*.parquet")
    (tmp_path / "00000007-whole").mkdir()
    for name in ("a.parquet", "b.parquet"):
        (tmp_path / "00000007-whole" / name).write_bytes(data_file.read_bytes())
    assert_rows_equal(table.read(), [(1, 1)])
    table.replace(table.read().union(pairs("(2, 2)")))
    assert_rows_equal(table.read(), [(1, 1), (2, 2)])


def test_scratch_root_uses_session_checkpoint_dir(spark):
    assert get_scratch_root(spark) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_warns_about_local_scratch_path_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(filesystem, "is_single_machine", lambda _: False)
    with pytest.warns(UserWarning, match="every executor must mount"):
        get_scratch_root(spark)
