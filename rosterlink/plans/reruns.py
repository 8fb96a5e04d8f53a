"""Diff a job's output table against a previous version, and roll back a rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rosterlink.operators.frames import aggregate, quoted
from rosterlink.plans.delivery import JobResult, finish_job
from rosterlink.sources.replacement import restore_version, list_archived_versions
from rosterlink.sources.tables import read_parquet, write_table


def diff_rows(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between tables, with copies_before and copies_now.

    Columns are matched by name, missing columns are null, and nulls compare equal. Duplicates are
    partially aggregated before the only shuffle, so heavily duplicated rows do not cause skew.
    """
    combined = previous.withColumn("_is_now", lit(False)).unionByName(
        current.withColumn("_is_now", lit(True)), allowMissingColumns=True
    )
    columns = [quoted(column) for column in combined.drop("_is_now").columns]
    count_exprs = {
        "copies_before": "count_if(NOT _is_now)",
        "copies_now": "count_if(_is_now)",
    }
    return aggregate(combined, columns, **count_exprs).where(
        "copies_before <> copies_now"
    )


def _get_previous_version_path(
    spark: SparkSession, path: str, versions_back: int
) -> str:
    versions = list_archived_versions(spark, path)
    if not 1 <= versions_back <= len(versions):
        raise FileNotFoundError(
            f"Cannot go {versions_back} back: {path} has {len(versions)} old version(s)"
        )
    return versions[-versions_back]


def compare_with_previous_version(
    spark: SparkSession, output: str, name: str, versions_back: int = 1
) -> JobResult:
    """Write `diff_rows` for the Parquet table `<output>/<name>` to `<output>/<name>_changes`.

    `versions_back` selects the archived version to compare against; 1 is the most recent.
    """
    path = f"{output}/{name}"
    changes_path = f"{output}/{name}_changes"
    previous_path = _get_previous_version_path(spark, path, versions_back)
    write_table(
        diff_rows(read_parquet(spark, previous_path), read_parquet(spark, path)),
        changes_path,
    )
    changes = read_parquet(spark, changes_path)
    totals = aggregate(
        changes,
        [],
        rows_added="coalesce(sum(greatest(copies_now - copies_before, 0)), 0)",
        rows_removed="coalesce(sum(greatest(copies_before - copies_now, 0)), 0)",
    )
    return finish_job("comparison", output, changes, totals.first().asDict())


def restore_previous_version(
    spark: SparkSession, output: str, name: str, versions_back: int = 1
) -> None:
    """Restore a previous version of `<output>/<name>`, regardless of its file format.

    The current version is archived as usual, so a second restore undoes the first.
    """
    path = f"{output}/{name}"
    restore_version(spark, _get_previous_version_path(spark, path, versions_back), path)
