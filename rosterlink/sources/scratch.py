"""Checkpoints and scratch storage for intermediate results, shared by all executors."""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from rosterlink.sources.filesystem import is_single_machine, warn_if_machine_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)
_BYTES_PER_FIELD = 16
_BYTES_PER_TASK = 8 * 1024 * 1024


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which is also put to use for checkpoints.

    Where it is unset, a local session gets a temporary folder until the program ends. A cluster
    does not: files on one machine would be out of the others' reach and lost with it.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="rosterlink-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        scratch_dir = temp_dir.name
    warn_if_machine_local(spark, scratch_dir)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage with a checkpoint that survives executor loss."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize `df` and compute the named SQL aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [expr(sql).alias(name) for name, sql in aggregates.items()]
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    metrics = observation.get
    return materialized_df, {name: metrics[name] for name in aggregates}


def materialize_with_counts(
    df: DataFrame, **conditions: str
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize `df` and count the rows matching each SQL condition in the same pass."""
    count_exprs = {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    return materialize_with_metrics(df, **count_exprs)


def _coalesce_partitions(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.coalesce(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
    )


def materialize_and_coalesce(
    df: DataFrame, rows_per_task: int = 100_000
) -> tuple[DataFrame, int]:
    """Materialize `df`, coalesce it based on its row count, and return it with that count.

    A checkpoint keeps the upstream partitioning, however few rows remain. Row order may change.
    """
    materialized_df, counts = materialize_with_counts(df, rows="true")
    return (
        _coalesce_partitions(materialized_df, counts["rows"] // rows_per_task),
        counts["rows"],
    )


def materialize_sized(df: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """Materialize `df` and estimate the in-memory size of `columns` in bytes.

    If no columns are given, measure entire rows and coalesce the result based on that size.
    """
    fields = [df.schema[column] for column in columns] or df.schema.fields
    size_exprs = [str(_BYTES_PER_FIELD * (len(fields) + 1))] + [
        f"coalesce(octet_length(string(`{field.name}`)), 0L)"
        for field in fields
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    materialized_df, metrics = materialize_with_metrics(
        df, size=f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    )
    size = metrics["size"]
    return (
        materialized_df
        if columns
        else _coalesce_partitions(materialized_df, size // _BYTES_PER_TASK)
    ), size
