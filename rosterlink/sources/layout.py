"""Parquet layout optimized for partition pruning and data skipping.

Rows are partitioned by key hash and by month, which lets Spark prune whole partitions. Within
files, a Bloom filter on the hash enables row group skipping, and the sort order enables page
skipping. The bucket count is encoded in the partition column's name, so each write can choose its
own.
"""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    month,
    xxhash64,
    year,
)
from pyspark.sql.types import StructType

from rosterlink.functions.dates import utc_day
from rosterlink.operators.frames import compute_once
from rosterlink.operators.joins import semi_join, materialize_with_size

# Lookups of up to this many values are pushed down to the Parquet reader.
MAX_PUSHED_VALUES = 5_000
MAX_BUCKETS = 2**14

DataFrameFilter = Callable[[DataFrame], DataFrame]

_BUCKET_PREFIX = "bucket_of_"
_SINGLE_BUCKET_ROWS = 4_000
_ROWS_PER_ROW_GROUP = 100_000
_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": _ROWS_PER_ROW_GROUP,
    "parquet.page.row.count.limit": 2_000,
    "parquet.bloom.filter.enabled#_hash": True,
    "parquet.bloom.filter.fpp#_hash": 0.0001,
}


def compute_bucket_count(rows: int) -> int:
    """Return a power-of-two bucket count; both count and bucket size scale with sqrt(rows)."""
    return min(
        2 ** round(math.log2(max(rows / _SINGLE_BUCKET_ROWS, 1)) / 2), MAX_BUCKETS
    )


def _to_year_month(date: Column) -> Column:
    """Convert a date to a yyyyMM integer such as 202501, or 0 if the date is null."""
    return coalesce(year(date) * 100 + month(date), lit(0))


def _build_in_predicate(column: str, numbers: Collection[int], suffix: str = "") -> str:
    literals = ", ".join(f"{number}{suffix}" for number in sorted(numbers))
    return f"{column} IN ({literals})" if numbers else "false"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by the `hashed` key and an optional `dated` column converted by `as_date`."""

    hashed: Sequence[str]
    dated: str | None = None
    as_date: Callable[[Column], Column] = utc_day

    def _placed(self, rows: DataFrame, buckets: int) -> DataFrame:
        hashed_df = rows.withColumn("_hash", xxhash64(*self.hashed))
        hashed_df = hashed_df.withColumn(
            f"{_BUCKET_PREFIX}{buckets}", expr(f"int(pmod(_hash, {buckets}))")
        )
        if self.dated not in rows.columns:
            return hashed_df
        with_date_df = compute_once(hashed_df, _date=self.as_date(col(self.dated)))
        return with_date_df.withColumn("month", _to_year_month(col("_date"))).drop(
            "_date"
        )

    def writer(self, rows: DataFrame, count: int) -> DataFrameWriter:
        """Return a writer that applies this layout; `count` is the approximate row count."""
        buckets = compute_bucket_count(count)
        partition_cols = [f"{_BUCKET_PREFIX}{buckets}"] + (
            ["month"] if self.dated else []
        )
        # Sort by the date if it is not part of the key: unlike hashes, it is queried by range.
        sort_col = "_hash" if self.dated in (None, *self.hashed) else self.dated
        rebalanced_df = self._placed(rows, buckets).hint("rebalance", *partition_cols)
        rows_per_group = min(count // buckets + 1, _ROWS_PER_ROW_GROUP)
        return (
            rebalanced_df.sortWithinPartitions(*partition_cols, sort_col)
            .write.partitionBy(*partition_cols)
            .options(**_PARQUET_OPTIONS)
            .option("parquet.bloom.filter.expected.ndv#_hash", rows_per_group)
        )

    def scan(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read rows with their hash and partition columns. Plain Parquet counts as one bucket."""
        rows = spark.read.schema(StructType([*schema]).add("_hash", "long")).parquet(
            path
        )
        return self._placed(rows, 1) if rows.columns[-1] == "_hash" else rows

    def since(self, start_time: Column) -> DataFrameFilter:
        """Return a filter that restricts a `scan` to rows dated at or after `start_time`."""
        month_filter = col("month") >= _to_year_month(self.as_date(start_time))
        return lambda rows: rows.where(month_filter & (col(self.dated) >= start_time))

    def matching(self, values: DataFrame) -> DataFrameFilter:
        """Return a filter that restricts a `scan` to rows whose key hash matches one in `values`.

        Partitions are pruned for any number of values, and non-matching rows are not shuffled.
        """
        lookup_df = self._placed(values.select(*self.hashed), MAX_BUCKETS).drop(
            *self.hashed
        )
        filter_values, large_lookup = (
            lookup_df.limit(MAX_PUSHED_VALUES + 1).toArrow().to_pydict(),
            None,
        )
        if len(filter_values["_hash"]) > MAX_PUSHED_VALUES:
            large_lookup = materialize_with_size(lookup_df.distinct(), "_hash")
            partition_aggs = (
                collect_set(name).alias(name) for name in lookup_df.columns[1:]
            )
            filter_values = large_lookup.rows.agg(*partition_aggs).first().asDict()

        def apply_filter(rows: DataFrame) -> DataFrame:
            (bucket_col,) = (
                name for name in rows.columns if name.startswith(_BUCKET_PREFIX)
            )
            buckets = int(bucket_col.removeprefix(_BUCKET_PREFIX))
            fine_bucket_ids = filter_values[f"{_BUCKET_PREFIX}{MAX_BUCKETS}"]
            rows = rows.where(
                _build_in_predicate(
                    bucket_col, {bucket % buckets for bucket in fine_bucket_ids}
                )
            )
            if "month" in filter_values:
                rows = rows.where(
                    _build_in_predicate("month", set(filter_values["month"]))
                )
            if large_lookup is None:
                return rows.where(
                    _build_in_predicate("_hash", set(filter_values["_hash"]), "L")
                )
            return semi_join(rows, large_lookup, "_hash")

        return apply_filter
