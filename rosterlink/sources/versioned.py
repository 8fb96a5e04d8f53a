"""A versioned Parquet table that stays readable during writes.

Each change is a regular Parquet write to a new numbered directory, and is committed only once Spark
writes its `_SUCCESS` marker. Interrupted writes are therefore invisible, and nothing is ever deleted
or rewritten in place. Each table supports only one writer at a time.

Recent deltas are compacted together. An older version is rewritten only once the combined size of
the later versions reaches its own, so each row is rewritten a logarithmic number of times.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from rosterlink.sources.filesystem import list_child_names, exists, get_folder_size
from rosterlink.sources.layout import PartitionLayout, DataFrameFilter
from rosterlink.sources.scratch import materialize_and_coalesce

# Above this many versions, the recent ones are compacted to keep reads cheap.
MAX_UNMERGED_VERSIONS = 8

_MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_VERSION_NAME_PATTERN = re.compile(r"(\d{8})-(whole|delta|batch-\d+|since-\d+)")


@dataclass(frozen=True)
class _Version:
    number: int
    kind: str
    path: str

    @property
    def first_covered(self) -> int:
        """The lowest version number that this version covers."""
        if self.kind.startswith("since-"):
            return int(self.kind.removeprefix("since-"))
        return 0 if self.kind == "whole" else self.number


class VersionedTable:
    """A versioned table at `path` that supports upserts if it has a `key`, and appends otherwise.

    `lookup` and `since` require a `layout`. If the table has a key, the layout must hash a subset
    of the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        layout: PartitionLayout | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = tuple(key)
        self.layout = layout

    def exists(self) -> bool:
        return bool(self._current())

    def read(self) -> DataFrame:
        """Return the latest committed snapshot, or an empty DataFrame if there is none."""
        return self._merged(self._current())

    def lookup(self, values: DataFrame) -> DataFrame:
        """Return rows matching `values`; `PartitionLayout.matching` prunes most other data."""
        return self._merged(self._current(), self.layout.matching(values))

    def since(self, start_time: Column) -> DataFrame:
        """Return rows dated at or after `start_time`, pruning most other data from the scan."""
        versions = self._current()
        time_filter = self.layout.since(start_time)
        if len(versions) <= 1:
            return self._merged(versions, time_filter)
        # A row in the time range may have been superseded by one with an earlier date.
        return self._merged(
            versions,
            time_filter,
            self.layout.matching(self._stacked(versions, time_filter)),
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from `read`."""
        self._write(rows, "whole")

    def append(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Append rows and return them as written. Idempotent for a given streaming `batch_id`."""
        if batch_id is None:
            return self._add(rows, "delta")
        kind = f"batch-{batch_id}"
        committed = [
            version
            for version in self._all()
            if version.kind == kind and self._finished(version)
        ]
        return self._merged(committed) if committed else self._add(rows, kind)

    def upsert(self, rows: DataFrame, count: int | None = None) -> DataFrame:
        """Upsert rows, replacing all existing rows with the same keys, and return them as written.

        Pass the row `count`, if known, to avoid an extra pass over the data.
        """
        return self._add(rows, "delta", count)

    def compact(self) -> None:
        """Rewrite the table as a single version, making all earlier versions obsolete."""
        self.replace(self.read())

    def obsolete_folders(self) -> list[str]:
        """Return superseded and abandoned version paths for a retention policy to remove."""
        current = self._current()
        latest_number = max((version.number for version in current), default=0)
        return [
            version.path
            for version in self._all()
            if version.number < latest_number and version not in current
        ]

    def _all(self) -> list[_Version]:
        matches = map(
            _VERSION_NAME_PATTERN.fullmatch, list_child_names(self.spark, self.path)
        )
        return [
            _Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def _finished(self, version: _Version) -> bool:
        return exists(self.spark, f"{version.path}/_SUCCESS")

    def _current(self) -> list[_Version]:
        """Return the committed versions not covered by a later version, oldest first."""
        current = []
        for version in reversed(self._all()):
            is_covered = current and version.number >= current[-1].first_covered
            if not is_covered and self._finished(version):
                current.append(version)
        return current[::-1]

    def _stacked(
        self, versions: Sequence[_Version], row_filter: DataFrameFilter | None
    ) -> DataFrame:
        def read_version(version: _Version) -> DataFrame:
            if row_filter:
                df = row_filter(self.layout.scan(self.spark, version.path, self.schema))
            else:
                df = self.spark.read.schema(self.schema).parquet(version.path)
            return df.select(*self.schema.names, lit(version.number).alias("_version"))

        return reduce(DataFrame.union, map(read_version, versions))

    def _merged(
        self,
        versions: Sequence[_Version],
        row_filter: DataFrameFilter | None = None,
        update_filter: DataFrameFilter | None = None,
    ) -> DataFrame:
        """Merge the versions' rows matching `row_filter`, dropping those superseded by updates.

        Updates are selected by `update_filter`, which defaults to `row_filter`. Only their keys are
        joined, so the base data is not shuffled when there are few updates.
        """
        if not versions:
            return self.spark.read.schema(self.schema).parquet()
        df = self._stacked(versions, row_filter)
        if self.key and len(versions) > 1:
            updates_df = self._stacked(versions[1:], update_filter or row_filter).alias(
                "later"
            )
            key_condition = " AND ".join(
                f"later.{name} <=> stored.{name}" for name in self.key
            )
            join_condition = expr(
                f"{key_condition} AND later._version > stored._version"
            )
            df = df.alias("stored").join(updates_df, join_condition, "left_anti")
        return df.drop("_version")

    def _add(self, rows: DataFrame, kind: str, count: int | None = None) -> DataFrame:
        written_df = self._write(rows, kind, count)
        versions = self._current()
        if len(versions) > MAX_UNMERGED_VERSIONS:
            sizes = [get_folder_size(self.spark, version.path) for version in versions]
            candidate_indices = [
                i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
            ]
            if candidate_indices:
                to_compact = versions[candidate_indices[0] :]
                self._write(
                    self._merged(to_compact), f"since-{to_compact[0].first_covered}"
                )
        return written_df

    def _write(self, rows: DataFrame, kind: str, count: int | None = None) -> DataFrame:
        next_number = max((version.number for version in self._all()), default=0) + 1
        version = _Version(next_number, kind, f"{self.path}/{next_number:08d}-{kind}")
        rows = rows.select(*self.schema.names)
        is_delta = version.first_covered == next_number
        if self.layout and count is None:
            # Stored rows are cheap to count, but a delta must not be computed twice.
            rows, count = (
                materialize_and_coalesce(rows) if is_delta else (rows, rows.count())
            )
        if self.layout:
            writer = self.layout.writer(rows, count)
        else:
            writer = (rows if is_delta else rows.hint("rebalance")).write
        writer.option(_MARK_SUCCESS_SETTING, True).parquet(version.path)
        return self._merged([version])
