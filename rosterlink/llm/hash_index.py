"""An extendible hash index of texts on shared storage (Fagin et al., 1979).

The leading bits of a text's key select a directory slot, which points to a bucket whose texts are
stored in one page file. The directory is stored as a table of buckets. Spark partitions entries and
buckets by key range, with one owner task per range. Each task reads only the pages it needs,
resolves key collisions by chaining and byte comparison, and splits buckets that overflow. Its
directory shard doubles when a bucket's depth exceeds the directory depth.

Pages are immutable. Tasks write new pages under unique names, and these become visible only when
the batch's directory is published, so a failed or retried task leaves at worst an orphaned file.
"""

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, when
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.texts import release_freed_memory
from rosterlink.operators.frames import aggregate
from rosterlink.sources.filesystem import in_task
from rosterlink.sources.scratch import materialize_with_counts
from rosterlink.sources.tables import write_with_counts

KEY_BITS = 62
PAGE_BYTES = 16 * 1024 * 1024

_PAGES_PER_OWNER = 2
_BUCKETS_PER_OWNER = 4096
# A task holds one page in memory at a time, so above this limit each just processes more pages.
_MAX_OWNERS = 2**16
_BYTES_PER_ENTRY = 200
_DIRECTORY_SCHEMA = pa.schema(
    {"prefix": pa.int64(), "depth": pa.int32(), "page": pa.string()}
)
_MANIFEST_SCHEMA = pa.schema({"table": pa.string(), "buckets": pa.int64()})
_PAGE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "body": pa.binary(),
        "keep_id": pa.int64(),
        "copies": pa.int64(),
    }
)
# Task output: one deduplication result per entry, plus one row per bucket in the task's key range.
_REPORT_SCHEMA = pa.schema(
    {
        "token": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "wins": pa.bool_(),
        "bucket": pa.struct(_DIRECTORY_SCHEMA),
        "fills_idle_shard": pa.bool_(),
    }
)


def _as_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def _as_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


class Bucket(NamedTuple):
    """Keys whose first `depth` bits equal `prefix`. Split buckets share a page until written to."""

    prefix: int
    depth: int
    page: str | None


class Directory:
    """A hash directory for keys that share their first `shard_bits` bits (all keys by default).

    The first `depth` bits select a slot. A bucket with a lower depth spans consecutive slots.
    """

    def __init__(self, buckets: Iterable[Bucket], shard_bits: int = 0):
        self.depth = shard_bits
        self._slots = np.empty(1, object)
        for bucket in buckets:
            self._point_at(bucket)

    def _point_at(self, bucket: Bucket) -> None:
        while self.depth < bucket.depth:
            self.depth, self._slots = self.depth + 1, np.repeat(self._slots, 2)
        num_slots = 1 << self.depth - bucket.depth
        first_slot = bucket.prefix * num_slots % len(self._slots)
        self._slots[first_slot : first_slot + num_slots].fill(bucket)

    def lookup(self, key: int) -> Bucket:
        return self._slots[(key >> KEY_BITS - self.depth) % len(self._slots)]

    def install(self, bucket: Bucket) -> None:
        """Split the enclosing bucket down to `bucket.depth` and replace the matching part."""
        parent = self.lookup(bucket.prefix << KEY_BITS - bucket.depth)
        for depth in range(parent.depth + 1, bucket.depth + 1):
            self._point_at(
                Bucket(bucket.prefix >> bucket.depth - depth ^ 1, depth, parent.page)
            )
        self._point_at(bucket)

    def buckets(self) -> list[Bucket]:
        return list(dict.fromkeys(self._slots))


@dataclass(slots=True)
class _ChainNode:
    """A distinct text in a collision chain, with its matching entries from the current batch."""

    body: bytes
    keep_id: int | None
    copies: int = 0
    winner: int | None = (
        None  # None if an earlier batch already retained a row for this text.
    )
    tokens: list[int] = field(default_factory=list)

    def equals(self, body: bytes) -> bool:
        return body == self.body or zstandard.decompress(body) == zstandard.decompress(
            self.body
        )

    def absorb(self, token: int, first_id: int | None, copies: int) -> None:
        self.tokens.append(token)
        self.copies += copies
        has_lower_id = first_id is not None and (
            self.keep_id is None or first_id < self.keep_id
        )
        if has_lower_id and self.winner is not None:
            self.keep_id, self.winner = first_id, token


_Chains = dict[int, list[_ChainNode]]


def _split_buckets_by_shard(buckets: DataFrame, shard_bits: int) -> DataFrame:
    """Split buckets at shard boundaries and return (key, bucket) with each part's lowest key."""
    num_parts = f"shiftleft(1L, greatest({shard_bits} - depth, 0))"
    return buckets.selectExpr(
        f"explode(sequence(prefix * {num_parts}, (prefix + 1) * {num_parts} - 1)) AS prefix",
        f"greatest(depth, {shard_bits}) AS depth",
        "page",
    ).selectExpr(f"shiftleft(prefix, {KEY_BITS} - depth) AS key", "struct(*) AS bucket")


def _merge_bucket_parts(parts: DataFrame, shard_bits: int) -> DataFrame:
    """Merge bucket parts of shards with no new entries into the largest ranges sharing a page."""
    ranges = parts.selectExpr(
        "page", "prefix", f"explode(sequence(0, {shard_bits})) AS up"
    )
    ranges = ranges.selectExpr("page", "up", "shiftright(prefix, up) AS own")
    full_ranges = (
        ranges.groupBy("page", "up", "own").count().where("count = shiftleft(1L, up)")
    )
    parent_keys = ["page", "up", shiftright("own", 1)]
    maximal_ranges = aggregate(
        full_ranges, parent_keys, halves="count(*)", prefix="min(own)"
    ).where("halves = 1")
    return maximal_ranges.selectExpr("prefix", f"{shard_bits} - up AS depth", "page")


@dataclass(frozen=True)
class HashIndex:
    """An index stored in `folder`, a path from `qualify_path` that every executor can access."""

    folder: str
    page_bytes: int = PAGE_BYTES

    def _read(self, name: str) -> pa.Table:
        filesystem, root = in_task(self.folder)
        with filesystem.open_input_stream(f"{root}/{name}") as source:
            return pa.ipc.open_stream(source).read_all()

    def _write_page(self, rows: pa.RecordBatch) -> str:
        filesystem, root = in_task(self.folder)
        filesystem.create_dir(f"{root}/pages")
        name = f"pages/{uuid.uuid4().hex}.arrows"
        with filesystem.open_output_stream(f"{root}/{name}") as sink:
            with pa.ipc.new_stream(sink, rows.schema) as writer:
                writer.write(rows)
        return name

    def _runs(self) -> Counter[int]:
        """Count the completed runs of each batch."""
        filesystem, root = in_task(self.folder)
        manifests = filesystem.get_file_info(
            FileSelector(f"{root}/directories", allow_not_found=True)
        )
        return Counter(int(file.base_name.partition(".")[0]) for file in manifests)

    def directory(
        self, spark: SparkSession, batch: int | None
    ) -> tuple[DataFrame, int]:
        """Return (buckets, count) after the batch's latest run, or the initial state for None."""
        if batch is None:
            root_bucket_exprs = "0L AS prefix", "0 AS depth", "string(NULL) AS page"
            return spark.range(1, numPartitions=1).selectExpr(*root_bucket_exprs), 1
        [(table, count)] = _as_rows(
            self._read(f"directories/{batch}.{self._runs()[batch]}")
        )
        reader = spark.read.schema(from_arrow_schema(_DIRECTORY_SCHEMA))
        return reader.parquet(f"{self.folder}/{table}"), count

    def _publish(self, buckets: DataFrame, batch: int) -> None:
        """Write the buckets to a new table, then atomically publish a manifest pointing to it."""
        table = f"buckets/{uuid.uuid4().hex}"
        _, counts = write_with_counts(buckets, f"{self.folder}/{table}", buckets="true")
        filesystem, root = in_task(self.folder)
        temp_path = self._write_page(
            _as_batch([(table, counts["buckets"])], _MANIFEST_SCHEMA)
        )
        filesystem.create_dir(f"{root}/directories")
        manifest_path = f"directories/{batch}.{self._runs()[batch] + 1}"
        filesystem.move(f"{root}/{temp_path}", f"{root}/{manifest_path}")

    def _load(self, bucket: Bucket) -> _Chains:
        chains = defaultdict(list)
        if bucket.page:
            page = self._read(bucket.page)
            prefixes = pc.shift_right(page["key"], KEY_BITS - bucket.depth)
            for key, *node_fields in _as_rows(
                page.filter(pc.equal(prefixes, bucket.prefix))
            ):
                chains[key].append(_ChainNode(*node_fields))
        return chains

    def _store(self, prefix: int, depth: int, chains: _Chains) -> Iterator[Bucket]:
        """Write a bucket, splitting until each part fits a page. A single chain cannot be split."""
        rows = [
            (key, node.body, node.keep_id, node.copies)
            for key, chain in chains.items()
            for node in chain
        ]
        size = sum(len(body) + _BYTES_PER_ENTRY for _, body, _, _ in rows)
        if size <= self.page_bytes or len(chains) == 1:
            yield Bucket(
                prefix,
                depth,
                self._write_page(_as_batch(rows, _PAGE_SCHEMA)) if rows else None,
            )
            return
        for child_prefix in (2 * prefix, 2 * prefix + 1):
            child_chains = {
                key: chains[key]
                for key in chains
                if key >> KEY_BITS - depth - 1 == child_prefix
            }
            yield from self._store(child_prefix, depth + 1, child_chains)

    def _own(
        self, batches: Iterator[pa.RecordBatch], shard_bits: int
    ) -> Iterator[pa.RecordBatch]:
        """Process a shard's buckets, then its sorted entries. Yield results and updated buckets."""
        rows = (row for batch in batches for row in _as_rows(batch))
        row_groups = (group for _, group in groupby(rows, lambda row: row[-1] is None))
        directory = Directory(
            (Bucket(**row[-1]) for row in next(row_groups)), shard_bits
        )
        entries = next(row_groups, None)
        if entries is not None:
            yield from self._insert_sorted(entries, directory)
        is_idle = entries is None and directory.depth == shard_bits
        yield _as_batch(
            [(*[None] * 4, bucket, is_idle) for bucket in directory.buckets()],
            _REPORT_SCHEMA,
        )
        release_freed_memory()

    def _insert_sorted(
        self, entries: Iterable[tuple], directory: Directory
    ) -> Iterator[pa.RecordBatch]:
        """Insert entries sorted by key, keeping one bucket in memory at a time."""
        for bucket, bucket_entries in groupby(
            entries, lambda entry: directory.lookup(entry[0])
        ):
            chains = self._load(bucket)
            for key, body, token, first_id, copies, _ in bucket_entries:
                node = next((node for node in chains[key] if node.equals(body)), None)
                if node is None:
                    chains[key].append(node := _ChainNode(body, first_id, winner=token))
                node.absorb(token, first_id, copies)
            results = [
                (token, node.keep_id, node.copies, token == node.winner, None, None)
                for chain in chains.values()
                for node in chain
                for token in node.tokens
            ]
            for new_bucket in self._store(bucket.prefix, bucket.depth, chains):
                directory.install(new_bucket)
            yield _as_batch(results, _REPORT_SCHEMA)

    def insert(
        self, entries: DataFrame, count: int, size: int, batch: int = 0
    ) -> DataFrame:
        """Insert entries and return (token, keep_id, group_size, wins) for each one.

        `count` is the number of entries and `size` is the total size of their bodies in bytes.
        Each entry is (key, body, token, first_id, copies) and represents `copies` rows with the
        same text: `body` is the zstd-compressed text, `first_id` is the lowest row id, and `token`
        uniquely identifies the entry. For a new text, the entry with the lowest id is retained.

        Each batch builds on the latest lower-numbered batch, so reruns are idempotent. Batches
        must not run concurrently.
        """
        spark = entries.sparkSession
        completed_runs = self._runs()
        if completed_runs and batch < max(completed_runs):
            raise ValueError(
                f"Batch {batch} cannot follow batch {max(completed_runs)} in {self.folder}"
            )
        buckets, num_buckets = self.directory(
            spark, max((n for n in completed_runs if n < batch), default=None)
        )

        estimated_pages = (size + count * _BYTES_PER_ENTRY) // self.page_bytes + min(
            count, num_buckets
        )
        min_tasks = max(
            min(estimated_pages // _PAGES_PER_OWNER, _MAX_OWNERS),
            num_buckets // _BUCKETS_PER_OWNER,
        )
        shard_bits = (
            max(min_tasks, spark.sparkContext.defaultParallelism) - 1
        ).bit_length()
        shard_results = (
            entries.select("key", "body", "token", "first_id", "copies")
            .unionByName(
                _split_buckets_by_shard(buckets, shard_bits), allowMissingColumns=True
            )
            .repartitionById(
                2**shard_bits, shiftright("key", KEY_BITS - shard_bits).cast("int")
            )
            .sortWithinPartitions(
                when(col("bucket").isNull(), col("key")).asc_nulls_first()
            )
            .mapInArrow(
                lambda batches: self._own(batches, shard_bits),
                from_arrow_schema(_REPORT_SCHEMA),
            )
        )
        is_bucket = "bucket IS NOT NULL"
        is_idle = "fills_idle_shard"
        report, counts = materialize_with_counts(
            shard_results, buckets=is_bucket, idle=is_idle
        )
        buckets = report.where(f"NOT {is_idle}").select("bucket.*")
        if counts["idle"]:
            buckets = buckets.union(
                _merge_bucket_parts(
                    report.where(is_idle).select("bucket.*"), shard_bits
                )
            )
        self._publish(
            buckets.repartition(1 + counts["buckets"] // _BUCKETS_PER_OWNER), batch
        )
        return report.where("bucket IS NULL").drop("bucket", is_idle)
