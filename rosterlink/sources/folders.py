"""List and load folders as DataFrames with one row per file.

Spark's built-in file sources skip empty files and names that start with "." or "_". Those files
must be counted and quarantined here, so executors list the folder directly, breadth-first.
Tasks emit paginated listings, and size and modification time lookups are spread across executors.
Folders that contain superseded or incomplete outputs are skipped.
"""

import os
import posixpath
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.schemas import FILES_SCHEMA
from rosterlink.sources.filesystem import exists, in_task, is_file, qualify_path
from rosterlink.sources.replacement import is_current, resolve_readable_path
from rosterlink.sources.scratch import materialize, materialize_with_counts

FOLDER_FILES_SCHEMA = f"{FILES_SCHEMA}, size_bytes bigint, open_error string"
ENTRIES_PER_PAGE = 10_000

_ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_LOADED_FILE_TYPE = pa.struct({"file_bytes": pa.binary(), "open_error": pa.string()})
_FOLDERS_PER_TASK = 200
_BYTES_PER_TASK = 32 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 16 * 1024


def _iter_children(filesystem: fs.FileSystem, folder: str) -> Iterator[dict]:
    """Yield a folder's entries: streamed without metadata if local, else bulk-listed with it."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as children:
            for child in children:
                if child.is_dir() or child.is_file():
                    yield {"name": child.name, "is_folder": child.is_dir()}
        return
    for child in filesystem.get_file_info(fs.FileSelector(folder)):
        if child.type in (fs.FileType.File, fs.FileType.Directory):
            metadata = {"modified_at": child.mtime, "size_bytes": child.size}
            yield {"name": child.base_name, "is_folder": not child.is_file} | metadata


def list_in_pages(
    root: str, page_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pages of the direct children of each `file_path` folder under `root`."""
    filesystem, base_path = in_task(root)
    entries = (
        child | {"file_path": posixpath.join(folder, child["name"])}
        for batch in batches
        for folder in batch["file_path"].to_pylist()
        if not folder or is_current(filesystem, f"{base_path}/{folder}")
        for child in _iter_children(filesystem, f"{base_path}/{folder}")
    )
    while page := list(islice(entries, page_size)):
        yield pa.RecordBatch.from_pylist(page, _ENTRY_SCHEMA)


def _add_file_metadata(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = in_task(root)

    def add_metadata(entry: dict) -> dict:
        if entry.get("size_bytes") is not None:
            return entry
        file_info = filesystem.get_file_info(f"{base_path}/{entry['file_path']}")
        return entry | {
            "modified_at": file_info.mtime,
            "size_bytes": file_info.size or 0,
        }

    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(add_metadata, batch.to_pylist())), _ENTRY_SCHEMA
        )


def _load(
    root: str, first_bytes: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = in_task(root)

    def read_file(path: str) -> tuple[bytes, str | None]:
        # Record locked or missing files. Other errors may be transient, so let the task retry.
        try:
            with filesystem.open_input_file(f"{base_path}/{path}") as file:
                return file.read(first_bytes), None
        except (PermissionError, FileNotFoundError) as error:
            return b"", f"{type(error).__name__}: {error}"

    for batch in batches:
        read_results = [
            read_file(path) if should_read else (b"", None)
            for path, should_read in zip(
                batch["file_path"].to_pylist(), batch["wanted"].to_pylist()
            )
        ]
        contents, errors = pa.array(read_results, _LOADED_FILE_TYPE).flatten()
        columns = [
            batch["file_path"],
            batch["modified_at"],
            contents,
            batch["size_bytes"],
            errors,
        ]
        yield pa.record_batch(
            columns, [field.split()[0] for field in FOLDER_FILES_SCHEMA.split(", ")]
        )


def _create_path_df(spark: SparkSession, path: str) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit(path).alias("file_path"))


def _repartition_by_path(
    entries_df: DataFrame, count: int, entries_per_task: int
) -> DataFrame:
    parallelism = entries_df.sparkSession.sparkContext.defaultParallelism
    return entries_df.repartition(
        max(parallelism, count // entries_per_task), "file_path"
    )


def _list_files_recursively(
    spark: SparkSession, root: str, page_size: int
) -> DataFrame:
    """List files recursively, distributing them evenly across partitions regardless of folder."""
    list_children = partial(list_in_pages, root, page_size)
    parents_df = _create_path_df(spark, "")
    level_dfs = []
    file_count = 0
    while True:
        entries_df = parents_df.mapInArrow(
            list_children, from_arrow_schema(_ENTRY_SCHEMA)
        )
        entries_df, counts = materialize_with_counts(
            entries_df, folders="is_folder", files="NOT is_folder"
        )
        level_dfs.append(entries_df.where("NOT is_folder"))
        file_count += counts["files"]
        if not counts["folders"]:
            return _repartition_by_path(
                reduce(DataFrame.union, level_dfs), file_count, page_size
            )
        parents_df = _repartition_by_path(
            entries_df.where("is_folder"), counts["folders"], _FOLDERS_PER_TASK
        )


class Listing(NamedTuple):
    """A file listing of (file_path, modified_at, size_bytes), with paths relative to `root`."""

    root: str
    files: DataFrame

    def load(
        self,
        should_read: Column | bool = True,
        first_bytes: int | None = None,
        later: Column | bool = False,
    ) -> DataFrame:
        """Load the files as `FOLDER_FILES_SCHEMA` rows, in full or up to `first_bytes` each.

        Files for which `should_read` is false are not opened and have empty contents. Contents are
        also empty for files that fail to open (see open_error) and for files matching `later`,
        whose reads are deferred to the caller. Deferred files still count towards the task count.
        """
        bytes_to_read = least("size_bytes", lit(first_bytes))
        total_bytes = (
            self.files.where(lit(should_read))
            .agg(F.sum(bytes_to_read + _FILE_OPEN_COST_BYTES))
            .first()[0]
            or 0
        )
        files_df = self.files.withColumn("wanted", lit(should_read) & ~lit(later))
        num_tasks = max(
            files_df.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _BYTES_PER_TASK,
        )
        load_files = partial(_load, self.root, first_bytes)
        return files_df.repartition(num_tasks, "file_path").mapInArrow(
            load_files, FOLDER_FILES_SCHEMA
        )


def list_folder(
    spark: SparkSession, path: str, page_size: int = ENTRIES_PER_PAGE
) -> Listing:
    """List files recursively, skipping superseded and incomplete outputs. `path` may be a file."""
    path = resolve_readable_path(spark, path)
    if not exists(spark, path):
        raise FileNotFoundError(f"No such file or folder: {path}")
    root = qualify_path(spark, path)
    if is_file(spark, path):
        root, name = posixpath.split(root)
        files_df = _create_path_df(spark, name)
    else:
        files_df = _list_files_recursively(spark, root, page_size)
    metadata_df = files_df.mapInArrow(
        partial(_add_file_metadata, root), from_arrow_schema(_ENTRY_SCHEMA)
    )
    return Listing(root, materialize(metadata_df.drop("is_folder")))
