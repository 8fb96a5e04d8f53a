"""Crash-safe output replacement: readers see exactly one complete version wherever a job fails.

Previous outputs are never deleted; each is archived in its own directory. Archive and staging
directories contain a `NOT_CURRENT_MARKER` file. Readers check for that marker rather than for
directory names, so user directories are read regardless of their names.

A single file is replaced with one rename. A directory needs two, and is first staged next to its
target with `SUCCESSOR_SUFFIX`. Readers skip this successor while the previous version is in place,
and treat it as the current table once that version has been moved away.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import SparkSession

from rosterlink.sources.filesystem import (
    list_child_names,
    exists,
    in_task,
    own_folder,
    qualify_path,
    read_text,
    rename,
    write_text,
)

# Config key for the archive directory, which must be on the same file system as the outputs.
# Defaults to `SUPERSEDED_DIR` next to the output, a name that Spark's readers ignore.
SUPERSEDED_SETTING = "spark.rosterlink.supersededDir"
SUPERSEDED_DIR = "_superseded"
NOT_CURRENT_MARKER = "_NOT_CURRENT"
SUCCESSOR_SUFFIX = ".rosterlink-successor"
# Prevents tools that match on file extension from treating an archived file as a workbook.
ARCHIVED_SUFFIX = ".superseded"

_COMPARE_CHUNK_BYTES = 1024 * 1024


def _path_exists(filesystem: fs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def is_current(filesystem: fs.FileSystem, folder: str) -> bool:
    """Return whether the directory holds current data that a task should read."""
    is_pending = folder.endswith(SUCCESSOR_SUFFIX) and _path_exists(
        filesystem, folder[: -len(SUCCESSOR_SUFFIX)]
    )
    has_marker = _path_exists(filesystem, f"{folder}/{NOT_CURRENT_MARKER}")
    return not (is_pending or has_marker) and _path_exists(filesystem, folder)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return `path`, or its staged successor if an interrupted job left `path` missing."""
    successor_path = path.rstrip("/") + SUCCESSOR_SUFFIX
    return (
        successor_path
        if not exists(spark, path) and exists(spark, successor_path)
        else path
    )


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging directory under `parent`, marked not current and removed on exit."""
    with own_folder(spark, parent, "_working") as path:
        write_text(spark, f"{path}/{NOT_CURRENT_MARKER}", "")
        yield path


def _get_archive_root(spark: SparkSession, folder: str) -> str:
    return qualify_path(
        spark, spark.conf.get(SUPERSEDED_SETTING, None) or f"{folder}/{SUPERSEDED_DIR}"
    )


def new_archive_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a unique, timestamped archive path for outputs that a run replaces in `folder`."""
    archive_root = _get_archive_root(spark, folder)
    now = datetime.now(timezone.utc)
    return f"{archive_root}/{name}-{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def list_archived_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of the table's archived versions, in the order they were archived.

    Outputs with the same name may share an archive root, so each marker stores the original path.
    """
    path = qualify_path(spark, path)
    parent, name = posixpath.split(path)
    archive_root = _get_archive_root(spark, parent)
    name_pattern = re.compile(rf"{re.escape(name)}-\d+T\d+-\w+")
    return [
        f"{archive_root}/{child}/{name}"
        for child in filter(
            name_pattern.fullmatch, list_child_names(spark, archive_root)
        )
        if exists(spark, f"{archive_root}/{child}/{name}")
        and read_text(spark, f"{archive_root}/{child}/{NOT_CURRENT_MARKER}") == path
    ]


def _promote_successor(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        rename(spark, path + SUCCESSOR_SUFFIX, path)
        return
    parent, name = posixpath.split(path)
    archive_dir = new_archive_path(spark, parent, name)
    write_text(spark, f"{archive_dir}/{NOT_CURRENT_MARKER}", path)
    rename(spark, path, f"{archive_dir}/{name}")
    try:
        rename(spark, path + SUCCESSOR_SUFFIX, path)
    finally:
        # External readers do not look for successors, so try to roll back if the rename failed.
        if not exists(spark, path):
            rename(spark, f"{archive_dir}/{name}", path)


def _stage_successor(spark: SparkSession, finished: str, path: str) -> None:
    if exists(spark, path + SUCCESSOR_SUFFIX):
        _promote_successor(spark, path)
    rename(spark, finished, path + SUCCESSOR_SUFFIX)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to create and write to, which replaces `path` if the block succeeds.

    The previous table stays readable inside the block. A replacement left incomplete by an earlier
    job is completed first, so its table is archived like any other version.
    """
    path = qualify_path(spark, path)
    with working_folder(spark, posixpath.dirname(path)) as staging_dir:
        yield f"{staging_dir}/table"
        _stage_successor(spark, f"{staging_dir}/table", path)
    _promote_successor(spark, path)


def restore_version(spark: SparkSession, version: str, path: str) -> None:
    """Restore a version from `list_archived_versions`, with the same guarantees as `replacing`."""
    path = qualify_path(spark, path)
    _stage_successor(spark, version, path)
    _promote_successor(spark, path)


def _have_same_bytes(filesystem: fs.FileSystem, path: str, other_path: str) -> bool:
    with filesystem.open_input_file(path) as left, filesystem.open_input_file(
        other_path
    ) as right:
        offsets = range(0, left.size(), _COMPARE_CHUNK_BYTES)
        chunk_matches = (
            left.read(_COMPARE_CHUNK_BYTES) == right.read(_COMPARE_CHUNK_BYTES)
            for _ in offsets
        )
        return left.size() == right.size() and all(chunk_matches)


def replace_file(finished: str, target: str, archive_uri: str) -> None:
    """Move a file from a `working_folder` to `target` in a task. All paths must be fully qualified.

    An existing target is first copied to the `archive_uri` directory and stays in place until the
    rename. A byte-identical target is left untouched, so task retries and reruns are idempotent.
    """
    (filesystem, staged_path), (_, path), (_, archive_dir) = map(
        in_task, (finished, target, archive_uri)
    )
    if _path_exists(filesystem, path):
        if _have_same_bytes(filesystem, staged_path, path):
            return
        filesystem.create_dir(archive_dir)
        if not _path_exists(filesystem, f"{archive_dir}/{NOT_CURRENT_MARKER}"):
            filesystem.open_output_stream(f"{archive_dir}/{NOT_CURRENT_MARKER}").close()
        filesystem.copy_file(path, f"{staged_path}-old")
        filesystem.move(
            f"{staged_path}-old",
            f"{archive_dir}/{posixpath.basename(path)}{ARCHIVED_SUFFIX}",
        )
    filesystem.create_dir(posixpath.dirname(path))
    filesystem.move(staged_path, path)
