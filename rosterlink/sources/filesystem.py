"""Filesystem helpers that use Hadoop on the driver and PyArrow on executors."""

import uuid
import warnings
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _get_hadoop_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically on every node."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def is_single_machine(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def warn_if_machine_local(spark: SparkSession, path: str) -> None:
    """Warn about a `file:` path on a cluster, where it works only if mounted on every node."""
    if not is_single_machine(spark) and qualify_path(spark, path).startswith("file:"):
        warnings.warn(
            f"{path} is a local path; every executor must mount the same folder there"
        )


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.isFile(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.getFileStatus(hadoop_path).getLen()


def get_folder_size(spark: SparkSession, path: str) -> int:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        child.getPath().getName() for child in filesystem.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    with closing(filesystem.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


@contextmanager
def own_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary folder under `parent` and delete it on exit."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    filesystem, hadoop_path = _get_hadoop_fs_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    try:
        yield qualify_path(spark, path)
    finally:
        filesystem.delete(hadoop_path, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    (filesystem, src), (_, dst) = _get_hadoop_fs_and_path(
        spark, source
    ), _get_hadoop_fs_and_path(spark, target)
    if not (filesystem.mkdirs(dst.getParent()) and filesystem.rename(src, dst)):
        raise OSError(f"Could not move {source} to {target}")


def in_task(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a path from `qualify_path` to a PyArrow filesystem and path for use on executors."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
