"""Path utilities built on the Hadoop FileSystem API, so they work on any file system Spark can read."""

import re
import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

Paths = str | Sequence[str]

# Write options that skip the _SUCCESS marker, saving one file per write. For folders that no external tool watches.
NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def require_paths(spark: SparkSession, paths: Paths) -> list[str]:
    """Return the paths or glob patterns as a list, raising FileNotFoundError if any of them matches nothing."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise FileNotFoundError("No path was given to read from")
    for path in paths:
        fs, hadoop_path = _resolve_path(spark, path)
        if not fs.globStatus(hadoop_path):
            raise FileNotFoundError(f"No such file or folder: {path}")
    return paths


def matches(spark: SparkSession, paths: Paths) -> Iterator[tuple]:
    """Yield the Hadoop (FileSystem, FileStatus) pair for each match of the given paths or glob patterns."""
    for path in require_paths(spark, paths):
        fs, hadoop_path = _resolve_path(spark, path)
        for status in fs.globStatus(hadoop_path):
            yield fs, status


def has_splittable_file(spark: SparkSession, paths: Paths) -> bool:
    """Return whether any matched file, or any file in a matched folder, exceeds Spark's minimum split size."""
    min_split_bytes = spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    entries = (
        entry
        for fs, status in matches(spark, paths)
        for entry in fs.listStatus(status.getPath())
    )
    return any(entry.isFile() and entry.getLen() > min_split_bytes for entry in entries)


def depth(spark: SparkSession, path: str) -> int:
    """Count the path components from the root, stopping before the first that contains a glob pattern."""
    fs, hadoop_path = _resolve_path(
        spark, re.sub(r"[^/]*(?<!\\)[*?\[{].*", "", path) or "."
    )
    return fs.makeQualified(hadoop_path).depth()


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, target = _resolve_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} was written by another job in the meantime")
    fs.mkdirs(target.getParent())
    if not fs.rename(_resolve_path(spark, draft)[1], target):
        raise OSError(f"Could not rename {draft} to {path}")


def replace_with_backup(spark: SparkSession, draft: str, path: str) -> None:
    """Like `publish`, but back up any existing version to `<path>.replaced/` and restore it on failure."""
    if not exists(spark, path):
        return publish(spark, draft, path)
    backup_path = f"{path}.replaced/{time.time_ns()}"
    publish(spark, path, backup_path)
    try:
        publish(spark, draft, path)
    except BaseException:
        publish(spark, backup_path, path)
        raise


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, so that readers never see a partial write."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, staging_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes_atomically(spark, path, text.encode())


class ManagedFolder:
    """A folder owned by this run, at a path that must not already exist. The library deletes only these folders."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._system, self._location = _resolve_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} was made by someone else")

    def remove(self) -> None:
        self._system.delete(self._location, True)


class TemporaryFolder(ManagedFolder):
    """A new, uniquely named folder that is deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        super().remove()
        self._system.cancelDeleteOnExit(self._location)
