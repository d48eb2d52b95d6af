"""Recursively read all files under the given paths, including hidden files.

Spark silently skips files and folders whose names begin with `.` or `_`, but a log must never be skipped because of its
name. Such files are mounted under non-hidden aliases in a Hadoop ViewFs scoped to a single read. Executors then read
them in place like any other file, with the usual splitting and decompression.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, unhex, when

from vigilog.sources import files

log = logging.getLogger(__name__)

# Matches the names Hadoop and Spark use for files and folders that are still being written.
_IN_PROGRESS_PATTERN = re.compile(r"_temporary|.*\._COPYING_")

_VIEWFS_PREFIX = "viewfs://vigilog-"


def _walk_hidden_files(fs, status, is_hidden: bool) -> Iterator[str]:
    """Yield the URIs of non-empty files that are hidden or inside a hidden folder, which Spark may skip."""
    if not status.isDirectory():
        if is_hidden and status.getLen():
            yield status.getPath().toUri().toString()
        return
    for child in fs.listStatus(status.getPath()):
        name = child.getPath().getName()
        if _IN_PROGRESS_PATTERN.fullmatch(name):
            log.warning(
                "Not reading %s, which is still being written",
                child.getPath().toString(),
            )
        else:
            yield from _walk_hidden_files(
                fs, child, is_hidden or name.startswith((".", "_"))
            )


def list_skipped_files(spark: SparkSession, paths: files.Paths) -> list[str]:
    """Return the URIs of files under the given paths or glob patterns that Spark's file listing skips."""
    hidden_uris = [
        uri
        for fs, root in files.matches(spark, paths)
        for uri in _walk_hidden_files(
            fs, root, root.isFile() and root.getPath().getName().startswith((".", "_"))
        )
    ]
    if not hidden_uris:
        return []
    listed_uris = spark.read.text(
        files.require_paths(spark, paths), recursiveFileLookup=True
    ).inputFiles()
    listed_paths = {unquote(urlsplit(uri).path) for uri in listed_uris}
    return [
        uri for uri in hidden_uris if unquote(urlsplit(uri).path) not in listed_paths
    ]


def read_all_files(
    spark: SparkSession, paths: files.Paths, file_format: str
) -> DataFrame:
    """Recursively read files, folders or glob patterns in the given format. Raises if a path is missing."""
    view_uri = f"{_VIEWFS_PREFIX}{uuid.uuid4().hex}"
    links = {}
    for uri in list_skipped_files(spark, paths):
        # The alias is the hex-encoded URI plus the original extension, which selects the compression codec.
        extension = re.search(r"(\.[A-Za-z0-9]+)?$", uri)[0]
        links[f"/{uri.encode().hex()}{extension}"] = uri
    mounts = {
        f"fs.viewfs.mounttable.{urlsplit(view_uri).netloc}.link.{alias}": uri
        for alias, uri in links.items()
    }
    reader = spark.read.format(file_format).options(recursiveFileLookup=True, **mounts)
    return reader.load(
        [*files.require_paths(spark, paths), *(view_uri + alias for alias in links)]
    )


def file_uri() -> Column:
    """Return the source file URI in a file scan, resolving any ViewFs alias to the original URI."""
    uri = col("_metadata.file_path")
    hex_uri = substring_index(substring_index(uri, "/", -1), ".", 1)
    return when(
        uri.startswith(_VIEWFS_PREFIX), unhex(hex_uri).cast("string")
    ).otherwise(uri)
