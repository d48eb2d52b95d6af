"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage and supports column pruning. Its measured
size determines whether it can be broadcast.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from vigilog.sources.files import NO_SUCCESS_MARKER, TemporaryFolder, escape_glob

_scratch_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class Stored:
    """A materialized DataFrame with its uncompressed size and any aggregates observed during the write."""

    rows: DataFrame
    row_count: int
    byte_count: int
    totals: dict
    folder: TemporaryFolder


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to the temp folder."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")


def create_temp_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared_folder(spark), f"vigilog-{purpose}")
    if (folders := _scratch_scope.get()) is not None:
        folders.append(folder)
    return folder


@contextmanager
def scope() -> Iterator[None]:
    """Delete the scratch folders created inside a `with` block or decorated function when it exits."""
    folders: list[TemporaryFolder] = []
    token = _scratch_scope.set(folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in folders:
            folder.remove()


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's in-memory size: 8 bytes per field plus the contents of variable-length fields."""
    var_types = StringType | BinaryType | ArrayType | MapType | StructType
    size_exprs = (
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in schema
        if isinstance(field.dataType, var_types)
    )
    return expr(" + ".join([f"{8 + 8 * len(schema)}L", *size_exprs]))


def _write_and_reload(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.path}/data"
    rows.write.options(**NO_SUCCESS_MARKER).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and read them back, so they are computed only once."""
    return _write_and_reload(rows, create_temp_folder(rows.sparkSession, "rows"))


def store(rows: DataFrame, **totals: Column) -> Stored:
    """Materialize `rows`, collecting the row count, size and any `totals` aggregates in the same pass."""
    folder = create_temp_folder(rows.sparkSession, "rows")
    observation = Observation()
    aggs = dict(
        totals, row_count=count("*"), byte_count=F.sum(_estimate_row_bytes(rows.schema))
    )
    stored_df = _write_and_reload(
        rows.observe(observation, *(agg.alias(name) for name, agg in aggs.items())),
        folder,
    )
    metrics = observation.get
    return Stored(
        stored_df,
        metrics.pop("row_count"),
        metrics.pop("byte_count") or 0,
        metrics,
        folder,
    )
