"""Helpers for running NumPy and Arrow code on the partitions of a DataFrame."""

import io
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vigilog.session import get_shuffle_partitions
from vigilog.sources import files
from vigilog.sources.scratch import shared_folder

Batches = Iterator[pa.RecordBatch]

# Approximate number of bytes of text that a task processes at a time.
SLICE_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_sessions = WeakSet()
_ship_lock = Lock()


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    spark_context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if spark_context in _shipped_sessions or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        path = f"{files.TemporaryFolder(spark, shared_folder(spark), 'vigilog-code').path}/vigilog-code.zip"
        files.write_bytes_atomically(spark, path, zip_buffer.getvalue())
        spark_context.addPyFile(path)
        _shipped_sessions.add(spark_context)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package and cap the Arrow batch size if unset, as both the JVM and Python hold each batch off-heap."""
    _ship_package(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each partition. It must yield dicts of columns, which are converted to the types in `schema`."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_with_schema(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_with_schema, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply `func` to each group. A group is loaded into memory in full, so the caller must bound its size."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_with_schema(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    return df.groupBy(key).applyInArrow(apply_with_schema, schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable:
    """Wrap a function of Arrow arrays as a Spark UDF."""
    _prepare_session(spark)
    return arrow_udf(func, return_type)


def slice_batches(batches: Batches, column: str = "text") -> Batches:
    """Split batches into slices holding about `SLICE_BYTES` of `column`, plus at most one oversized value."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        split_points = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *split_points, batch.num_rows]):
            yield batch.slice(start, stop - start)


def batch_to_dict(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns))


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of bytes. Strings need not be valid UTF-8."""
    return values.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values` into one binary value. Spark transfers binary columns much faster than arrays."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def unpack_arrays(packed: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and segment offsets of a binary array. Inverse of `pack_arrays`."""
    packed = packed.cast(pa.binary())
    _, byte_offsets, data = packed.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[
        packed.offset : packed.offset + len(packed) + 1
    ].astype(np.int64)
    values = np.frombuffer(
        memoryview(data or b"")[byte_offsets[0] : byte_offsets[-1]], dtype
    )
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def sum_vectors(
    df: DataFrame, aggregate_partition: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum one vector of length `size` per partition. Executors reduce blockwise, and only the total is collected."""
    block_size = max(256, size // (4 * get_shuffle_partitions(df.sparkSession)))
    schema = "start int, numbers binary"

    def split_into_blocks(batches: Batches) -> Iterator[dict]:
        vector = aggregate_partition(batches).astype(np.float64, copy=False)
        offsets = np.append(np.arange(0, size, block_size), size)
        if vector.any():
            yield {"start": offsets[:-1], "numbers": pack_arrays(vector, offsets)}

    def sum_blocks(batches: Batches) -> Iterator[dict]:
        sums = defaultdict(float)
        for batch in batches:
            for start, block in zip(batch["start"].to_pylist(), batch["numbers"]):
                sums[start] += np.frombuffer(block.as_buffer())
        yield {
            "start": list(sums),
            "numbers": [block.tobytes() for block in sums.values()],
        }

    total = np.zeros(size)
    for start, block in map_batches(
        map_batches(df, split_into_blocks, schema).repartition("start"),
        sum_blocks,
        schema,
    ).collect():
        total[start : start + block_size] = np.frombuffer(block)
    return total
