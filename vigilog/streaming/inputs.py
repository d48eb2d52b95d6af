"""File sources for streaming jobs. Any other source with the same schema works as well."""

import logging
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from vigilog.operators.frames import union_with_label
from vigilog.operators.ingest.parsing import parse_events
from vigilog.operators.ingest.validation import filter_valid_rows
from vigilog.schemas import BIGINT, DEFAULT_YEAR, KINDS_BY_TABLE, STRING, TABLE_SCHEMAS
from vigilog.sources import files, scratch
from vigilog.sources.batch_tables import BatchId, BatchTable
from vigilog.sources.listing import list_skipped_files
from vigilog.sources.positions import assign_sequential_ids, file_name
from vigilog.sources.text_logs import to_raw_lines, empty_log_lines, scan_log_files
from vigilog.streaming.job import StreamJob

log = logging.getLogger(__name__)

# By default Spark ignores files over a week older than the newest one, which could skip late-arriving files.
_FILE_STREAM_OPTIONS = dict(recursiveFileLookup=True, maxFileAge="36500d")

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# Maximum number of files per folder in a micro-batch, and the size of the line ID range reserved for each batch.
FILES_PER_BATCH = 50_000
IDS_PER_BATCH = 10**12

# Minimum number of seconds between a running stream's checks for hidden log files.
SEARCH_INTERVAL = 600


def stream_parquet(
    spark: SparkSession, folder: str, table: str, **options
) -> DataFrame:
    """Stream Parquet files from `folder` using the schema declared for `table` in `TABLE_SCHEMAS`."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**_FILE_STREAM_OPTIONS | options)
        .parquet(folder)
    )


def _lines_to_table(lines: DataFrame, table: str, year: int) -> DataFrame:
    """Convert (line_id, log_file, line) rows to the schema of `table`, parsing them if it is an event table."""
    id_column, *columns = TABLE_SCHEMAS[table].names
    if table in KINDS_BY_TABLE:
        lines = filter_valid_rows(parse_events(lines, KINDS_BY_TABLE[table], year))
    elif "line_bytes" in columns:
        lines = to_raw_lines(lines)
    return lines.select(col("line_id").alias(id_column), *columns)


def get_ingested_files_table(job: StreamJob) -> BatchTable:
    """Return the table of line ID ranges per file. ID n is line n - `first_id` + 1 of the file whose range has it."""
    fields = dict(input=STRING, path=STRING, first_id=BIGINT, last_id=BIGINT)
    return BatchTable(job.spark, f"{job.folder}/files", fields)


def _with_hidden_file_reporting(
    spark: SparkSession, folders: Sequence[str], batch_fn: Callable
) -> Callable:
    """Wrap `batch_fn` to periodically log an error for each hidden log file that the stream skips."""
    last_check_time = time.monotonic()

    def process_and_report(batch_df: DataFrame, batch_number: int) -> None:
        nonlocal last_check_time
        batch_fn(batch_df, batch_number)
        if time.monotonic() - last_check_time >= SEARCH_INTERVAL:
            for uri in list_skipped_files(spark, folders):
                log.error("The stream will not read %s until it is renamed", uri)
            last_check_time = time.monotonic()

    return process_and_report


def start_log_file_stream(
    job: StreamJob,
    folders: Sequence[str],
    year: int = DEFAULT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a job on raw log files, with one folder for each of its inputs.

    Streaming DataFrames cannot assign sequential IDs, so a job that sets `cites_rows` streams file paths instead. Each
    batch then reads those files and assigns line IDs that are stable on replay. Spark also skips file names that start
    with `.` or `_`, so such a log raises an error at startup and is reported if it arrives later.
    """
    spark = job.spark
    inputs = dict(zip(job.inputs, folders, strict=True))
    if hidden := list_skipped_files(spark, folders):
        raise ValueError(
            f"A stream would never read {hidden[0]} or {len(hidden) - 1} more; rename them or use a load"
        )

    def stream_lines(folder: str) -> DataFrame:
        text_df = spark.readStream.options(**_FILE_STREAM_OPTIONS).text(folder)
        return text_df.select(lit(None).cast("long"), file_name(), "value").toDF(
            "line_id", "log_file", "line"
        )

    def stream_paths(folder: str) -> DataFrame:
        reader = spark.readStream.options(
            **_FILE_STREAM_OPTIONS, maxFilesPerTrigger=FILES_PER_BATCH
        )
        return reader.load(folder, "binaryFile", _FILE_SCHEMA).select("path")

    @scratch.scope()
    def process_files(paths_df: DataFrame, batch_number: int) -> None:
        batch_id = BatchId("stream", batch_number)
        path_rows = paths_df.collect()
        line_dfs = {}
        for table in inputs:
            paths = [
                files.escape_glob(row.path) for row in path_rows if row.input == table
            ]
            lines = scan_log_files(spark, paths) if paths else empty_log_lines(spark)
            lines = lines.withColumn("path", col("position.file"))
            line_dfs[table] = assign_sequential_ids(
                lines, batch_number * IDS_PER_BATCH + 1, "line_id"
            )
        id_ranges = (
            union_with_label("input", line_dfs)
            .groupBy("input", "path")
            .agg(F.min("line_id"), F.max("line_id"))
        )
        ingested_files.append(id_ranges.toDF(*ingested_files.fields), batch_id)
        job.apply(
            job.prepare(
                *(
                    _lines_to_table(lines, table, year)
                    for table, lines in line_dfs.items()
                )
            ),
            batch_id,
        )

    if not job.cites_rows:
        stream = job.prepare(
            *(
                _lines_to_table(stream_lines(folder), table, year)
                for table, folder in inputs.items()
            )
        )
        return job.launch(
            stream, _with_hidden_file_reporting(spark, folders, job.process), every
        )
    ingested_files = get_ingested_files_table(job)
    path_stream = union_with_label(
        "input", {table: stream_paths(folder) for table, folder in inputs.items()}
    )
    return job.launch(
        path_stream, _with_hidden_file_reporting(spark, folders, process_files), every
    )
