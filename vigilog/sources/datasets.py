"""Read named tables from a data directory, the input to the `queries` modules."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vigilog.functions.times import event_date
from vigilog.schemas import KINDS_BY_TABLE, TABLE_SCHEMAS
from vigilog.sources import files
from vigilog.sources.csv_files import read_records
from vigilog.sources.directory_files import read_directory
from vigilog.sources.log_tables import LogTable, filter_by_period
from vigilog.sources.positions import assign_sequential_ids
from vigilog.sources.text_logs import to_raw_lines, scan_log_files

_period: ContextVar[tuple[datetime | None, datetime | None]] = ContextVar(
    "period", default=(None, None)
)


@contextmanager
def period(since: datetime | None, until: datetime | None) -> Iterator[None]:
    """Filter both event tables to [`since`, `until`) for all queries built within this context."""
    token = _period.set((since, until))
    try:
        yield
    finally:
        _period.reset(token)


def read_dated_events(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an event table with its `event_date` column, which enables partition pruning on stored tables."""
    schema = TABLE_SCHEMAS[name]
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if files.exists(spark, path):
        df = (
            spark.read.schema(schema)
            .parquet(files.escape_glob(path))
            .withColumn("event_date", event_date("timestamp"))
        )
    else:
        df = (
            LogTable(spark, data_dir, KINDS_BY_TABLE[name])
            .required()
            .read()
            .drop("log_file")
        )
    return filter_by_period(df, *_period.get())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `TABLE_SCHEMAS` from `<name>.parquet`, falling back to its native format.

    The native format is a stored table `<name>/` for events, a folder of log files `<name>/` for lines, and
    `<name>.csv` otherwise. Log lines and CSV records are assigned IDs in read order.
    """
    if name in KINDS_BY_TABLE:
        return read_dated_events(spark, data_dir, name).drop("event_date")

    schema = TABLE_SCHEMAS[name]
    path = f"{data_dir.rstrip('/')}/{name}"
    if files.exists(spark, f"{path}.parquet"):
        return spark.read.schema(schema).parquet(files.escape_glob(f"{path}.parquet"))

    if "line_id" in schema.names:
        lines_df = scan_log_files(spark, files.escape_glob(path))
        df = assign_sequential_ids(
            to_raw_lines(lines_df) if "line_bytes" in schema.names else lines_df,
            name="line_id",
        )
    elif name == "employee_directory":
        df = assign_sequential_ids(
            read_directory(spark, f"{path}.csv", missing_ok=False), name="row_id"
        )
    elif "row_id" in schema.names:
        df = assign_sequential_ids(
            read_records(spark, files.escape_glob(f"{path}.csv"), schema.names[1:]),
            name="row_id",
        )
    else:
        df = read_records(spark, files.escape_glob(f"{path}.csv"), schema.names)
    return df.select(*(df[field.name].try_cast(field.dataType) for field in schema))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
