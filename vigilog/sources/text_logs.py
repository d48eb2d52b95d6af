"""Read plain or compressed log files of any name from file paths, folders (recursively) or glob patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from vigilog.functions.text import decode_utf8_lenient, strip
from vigilog.operators.frames import empty_dataframe
from vigilog.schemas import BIGINT, STRING, build_schema
from vigilog.sources import files
from vigilog.sources.listing import read_all_files
from vigilog.sources.positions import file_name, assign_ids_per_file, position


def scan_log_files(spark: SparkSession, paths: files.Paths) -> DataFrame:
    """Read every line unmodified, with its `log_file` and `position`. A missing path raises an error."""
    text_df = read_all_files(spark, paths, "text")
    return text_df.select(
        file_name().alias("log_file"), position(), col("value").alias("line")
    )


def empty_log_lines(spark: SparkSession) -> DataFrame:
    """Return an empty DataFrame with the `scan_log_files` schema, for a log that a host does not have."""
    position_schema = build_schema(file=STRING, split=BIGINT, row=BIGINT)
    return empty_dataframe(
        spark, build_schema(log_file=STRING, position=position_schema, line=STRING)
    )


def read_log_lines(spark: SparkSession, paths: files.Paths) -> DataFrame:
    """Read and strip every line, adding `log_file` and `line_no` so that findings can reference it."""
    numbered_df = assign_ids_per_file(scan_log_files(spark, paths), "line_no")
    return numbered_df.select("log_file", "line_no", strip("line").alias("line"))


def to_raw_lines(lines: DataFrame) -> DataFrame:
    """Cast `line` to `line_bytes`. Spark's text source does not decode, so these are the original bytes."""
    return lines.withColumn("line_bytes", col("line").cast("binary")).drop("line")


def decode_lines(raw_lines: DataFrame) -> DataFrame:
    """Decode `line_bytes` into `line`, dropping invalid UTF-8 bytes and counting them in `dropped_bytes`."""
    decoded_df = raw_lines.withColumn("line", decode_utf8_lenient("line_bytes"))
    dropped_bytes = octet_length("line_bytes") - octet_length("line")
    return decoded_df.withColumn("dropped_bytes", dropped_bytes).drop("line_bytes")


def read_log_lines_lenient(spark: SparkSession, paths: files.Paths) -> DataFrame:
    """Read possibly corrupt logs, dropping undecodable bytes but keeping every line."""
    return decode_lines(to_raw_lines(scan_log_files(spark, paths)))
