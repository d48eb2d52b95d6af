"""Data quality checks for log completeness and ordering, to rule out bad input as the cause of an empty report."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lag,
    lit,
    posexplode,
    when,
)

from vigilog.functions import sshd
from vigilog.functions.times import DAY, HOUR, seconds_between, time_bucket
from vigilog.operators.ingest.parsing import parse_events, with_ingest_status
from vigilog.operators.ingest.validation import filter_valid_rows
from vigilog.operators.sequences import running_max, with_running_aggregates
from vigilog.schemas import AUTH, DEFAULT_YEAR, FAILURE_THRESHOLD, LogKind
from vigilog.sources.scratch import materialize


def parse_coverage(
    lines: DataFrame, kind: LogKind, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count each file's lines by ingest status, so that a log format change cannot silently drop events."""
    statuses = ("blank", "kept", "quarantined", "skipped")
    counts = (
        count_if(col("fate") == status).alias(f"{status}_lines") for status in statuses
    )
    return (
        with_ingest_status(lines, kind, year)
        .groupBy("log_file")
        .agg(count("*").alias("total_lines"), *counts)
    )


def ingest_blind_spots(
    auth_lines: DataFrame, year: int = DEFAULT_YEAR, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return IPs whose failure counts differ between the audit and ingest parsers, flagging missed alerts.

    Ingest requires a classic sshd header with a valid timestamp; the audit requires the `ssh2` suffix instead.
    """
    audit_ip = sshd.extract_address(
        sshd.extract_message("line", sshd.FAILED_PASSWORD, sshd.PROTOCOL_SUFFIX)
    )
    ingest_ip = when((col("fate") == "kept") & sshd.is_failure(), col("source_ip"))
    candidates = auth_lines.filter(col("line").contains(sshd.FAILED_PASSWORD.keyword))
    parsed_ips = with_ingest_status(candidates, AUTH, year).select(
        posexplode(array(audit_ip, ingest_ip)).alias("side", "ip")
    )
    audit_count = col("audit_failures")
    ingest_count = col("ingest_failures")
    return (
        parsed_ips.filter(isnotnull("ip"))
        .groupBy("ip")
        .agg(
            count_if(col("side") == 0).alias("audit_failures"),
            count_if(col("side") == 1).alias("ingest_failures"),
        )
        .filter(audit_count != ingest_count)
        .withColumn(
            "missed_alert", (audit_count > threshold) & (ingest_count <= threshold)
        )
    )


def late_arrivals(
    lines: DataFrame, kind: LogKind, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Measure how far each file's events lag the maximum preceding timestamp: the lateness reports must allow for."""
    event_times = materialize(
        filter_valid_rows(parse_events(lines, kind, year)).select(
            "log_file", "line_id", "timestamp"
        )
    )
    with_max_time = with_running_aggregates(
        event_times,
        ["log_file"],
        ["line_id"],
        before={"newest": running_max("timestamp")},
    )
    delay = greatest(seconds_between("timestamp", "newest"), lit(0))
    return with_max_time.groupBy("log_file").agg(
        count("*").alias("kept_lines"),
        count_if(delay > 0).alias("late_lines"),
        count_if(delay > HOUR).alias("over_an_hour"),
        count_if(delay > DAY).alias("over_a_day"),
        F.max(delay).alias("max_delay_seconds"),
    )


def find_log_gaps(
    events: DataFrame, per: str, threshold_seconds: int = 900
) -> DataFrame:
    """Find gaps of more than `threshold_seconds` between events, which may indicate an outage or deleted logs.

    `per` is the column that identifies each log. Such a gap cannot fit inside a time bucket of that length, so only
    each bucket's first and last events are needed, and a window partition has at most 96 rows per day by default.
    """
    buckets = events.groupBy(per, time_bucket("timestamp", threshold_seconds)).agg(
        F.min("timestamp").alias("silent_until"), F.max("timestamp").alias("last_event")
    )
    gap_start = lag("last_event").over(Window.partitionBy(per).orderBy("silent_until"))
    return (
        buckets.select(per, gap_start.alias("silent_from"), "silent_until")
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .filter(col("silent_seconds") > threshold_seconds)
    )


def repeated_load_impact(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return IPs with duplicate failure rows (e.g. from a file loaded twice), flagging alerts caused by duplicates."""
    row_counts = (
        auth.filter(sshd.is_failure())
        .groupBy("source_ip", "timestamp", "target_user", "message")
        .count()
    )
    total_attempts = col("failed_attempts")
    distinct_attempts = col("distinct_attempts")
    return (
        row_counts.groupBy("source_ip")
        .agg(
            F.sum("count").alias("failed_attempts"),
            count("*").alias("distinct_attempts"),
            F.max("count").alias("most_copies"),
        )
        .filter(col("most_copies") > 1)
        .withColumn(
            "alert_from_repeats",
            (total_attempts > threshold) & (distinct_attempts <= threshold),
        )
    )
