"""Streaming aggregations of failed logins per IP: alerts, sliding windows and attack episodes.

Their state can never expire, so it is kept in tables on shared storage rather than on the executors. Each
batch is pre-aggregated before it is merged with that state, and only the affected IPs are written.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    flatten,
    isnull,
    lit,
    row_number,
    sequence,
    sort_array,
)

from vigilog.functions.sshd import is_failure
from vigilog.functions.times import (
    MINUTE,
    collect_days_within,
    epoch_seconds,
    from_epoch_seconds,
    time_bucket,
    time_bucket_start,
)
from vigilog.operators.frames import union_by_name, union_with_label
from vigilog.operators.joins import lookup_join
from vigilog.operators.sequences import with_run_numbers
from vigilog.schemas import BIGINT, CLOCK_TIME, CLOCK_TIMES, FAILURE_THRESHOLD, STRING
from vigilog.sources.batch_tables import (
    BatchId,
    BatchTable,
    KeyedTable,
    append_in_order,
)
from vigilog.sources.scratch import materialize, store
from vigilog.streaming.job import StreamJob


class FailedLoginJob(StreamJob):
    """Base class for jobs that count failed logins in a stream of SSH events and report counts above `threshold`."""

    inputs = ("auth_logs",)
    columns = ("source_ip", "timestamp")

    def __init__(self, spark: SparkSession, folder: str, threshold: int):
        super().__init__(spark, folder)
        self.threshold = threshold

    def prepare(self, auth_df: DataFrame) -> DataFrame:
        return auth_df.filter(is_failure()).select(*self.columns)


class BruteForceAlerts(FailedLoginJob):
    """Maintain one alert per IP, inserted when the IP exceeds the threshold and updated by later batches.

    The state holds each IP's earliest `threshold` + 1 failure timestamps, so that late data can move
    `threshold_time` earlier.
    """

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = FAILURE_THRESHOLD
    ):
        super().__init__(spark, folder, threshold)
        state_fields = dict(
            source_ip=STRING,
            failed_attempts=BIGINT,
            earliest=CLOCK_TIMES,
            attack_end=CLOCK_TIME,
        )
        self.addresses = KeyedTable(
            spark, f"{folder}/addresses", state_fields, ["source_ip"]
        )
        time_fields = dict.fromkeys(
            ("attack_start", "threshold_time", "attack_end"), CLOCK_TIME
        )
        alert_fields = dict(source_ip=STRING, failed_attempts=BIGINT, **time_fields)
        self.alerts = KeyedTable(spark, f"{folder}/alerts", alert_fields, ["source_ip"])

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        max_timestamps = self.threshold + 1
        failures = materialize(batch_df)
        aggs = [
            count("*").alias("failed_attempts"),
            F.max("timestamp").alias("attack_end"),
        ]
        deltas = store(failures.groupBy("source_ip").agg(*aggs))
        # Spark applies the per-IP row limit within each task, before the window's shuffle.
        earliest_failures = (
            failures.withColumn(
                "place",
                row_number().over(Window.partitionBy("source_ip").orderBy("timestamp")),
            )
            .filter(col("place") <= max_timestamps)
            .select("source_ip", array("timestamp").alias("earliest"))
        )
        merged_df = materialize(
            union_by_name(
                [deltas.rows, earliest_failures, self.addresses.read_matching(deltas)]
            )
            .groupBy("source_ip")
            .agg(
                F.sum("failed_attempts").alias("failed_attempts"),
                F.slice(
                    sort_array(flatten(collect_list("earliest"))), 1, max_timestamps
                ).alias("earliest"),
                F.max("attack_end").alias("attack_end"),
            )
        )
        alerts = merged_df.filter(col("failed_attempts") > self.threshold).withColumns(
            {
                "attack_start": array_min("earliest"),
                "threshold_time": array_max("earliest"),
            }
        )
        append_in_order(batch_id, {self.alerts: alerts, self.addresses: merged_df})

    def read(self) -> DataFrame:
        return self.alerts.read()


class FailureWindows(FailedLoginJob):
    """Track the sliding windows in which an IP failed more than `threshold` times, as input to temporary bans.

    A window spans `buckets_per_window` time buckets of `slide_seconds` each. Distinct usernames are counted
    exactly, from one row per IP, time bucket and username rather than from an unbounded set.
    """

    columns = ("source_ip", "timestamp", "target_user")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = FAILURE_THRESHOLD,
        slide_seconds: int = 5 * MINUTE,
        buckets_per_window: int = 2,
    ):
        super().__init__(spark, folder, threshold)
        count_fields = dict(
            source_ip=STRING, start=CLOCK_TIME, target_user=STRING, failures=BIGINT
        )
        window_fields = dict(
            source_ip=STRING,
            window_start=CLOCK_TIME,
            failed_attempts=BIGINT,
            accounts_tried=BIGINT,
        )
        self.names = BatchTable(
            spark, f"{folder}/names", count_fields, dated_by="start"
        )
        self.windows = KeyedTable(
            spark, f"{folder}/windows", window_fields, ["source_ip", "window_start"]
        )
        self.slide = slide_seconds
        self.slots = buckets_per_window

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        bucket_start = time_bucket_start(
            time_bucket("timestamp", self.slide), self.slide
        ).alias("start")
        counts_df = batch_df.groupBy("source_ip", bucket_start, "target_user").agg(
            count("*").alias("failures")
        )
        bucket = time_bucket("start", self.slide)
        overlap = self.slots - 1
        deltas = store(
            counts_df, days=collect_days_within("start", overlap * self.slide)
        )

        keys_df = deltas.rows.select(
            "source_ip",
            explode(sequence(bucket - overlap, bucket + overlap)).alias("slot"),
        )
        stored_counts = self.names.read_days(deltas.totals["days"]).withColumn(
            "slot", bucket
        )
        stored_counts = lookup_join(
            stored_counts, keys_df.distinct(), ["source_ip", "slot"], "left_semi"
        )
        updated_windows = (
            union_with_label("age", {"new": deltas.rows, "old": stored_counts})
            .withColumn("first_slot", explode(sequence(bucket - overlap, bucket)))
            .groupBy(
                "source_ip",
                time_bucket_start("first_slot", self.slide).alias("window_start"),
            )
            .agg(
                F.sum("failures").alias("failed_attempts"),
                count_distinct("target_user").alias("accounts_tried"),
                bool_or(col("age") == "new").alias("touched"),
            )
            .filter(col("touched") & (col("failed_attempts") > self.threshold))
        )
        append_in_order(
            batch_id, {self.windows: updated_windows, self.names: deltas.rows}
        )

    def read(self) -> DataFrame:
        return self.windows.read()


class AttackEpisodes(FailedLoginJob):
    """Sessionize each IP's failures with a maximum gap of `gap` seconds, giving responders one incident per attack.

    Episodes that do not exceed the threshold are stored too, since late data may extend one or merge two. An episode
    is keyed by its start time, so any that a batch merges into an earlier one are deleted in the same upsert.
    """

    KEYS = ("source_ip", "first_second")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = FAILURE_THRESHOLD,
        gap: int = 10 * MINUTE,
    ):
        super().__init__(spark, folder, threshold)
        fields = dict(
            source_ip=STRING,
            first_second=BIGINT,
            last_second=BIGINT,
            failed_attempts=BIGINT,
        )
        self.episodes = KeyedTable(spark, f"{folder}/episodes", fields, self.KEYS)
        self.gap = gap

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        event_seconds = epoch_seconds("timestamp")
        bucket_stats = batch_df.groupBy(
            "source_ip", time_bucket("timestamp", self.gap).alias("slot")
        ).agg(
            F.min(event_seconds).alias("first_second"),
            F.max(event_seconds).alias("last_second"),
            count("*").alias("failed_attempts"),
        )
        intervals = store(
            bucket_stats, earliest=coalesce(F.min("first_second"), lit(0))
        )
        batch_ips = store(intervals.rows.select("source_ip").distinct())
        may_merge = col("last_second") >= intervals.totals["earliest"] - self.gap
        existing_df = self.episodes.read_matching(batch_ips, may_merge).withColumn(
            "known_start", col("first_second")
        )
        merged_df = materialize(
            with_run_numbers(
                union_by_name([intervals.rows, existing_df]), "source_ip", self.gap
            )
            .groupBy("source_ip", "run")
            .agg(
                F.min("first_second").alias("first_second"),
                F.max("last_second").alias("last_second"),
                F.sum("failed_attempts").alias("failed_attempts"),
                collect_list("known_start").alias("absorbed"),
                bool_or(isnull("known_start")).alias("changed"),
            )
            .filter("changed")
        )
        superseded_start = explode(array_remove("absorbed", col("first_second"))).alias(
            "first_second"
        )
        self.episodes.upsert(
            merged_df, batch_id, removed=merged_df.select("source_ip", superseded_start)
        )

    def read(self) -> DataFrame:
        attacks = self.episodes.read().filter(col("failed_attempts") > self.threshold)
        start = from_epoch_seconds("first_second")
        end = from_epoch_seconds("last_second")
        return attacks.select(
            "source_ip",
            start.alias("episode_start"),
            end.alias("episode_end"),
            "failed_attempts",
        )
