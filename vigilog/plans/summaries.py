"""Dashboard tables that are updated incrementally, batch by batch, without rescanning earlier events.

Applying a batch is idempotent, including when it is retried after a partial failure.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, when

from vigilog.functions.times import HOUR, collect_days_within, time_bucket_start
from vigilog.operators.frames import union_by_name, sum_if
from vigilog.operators.joins import lookup_join
from vigilog.operators.ssh.activity import auth_totals
from vigilog.operators.web.traffic import aggregate_client_hours
from vigilog.schemas import (
    ACCESS,
    AUTH,
    BIGINT,
    BOOLEAN,
    CLOCK_TIME,
    FAILED_LOGIN,
    FAILURE_THRESHOLD,
    STRING,
)
from vigilog.sources.batch_tables import BatchId, BatchTable, KeyedTable
from vigilog.sources.log_tables import LogTable
from vigilog.sources.scratch import scope, store


class IncrementalSummary(ABC):
    """An incremental aggregate of one log. Pass batches to `apply`, or sync from a log table with `catch_up`."""

    # The backing tables, in commit order.
    tables: tuple[BatchTable, ...]

    @abstractmethod
    def apply(self, events: DataFrame, batch: BatchId) -> None:
        """Merge a batch of events into the summary, unless it has already been applied."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the summary of all events applied so far."""

    def catch_up(self, log_table: LogTable) -> DataFrame:
        """Apply the events stored since the last call, first completing any partially committed batch."""
        last_ids = [table.manifest().applied.get("ids") for table in self.tables]
        high_watermark = last_ids[-1]
        for last_id in (last_ids[0], log_table.required().last_id()):
            if last_id != high_watermark:
                events = log_table.events().filter(col("id") <= last_id)
                self.apply(
                    (
                        events
                        if high_watermark is None
                        else events.filter(col("id") > high_watermark)
                    ),
                    BatchId("ids", last_id),
                )
                high_watermark = last_id
        return self.read()


class TrafficTimeline(IncrementalSummary):
    """Incrementally maintained hourly traffic table.

    Distinct counts are not additive across batches, so the clients seen in each hour are kept in a separate table. A
    batch reads that table only for the affected days, shuffles only the clients that also appear in the batch, and
    upserts only the affected hours, however late the data arrives.
    """

    MEASURES = ("total_requests", "active_ips", "error_responses")

    def __init__(self, spark: SparkSession, folder: str):
        fields = dict(
            timestamp_hour=STRING,
            **dict.fromkeys(self.MEASURES, BIGINT),
            changed_by=STRING,
            is_new=BOOLEAN,
        )
        self.hours = KeyedTable(spark, f"{folder}/hours", fields, ["timestamp_hour"])
        self.clients = BatchTable(
            spark,
            f"{folder}/clients",
            dict(start=CLOCK_TIME, ip=STRING),
            dated_by="start",
        )
        self.tables = (self.hours, self.clients)

    @scope()
    def apply(self, events: DataFrame, batch: BatchId) -> None:
        if self.clients.has(batch):
            return
        client_hours = aggregate_client_hours(events).withColumn(
            "start", time_bucket_start("hour", HOUR)
        )
        incoming = store(client_hours, days=collect_days_within("start"))
        known_clients = lookup_join(
            self.clients.read_days(incoming.totals["days"]),
            incoming,
            ["start", "ip"],
            "left_semi",
        )
        new_clients_folder = self.clients.stage(
            incoming.rows.join(known_clients, ["start", "ip"], "left_anti")
        )

        hour = col("start").cast("string").alias("timestamp_hour")
        requests = incoming.rows.select(hour, "requests", "errors")
        increments = store(
            union_by_name(
                [
                    requests,
                    self.clients.read_folders([new_clients_folder]).select(hour, "ip"),
                ]
            )
            .groupBy("timestamp_hour")
            .agg(F.sum("requests"), count("ip"), F.sum("errors"))
            .toDF("timestamp_hour", *self.MEASURES)
        )
        totals = (
            union_by_name([increments.rows, self.hours.read_matching(increments)])
            .groupBy("timestamp_hour")
            .agg(
                *(F.sum(name).alias(name) for name in self.MEASURES),
                (count("changed_by") == 0).alias("is_new"),
            )
        )
        # Commit the hourly totals first, since their increments depend on the clients known before this batch.
        self.hours.upsert(totals.withColumn("changed_by", lit(str(batch))), batch)
        self.clients.commit([new_clients_folder], batch)

    def read(self) -> DataFrame:
        return self.hours.read().select("timestamp_hour", *self.MEASURES)

    def changes(self, batch: BatchId) -> DataFrame:
        """Return the full table, with `change_kind` (inserted, updated or unchanged) relative to the latest batch."""
        is_changed = col("changed_by") == str(batch)
        change_kind = (
            when(~is_changed, "unchanged")
            .when(col("is_new"), "inserted")
            .otherwise("updated")
        )
        return self.hours.read().select(
            "timestamp_hour", *self.MEASURES, change_kind.alias("change_kind")
        )


class AuthActivity(IncrementalSummary):
    """Running totals per source IP and action. Merging a batch needs no state other than the existing totals."""

    KEYS = ("source_ip", "auth_result")

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = FAILURE_THRESHOLD
    ):
        fields = dict.fromkeys(self.KEYS, STRING) | dict(
            event_count=BIGINT,
            first_attempt=CLOCK_TIME,
            last_attempt=CLOCK_TIME,
            count_before=BIGINT,
            changed_by=STRING,
        )
        self.totals = KeyedTable(spark, folder, fields, self.KEYS)
        self.threshold = threshold
        self.tables = (self.totals,)

    @scope()
    def apply(self, events: DataFrame, batch: BatchId) -> None:
        if self.totals.has(batch):
            return
        increments = store(auth_totals(events))
        merged = (
            union_by_name([increments.rows, self.totals.read_matching(increments)])
            .groupBy(*self.KEYS)
            .agg(
                F.sum("event_count").alias("event_count"),
                F.min("first_attempt").alias("first_attempt"),
                F.max("last_attempt").alias("last_attempt"),
                sum_if(isnotnull("changed_by"), "event_count").alias("count_before"),
            )
        )
        self.totals.upsert(merged.withColumn("changed_by", lit(str(batch))), batch)

    def read(self) -> DataFrame:
        return self.totals.read().drop("count_before", "changed_by")

    def changes(self, batch: BatchId) -> DataFrame:
        """Return the full table; `newly_flagged` marks IPs that crossed the failure threshold in the latest batch."""
        crossed_threshold = (col("count_before") <= self.threshold) & (
            col("event_count") > self.threshold
        )
        newly_flagged = (
            crossed_threshold
            & (col("auth_result") == FAILED_LOGIN)
            & (col("changed_by") == str(batch))
        )
        return (
            self.totals.read()
            .withColumn("newly_flagged", newly_flagged)
            .drop("count_before", "changed_by")
        )


# The summary class for each log kind.
SUMMARIES = {ACCESS: TrafficTimeline, AUTH: AuthActivity}
