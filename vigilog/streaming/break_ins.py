"""Streaming alerts on logins that correlate with suspicious events, regardless of which arrives first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, sequence, when

from vigilog.functions.http import is_traversal
from vigilog.functions.sshd import is_failure, is_login_attempt, is_success
from vigilog.functions.times import (
    HOUR,
    collect_days_within,
    seconds_between,
    time_bucket,
)
from vigilog.operators.frames import union_by_name, union_with_label
from vigilog.operators.joins import lookup_join, tiled_join
from vigilog.schemas import BIGINT, CLOCK_TIME, FAILURE_THRESHOLD, STRING
from vigilog.sources.batch_tables import (
    BatchId,
    BatchTable,
    BucketedTable,
    KeyedTable,
    append_in_order,
)
from vigilog.sources.scratch import materialize, store
from vigilog.streaming.job import StreamJob


class CompromiseAlerts(StreamJob):
    """Alert once on each successful login from a brute-forcing IP, in the batch that completes the evidence.

    Once an IP exceeds the threshold, `suspect_since` is the time of its first failure. It can only move earlier,
    so a batch alerts on its own logins from that time on, and on stored logins between the new and previous values.
    Only logins without an alert are stored, and they are re-read only for IPs whose `suspect_since` changed.
    """

    inputs = ("auth_logs",)
    cites_rows = True

    def __init__(
        self, spark: SparkSession, folder: str, threshold: int = FAILURE_THRESHOLD
    ):
        super().__init__(spark, folder)
        login_fields = dict(
            id=BIGINT, source_ip=STRING, success_time=CLOCK_TIME, target_user=STRING
        )
        profile_fields = dict(
            source_ip=STRING,
            failures=BIGINT,
            first_fail=CLOCK_TIME,
            suspect_since=CLOCK_TIME,
        )
        self.alerts = BatchTable(spark, f"{folder}/alerts", login_fields)
        self.logins = BucketedTable(
            spark, f"{folder}/logins", login_fields, bucketed_by="source_ip"
        )
        self.addresses = KeyedTable(
            spark, f"{folder}/addresses", profile_fields, ["source_ip"]
        )
        self.threshold = threshold

    def prepare(self, auth_df: DataFrame) -> DataFrame:
        return auth_df.filter(is_login_attempt()).select(
            "id", "source_ip", "timestamp", "target_user", "action"
        )

    def _updated_profiles(self, attempts: DataFrame) -> DataFrame:
        first_fail = F.min(when(is_failure(), col("timestamp"))).alias("first_fail")
        deltas = store(
            attempts.groupBy("source_ip").agg(
                count_if(is_failure()).alias("failures"), first_fail
            )
        )
        return (
            union_by_name([deltas.rows, self.addresses.read_matching(deltas)])
            .groupBy("source_ip")
            .agg(
                F.sum("failures").alias("failures"),
                F.min("first_fail").alias("first_fail"),
                F.min("suspect_since").alias("alerted_since"),
            )
            .filter(col("failures") > 0)
            .withColumn(
                "suspect_since",
                when(col("failures") > self.threshold, col("first_fail")),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        attempts = materialize(batch_df)
        login_time = col("success_time")
        suspect_since = col("suspect_since")
        alerted_since = col("alerted_since")
        suspect_since_changed = ~suspect_since.eqNullSafe(alerted_since)
        profiles = store(
            self._updated_profiles(attempts), reopened=count_if(suspect_since_changed)
        )

        new_logins = (
            attempts.filter(is_success()).drop("action").toDF(*self.alerts.fields)
        )
        enriched_logins = lookup_join(new_logins, profiles, ["source_ip"], "left")
        candidate_dfs = [enriched_logins]
        if profiles.totals["reopened"] and self.logins.exists():
            changed_profiles = store(profiles.rows.filter(suspect_since_changed))
            stored_logins = lookup_join(
                self.logins.read_buckets(changed_profiles),
                changed_profiles,
                ["source_ip"],
            )
            candidate_dfs.append(
                stored_logins.filter(
                    alerted_since.isNull() | (login_time < alerted_since)
                )
            )
        alerts = union_by_name(candidate_dfs).filter(login_time >= suspect_since)
        unflagged_logins = enriched_logins.filter(
            suspect_since.isNull() | (login_time < suspect_since)
        )
        append_in_order(
            batch_id,
            {
                self.alerts: alerts,
                self.logins: unflagged_logins,
                self.addresses: profiles.rows,
            },
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class ProbeLoginCorrelation(StreamJob):
    """Join each path traversal probe to the SSH logins from the same IP up to `max_lag_seconds` later.

    Each batch joins new probes to all logins and stored probes to new logins, so a pair is emitted once, when its
    second event arrives. Only the date partitions within range of the batch are read, and only the same or adjacent
    time buckets are shuffled.
    """

    inputs = ("web_logs", "auth_logs")
    cites_rows = True

    def __init__(self, spark: SparkSession, folder: str, max_lag_seconds: int = HOUR):
        super().__init__(spark, folder)
        event_fields = dict(
            side=STRING, id=BIGINT, ip=STRING, timestamp=CLOCK_TIME, subject=STRING
        )
        match_fields = dict(
            probe_id=BIGINT,
            login_id=BIGINT,
            ip=STRING,
            probe_time=CLOCK_TIME,
            url=STRING,
            login_time=CLOCK_TIME,
            target_user=STRING,
        )
        self.events = BatchTable(
            spark, f"{folder}/events", event_fields, dated_by="timestamp"
        )
        self.matches = BatchTable(spark, f"{folder}/matches", match_fields)
        self.within = max_lag_seconds

    def prepare(self, web_df: DataFrame, auth_df: DataFrame) -> DataFrame:
        dfs_by_side = {
            "probe": web_df.filter(is_traversal()).select(
                "id", "ip", "timestamp", "url"
            ),
            "login": auth_df.filter(is_success()).select(
                "id", "source_ip", "timestamp", "target_user"
            ),
        }
        columns = ("id", "ip", "timestamp", "subject")
        return union_with_label(
            "side", {side: df.toDF(*columns) for side, df in dfs_by_side.items()}
        )

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        new_events = store(batch_df, days=collect_days_within("timestamp", self.within))
        bucket = time_bucket("timestamp", self.within)
        is_new = col("age") == "new"
        keys_df = new_events.rows.select(
            "ip", explode(sequence(bucket - 1, bucket + 1)).alias("slot")
        ).distinct()
        history = self.events.read_days(new_events.totals["days"]).withColumn(
            "slot", bucket
        )
        old_events = materialize(
            lookup_join(history, keys_df, ["ip", "slot"], "left_semi").select(
                *self.events.fields
            )
        )
        events = union_with_label("age", {"new": new_events.rows, "old": old_events})

        # A matching login is in the probe's time bucket or the next. A probe's `age` is that of the logins it must join.
        logins = events.filter(col("side") == "login").select(
            "ip", bucket, "age", "id", "timestamp", "subject"
        )
        probes = (
            events.filter(col("side") == "probe")
            .withColumn("slot", explode(array(bucket, bucket + 1)))
            .withColumn(
                "age",
                explode(when(is_new, lit(["new", "old"])).otherwise(lit(["new"]))),
            )
            .select("ip", "slot", "age", "id", "timestamp", "subject")
        )
        join_keys = ["ip", "slot", "age"]
        candidate_pairs = tiled_join(
            probes.toDF(*join_keys, "probe_id", "probe_time", "url"),
            logins.toDF(*join_keys, "login_id", "login_time", "target_user"),
            join_keys,
        )
        matches = candidate_pairs.filter(
            seconds_between("probe_time", "login_time").between(0, self.within)
        )
        append_in_order(batch_id, {self.matches: matches, self.events: new_events.rows})

    def read(self) -> DataFrame:
        return self.matches.read()
