"""Streaming audit of system logs. The user directory is snapshotted when a job is created and never refreshed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vigilog.operators.audit import logins
from vigilog.operators.frames import union_by_name
from vigilog.operators.joins import prune_lookup
from vigilog.schemas import BIGINT, BOOLEAN, FAILURE_THRESHOLD, STRING
from vigilog.sources.batch_tables import BatchId, BatchTable, KeyedTable
from vigilog.sources.scratch import materialize, store
from vigilog.sources.text_logs import decode_lines
from vigilog.streaming.job import StreamJob


class AuditJob(StreamJob):
    """Base class for jobs that check system log lines against a user directory with one row per username."""

    inputs = ("system_log_lines",)

    def __init__(self, spark: SparkSession, folder: str, directory: DataFrame):
        super().__init__(spark, folder)
        self.directory = store(directory.select("username", "approved_ip"))


class LoginAudit(AuditJob):
    """Append an alert for every successful login that the user directory does not approve."""

    cites_rows = True

    def __init__(self, spark: SparkSession, folder: str, directory: DataFrame):
        super().__init__(spark, folder, directory)
        string_fields = dict.fromkeys(
            ("log_file", "username", "ip", "verdict", "approved_ip"), STRING
        )
        self.alerts = BatchTable(
            spark, f"{folder}/alerts", dict(line_id=BIGINT, **string_fields)
        )

    def prepare(self, raw_lines: DataFrame) -> DataFrame:
        attempts = logins.extract_login_attempts(
            decode_lines(raw_lines), (logins.ACCEPTED,)
        )
        return attempts.select("outcome", "username", "ip", "line_id", "log_file")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        attempts = materialize(batch_df)
        directory_df = prune_lookup(self.directory, attempts, ["username"])
        classified_df = logins.classify_successful_logins(
            attempts, directory_df, "line_id", "log_file"
        )
        self.alerts.append(
            classified_df.filter(col("verdict") != logins.APPROVED), batch_id
        )

    def read(self) -> DataFrame:
        return self.alerts.read()


class FailureAudit(AuditJob):
    """Upsert a risk rating for each IP with failed logins. A batch looks up only its own usernames and IPs."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        directory: DataFrame,
        threshold: int = FAILURE_THRESHOLD,
    ):
        super().__init__(spark, folder, directory)
        fields = dict(ip=STRING, failed_count=BIGINT, risk=STRING, brute_force=BOOLEAN)
        self.ratings = KeyedTable(spark, f"{folder}/ratings", fields, ["ip"])
        self.threshold = threshold

    def prepare(self, raw_lines: DataFrame) -> DataFrame:
        attempts = logins.extract_login_attempts(
            decode_lines(raw_lines), (logins.FAILED,)
        )
        return attempts.select("outcome", "username", "ip")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        attempts = materialize(batch_df)
        deltas = store(
            logins.rate_failed_logins(
                attempts, prune_lookup(self.directory, attempts, ["username"])
            )
        )
        partial_ratings = union_by_name(
            [deltas.rows, self.ratings.read_matching(deltas)]
        )
        self.ratings.upsert(
            logins.merge_ratings(partial_ratings, self.threshold), batch_id
        )

    def read(self) -> DataFrame:
        return self.ratings.read()
