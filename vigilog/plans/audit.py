"""Jobs that audit log files against a user directory CSV and append entries to it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from vigilog.operators.audit import logins
from vigilog.operators.audit.directory import validate_additions, get_current_directory
from vigilog.schemas import DIRECTORY_FIELDS, FAILURE_THRESHOLD
from vigilog.session import run_concurrently
from vigilog.sources import files
from vigilog.sources.directory_files import append_records, read_directory
from vigilog.sources.scratch import materialize, store
from vigilog.sources.text_logs import read_log_lines_lenient

log = logging.getLogger(__name__)


def load_directory(spark: SparkSession, path: str) -> DataFrame:
    """Load the current entries of a directory CSV. A missing file logs a warning and yields an empty DataFrame."""
    return get_current_directory(read_directory(spark, path))


class Audit:
    """A login audit of system log files, optionally filtered to one IP. The files are read once for all reports."""

    def __init__(
        self,
        spark: SparkSession,
        log_paths: files.Paths,
        directory_path: str,
        ip: str | None = None,
        threshold: int = FAILURE_THRESHOLD,
    ):
        attempts = logins.extract_login_attempts(
            read_log_lines_lenient(spark, log_paths)
        )
        attempts = logins.filter_attempts_by_ip(attempts, ip).select(
            "outcome", "username", "ip", "position"
        )
        self.attempts, self.directory = run_concurrently(
            spark,
            lambda: materialize(attempts),
            lambda: store(load_directory(spark, directory_path)),
        )
        self.threshold = threshold
        log.info("Auditing against %d directory entries", self.directory.row_count)

    def failed_logins(self) -> DataFrame:
        return logins.audit_failed_logins(self.attempts, self.directory, self.threshold)

    def successful_logins(self) -> DataFrame:
        return logins.audit_successful_logins(self.attempts, self.directory)

    def summary(self) -> DataFrame:
        return logins.build_audit_summary(
            self.failed_logins(), self.successful_logins()
        )


@dataclass(frozen=True)
class DirectoryChange:
    """The current directory entries, each with its `origin` (kept, replaced or added), and the rejected additions."""

    entries: DataFrame
    rejected: DataFrame


def append_directory(
    additions: DataFrame, path: str, order_by: str = "position"
) -> DirectoryChange:
    """Append additions with all four required fields to a directory CSV, superseding earlier entries by username."""
    spark = additions.sparkSession
    existing_users = load_directory(spark, path).select(
        "username", lit(True).alias("was_listed")
    )
    valid_df, rejected_df = validate_additions(materialize(additions))
    appended_count = append_records(valid_df.orderBy(order_by), path)
    log.info("Appended %d entries to %s", appended_count, path)
    # Safe to collect: at most one row per combination of the four fields.
    for row in rejected_df.groupBy("missing_fields").count().collect():
        log.warning(
            "Rejected %d additions without %s", row["count"], row.missing_fields
        )

    upserted_users = (
        valid_df.select("username").distinct().withColumn("was_named", lit(True))
    )
    origin = (
        when(isnull("was_named"), "kept")
        .when(col("was_listed"), "replaced")
        .otherwise("added")
    )
    entries = (
        load_directory(spark, path)
        .join(existing_users, "username", "left")
        .join(upserted_users, "username", "left")
    )
    return DirectoryChange(
        entries.select(*DIRECTORY_FIELDS, origin.alias("origin")), rejected_df
    )
