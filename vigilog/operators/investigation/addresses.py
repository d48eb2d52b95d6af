"""Per-IP profiles and timelines built from the web and auth logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
)

from vigilog.functions.http import is_error, is_traversal
from vigilog.functions.sshd import is_failure, is_login_attempt, is_success
from vigilog.functions.times import seconds_between
from vigilog.operators.frames import union_with_label
from vigilog.operators.joins import lookup_join
from vigilog.operators.sequences import running_max, total, with_running_aggregates
from vigilog.operators.ssh.brute_force import find_brute_force_ips
from vigilog.schemas import FAILURE_THRESHOLD


def source_profiles(web: DataFrame, auth: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per IP that made a request or a login attempt, as a starting point for investigations."""
    web_stats = web.groupBy("ip").agg(
        count("*").alias("requests"),
        count_if(is_error()).alias("error_requests"),
        count_if(is_traversal()).alias("traversal_requests"),
        F.min("timestamp").alias("first_request"),
        F.max("timestamp").alias("last_request"),
    )
    ssh_stats = (
        auth.filter(is_login_attempt())
        .groupBy(col("source_ip").alias("ip"))
        .agg(
            count_if(is_failure()).alias("failed_logins"),
            count_if(is_success()).alias("successful_logins"),
            count_distinct("target_user").alias("accounts_tried"),
            F.min("timestamp").alias("first_attempt"),
            F.max("timestamp").alias("last_attempt"),
        )
    )
    approval_counts = directory.groupBy(col("approved_ip").alias("ip")).agg(
        count("*").alias("approved_for")
    )
    return (
        web_stats.join(ssh_stats, "ip", "full")
        .join(approval_counts, "ip", "left")
        .select(
            "ip",
            "requests",
            "error_requests",
            "traversal_requests",
            "failed_logins",
            "successful_logins",
            "accounts_tried",
            least("first_request", "first_attempt").alias("first_seen"),
            greatest("last_request", "last_attempt").alias("last_seen"),
            "approved_for",
        )
        .fillna(0)
    )


def cross_source_timeline(
    web: DataFrame, auth: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return all events, numbered chronologically, for each IP that tried both SSH brute force and path traversal."""
    brute_force_ips = find_brute_force_ips(auth, threshold).select(
        col("source_ip").alias("ip")
    )
    attacker_ips = brute_force_ips.join(
        web.filter(is_traversal()).select("ip").distinct(), "ip"
    )

    columns = ("ip", "event_id", "timestamp", "activity", "subject")
    logs = {
        "auth": auth.select(
            "source_ip", "id", "timestamp", "action", "target_user"
        ).toDF(*columns),
        "web": web.select("ip", "id", "timestamp", "method", "url").toDF(*columns),
    }
    timeline = with_running_aggregates(
        lookup_join(
            union_with_label("log_kind", logs), attacker_ips, ["ip"], "left_semi"
        ),
        ["ip"],
        ["timestamp", "log_kind", "event_id"],
        before={"earlier": total(lit(1)), "previous": running_max("timestamp")},
    )
    step_no = col("earlier") + 1
    gap = seconds_between("previous", "timestamp")
    return timeline.select(
        "ip",
        step_no.alias("step_no"),
        "log_kind",
        *columns[1:],
        gap.alias("gap_seconds")
    )
