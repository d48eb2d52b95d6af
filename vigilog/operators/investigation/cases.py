"""Correlation of SSH and web detection findings into one case per IP and attack."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    sort_array,
    when,
)

from vigilog.functions.http import is_traversal
from vigilog.functions.sshd import is_success
from vigilog.functions.text import as_column
from vigilog.functions.times import HOUR, epoch_seconds, from_epoch_seconds, time_bucket
from vigilog.operators.frames import union_with_label
from vigilog.operators.guessing import find_successes_after_failure
from vigilog.operators.joins import lookup_join
from vigilog.operators.sequences import with_run_numbers
from vigilog.operators.ssh.brute_force import find_brute_force_ips
from vigilog.operators.web.clients import profile_failed_posts, detect_web_scanners
from vigilog.operators.web.traversal import detect_encoded_traversal
from vigilog.sources.scratch import materialize, store

COMPROMISE_DETECTION = "brute_force_compromises"


def _normalize_findings(
    df: DataFrame,
    ip_col: str,
    start_col: str,
    end_col: Column | str,
    **evidence_cols: str
) -> DataFrame:
    columns = dict(
        ip=ip_col, finding_start=start_col, finding_end=end_col, **evidence_cols
    )
    return df.select(*(as_column(value).alias(name) for name, value in columns.items()))


def combine_findings(web: DataFrame, auth: DataFrame) -> DataFrame:
    """Union the results of six detections as (detection, ip, finding_start, finding_end, event_id, subject).

    `event_id` is set for single-event findings, and `subject` is the targeted account, URL or form. Work that cases
    do not need is skipped, such as sorting the reports and collecting the usernames that an IP tried.
    """

    def normalize_events(df: DataFrame, ip_col: str, subject_col: str) -> DataFrame:
        return _normalize_findings(
            df, ip_col, "timestamp", "timestamp", event_id="id", subject=subject_col
        )

    brute_force_ips = store(find_brute_force_ips(auth))
    compromises = find_successes_after_failure(
        auth.filter(is_success()), brute_force_ips, ["source_ip"]
    )
    hour_end = from_epoch_seconds(epoch_seconds("hour_start") + HOUR - 1)
    findings = {
        "brute_force_sources": _normalize_findings(
            brute_force_ips.rows, "source_ip", "first_fail", "last_fail"
        ),
        COMPROMISE_DETECTION: normalize_events(compromises, "source_ip", "target_user"),
        "path_traversal_requests": normalize_events(
            web.filter(is_traversal()), "ip", "url"
        ),
        "encoded_traversal_requests": normalize_events(
            detect_encoded_traversal(web), "ip", "url"
        ),
        "web_login_guessing": _normalize_findings(
            profile_failed_posts(web), "ip", "first_fail", "last_fail", subject="path"
        ),
        "web_scanners": _normalize_findings(
            detect_web_scanners(web), "ip", "hour_start", hour_end
        ),
    }
    return union_with_label("detection", findings)


def assign_cases(findings: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Sessionize findings into cases by adding `case_start`, which together with `ip` identifies a case.

    An IP's findings are merged transitively if they overlap or are at most `max_gap` seconds apart. Findings that
    start in the same `max_gap`-second bucket always share a case, so only one interval per bucket is sorted,
    regardless of how many findings an IP has.
    """
    bucketed = materialize(findings).withColumn(
        "slot", time_bucket("finding_start", max(max_gap, 1))
    )
    intervals = bucketed.groupBy("ip", "slot").agg(
        epoch_seconds(F.min("finding_start")).alias("first_second"),
        epoch_seconds(F.max("finding_end")).alias("last_second"),
    )
    case_start = from_epoch_seconds(
        F.min("first_second").over(Window.partitionBy("ip", "run"))
    )
    case_lookup = with_run_numbers(intervals, "ip", max_gap).select(
        "ip", "slot", case_start.alias("case_start")
    )
    return lookup_join(bucketed, case_lookup, ["ip", "slot"]).drop("slot")


def summarize_cases(case_findings: DataFrame, directory: DataFrame) -> DataFrame:
    """Return one row per case with its time range, detections, compromised account count and staff IP flag."""
    compromised_account = when(col("detection") == COMPROMISE_DETECTION, col("subject"))
    cases = case_findings.groupBy("ip", "case_start").agg(
        F.max("finding_end").alias("case_end"),
        count("*").alias("findings"),
        array_join(sort_array(collect_set("detection")), ",").alias("detections"),
        count_distinct(compromised_account).alias("accounts_entered"),
    )
    approved_ips = directory.select(
        col("approved_ip").alias("ip"), lit(True).alias("staff_address")
    ).distinct()
    return lookup_join(cases, approved_ips, ["ip"], "left").fillna(
        {"staff_address": False}
    )
