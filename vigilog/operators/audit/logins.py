"""Login audit: extract password logins from raw system logs and rate them against the employee directory.

The audit requires no specific header format or timestamp, so it also works on logs that ingestion cannot parse.
Every `directory` argument must have one row per username, as returned by `get_current_directory`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from vigilog.functions import sshd
from vigilog.functions.text import WHITESPACE, concat_sorted, strip
from vigilog.operators.frames import union_with_label
from vigilog.operators.joins import lookup_join
from vigilog.schemas import FAILURE_THRESHOLD
from vigilog.sources.scratch import Stored, materialize

FAILED, ACCEPTED = "failed", "accepted"
APPROVED = "APPROVED"
IP_MISMATCH = "IP_MISMATCH"
UNLISTED = "UNKNOWN_USER"

# Risk levels for an IP with failed logins, mapped to the reason reported for each.
RISK_REASONS = {
    "LOW": "EMPLOYEE FAT-FINGER TYPO",
    "HIGH": "UNKNOWN SOURCE",
    "CRITICAL": "ANOMALOUS IP TARGETING EMPLOYEE ACCOUNT",
}

_OUTCOME_PATTERNS = {FAILED: sshd.FAILED_PASSWORD, ACCEPTED: sshd.ACCEPTED_PASSWORD}

Directory = DataFrame | Stored


def _match_outcome(outcome: str) -> Column:
    return sshd.extract_message(
        "line", _OUTCOME_PATTERNS[outcome], sshd.PROTOCOL_SUFFIX
    )


def extract_login_attempts(
    lines: DataFrame, outcomes: tuple[str, ...] = (FAILED, ACCEPTED)
) -> DataFrame:
    """Filter to password login lines and add outcome, username and ip. A line matching both outcomes yields two rows."""
    matches = (
        struct(lit(outcome).alias("outcome"), _match_outcome(outcome).alias("_found"))
        for outcome in outcomes
    )
    fields = {
        "username": sshd.extract_user("_found"),
        "ip": sshd.extract_address("_found"),
        "line": strip("line"),
    }
    attempts = lines.select("*", inline(array(*matches))).filter(isnotnull("_found"))
    return attempts.withColumns(fields).drop("_found")


def filter_attempts_by_ip(attempts: DataFrame, ip: str | None = None) -> DataFrame:
    """Return the attempts that match `ip` exactly, or all attempts if `ip` is None or blank.

    A line with a failed attempt from another IP is attributed to that IP, so all of its attempts are excluded.
    """
    ip = (ip or "").strip(WHITESPACE)
    if not ip:
        return attempts
    attributed_ip = coalesce(sshd.extract_address(_match_outcome(FAILED)), col("ip"))
    return attempts.filter(
        col("line").contains(ip) & (col("ip") == ip) & (attributed_ip == ip)
    )


def _join_directory(
    attempts: DataFrame, outcome: str, directory: Directory, *columns: str
) -> DataFrame:
    filtered = attempts.filter(col("outcome") == outcome).select(
        "username", "ip", *columns
    )
    return lookup_join(filtered, directory, ["username"], "left")


def _login_verdict() -> Column:
    approved_ip = col("approved_ip")
    return (
        when(approved_ip.isNull(), UNLISTED)
        .when(approved_ip == col("ip"), APPROVED)
        .otherwise(IP_MISMATCH)
    )


def _risk_level(tried_own_account: Column, tried_employee_account: Column) -> Column:
    """Return an IP's risk level. A failure on an account it is approved for counts as a typo and takes precedence."""
    return (
        when(tried_own_account, "LOW")
        .when(tried_employee_account, "CRITICAL")
        .otherwise("HIGH")
        .alias("risk")
    )


def _aggregate_risk() -> Column:
    """Return an aggregate expression for the risk level of an IP's failed logins."""
    return _risk_level(
        bool_or(col("approved_ip") == col("ip")), count("approved_ip") > 0
    )


def _is_brute_force(threshold: int) -> Column:
    return ((col("failed_count") > threshold) & (col("risk") != "LOW")).alias(
        "brute_force"
    )


def rate_failed_logins(
    attempts: DataFrame, directory: Directory, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Compute failed_count, risk and brute_force per IP, without collecting the attempted usernames."""
    failures = _join_directory(attempts, FAILED, directory)
    return (
        failures.groupBy("ip")
        .agg(count("*").alias("failed_count"), _aggregate_risk())
        .select("*", _is_brute_force(threshold))
    )


def merge_ratings(ratings: DataFrame, threshold: int = FAILURE_THRESHOLD) -> DataFrame:
    """Merge partial `rate_failed_logins` results into the ratings for the whole log."""
    risk = _risk_level(
        bool_or(col("risk") == "LOW"), bool_or(col("risk") == "CRITICAL")
    )
    merged = ratings.groupBy("ip").agg(
        F.sum("failed_count").alias("failed_count"), risk
    )
    return merged.select("*", _is_brute_force(threshold))


def classify_successful_logins(
    attempts: DataFrame, directory: Directory, *columns: str
) -> DataFrame:
    """Left join accepted attempts to the directory and add a `verdict`, keeping the given `columns`."""
    return _join_directory(attempts, ACCEPTED, directory, *columns).withColumn(
        "verdict", _login_verdict()
    )


def audit_failed_logins(
    attempts: DataFrame,
    directory: Directory,
    threshold: int = FAILURE_THRESHOLD,
    order: str = "position",
) -> DataFrame:
    """Rate every IP with a failed login, in order of first appearance.

    `other_employees` counts the targeted employee accounts that have a different approved IP, so that a LOW
    rating does not mask an attack from an employee's own IP.
    """
    per_ip_user = (
        _join_directory(attempts, FAILED, directory, order)
        .groupBy("ip", "username", "approved_ip")
        .agg(count("*").alias("failures"), F.min(order).alias(order))
    )
    ratings = per_ip_user.groupBy("ip").agg(
        F.sum("failures").alias("failed_count"),
        concat_sorted("username", ", ").alias("users"),
        _aggregate_risk(),
        count_if(col("approved_ip") != col("ip")).alias("other_employees"),
        F.min(order).alias(order),
    )
    reason = coalesce(
        *(when(col("risk") == risk, text) for risk, text in RISK_REASONS.items())
    )
    return ratings.orderBy(order).select(
        "ip",
        "failed_count",
        "users",
        "risk",
        reason.alias("reason"),
        _is_brute_force(threshold),
        "other_employees",
    )


def audit_successful_logins(
    attempts: DataFrame, directory: Directory, order: str = "position"
) -> DataFrame:
    """Return a verdict for each successful login, in log order. Employee details are null unless it is approved."""
    is_approved = col("verdict") == APPROVED
    employee_cols = (
        when(is_approved, col(name)).alias(name)
        for name in ("employee_name", "department")
    )
    return (
        classify_successful_logins(attempts, directory, order)
        .orderBy(order)
        .select("username", "ip", "verdict", *employee_cols)
    )


def build_audit_summary(failed: DataFrame, successful: DataFrame) -> DataFrame:
    """Union the failed and successful login audits, labelling each row with its `section`."""
    columns = ("ip", "users", "attempts", "rating", "brute_force")
    sections = {
        FAILED: failed.select("ip", "users", "failed_count", "risk", "brute_force"),
        ACCEPTED: successful.select("ip", "username", lit(1), "verdict", lit(None)),
    }
    return union_with_label(
        "section", {name: df.toDF(*columns) for name, df in sections.items()}
    )


def audit_verdict_changes(
    attempts: DataFrame, directory: Directory, proposed_directory: Directory
) -> DataFrame:
    """Return login counts by username and IP for logins whose verdict would change under the proposed directory."""
    accepted = attempts.filter(col("outcome") == ACCEPTED)
    logins = materialize(
        accepted.groupBy("username", "ip").agg(count("*").alias("logins"))
    )
    for name, entries in (
        ("old_verdict", directory),
        ("new_verdict", proposed_directory),
    ):
        logins = lookup_join(logins, entries, ["username"], "left").select(
            *logins.columns, _login_verdict().alias(name)
        )
    changed = logins.filter(col("old_verdict") != col("new_verdict"))
    return changed.select("username", "ip", "old_verdict", "new_verdict", "logins")
