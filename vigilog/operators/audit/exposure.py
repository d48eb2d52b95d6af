"""Account exposure analyses that join stored SSH events to the employee directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    struct,
)

from vigilog.functions.sshd import is_failure, is_login_attempt, is_success
from vigilog.operators.joins import lookup_join
from vigilog.operators.ssh.brute_force import find_logins_after_brute_force
from vigilog.schemas import FAILURE_THRESHOLD
from vigilog.sources.scratch import Stored, store


def _join_employees(
    events: DataFrame, directory: DataFrame | Stored, *columns: str
) -> DataFrame:
    user_events = events.select(
        col("target_user").alias("username"), "source_ip", *columns
    )
    return lookup_join(user_events, directory, ["username"])


def _is_unapproved_ip() -> Column:
    return col("source_ip") != col("approved_ip")


def compromised_employee_accounts(
    auth_logs: DataFrame, directory: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Find employees who need a password reset because an unapproved, brute-forcing IP logged in to their account."""
    return (
        _join_employees(
            find_logins_after_brute_force(auth_logs, threshold), directory, "timestamp"
        )
        .filter(_is_unapproved_ip())
        .groupBy("username", "employee_name", "department")
        .agg(
            count("*").alias("suspect_logins"),
            count_distinct("source_ip").alias("sources"),
            F.min("timestamp").alias("first_login"),
            F.max("timestamp").alias("last_login"),
            min_by("source_ip", struct("timestamp", "source_ip")).alias(
                "first_source_ip"
            ),
        )
    )


def department_exposure(auth_logs: DataFrame, directory: DataFrame) -> DataFrame:
    """Count failed and successful logins per department, split by whether the source IP was approved."""
    entries = store(directory)
    is_unapproved = _is_unapproved_ip()
    metric_conditions = {
        "typo_failures": is_failure() & ~is_unapproved,
        "foreign_failures": is_failure() & is_unapproved,
        "approved_logins": is_success() & ~is_unapproved,
        "mismatch_logins": is_success() & is_unapproved,
    }
    per_employee = (
        _join_employees(auth_logs.filter(is_login_attempt()), entries, "action")
        .groupBy("username")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    return (
        entries.rows.join(per_employee, "username", "left")
        .fillna(0, list(metric_conditions))
        .groupBy("department")
        .agg(
            count("*").alias("employees"),
            count_if(col("foreign_failures") > 0).alias("targeted_employees"),
            *(F.sum(name).alias(name) for name in metric_conditions),
        )
    )


def stale_directory_entries(auth_logs: DataFrame, directory: DataFrame) -> DataFrame:
    """Find entries with no successful login from their approved IP: dormant accounts and users of other IPs."""
    entries = store(directory.select("username", "approved_ip"))
    per_user_ip = (
        _join_employees(auth_logs.filter(is_success()), entries, "timestamp")
        .groupBy("username", "source_ip", _is_unapproved_ip().alias("foreign"))
        .agg(count("*").alias("logins"), F.max("timestamp").alias("last_login"))
    )
    per_user = per_user_ip.groupBy("username").agg(
        F.sum("logins").alias("logins"),
        F.max("last_login").alias("last_login"),
        min_by("source_ip", struct(-col("logins"), "source_ip")).alias("usual_ip"),
        bool_and("foreign").alias("stale"),
    )
    return (
        entries.rows.join(per_user, "username", "left")
        .fillna({"logins": 0, "stale": True})
        .filter("stale")
        .drop("stale")
    )
