"""Detect password attack patterns that per-IP failure counts miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, inline, isnotnull, isnull, lit

from vigilog.functions.addresses import enclosing_networks
from vigilog.functions.sshd import is_failure, is_login_attempt, is_success
from vigilog.functions.times import HOUR, event_date, time_bucket, time_bucket_start
from vigilog.operators.guessing import build_failure_profile, with_success_stats
from vigilog.operators.joins import lookup_join
from vigilog.operators.ssh.brute_force import find_brute_force_ips
from vigilog.schemas import FAILURE_THRESHOLD

ADMIN_ACCOUNTS = ("root", "admin")


def detect_password_spraying(
    auth: DataFrame, min_accounts: int = 10, max_avg_attempts: int = 2
) -> DataFrame:
    """Find days when an IP failed on at least `min_accounts` accounts, averaging at most `max_avg_attempts` each."""
    account_stats = (
        auth.filter(is_login_attempt() & isnotnull("target_user"))
        .groupBy(
            "source_ip", event_date("timestamp").alias("event_date"), "target_user"
        )
        .agg(
            count_if(is_failure()).alias("failures"),
            bool_or(is_success()).alias("entered"),
        )
    )
    accounts_tried = col("accounts_tried")
    return (
        account_stats.groupBy("source_ip", "event_date")
        .agg(
            count_if(col("failures") > 0).alias("accounts_tried"),
            F.sum("failures").alias("failed_attempts"),
            count_if("entered").alias("accounts_entered"),
        )
        .filter(
            (accounts_tried >= min_accounts)
            & (col("failed_attempts") <= max_avg_attempts * accounts_tried)
        )
    )


def detect_distributed_account_attacks(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Find hours in which an account had failed logins from more than `threshold` distinct IPs.

    `quiet_sources` counts how many of those IPs never exceed the brute-force threshold individually.
    """
    failures = auth.filter(is_failure() & isnotnull("target_user")).select(
        "target_user", time_bucket("timestamp", HOUR).alias("hour"), "source_ip"
    )
    brute_force_ips = find_brute_force_ips(auth, threshold).select(
        "source_ip", lit(True).alias("reported")
    )
    failures_per_ip = (
        lookup_join(failures, brute_force_ips, ["source_ip"], "left")
        .groupBy("target_user", "hour", "source_ip", "reported")
        .count()
    )
    return (
        failures_per_ip.groupBy(
            "target_user", time_bucket_start("hour", HOUR).alias("hour_start")
        )
        .agg(
            F.count("*").alias("sources"),
            F.sum("count").alias("failed_attempts"),
            count_if(isnull("reported")).alias("quiet_sources"),
        )
        .filter(col("sources") > threshold)
    )


def admin_account_attacks(auth: DataFrame, directory: DataFrame) -> DataFrame:
    """Return unapproved IPs with failed logins on admin accounts, and their count of subsequent successful logins."""
    user = col("target_user")
    attempts = auth.filter(user.isin(*ADMIN_ACCOUNTS))
    failure_counts = {
        f"{name}_failures": count_if(user == name) for name in ADMIN_ACCOUNTS
    }
    agg_exprs = (count.alias(name) for name, count in failure_counts.items())
    profile = build_failure_profile(
        attempts.filter(is_failure()), ["source_ip"], 0, *agg_exprs
    )
    approved_ips = directory.select(col("approved_ip").alias("source_ip")).distinct()
    return (
        with_success_stats(profile, attempts.filter(is_success()), ["source_ip"])
        .join(approved_ips, "source_ip", "left_anti")
        .select("source_ip", *failure_counts, "first_fail", "last_fail", "successes")
    )


def roll_up_subnet_failures(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Count failures, source IPs and brute-force IPs per /24, /16 and /8 subnet, to help choose ranges to block."""
    failures_per_ip = auth.filter(is_failure()).groupBy("source_ip").count()
    return (
        failures_per_ip.select("count", inline(enclosing_networks("source_ip")))
        .groupBy("network", "prefix_length")
        .agg(
            F.sum("count").alias("failed_attempts"),
            F.count("*").alias("sources"),
            count_if(col("count") > threshold).alias("flagged_sources"),
        )
    )
