"""Detect SSH brute-force sources and the successful logins that suggest a compromise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    min_by,
    struct,
    when,
)

from vigilog.functions.sshd import is_failure, is_login_attempt, is_success
from vigilog.functions.text import concat_sorted
from vigilog.functions.times import MINUTE, epoch_seconds, from_epoch_seconds
from vigilog.operators.guessing import (
    build_failure_profile,
    find_successes_after_failure,
)
from vigilog.operators.joins import lookup_join
from vigilog.operators.sequences import (
    running_min,
    with_running_aggregates,
    with_trailing_aggregates,
)
from vigilog.schemas import FAILURE_THRESHOLD


def find_brute_force_ips(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return the failure profile of each `source_ip` with more than `threshold` failures over any time span."""
    return build_failure_profile(auth.filter(is_failure()), ["source_ip"], threshold)


def brute_force_sources(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return IPs with more than `threshold` failed logins and the usernames they targeted, most failures first.

    Failures are pre-aggregated by IP and username, which spreads a high-volume IP across tasks to reduce skew.
    """
    failures_per_ip_user = (
        auth.filter(is_failure())
        .groupBy("source_ip", "target_user")
        .agg(
            count("*").alias("failures"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    return (
        failures_per_ip_user.groupBy("source_ip")
        .agg(
            F.sum("failures").alias("failed_attempts"),
            F.min("first").alias("attack_start"),
            F.max("last").alias("attack_end"),
            concat_sorted("target_user", ",").alias("targeted_users"),
        )
        .filter(col("failed_attempts") > threshold)
        .orderBy(desc("failed_attempts"), "source_ip")
    )


def find_logins_after_brute_force(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return every successful login, for any user, from a brute-force IP at or after its first failure."""
    successes = auth.filter(is_success()).select(
        "id", "source_ip", "timestamp", "target_user"
    )
    return find_successes_after_failure(
        successes, find_brute_force_ips(auth, threshold), ["source_ip"]
    )


def brute_force_compromises(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Format `find_logins_after_brute_force` as a report, sorted by descending failure count."""
    return (
        find_logins_after_brute_force(auth, threshold)
        .orderBy(desc("failed_attempts"), "source_ip", "timestamp", "id")
        .select(
            "source_ip",
            col("failed_attempts").alias("failed_count"),
            "first_fail",
            "last_fail",
            col("timestamp").alias("success_time"),
            "target_user",
        )
    )


def detect_brute_force_bursts(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD, window_seconds: int = MINUTE
) -> DataFrame:
    """Return IPs with more than `threshold` failures within a sliding window of `window_seconds`."""
    failures_per_second = (
        auth.filter(is_failure())
        .groupBy("source_ip", epoch_seconds("timestamp").alias("second"))
        .count()
    )
    rolling_counts = with_trailing_aggregates(
        failures_per_second, ["source_ip"], window_seconds - 1, rate=F.sum("count")
    )
    rate, second = col("rate"), col("second")
    return (
        rolling_counts.groupBy("source_ip")
        .agg(
            F.max(rate).alias("peak_failures"),
            from_epoch_seconds(min_by(second, struct(-rate, second))).alias(
                "peak_time"
            ),
            from_epoch_seconds(F.min(when(rate > threshold, second))).alias(
                "first_alert"
            ),
            F.sum("count").alias("failed_attempts"),
        )
        .filter(col("peak_failures") > threshold)
    )


def detect_success_after_failure_streak(
    auth: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return successful logins that follow more than `threshold` consecutive failures from the same IP.

    Each failure is assigned to the next success from its IP. Within the same second, failures sort first.
    """
    attempts = auth.filter(is_login_attempt()).select(
        "source_ip", "timestamp", is_success().alias("succeeded"), "id", "target_user"
    )
    is_failed = ~col("succeeded")
    # Most brute-force IPs never log in successfully, so filter them out to avoid sorting their failures.
    candidate_ips = (
        attempts.groupBy("source_ip")
        .agg(
            (bool_or("succeeded") & (count_if(is_failed) > threshold)).alias("possible")
        )
        .filter("possible")
    )
    success = when(col("succeeded"), struct("timestamp", "id", "target_user"))
    with_next_success = with_running_aggregates(
        lookup_join(attempts, candidate_ips, ["source_ip"], "left_semi"),
        ["source_ip"],
        ["timestamp", "succeeded", "id"],
        after={"login": running_min(success)},
    )
    return (
        with_next_success.filter(is_failed & isnotnull("login"))
        .select(
            "login.id",
            "source_ip",
            col("login.timestamp").alias("success_time"),
            "login.target_user",
            "timestamp",
            (col("target_user") == col("login.target_user")).alias("same_user"),
        )
        .groupBy("id", "source_ip", "success_time", "target_user")
        .agg(
            count("*").alias("streak_failures"),
            F.min("timestamp").alias("streak_start"),
            count_if("same_user").alias("same_user_failures"),
        )
        .filter(col("streak_failures") > threshold)
    )
