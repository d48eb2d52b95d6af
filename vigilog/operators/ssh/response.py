"""Incident response for brute-force alerts: threshold tuning, block proposals and evidence extraction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from vigilog.functions.addresses import ipv4_network
from vigilog.functions.sshd import is_failure, is_login_attempt, is_success
from vigilog.functions.text import strip
from vigilog.operators.ingest.parsing import parse_events
from vigilog.operators.ingest.validation import filter_valid_rows
from vigilog.operators.joins import lookup_join
from vigilog.schemas import AUTH, DEFAULT_YEAR, FAILURE_THRESHOLD
from vigilog.sources.scratch import materialize, store


def _build_ip_login_stats(auth: DataFrame, directory: DataFrame) -> DataFrame:
    """Return (ip, failures, entered, approved) for every IP that attempted a login or is approved for a user."""
    attempt_stats = (
        auth.filter(is_login_attempt())
        .groupBy(col("source_ip").alias("ip"))
        .agg(
            count_if(is_failure()).alias("failures"),
            bool_or(is_success()).alias("entered"),
        )
    )
    approved_ips = (
        directory.select(col("approved_ip").alias("ip"))
        .distinct()
        .withColumn("approved", lit(True))
    )
    return attempt_stats.join(approved_ips, "ip", "full").fillna(
        {"failures": 0, "entered": False, "approved": False}
    )


def threshold_tradeoffs(
    auth: DataFrame,
    directory: DataFrame,
    labels: DataFrame,
    thresholds: Sequence[int] = (1, 2, 3, 5, 10, 20, 50),
) -> DataFrame:
    """Compute alert counts, precision and recall for each candidate failure threshold, to guide tuning.

    `employee_sources` counts alerts on approved IPs. `precision` and `recall` are measured against analyst
    labels (ip, hostile) for IPs with at least one failure, and are null when there are no relevant labels.
    """
    ip_labels = labels.groupBy("ip").agg(bool_or("hostile").alias("hostile"))
    ips_with_failures = (
        _build_ip_login_stats(auth, directory)
        .filter(col("failures") > 0)
        .join(ip_labels, "ip", "left")
    )
    is_alerted = col("failures") > col("threshold")
    is_hostile = col("hostile")
    true_positives = count_if(is_alerted & is_hostile)
    return (
        ips_with_failures.withColumn("threshold", explode(lit(list(thresholds))))
        .groupBy("threshold")
        .agg(
            count_if(is_alerted).alias("alerted_sources"),
            count_if(is_alerted & col("approved")).alias("employee_sources"),
            try_divide(
                true_positives, count_if(is_alerted & is_hostile.isNotNull())
            ).alias("precision"),
            try_divide(true_positives, count_if(is_hostile)).alias("recall"),
        )
    )


def propose_blocks(
    auth: DataFrame,
    directory: DataFrame,
    threshold: int = FAILURE_THRESHOLD,
    min_ips_per_subnet: int = 3,
) -> DataFrame:
    """Assign each brute-force IP to exactly one proposal, either `block` or manual `review`.

    An IP is marked for review if it is approved for a directory user or one has logged in from it, such as a corporate
    proxy or home IP; `listed_users` counts these users. Blocking the remaining IPs does not lock out any directory
    user. An entire /24 is proposed if it contains at least `min_ips_per_subnet` brute-force IPs, no IP associated with
    a directory user, and no other IP with a successful login.
    """
    logins = auth.filter(is_success()).select(
        col("source_ip").alias("ip"), col("target_user").alias("username")
    )
    directory_logins = lookup_join(
        logins.distinct(), directory.select("username"), ["username"]
    ).select("ip", "username")
    user_counts = (
        directory_logins.union(directory.select("approved_ip", "username"))
        .distinct()
        .groupBy("ip")
        .count()
    )
    ip_stats = _build_ip_login_stats(auth, directory).join(
        user_counts.toDF("ip", "listed_users"), "ip", "left"
    )
    ip_stats = materialize(
        ip_stats.fillna({"listed_users": 0}).withColumn(
            "network", ipv4_network("ip", 24)
        )
    )

    is_brute_force = col("failures") > threshold
    has_directory_users = col("listed_users") > 0
    has_legitimate_use = has_directory_users | (col("entered") & ~is_brute_force)
    blockable_subnets = (
        ip_stats.filter(isnotnull("network"))
        .groupBy("network")
        .agg(
            (
                (count_if(is_brute_force) >= min_ips_per_subnet)
                & ~bool_or(has_legitimate_use)
            ).alias("is_network")
        )
        .filter("is_network")
    )
    block_target = when(col("is_network"), col("network")).otherwise(col("ip"))
    decision = when(has_directory_users, "review").otherwise("block")
    return (
        lookup_join(
            ip_stats.filter(is_brute_force), blockable_subnets, ["network"], "left"
        )
        .groupBy(
            block_target.alias("block"),
            isnotnull("is_network").alias("is_network"),
            decision.alias("decision"),
        )
        .agg(
            count("*").alias("guessing_sources"),
            F.sum("failures").alias("failed_attempts"),
            F.sum("listed_users").alias("listed_users"),
        )
    )


def break_in_evidence(
    auth_lines: DataFrame, year: int = DEFAULT_YEAR, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return the raw lines of the first failure and first subsequent login for each brute-force IP that succeeded.

    Incident reports must quote the logs verbatim, and the stored tables do not retain the original lines.
    """
    evidence = struct("timestamp", "line_id", "log_file", strip("line").alias("line"))
    events = filter_valid_rows(
        parse_events(
            auth_lines.filter(col("line").contains(" password for ")), AUTH, year
        )
    )
    attempts = materialize(
        events.filter(is_login_attempt()).select(
            "source_ip", "action", evidence.alias("cited")
        )
    )
    brute_force_ips = store(
        attempts.filter(is_failure())
        .groupBy("source_ip")
        .agg(count("*").alias("failed_attempts"), F.min("cited").alias("first_failure"))
        .filter(col("failed_attempts") > threshold)
    )
    return (
        lookup_join(attempts.filter(is_success()), brute_force_ips, ["source_ip"])
        .filter(col("cited.timestamp") >= col("first_failure.timestamp"))
        .groupBy(*brute_force_ips.rows.columns)
        .agg(F.min("cited").alias("first_login"))
        .unpivot(
            ["source_ip", "failed_attempts"],
            ["first_failure", "first_login"],
            "step",
            "cited",
        )
        .select("source_ip", "failed_attempts", "step", "cited.*")
    )
