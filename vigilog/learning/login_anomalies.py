"""Anomaly scores for successful logins, relative to the history of the account and its department.

A login has three features: time of day, source address, and the number of recent failures from that address.
Each gets a surprisal in bits, -log2 of the value's probability as estimated from the account's earlier days.
The department's history acts as a prior, which fills in for accounts with little history.

A value is counted once per day and only affects later days. An attacker therefore cannot lower a login's score
by repeating it or by logging in again later.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    floor,
    greatest,
    hour,
    lit,
    log2,
    struct,
    when,
)

from vigilog.functions.sshd import is_failure, is_login_attempt, is_success
from vigilog.functions.times import MINUTE, event_date, epoch_seconds
from vigilog.operators.joins import lookup_join
from vigilog.operators.sequences import with_trailing_aggregates
from vigilog.schemas import FAILURE_THRESHOLD, UNKNOWN_USER
from vigilog.sources.scratch import materialize

# Prior probability, per feature, of a value never observed in the department.
BASE_RATES = {"time": 1 / 6, "address": 1 / 100, "failure": 1 / 20}

# Weight of the department prior, in days of the account's own history.
DEPARTMENT_WEIGHT = 5


def _with_recent_failures(auth_df: DataFrame, lookback_seconds: int) -> DataFrame:
    attempts_df = auth_df.filter(is_login_attempt()).withColumn(
        "second", epoch_seconds("timestamp")
    )
    per_second_df = attempts_df.groupBy("source_ip", "second").agg(
        count_if(is_failure()).alias("failures"), bool_or(is_success()).alias("entered")
    )
    recent_failures_df = (
        with_trailing_aggregates(
            per_second_df,
            ["source_ip"],
            lookback_seconds,
            recent_failures=F.sum("failures"),
        )
        .filter(col("entered") & (col("recent_failures") > 0))
        .select("source_ip", "second", "recent_failures")
    )
    logins_df = attempts_df.filter(is_success()).select(
        "id", "timestamp", "second", "source_ip", "target_user"
    )
    return (
        lookup_join(logins_df, recent_failures_df, ["source_ip", "second"], "left")
        .fillna({"recent_failures": 0})
        .drop("second")
    )


def _login_features() -> dict[str, Column]:
    failures = col("recent_failures")
    address = col("source_ip")
    return {
        "time": floor(hour("timestamp") / 4).cast("string"),
        # Map all approved IPs to one value, so a new employee on their own approved IP is not anomalous.
        "address": when(address == col("approved_ip"), "approved").otherwise(
            concat(lit("at "), address)
        ),
        "failure": when(failures == 0, "none")
        .when(failures <= FAILURE_THRESHOLD, "few")
        .otherwise("many"),
    }


def _surprisal_scores(logins_df: DataFrame) -> DataFrame:
    """Return (username, day, trait, value, bits), with each surprisal estimated from earlier days only."""
    unpivoted_df = logins_df.unpivot(
        ["peers", "username", "day"], list(BASE_RATES), "trait", "value"
    )
    daily_values_df = counts_df = materialize(unpivoted_df.distinct())
    grouping_keys = {
        "own_same": ["username", "trait", "value"],
        "own_all": ["username", "trait"],
        "peers_same": ["peers", "trait", "value"],
        "peers_all": ["peers", "trait"],
    }
    for count_col, keys in grouping_keys.items():
        # Pre-aggregate so each window partition has one row per day, regardless of the key's login volume.
        previous_count = F.sum("count").over(
            Window.partitionBy(*keys).orderBy("day")
        ) - col("count")
        history_df = (
            daily_values_df.groupBy(*keys, "day")
            .count()
            .select(*keys, "day", previous_count.alias(count_col))
        )
        counts_df = lookup_join(counts_df, history_df, [*keys, "day"])

    base_rate = coalesce(
        *(when(col("trait") == feature, rate) for feature, rate in BASE_RATES.items())
    )
    peer_rate = (col("peers_same") + base_rate) / (col("peers_all") + 1)
    likelihood = (col("own_same") + DEPARTMENT_WEIGHT * peer_rate) / (
        col("own_all") + DEPARTMENT_WEIGHT
    )
    surprisal = when(
        (col("trait") == "failure") & (col("value") == "none"), 0.0
    ).otherwise(-log2(likelihood))
    return materialize(
        counts_df.select("username", "day", "trait", "value", surprisal.alias("bits"))
    )


def login_anomaly_scores(
    auth_df: DataFrame, directory_df: DataFrame, lookback_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Return each successful login with its three surprisals, their sum `anomaly_score`, and the `main_reason`.

    Accounts missing from the directory have no department and form a single peer group.
    """
    logins_df = _with_recent_failures(auth_df, lookback_seconds).withColumn(
        "username", coalesce("target_user", lit(UNKNOWN_USER))
    )
    enriched_df = lookup_join(
        logins_df, directory_df.drop("employee_name"), ["username"], "left"
    )
    peer_group = coalesce(concat(lit("in "), "department"), lit("unlisted"))
    scored_df = materialize(
        enriched_df.withColumns(
            {"peers": peer_group, "day": event_date("timestamp"), **_login_features()}
        )
    )

    surprisal_df = _surprisal_scores(scored_df)
    score_cols = {feature: col(f"{feature}_surprise") for feature in BASE_RATES}
    for feature in BASE_RATES:
        feature_scores_df = surprisal_df.filter(col("trait") == feature).drop("trait")
        join_keys = ["username", "day", feature]
        scored_df = lookup_join(
            scored_df,
            feature_scores_df.toDF(*join_keys, f"{feature}_surprise"),
            join_keys,
        )
    top_feature = greatest(
        *(
            struct(score.alias("bits"), lit(feature).alias("trait"))
            for feature, score in score_cols.items()
        )
    )
    return scored_df.select(
        "id",
        "timestamp",
        "target_user",
        "department",
        "source_ip",
        "recent_failures",
        *score_cols.values(),
        sum(score_cols.values()).alias("anomaly_score"),
        top_feature["trait"].alias("main_reason"),
    )
