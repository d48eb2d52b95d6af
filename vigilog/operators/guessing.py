"""Shared logic for brute-force detection: repeated failures and the successes that follow them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from vigilog.operators.joins import lookup_join
from vigilog.sources.scratch import Stored, store


def build_failure_profile(
    failures: DataFrame, keys: Sequence[str], threshold: int, *extra_aggs: Column
) -> DataFrame:
    """Return failed_attempts, first_fail and last_fail for each key with more than `threshold` failures."""
    profile = failures.groupBy(*keys).agg(
        count("*").alias("failed_attempts"),
        F.min("timestamp").alias("first_fail"),
        F.max("timestamp").alias("last_fail"),
        *extra_aggs,
    )
    return profile.filter(col("failed_attempts") > threshold)


def find_successes_after_failure(
    successes: DataFrame, profile: DataFrame | Stored, keys: Sequence[str]
) -> DataFrame:
    """Return successes at or after their key's first failure, with no time limit, joined to the failure profile."""
    return lookup_join(successes, profile, keys).filter(
        col("timestamp") >= col("first_fail")
    )


def with_success_stats(
    profile: DataFrame, successes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the count and earliest timestamp of the successes at or after each profile's first failure."""
    stored_profile = store(profile)
    success_stats = (
        find_successes_after_failure(
            successes.select(*keys, "timestamp"), stored_profile, keys
        )
        .groupBy(*keys)
        .agg(count("*").alias("successes"), F.min("timestamp").alias("first_success"))
    )
    return stored_profile.rows.join(success_stats, list(keys), "left").fillna(
        0, ["successes"]
    )
