"""Detection and profiling of automated web clients."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, sqrt, xxhash64

from vigilog.functions.http import is_error, is_success_status, is_traversal, url_path
from vigilog.functions.times import HOUR, event_date, epoch_seconds, time_bucket_start
from vigilog.operators.guessing import build_failure_profile, with_success_stats
from vigilog.operators.joins import lookup_join
from vigilog.operators.web.traffic import with_hour
from vigilog.schemas import FAILURE_THRESHOLD


def detect_web_scanners(web: DataFrame, min_missing_paths: int = 10) -> DataFrame:
    """Return client-hours with at least `min_missing_paths` distinct 404 paths and an error rate of 50% or more.

    Pre-filtering on status counts eliminates most clients, so paths are shuffled only for the remaining candidates.
    """
    requests = with_hour(web)
    is_not_found = col("status") == 404
    candidates = (
        requests.groupBy("ip", "hour")
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("error_requests"),
            count_if(is_not_found).alias("misses"),
        )
        .filter(
            (col("misses") >= min_missing_paths)
            & (2 * col("error_requests") >= col("requests"))
        )
    )
    path_responses = requests.filter(is_not_found | is_success_status()).select(
        "ip", "hour", url_path().alias("path"), is_not_found.alias("missing")
    )
    return (
        lookup_join(path_responses, candidates, ["ip", "hour"])
        .distinct()
        .groupBy(
            "ip",
            time_bucket_start("hour", HOUR).alias("hour_start"),
            "requests",
            "error_requests",
        )
        .agg(
            count_if("missing").alias("missing_paths"),
            count_if(~col("missing")).alias("found_paths"),
        )
        .filter(col("missing_paths") >= min_missing_paths)
    )


def _filter_post_requests(web: DataFrame) -> DataFrame:
    return web.filter(col("method") == "POST").withColumn("path", url_path())


def profile_failed_posts(
    web: DataFrame, threshold: int = FAILURE_THRESHOLD
) -> DataFrame:
    """Return the failure profile of each (ip, path) with more than `threshold` POSTs rejected with a 401."""
    return build_failure_profile(
        _filter_post_requests(web).filter(col("status") == 401),
        ["ip", "path"],
        threshold,
    )


def web_login_guessing(web: DataFrame, threshold: int = FAILURE_THRESHOLD) -> DataFrame:
    """Return each (ip, path) with more than `threshold` failed POSTs, with stats on any subsequent successes."""
    successful_posts = _filter_post_requests(web).filter(
        col("status").between(200, 399)
    )
    return with_success_stats(
        profile_failed_posts(web, threshold), successful_posts, ["ip", "path"]
    )


def detect_beaconing_clients(
    web: DataFrame, min_calls: int = 12, max_variation: float = 0.1
) -> DataFrame:
    """Return each (ip, url, event_date) with requests at regular intervals, a sign of malware beaconing.

    Requests are first counted by key hash, so long URLs are shuffled only for keys that reach `min_calls`.
    Each window partition holds the distinct seconds of one day, at most 86,400 rows.
    """
    series_keys = ["ip", "url", "event_date"]
    calls = web.select(
        "ip",
        "url",
        event_date("timestamp").alias("event_date"),
        epoch_seconds("timestamp").alias("second"),
    )
    calls = calls.withColumn("series", xxhash64(*series_keys))
    frequent_series = calls.groupBy("series").count().filter(col("count") >= min_calls)
    distinct_calls = (
        lookup_join(calls, frequent_series, ["series"], "left_semi")
        .drop("series")
        .distinct()
    )

    gap = col("second") - lag("second").over(
        Window.partitionBy(*series_keys).orderBy("second")
    )
    gap_stats = (
        distinct_calls.withColumn("gap", gap)
        .groupBy(*series_keys)
        .agg(
            count("*").alias("calls"),
            F.sum("gap").alias("span"),
            F.sum(col("gap") * col("gap")).alias("squares"),
        )
    )
    gap_count = col("calls") - 1
    span = col("span")
    # The coefficient of variation (CV) is sqrt(scaled_variance) / span. Compare as integers to avoid rounding errors.
    scaled_variance = gap_count * col("squares") - span * span
    max_cv_squared = Fraction(str(max_variation)) ** 2
    is_periodic = (
        scaled_variance.cast("decimal(19, 0)") * max_cv_squared.denominator
        < span * span * max_cv_squared.numerator
    )
    return gap_stats.filter((col("calls") >= min_calls) & is_periodic).select(
        *series_keys,
        "calls",
        (span / gap_count).alias("mean_gap_seconds"),
        (sqrt(scaled_variance) / span).alias("gap_variation")
    )


def build_user_agent_profiles(requests: DataFrame) -> DataFrame:
    """Aggregate request, error, traversal probe and client counts per `user_agent`.

    Requests are pre-aggregated by (user_agent, ip) to avoid skew from popular browsers.
    """
    per_client = requests.groupBy("user_agent", "ip").agg(
        count("*").alias("requests"),
        count_if(is_error()).alias("errors"),
        count_if(is_traversal()).alias("probes"),
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
    )
    return per_client.groupBy("user_agent").agg(
        F.sum("requests").alias("requests"),
        count("*").alias("clients"),
        F.sum("errors").alias("error_requests"),
        F.sum("probes").alias("traversal_requests"),
        count_if(col("probes") > 0).alias("probing_clients"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
