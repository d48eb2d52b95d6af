"""Web traffic aggregations and anomaly detection by time and client."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
)

from vigilog.functions.http import is_error, is_traversal
from vigilog.functions.times import (
    HOUR,
    event_date,
    epoch_seconds,
    from_epoch_seconds,
    format_hour_bucket,
    time_bucket,
    time_bucket_start,
)
from vigilog.operators.joins import lookup_join
from vigilog.operators.sequences import with_run_numbers
from vigilog.sources.scratch import store


def with_hour(web: DataFrame) -> DataFrame:
    return web.withColumn("hour", time_bucket("timestamp", HOUR))


def aggregate_client_hours(web: DataFrame) -> DataFrame:
    """Count requests and errors per (hour, ip), the coarsest grain that allows exact recomputation of hourly totals."""
    counts = [F.count("*").alias("requests"), count_if(is_error()).alias("errors")]
    return with_hour(web).groupBy("hour", "ip").agg(*counts)


def aggregate_hourly_totals(per_client: DataFrame) -> DataFrame:
    """Roll up one row per (hour, ip), as returned by `aggregate_client_hours`, into hourly dashboard metrics."""
    return (
        per_client.groupBy("hour")
        .agg(
            F.sum("requests").alias("total_requests"),
            F.count("*").alias("active_ips"),
            F.sum("errors").alias("error_responses"),
        )
        .select(
            format_hour_bucket("hour").alias("timestamp_hour"),
            "total_requests",
            "active_ips",
            "error_responses",
        )
    )


def traffic_timeline(web: DataFrame) -> DataFrame:
    """Return request, distinct client and error counts for each hour with traffic, oldest first."""
    return aggregate_hourly_totals(aggregate_client_hours(web)).orderBy(
        "timestamp_hour"
    )


def busiest_hours(web: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` hours by request count, breaking ties by earliest hour.

    The top hours are selected from row counts first, so client IPs are shuffled only for those hours.
    """
    top_hours = (
        with_hour(web).groupBy("hour").count().orderBy(desc("count"), "hour").limit(k)
    )
    totals = aggregate_hourly_totals(
        aggregate_client_hours(
            with_hour(web).join(broadcast(top_hours), "hour", "left_semi")
        )
    )
    renamed = totals.toDF("hour_bucket", "request_count", "unique_ips", "error_count")
    return renamed.orderBy(desc("request_count"), "hour_bucket").limit(k)


def detect_traffic_spikes(
    web: DataFrame, baseline_hours: int = 24, deviations: int = 3
) -> DataFrame:
    """Return hours more than `deviations` standard deviations above the trailing mean, with their top client.

    Hours without traffic count as zero. The comparison uses integer arithmetic to avoid rounding errors.
    """
    hourly_counts = store(
        with_hour(web).groupBy("hour").agg(F.count("*").alias("request_count")),
        first=F.min("hour"),
    )
    count = col("request_count").cast("decimal(16, 0)")
    following_hours = explode(
        sequence(col("hour") + 1, col("hour") + baseline_hours)
    ).alias("hour")
    baselines = (
        hourly_counts.rows.select(following_hours, "request_count")
        .groupBy("hour")
        .agg(F.sum(count).alias("sum"), F.sum(count * count).alias("squares"))
    )
    total = coalesce("sum", lit(0))
    sum_of_squares = coalesce("squares", lit(0))
    scaled_deviation = count * baseline_hours - total
    scaled_variance = sum_of_squares * baseline_hours - total * total
    spikes = (
        hourly_counts.rows.join(baselines, "hour", "left")
        .filter(col("hour") - baseline_hours >= lit(hourly_counts.totals["first"]))
        .filter(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * deviations**2)
        )
        .select(
            "hour",
            "request_count",
            (total.cast("double") / baseline_hours).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_hours).alias("baseline_stddev"),
        )
    )
    per_client = lookup_join(
        with_hour(web).select("hour", "ip"), spikes, ["hour"]
    ).groupBy(*spikes.columns, "ip")
    return (
        per_client.count()
        .groupBy(
            time_bucket_start("hour", HOUR).alias("hour_start"),
            "request_count",
            "baseline_mean",
            "baseline_stddev",
        )
        .agg(
            min_by("ip", struct(-col("count"), "ip")).alias("top_ip"),
            F.max("count").alias("top_ip_requests"),
        )
    )


def server_error_incidents(
    web: DataFrame, min_errors: int = 5, min_share: float = 0.2
) -> DataFrame:
    """Return runs of consecutive hours with a high 5xx error rate, with the number of affected clients.

    The dashboard's error count combines 5xx errors with 404s from scanners, which need different remediation.
    """
    requests = with_hour(web)
    is_server_error = col("status") >= 500
    high_error_hours = (
        requests.groupBy("hour")
        .agg(F.count("*").alias("requests"), count_if(is_server_error).alias("errors"))
        .filter(
            (col("errors") >= min_errors)
            & (col("errors") / col("requests") >= min_share)
        )
    )
    # Gaps and islands: consecutive hours share hour - row_number. The windows see only one row per high-error hour.
    incident_window = Window.partitionBy("run")
    incidents = high_error_hours.withColumn(
        "run", col("hour") - row_number().over(Window.orderBy("hour"))
    ).select(
        "hour",
        time_bucket_start(F.min("hour").over(incident_window), HOUR).alias(
            "incident_start"
        ),
        time_bucket_start(F.max("hour").over(incident_window) + 1, HOUR).alias(
            "incident_end"
        ),
        F.sum("requests").over(incident_window).alias("requests"),
    )
    return (
        lookup_join(
            requests.filter(is_server_error).select("hour", "ip"), incidents, ["hour"]
        )
        .groupBy("incident_start", "incident_end", "requests")
        .agg(
            F.count("*").alias("server_errors"),
            count_distinct("ip").alias("affected_clients"),
        )
    )


def top_talkers_daily(web: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` clients per day by bytes received, with their share of the total, to spot bulk downloads.

    Spark pushes the rank limit below the window's shuffle, so each task sends at most `k` rows per day.
    """
    requests = web.withColumn("event_date", event_date("timestamp"))
    client_totals = requests.groupBy("event_date", "ip").agg(
        F.sum("bytes").alias("total_bytes"), F.count("*").alias("requests")
    )
    rank = row_number().over(
        Window.partitionBy("event_date").orderBy(desc("total_bytes"), "ip")
    )
    daily_totals = requests.groupBy("event_date").agg(
        F.sum(col("bytes").cast("double")).alias("day_bytes")
    )
    byte_share = try_divide("total_bytes", "day_bytes").alias("byte_share")
    return (
        client_totals.withColumn("place", rank)
        .filter(col("place") <= k)
        .join(daily_totals, "event_date")
        .select("event_date", "place", "ip", "total_bytes", "requests", byte_share)
    )


def sessionize_web_visits(web: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Sessionize each client's requests into visits, which end after more than `idle_seconds` of inactivity."""
    epoch_second = epoch_seconds("timestamp")
    bucket_stats = web.groupBy(
        "ip", time_bucket("timestamp", idle_seconds).alias("slot")
    ).agg(
        F.min(epoch_second).alias("first_second"),
        F.max(epoch_second).alias("last_second"),
        min_by("url", struct("timestamp", "id")).alias("entry_url"),
        F.count("*").alias("requests"),
        F.sum("bytes").alias("total_bytes"),
        count_if(is_error()).alias("error_requests"),
        count_if(is_traversal()).alias("traversal_requests"),
    )
    sum_columns = ("requests", "total_bytes", "error_requests", "traversal_requests")
    return (
        with_run_numbers(bucket_stats, "ip", idle_seconds)
        .groupBy("ip", "run")
        .agg(
            from_epoch_seconds(F.min("first_second")).alias("visit_start"),
            from_epoch_seconds(F.max("last_second")).alias("visit_end"),
            min_by("entry_url", "first_second").alias("entry_url"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .drop("run")
    )
