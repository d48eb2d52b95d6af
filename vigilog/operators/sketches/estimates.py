"""Approximate distinct counts, heavy hitters and percentiles in bounded memory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
    xxhash64,
)

from vigilog.functions.sshd import is_failure
from vigilog.functions.times import HOUR, event_date, time_bucket_start
from vigilog.operators.frames import union_with_label
from vigilog.operators.sequences import total, with_running_aggregates
from vigilog.operators.web.traffic import with_hour
from vigilog.schemas import BIGINT, BINARY
from vigilog.sources.batch_tables import BatchId, BatchTable
from vigilog.sources.scratch import store

# The percentile sketch stores doubles, which lose integer precision at and above this value.
FLOAT_PRECISION_LIMIT = 2**53


class ClientSketches:
    """Persisted hourly HyperLogLog sketches of client IPs that can be merged to count longer periods."""

    # 2^14 registers take at most 16 KB and give a standard error of 0.8%.
    LOG_REGISTERS = 14

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(
            spark, path, dict(hour=BIGINT, requests=BIGINT, clients=BINARY)
        )

    def add(self, web: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append sketches for new requests. Late data adds another sketch for its hour, which is merged on read."""
        client_sketch = hll_sketch_agg(xxhash64("ip"), self.LOG_REGISTERS).alias(
            "clients"
        )
        self.table.append(
            with_hour(web)
            .groupBy("hour")
            .agg(count("*").alias("requests"), client_sketch),
            batch_id,
        )

    def unique_clients(self) -> DataFrame:
        """Return request counts and estimated distinct clients per hour, day, week and overall from the sketches."""
        hour = col("hour")
        # The Unix epoch falls on a Thursday, 72 hours after the start of its week.
        starts = {
            "hour": hour,
            "day": hour - pmod(hour, 24),
            "week": hour - pmod(hour + 72, 168),
            "total": None,
        }
        periods = (
            struct(lit(grain).alias("grain"), lit(start).alias("start"))
            for grain, start in starts.items()
        )
        return (
            self.table.read()
            .select("*", inline(array(*periods)))
            .groupBy("grain", "start")
            .agg(
                time_bucket_start(coalesce("start", F.min(hour)), HOUR).alias(
                    "period_start"
                ),
                F.sum("requests").alias("requests"),
                hll_sketch_estimate(hll_union_agg("clients")).alias("approx_ips"),
            )
            .drop("start")
        )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return (item, approx_count, total_rows) for items that make up at least `min_share` of a column's non-null values.

    The first pass finds candidates using 2 / min_share counters per task (Karp, Shenker and Papadimitriou, 2003) and
    has no false negatives. The second pass counts each candidate and aggregates all other values into one group.
    """
    values = df.select(col(column).alias("item")).dropna()
    candidates = values.freqItems(["item"], min_share / 2).select(
        explode("item_freqItems").alias("candidate")
    )
    grouped = values.join(
        broadcast(candidates), col("item") == col("candidate"), "left"
    ).groupBy("candidate")
    item_count = struct(
        col("candidate").alias("item"), col("count").alias("approx_count")
    )
    return (
        grouped.count()
        .agg(
            collect_list(item_count).alias("tallies"),
            F.sum("count").alias("total_rows"),
        )
        .select(inline("tallies"), "total_rows")
        .filter(
            isnotnull("item") & (col("approx_count") / col("total_rows") >= min_share)
        )
    )


def approx_heavy_hitters(
    web: DataFrame, auth: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return the most frequent IPs and URLs in web traffic, and the most frequent IPs and usernames in failed logins."""
    failures = auth.filter(is_failure())
    dimensions = {
        "web_ip": find_heavy_hitters(web, "ip", min_share),
        "web_url": find_heavy_hitters(web, "url", min_share),
        "failed_ip": find_heavy_hitters(failures, "source_ip", min_share),
        "failed_user": find_heavy_hitters(failures, "target_user", min_share),
    }
    return union_with_label("dimension", dimensions)


def approx_response_size_percentiles(
    web: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate response size percentiles per day and status class, as a baseline for detecting large outliers."""
    quantiles = {"p50_bytes": 0.5, "p95_bytes": 0.95, "p99_bytes": 0.99}
    status_class = floor(col("status") / 100).cast("int").alias("status_class")
    response_sizes = web.select(
        event_date("timestamp").alias("event_date"), status_class, "bytes"
    )
    keys = ["event_date", "status_class"]
    sketch = percentile_approx("bytes", list(quantiles.values()), int(1 / rank_error))
    estimates = (sketch[index].alias(name) for index, name in enumerate(quantiles))
    summary = response_sizes.groupBy(*keys).agg(
        count("*").alias("requests"), *estimates, F.max("bytes").alias("max_bytes")
    )
    stored_summary = store(summary, largest=F.max("max_bytes"))
    if (stored_summary.totals["largest"] or 0) < FLOAT_PRECISION_LIMIT:
        return stored_summary.rows

    # Replace estimates at or above the precision limit with exact quantiles, ranked from the largest size down.
    large_size_counts = (
        response_sizes.filter(col("bytes") >= FLOAT_PRECISION_LIMIT)
        .groupBy(struct(*keys).alias("group"), "bytes")
        .count()
    )
    keyed_summary = stored_summary.rows.withColumn("group", struct(*keys))
    ranked = with_running_aggregates(
        large_size_counts, ["group"], ["bytes"], after={"larger": total("count")}
    ).join(keyed_summary, "group")
    cume_dist = 1 - col("larger") / col("requests")
    exact_quantiles = ranked.groupBy("group").agg(
        *(
            F.min(when(cume_dist >= q, col("bytes"))).alias(f"exact_{name}")
            for name, q in quantiles.items()
        )
    )
    corrected_cols = {
        name: expr(f"if({name} >= {FLOAT_PRECISION_LIMIT}, exact_{name}, {name})")
        for name in quantiles
    }
    return (
        keyed_summary.join(exact_quantiles, "group", "left")
        .withColumns(corrected_cols)
        .select(*stored_summary.rows.columns)
    )
