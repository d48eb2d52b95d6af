"""Web traffic forecasting based on daily and weekly seasonality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    median,
    percentile,
    pmod,
    try_divide,
)

from vigilog.functions.times import HOUR, time_bucket_start
from vigilog.operators.web.traffic import with_hour
from vigilog.sources.scratch import store


def _trimean(col_name: str) -> Column:
    """Aggregate a column to its trimean, which is robust to a spike or outage and more stable than the median."""
    quartiles = percentile(col_name, [0.25, 0.5, 0.75])
    return (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4


def traffic_forecast(web_df: DataFrame, test_days: int = 7) -> DataFrame:
    """Return actual and expected requests for each hour of the last `test_days`, training on earlier days only.

    The forecast is the typical volume for the day of the week times the typical share for the hour of the day.
    With few weeks of history, that volume shrinks toward the median of all working days or all weekend days.
    After the initial aggregation, every step operates on one row per calendar hour.
    """
    day = floor(col("hour") / 24)
    hourly_counts = store(
        with_hour(web_df).groupBy("hour").count(), first=F.min(day), last=F.max(day)
    )
    start_day, end_day = (
        (hourly_counts.totals["first"], hourly_counts.totals["last"] + 1)
        if hourly_counts.row_count
        else (0, 0)
    )
    if end_day - start_day <= test_days:
        end_day = start_day

    # Epoch day 0 was a Thursday, so adding 3 makes Monday weekday 0.
    weekday = pmod(day + 3, lit(7))
    calendar_df = (
        web_df.sparkSession.range(start_day * 24, end_day * 24)
        .toDF("hour")
        .join(hourly_counts.rows, "hour", "left")
        .fillna(0)
        .withColumns(
            {
                "day": day,
                "weekday": weekday,
                "weekend": weekday >= 5,
                "clock": pmod("hour", lit(24)),
            }
        )
    )
    training = calendar_df.filter(col("day") < end_day - test_days)
    training = training.withColumn(
        "volume", F.sum("count").over(Window.partitionBy("day"))
    )
    training = store(
        training.withColumn("share", try_divide("count", "volume")),
        volume=avg("volume"),
    )

    daily_df = training.rows.filter(col("clock") == 0)
    hourly_shares_df = training.rows.groupBy("clock").agg(
        _trimean("share").alias("share")
    )
    by_weekday_df = daily_df.groupBy("weekday").agg(
        median("volume").alias("own"), count("*").alias("weeks")
    )
    by_day_type_df = daily_df.groupBy("weekend").agg(median("volume").alias("alike"))
    smoothed_volume = (col("own") * col("weeks") + col("alike") * 3) / (
        col("weeks") + 3
    )
    expected = coalesce(
        smoothed_volume, "alike", lit(training.totals["volume"])
    ) * coalesce("share", lit(1 / 24))
    return (
        calendar_df.filter(col("day") >= end_day - test_days)
        .join(hourly_shares_df, "clock", "left")
        .join(by_weekday_df, "weekday", "left")
        .join(by_day_type_df, "weekend", "left")
        .select(
            time_bucket_start("hour", HOUR).alias("hour_start"),
            col("count").alias("actual_requests"),
            expected.alias("expected_requests"),
        )
    )
