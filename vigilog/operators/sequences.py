"""Skew-resistant window computations that avoid processing all rows of a key in one task."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from vigilog.functions.times import HOUR
from vigilog.operators.frames import union_by_name
from vigilog.session import get_shuffle_partitions
from vigilog.sources.scratch import materialize


class RunningAggregate(NamedTuple):
    """A mergeable aggregate: partial results for two row ranges can be combined into the result for both."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> RunningAggregate:
    """Return a running sum that is 0 when there are no rows."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def _exclusive_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], direction: Callable
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    before: Mapping[str, RunningAggregate] | None = None,
    after: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over all rows of the same non-null key that come strictly `before` or `after` each row.

    Rows are range-partitioned evenly, so a large key can span several partitions. Windows run within each
    partition and are combined with the key's partial aggregates from the other partitions. Spark picks range
    boundaries by sampling, so the result is materialized to give every reader and retry the same partitions.
    """
    agg_specs = [(name, agg, asc) for name, agg in (before or {}).items()]
    agg_specs += [(name, agg, desc) for name, agg in (after or {}).items()]

    range_partitioned = df.withColumn("_key", xxhash64(*keys)).repartitionByRange(
        "_key", *order_cols
    )
    partitioned = materialize(
        range_partitioned.withColumn("_piece", spark_partition_id())
    )

    # A key that spans partitions is the first key of at least one, so both broadcasts have at most two rows per partition.
    boundary_keys = (
        partitioned.groupBy("_piece").agg(F.min("_key").alias("_key")).select("_key")
    )
    partial_aggs = (
        partitioned.join(broadcast(boundary_keys), "_key", "left_semi")
        .groupBy("_piece", *keys)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs))
    )
    cross_partition_aggs = partial_aggs.select(
        "_piece",
        *keys,
        *(
            agg.aggregate(name)
            .over(_exclusive_window(keys, ["_piece"], direction))
            .alias(f"_carried_{name}")
            for name, agg, direction in agg_specs
        ),
    )
    local_aggs = {
        name: agg.aggregate(agg.value).over(
            _exclusive_window(["_key", "_piece", *keys], order_cols, direction)
        )
        for name, agg, direction in agg_specs
    }
    return (
        partitioned.repartitionById(get_shuffle_partitions(df.sparkSession), "_piece")
        .withColumns(local_aggs)
        .join(broadcast(cross_partition_aggs), ["_piece", *keys], "left")
        .select(
            *df.columns,
            *(
                agg.combine(col(name), col(f"_carried_{name}")).alias(name)
                for name, agg, _ in agg_specs
            ),
        )
    )


def with_cumulative_event_count(
    df: DataFrame,
    events: DataFrame,
    key: str,
    time_col: str,
    output_col: str,
    same_time_counts: bool,
) -> DataFrame:
    """Add the count of `events` for each row's key up to its time. Both DataFrames must have `key` and `time_col`."""
    event_counts = events.groupBy(key, time_col).agg(count("*").alias("_events"))
    combined = union_by_name(
        [
            df.withColumns({"_turn": lit(0), "_tie": xxhash64(*df.columns)}),
            event_counts.withColumn("_turn", lit(-1 if same_time_counts else 1)),
        ]
    )
    counted = with_running_aggregates(
        combined,
        [key],
        [time_col, "_turn", "_tie"],
        before={output_col: total("_events")},
    )
    return counted.filter(col("_turn") == 0).select(*df.columns, output_col)


def with_trailing_aggregates(
    df: DataFrame, keys: Sequence[str], window_seconds: int, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates over a sliding window covering each row and the preceding `window_seconds`.

    `df` must have one row per key and `second`, which bounds the size of a time bucket. Each bucket is a window
    partition, and the rows in the lookback period just before it are replicated into it.
    """
    bucket_seconds = max(6 * HOUR, window_seconds)
    own_bucket = floor(col("second") / bucket_seconds)
    last_bucket = floor((col("second") + window_seconds) / bucket_seconds)
    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("second")
        .rangeBetween(-window_seconds, 0)
    )
    return (
        df.withColumn("_slice", explode(sequence(own_bucket, last_bucket)))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .filter(col("_slice") == own_bucket)
        .drop("_slice")
    )


def with_run_numbers(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Sessionize each key's intervals (`first_second`, `last_second`), starting a new `run` at gaps over `max_gap`.

    Callers first aggregate events to one interval per `max_gap`-second bucket, since a bucket cannot contain a
    run boundary. A key's window partition then grows only with the time range, not with its event count.
    """
    window = Window.partitionBy(key).orderBy("first_second")
    max_previous_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_break", col("first_second") - max_previous_end > max_gap
    )
    return flagged.withColumn("run", count_if("_break").over(window)).drop("_break")
