"""Check that skew-aware joins and windows match the standard results and spread hot keys across partitions."""

from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tests.rows import collect_sorted, values
from vigilog.operators import joins, sequences


def largest_partition_share(df: DataFrame) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 4000 rows, half of them duplicates of one hot key and some with a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 101 != 0, col("id"))
    return spark.range(0, 4000, numPartitions=40).select(key.alias("key"))


@pytest.fixture
def lookup(spark) -> DataFrame:
    return spark.range(0, 4000, 3).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(skewed, lookup, as_on_a_cluster, how):
    assert collect_sorted(
        joins.lookup_join(skewed, lookup, ["key"], how)
    ) == collect_sorted(skewed.join(lookup, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions(
    skewed, lookup, as_on_a_cluster
):
    assert largest_partition_share(skewed.join(lookup, "key", "left")) > 0.5
    assert (
        largest_partition_share(joins.lookup_join(skewed, lookup, ["key"], "left"))
        < 1 / 3
    )


def test_lookup_is_broadcast_only_within_size_limit(
    skewed, lookup, monkeypatch, capsys
):
    assert "_lane" not in explain_plan(
        joins.lookup_join(skewed, lookup, ["key"]), capsys
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert "_lane" in explain_plan(joins.lookup_join(skewed, lookup, ["key"]), capsys)


def test_tiled_join_matches_standard_join_and_balances_partitions(
    spark, as_on_a_cluster
):
    key = when(col("id") < 80, 0).otherwise(col("id") % 7).alias("key")
    left_df = spark.range(100).select(key, col("id").alias("a"))
    right_df = spark.range(90).select(key, col("id").alias("b"))
    joined_df = joins.tiled_join(left_df, right_df, ["key"], tile_rows=8)
    assert collect_sorted(joined_df, "key", "a", "b") == collect_sorted(
        left_df.join(right_df, "key")
    )
    assert largest_partition_share(joined_df) < 1 / 3


def test_tiled_join_tiles_key_skewed_on_one_side_only(spark, capsys):
    hot_key_df = spark.range(100).select(lit(0).alias("key"), "id")
    assert "_tile_row" in explain_plan(
        joins.tiled_join(
            hot_key_df, spark.range(1, 3).toDF("key"), ["key"], tile_rows=8
        ),
        capsys,
    )


def test_running_aggregates_carry_across_partitions(spark, as_on_a_cluster):
    key = when(col("id") % 4 > 0, "hot").otherwise((col("id") % 28).cast("string"))
    df = spark.range(2000).select(
        key.alias("key"), "id", when(col("id") % 500 < 9, F.hash("id")).alias("value")
    )
    result_df = sequences.with_running_aggregates(
        df,
        ["key"],
        ["id"],
        before={
            "sum": sequences.total("value"),
            "high": sequences.running_max("value"),
        },
        after={"low": sequences.running_min("value")},
    )
    input_rows = values(df)
    non_null_rows = [row for row in input_rows if row[2] is not None]
    expected = []
    for key, row_id, value in input_rows:
        preceding = [v for k, n, v in non_null_rows if k == key and n < row_id]
        following = [v for k, n, v in non_null_rows if k == key and n > row_id]
        expected.append(
            (
                key,
                row_id,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert values(result_df.orderBy("id")) == expected
    assert largest_partition_share(result_df.filter(col("sum") != -1)) < 0.5


def test_trailing_sums_span_time_buckets(spark):
    events_df = spark.range(-30_000, 60_000, 50).select(
        lit("a").alias("key"), col("id").alias("second")
    )
    result_df = sequences.with_trailing_aggregates(
        events_df, ["key"], 100, total=F.sum("second")
    )
    seconds = range(-30_000, 60_000, 50)
    prefix_sums = [0, 0, 0, *accumulate(seconds)]
    assert collect_sorted(result_df, "second", "total") == [
        (s, prefix_sums[n + 3] - prefix_sums[n]) for n, s in enumerate(seconds)
    ]
