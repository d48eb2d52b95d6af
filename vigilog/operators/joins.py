"""Skew-resistant joins for data in which one join key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from vigilog.operators.frames import union_with_label
from vigilog.session import get_shuffle_partitions
from vigilog.sources.scratch import Stored, materialize, store

# Maximum uncompressed size of a broadcast table.
BROADCAST_BYTES = 32 * 2**20

# Using several salt buckets per shuffle partition evens out the imbalance caused by hash collisions.
SALT_BUCKETS_PER_PARTITION = 4

# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1000


def _fits_broadcast(table: Stored) -> bool:
    broadcast_enabled = not table.rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and table.byte_count <= BROADCAST_BYTES


def _assign_salt(num_buckets: Column, rows: DataFrame) -> Column:
    """Compute a deterministic salt for each row by hashing its values and input partition ID.

    Unlike a random number, both are stable across task retries. The partition ID spreads out duplicate rows.
    """
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return pmod(
        xxhash64(spark_partition_id(), *hashable_cols), coalesce(num_buckets, lit(1))
    )


def _explode_salts(num_buckets: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), coalesce(num_buckets, lit(1)) - 1))


def lookup_join(
    rows: DataFrame, lookup: DataFrame | Stored, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a lookup table with one row per key; `how` is inner, left, left_semi or left_anti.

    The lookup is materialized first to measure its size. A small lookup is broadcast to avoid shuffling `rows`.
    A large one uses a shuffle join, with the skewed keys of `rows` salted.
    """
    table = lookup if isinstance(lookup, Stored) else store(lookup)
    if _fits_broadcast(table):
        return rows.join(broadcast(table.rows), list(keys), how)
    return salted_join(rows, table.rows, keys, how)


def prune_lookup(lookup: Stored, rows: DataFrame, keys: Sequence[str]) -> Stored:
    """Filter a lookup too large to broadcast to the keys of a small `rows` DataFrame, to avoid shuffling all of it."""
    if _fits_broadcast(lookup):
        return lookup
    return store(
        lookup_join(lookup.rows, rows.select(*keys).distinct(), keys, "left_semi")
    )


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs more than one bucket.

    Each such key holds more than one bucket's share of all rows, so there are fewer skewed keys than buckets.
    """
    key_counts = rows.groupBy(xxhash64(*keys).alias("_key")).count()
    row_fraction = col("count") / key_counts.agg(F.sum("count")).scalar()
    num_buckets = ceil(
        row_fraction
        * SALT_BUCKETS_PER_PARTITION
        * get_shuffle_partitions(rows.sparkSession)
    )
    return materialize(
        key_counts.select("_key", num_buckets.alias("_lanes")).filter(col("_lanes") > 1)
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join that spreads a skewed key's rows across salt buckets and replicates its lookup row to each."""
    skewed_keys = broadcast(_find_skewed_keys(rows, keys))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.withColumn("_key", xxhash64(*keys)).join(skewed_keys, "_key", "left")
        return df.withColumn("_lane", salt).drop("_key", "_lanes")

    salted_rows = with_salt(rows, _assign_salt(col("_lanes"), rows))
    replicated_lookup = with_salt(lookup, _explode_salts(col("_lanes")))
    return salted_rows.join(replicated_lookup, [*keys, "_lane"], how).drop("_lane")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Many-to-many inner join that splits skewed keys into tiles distributed across all shuffle partitions.

    Both sides are scanned twice, so they should be cheap to read.
    """

    def count_tiles(side: str) -> Column:
        return greatest(ceil(count_if(col("_side") == side) / tile_rows), lit(1))

    labeled_keys = union_with_label(
        "_side", {"left": left.select(*keys), "right": right.select(*keys)}
    )
    tile_counts = labeled_keys.groupBy(*keys).agg(
        count_tiles("left").alias("_down"), count_tiles("right").alias("_across")
    )
    num_left_tiles = col("_down")
    num_right_tiles = col("_across")
    skewed_keys = store(tile_counts.filter(num_left_tiles * num_right_tiles > 1))
    if not skewed_keys.row_count:
        return left.join(right, list(keys))

    tile_keys = [*keys, "_tile_row", "_tile_column"]

    def partition_by_tile(
        df: DataFrame, row_index: Column, column_index: Column
    ) -> DataFrame:
        df = lookup_join(df, skewed_keys, keys, "left").withColumn(
            "_tile_row", row_index
        )
        df = df.withColumn("_tile_column", column_index).drop("_down", "_across")
        return df.repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)

    left = partition_by_tile(
        left, _assign_salt(num_left_tiles, left), _explode_salts(num_right_tiles)
    )
    right = partition_by_tile(
        right, _explode_salts(num_left_tiles), _assign_salt(num_right_tiles, right)
    )
    return left.join(right, tile_keys).drop("_tile_row", "_tile_column")
