"""A Bloom filter of previously seen IP addresses, used to detect new ones without rescanning historical data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from vigilog.functions.bits import bit_mask
from vigilog.schemas import BIGINT
from vigilog.sources.batch_tables import BatchTable


class AddressBloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a table of 64-bit words.

    All bits for an address fall in the same word, so building the filter is an aggregation and a membership test
    is a join on a uniformly distributed key. No single node has to hold the entire filter.
    """

    # Together these give a false positive rate of about 0.5%.
    ADDRESSES_PER_WORD = 4
    BITS_PER_ADDRESS = 6

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, dict(word_no=BIGINT, bits=BIGINT))

    def _probe(self, num_words: int) -> list[Column]:
        """Return the word index and bit mask for the address in the `ip` column."""
        ip_hash = xxhash64("ip", lit("bits"))
        bit_masks = (
            bit_mask(shiftright(ip_hash, 6 * index))
            for index in range(self.BITS_PER_ADDRESS)
        )
        mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
        return [
            pmod(xxhash64("ip"), lit(num_words)).alias("word_no"),
            mask.alias("mask"),
        ]

    def rebuild(self, web: DataFrame, auth: DataFrame) -> None:
        """Overwrite the filter with one sized for and built from all addresses in both logs."""
        addresses = web.select("ip").union(auth.select("source_ip"))
        num_words = (
            addresses.agg(approx_count_distinct("ip")).first()[0]
            // self.ADDRESSES_PER_WORD
            + 1
        )
        filter_words = (
            addresses.select(*self._probe(num_words))
            .groupBy("word_no")
            .agg(bit_or("mask").alias("bits"))
        )
        self.table.commit(
            [self.table.stage(filter_words)], overwrite=True, words=num_words
        )

    def screen(self, web: DataFrame) -> DataFrame:
        """Return each client in `web` with a `seen_before` flag, which has rare false positives but no false negatives."""
        clients = web.groupBy("ip").agg(
            count("*").alias("requests"), F.min("timestamp").alias("first_seen")
        )
        hashed_clients = clients.select(
            "*", *self._probe(self.table.required().manifest().notes["words"])
        )
        seen_before = col("bits").bitwiseAND(col("mask")).eqNullSafe(col("mask"))
        joined = hashed_clients.join(self.table.read(), "word_no", "left")
        return joined.select(*clients.columns, seen_before.alias("seen_before"))
