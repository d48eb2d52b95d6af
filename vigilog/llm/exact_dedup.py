"""Exact deduplication that shuffles only candidate duplicates.

The first pass builds two Bloom filters per partition, for hashes seen and hashes seen twice, and merges them.
The second pass probes the merged "seen twice" filter for every row. A miss proves the text is unique, so the row
skips the shuffle. Hits are grouped by their full SHA-256, so a false positive costs time but never drops a row.

The first-pass filters grow with the corpus and stay distributed across executors. Only the sparse "seen twice" filter
is folded to a smaller size and broadcast, so its size limits the number of duplicated texts, not the number of rows.

Texts are compared after ASCII lowercasing, with null treated as empty. In each duplicate group the row with the largest
id is kept, with null ids ordered lowest. If several rows tie, only one of them is kept.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    struct,
)

from vigilog.llm.documents import doc_id, text, row_struct
from vigilog.llm.tasks import (
    Batches,
    as_bytes,
    make_arrow_udf,
    map_batches,
    pack_arrays,
    unpack_arrays,
)
from vigilog.operators.frames import evaluate_once
from vigilog.operators.joins import lookup_join
from vigilog.session import get_shuffle_partitions
from vigilog.sources.scratch import store

# The first pass stores only nonzero words, so unused bits cost nothing. Expect one bit collision per 128 rows.
SPARSE_BITS_PER_ROW = 1024

# With 16 bits per duplicated text, the folded filter has a false positive rate of about 1 in 200.
BITS_PER_DUPLICATE = 16
MAX_FILTER_BYTES = 256 * 2**20

# Approximate maximum number of rows whose filter words are merged by one task.
ROWS_PER_MERGE = 2**21

# Each hash sets one bit in each 16-bit lane of a single 64-bit word.
LANE_BIT_OFFSETS = np.arange(0, 64, 16, dtype=np.uint64)
FILTER_WORD_DTYPE = np.dtype([("index", "<u8"), ("seen", "<u8"), ("twice", "<u8")])


def _sha256_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        (hashlib.sha256(value.as_buffer()).digest() for value in pc.ascii_lower(texts)),
        pa.binary(),
    )


def _bit_positions(digests: pa.Array, num_words: int) -> np.ndarray:
    digest_parts = unpack_arrays(digests, "<u8")[0].reshape(-1, 4)
    return (
        digest_parts[:, :1] % num_words * 64
        + LANE_BIT_OFFSETS
        + (digest_parts[:, 1:2] >> LANE_BIT_OFFSETS & 15)
    )


def _build_partition_filters(positions: np.ndarray) -> np.ndarray:
    """Build a partition's "seen" and "seen twice" filters as a sparse array of nonzero words."""
    positions, counts = np.unique(positions, return_counts=True)
    indices, starts = np.unique(positions // 64, return_index=True)
    bits = np.uint64(1) << positions % 64
    words = np.empty(len(indices), FILTER_WORD_DTYPE)
    words["index"] = indices
    words["seen"] = np.bitwise_or.reduceat(bits, starts)
    words["twice"] = np.bitwise_or.reduceat(bits * (counts > 1), starts)
    return words


def _merge_filter_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge partition filters, returning word indices and the bits set twice within or across partitions."""
    words = words[np.argsort(words["index"])]
    indices, starts = np.unique(words["index"], return_index=True)
    seen_twice = np.bitwise_or.reduceat(words["twice"], starts)
    for bit in np.arange(64, dtype=np.uint64):
        seen_twice |= (np.add.reduceat(words["seen"] >> bit & 1, starts) > 1).astype(
            np.uint64
        ) << bit
    return indices, seen_twice


def _build_duplicate_filter(
    df: DataFrame, digest_fn: Callable, row_count: int, max_bytes: int
) -> Broadcast:
    """Broadcast a Bloom filter of the duplicate digests of a single-column DataFrame. Executors merge it by segment."""
    spark = df.sparkSession
    num_words = max(1, min(row_count // 2 * BITS_PER_DUPLICATE // 64, max_bytes // 8))
    # Must be a multiple of `num_words`, so that folding maps each hash to the word that the second pass probes.
    num_sparse_words = num_words * (
        row_count * SPARSE_BITS_PER_ROW // 64 // num_words + 1
    )
    num_tasks = max(
        get_shuffle_partitions(spark), math.ceil(row_count / ROWS_PER_MERGE)
    )
    words_per_segment = math.ceil(num_words / (4 * num_tasks))
    schema = "start int, words binary"

    def build_segments(batches: Batches) -> Iterator[dict]:
        if positions := [
            _bit_positions(digest_fn(batch[0]), num_sparse_words) for batch in batches
        ]:
            words = _build_partition_filters(np.concatenate(positions))
            words = words[np.argsort(words["index"] % num_words)]
            segments, starts = np.unique(
                words["index"] % num_words // words_per_segment, return_index=True
            )
            yield {
                "start": segments * words_per_segment,
                "words": pack_arrays(words, np.append(starts, len(words))),
            }

    def merge_segments(batches: Batches) -> Iterator[dict]:
        segments = defaultdict(bytearray)
        for batch in batches:
            for start, content in zip(
                batch["start"].to_pylist(), as_bytes(batch["words"])
            ):
                segments[start] += content
        for start, content in segments.items():
            indices, seen_twice = _merge_filter_words(
                np.frombuffer(content, FILTER_WORD_DTYPE)
            )
            folded = np.zeros(min(words_per_segment, num_words - start), np.uint64)
            np.bitwise_or.at(folded, indices % num_words - start, seen_twice)
            yield {"start": [start], "words": [folded.tobytes()]}

    merged_filter = np.zeros(num_words, np.uint64)
    segments_df = map_batches(df, build_segments, schema).repartition(
        num_tasks, "start"
    )
    for start, content in map_batches(segments_df, merge_segments, schema).collect():
        merged_filter[start : start + words_per_segment] = np.frombuffer(
            content, np.uint64
        )
    return spark.sparkContext.broadcast(merged_filter)


def _might_contain(bloom_filter: np.ndarray, digests: pa.Array) -> pa.Array:
    positions = _bit_positions(digests, len(bloom_filter))
    return pa.array((bloom_filter[positions // 64] >> positions % 64 & 1).all(axis=1))


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every row, scanning the texts only once.

    The broadcast filter never exceeds `max_filter_bytes`. With less than two bytes per duplicated text, false positives
    increase and more unique hashes are shuffled.
    """
    spark = docs.sparkSession
    digest = make_arrow_udf(spark, _sha256_digests, "binary")(text()).alias("digest")
    hashed = store(
        docs.select(doc_id(), digest).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    duplicate_filter = _build_duplicate_filter(
        hashed.rows.select("digest"),
        lambda digests: digests,
        hashed.row_count,
        max_filter_bytes,
    )
    is_candidate = make_arrow_udf(
        spark,
        lambda digests: _might_contain(duplicate_filter.value, digests),
        "boolean",
    )("digest")

    row_key = struct("doc_id", "serial")
    unique_df = hashed.rows.filter(~is_candidate).withColumns(
        {"keeper": row_key, "group_size": lit(1).cast("long")}
    )
    candidates_df = hashed.rows.filter(is_candidate)
    groups_df = candidates_df.groupBy("digest").agg(
        F.max(row_key).alias("keeper"), count("*").alias("group_size")
    )
    return unique_df.unionByName(
        lookup_join(candidates_df, groups_df, ["digest"])
    ).select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("keeper.serial")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Deduplicate by text, keeping all columns. Each task shuffles one row per duplicate group, however large."""
    duplicate_filter = _build_duplicate_filter(
        docs.select(text()), _sha256_digests, docs.count(), max_filter_bytes
    )

    def compute_candidate_digests(texts: pa.Array) -> pa.Array:
        digests = _sha256_digests(texts)
        return pc.if_else(
            _might_contain(duplicate_filter.value, digests), digests, None
        )

    digest = make_arrow_udf(docs.sparkSession, compute_candidate_digests, "binary")(
        text()
    )
    probed_df = evaluate_once(
        docs.select(row_struct(), doc_id(), text()), digest=digest
    )
    candidates_df = probed_df.filter(isnotnull("digest"))
    deduplicated_df = candidates_df.groupBy("digest").agg(
        max_by("row", struct("doc_id")).alias("row")
    )
    return (
        probed_df.filter(isnull("digest"))
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )
