"""Exact near-duplicate grouping using an n-gram Jaccard join with adaptive prefix filtering (Wang, Li and Feng, 2012).

Each shingle set is sorted by ascending frequency. If at most s of a set's shingles can be missing from a similar set,
then at least m of its first s + m also appear in that set's prefix. A longer prefix scans more posting lists but yields
fewer candidates, so each set chooses its own m from its posting list lengths, and only the sets that share that many
of its prefix tokens are verified.

Requiring m matches also lets a set skip up to m - 1 long posting lists. Sets that cannot skip all their long lists
(dense sets) are linked by the `crowds` module. Identical sets are deduplicated before the join, and nothing is sampled
or truncated.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
)

from vigilog.llm.components import connected_components
from vigilog.llm.crowds import dense_set_edges
from vigilog.llm.documents import KEY_TYPE, document_key, text, row_struct
from vigilog.llm.shingles import is_similar, shingle_sets, verify_pairs
from vigilog.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    sum_vectors,
)
from vigilog.operators.joins import SALT_BUCKETS_PER_PARTITION, lookup_join
from vigilog.session import get_shuffle_partitions
from vigilog.sources.scratch import Stored, materialize, store

# Number of hash buckets for shingle frequencies. Any global order gives exact results; a good one shortens posting lists.
FREQUENCY_CELLS = 2**21

# Maximum number of prefix matches a set can require, which determines the indexed prefix length.
MAX_MATCHES = 8

# Candidate pairs are only generated from posting lists with at most this many sets.
SHORT_POSTING_LIST_LENGTH = 16

# Approximate cost of reading one posting, relative to verifying one shingle.
POSTING_COST = 8


def _scaled_max_missing(size, threshold: Fraction):
    """Return how many of a set's shingles can be missing from a similar set, times the threshold's denominator."""
    return size * (threshold.denominator - threshold.numerator)


def _index_prefixes(texts: DataFrame, words: int, threshold: Fraction) -> Stored:
    """Return (key, size, digest, prefix, node) per row. Identical sets share a digest; `node` is a unique row id."""

    def count_shingles(batches: Batches) -> np.ndarray:
        counts = np.zeros(FREQUENCY_CELLS)
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                np.concatenate(shingle_sets(batch["text"], words))
                & FREQUENCY_CELLS - 1,
                1.0,
            )
        return counts

    counts = sum_vectors(texts.select("text"), count_shingles, FREQUENCY_CELLS)
    frequencies = texts.sparkSession.sparkContext.broadcast(counts.astype(np.float32))

    def extract_prefix(shingles: np.ndarray) -> np.ndarray:
        rarest_first = np.argsort(
            frequencies.value[shingles & FREQUENCY_CELLS - 1], kind="stable"
        )
        return shingles[
            rarest_first[
                : _scaled_max_missing(len(shingles), threshold) // threshold.denominator
                + MAX_MATCHES
            ]
        ]

    def build_index_rows(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], words)
            prefixes = [extract_prefix(shingles) for shingles in sets]
            yield {
                "key": batch["key"],
                "size": [len(shingles) for shingles in sets],
                "digest": [hashlib.sha256(shingles).digest()[:16] for shingles in sets],
                "prefix": pa.ListArray.from_arrays(
                    lengths_to_offsets(list(map(len, prefixes))),
                    np.concatenate(prefixes),
                ),
            }

    index_rows = map_batches(
        texts,
        build_index_rows,
        f"key {KEY_TYPE}, size long, digest binary, prefix array<long>",
    )
    return store(
        index_rows.withColumn("node", monotonically_increasing_id()),
        postings=F.sum(F.size("prefix")),
    )


def _shared_posting_lists(prefixes: DataFrame, posting_count: int) -> DataFrame:
    """Return (node, size, lists), with the length, token and position of each posting list a set shares with another."""
    postings = prefixes.select(
        "node", "size", posexplode("prefix").alias("position", "token")
    )
    lengths = materialize(
        postings.groupBy("token")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    # Broadcast hot tokens to avoid shuffling their postings by token. Only a few per shuffle partition can be this frequent.
    num_buckets = SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(
        prefixes.sparkSession
    )
    hot_tokens = broadcast(lengths.filter(col("length") * num_buckets > posting_count))
    shared_postings = (
        postings.join(hot_tokens, "token", "left_anti")
        .join(lengths, "token")
        .union(postings.join(hot_tokens, "token"))
    )
    return shared_postings.groupBy("node", "size").agg(
        collect_list(struct("length", "token", "position")).alias("lists")
    )


def _plan_probes(shared_lists: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each set's lowest-cost `probe`: its prefix length and how many short posting lists a candidate must be in.

    The probe is null for dense sets. Sets with too few shared tokens to match any other set are filtered out.
    """
    max_missing = floor(
        _scaled_max_missing(col("size"), threshold) / threshold.denominator
    )

    def build_probe(matches: Column) -> Column:
        prefix_length = max_missing + matches
        lengths = F.filter("lists", lambda entry: entry.position < prefix_length).length
        min_overlap = matches - F.size(
            F.filter(lengths, lambda length: length > SHORT_POSTING_LIST_LENGTH)
        )
        short_lengths = F.filter(
            lengths, lambda length: length <= SHORT_POSTING_LIST_LENGTH
        )
        postings_read = aggregate(
            short_lengths, lit(0.0), lambda acc, length: acc + length - 1
        )
        estimated_candidates = try_divide(postings_read, min_overlap)
        cost = postings_read * POSTING_COST + estimated_candidates * col("size")
        return struct(
            cost.alias("cost"),
            prefix_length.alias("reach"),
            min_overlap.alias("needed"),
        )

    probes = transform(sequence(lit(1), "matches"), build_probe)
    return (
        shared_lists.withColumn(
            "matches", least(lit(MAX_MATCHES), col("size") - max_missing)
        )
        .filter(F.size("lists") >= col("matches"))
        .withColumn(
            "probe", array_min(F.filter(probes, lambda probe: probe.needed >= 1))
        )
    )


def _candidate_pairs(plans: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs (a, b), not both dense, where b contains the required number of a's prefix tokens."""
    postings = plans.select("node", "size", "probe", inline("lists")).filter(
        col("length") <= SHORT_POSTING_LIST_LENGTH
    )
    probes = postings.filter(col("position") < col("probe.reach")).select(
        "token", "node", "size", "probe.needed"
    )
    index = postings.select("token", "node", "size", isnull("probe"))
    sizes = col("a_size"), col("b_size")
    return (
        probes.toDF("token", "a", "a_size", "needed")
        .join(index.toDF("token", "b", "b_size", "crowded"), "token")
        .filter(
            ((col("a") < col("b")) | col("crowded"))
            & is_similar(least(*sizes), *sizes, threshold)
        )
        .groupBy("a", "b", "needed")
        .count()
        .filter(col("count") >= col("needed"))
        .select("a", "b")
    )


def _select_dense_sets(plans: DataFrame, threshold: Fraction) -> DataFrame:
    long_list_count = F.size(
        F.filter("lists", lambda entry: entry.length > SHORT_POSTING_LIST_LENGTH)
    )
    prefix_length = (
        _scaled_max_missing(col("size"), threshold) / threshold.denominator
        + MAX_MATCHES
    )
    return plans.filter(isnull("probe")).select(
        "node",
        "size",
        col("lists.token").alias("tokens"),
        "matches",
        array_max("lists").token.alias("anchor"),
        (1 - long_list_count / prefix_length).alias("oddity"),
    )


def _build_shingle_sets(texts: DataFrame, nodes: DataFrame, words: int) -> Stored:
    """Return (node, shingles) for the rows (key, node) in `nodes`. Only these few sets are written or shuffled."""

    def compute_shingles(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches):
            yield {
                "node": batch["node"],
                "shingles": [
                    shingles.tobytes()
                    for shingles in shingle_sets(batch["text"], words)
                ],
            }

    node_texts = (
        lookup_join(texts, nodes, ["key"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return store(
        map_batches(node_texts, compute_shingles, "node long, shingles binary")
    )


def _similarity_edges(
    texts: DataFrame,
    prefixes: DataFrame,
    posting_count: int,
    words: int,
    threshold: Fraction,
) -> DataFrame:
    """Return edges (a, b) between distinct sets, with the same connected components as the full similarity graph."""
    shared_lists = _shared_posting_lists(prefixes, posting_count)
    plans = store(
        _plan_probes(shared_lists, threshold), crowded=count_if(isnull("probe"))
    )
    candidates = materialize(_candidate_pairs(plans.rows, threshold))
    dense_sets = _select_dense_sets(plans.rows, threshold)
    candidate_nodes = candidates.select(explode(array("a", "b")).alias("node")).union(
        dense_sets.select("node")
    )
    sets = _build_shingle_sets(
        texts,
        prefixes.join(candidate_nodes, "node", "left_semi").select("key", "node"),
        words,
    )

    pairs = candidates.join(sets.rows.toDF("a", "a_shingles"), "a").join(
        sets.rows.toDF("b", "b_shingles"), "b"
    )
    edges = verify_pairs(pairs, threshold).filter("linked").select("a", "b")
    return (
        edges.union(dense_set_edges(dense_sets, sets.rows, threshold))
        if plans.totals["crowded"]
        else edges
    )


def _assign_groups(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Return (key, size, first, members) per row, where `first` is its group's first key and `members` its row count."""
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(document_key(), text())
    index = _index_prefixes(texts, words, exact_threshold)

    sort_key = struct(isnull("key.doc_id").alias("nameless"), "key")
    distinct_sets = materialize(
        index.rows.filter(col("size") > 0)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.min(sort_key).alias("first"),
            count("*").alias("members"),
        )
    )
    prefixes = lookup_join(
        index.rows, distinct_sets.select("node"), ["node"], "left_semi"
    )
    components = connected_components(
        _similarity_edges(
            texts, prefixes, index.totals["postings"] or 0, words, exact_threshold
        )
    )

    grouped_sets = materialize(
        lookup_join(distinct_sets, components, ["node"], "left")
        .filter(isnotnull("leader") | (col("members") > 1))
        .withColumn("leader", coalesce("leader", "node"))
    )
    groups = grouped_sets.groupBy("leader").agg(
        F.min("first").alias("first"), F.sum("members").alias("members")
    )
    groups_by_digest = lookup_join(
        grouped_sets.select("digest", "leader"), groups, ["leader"]
    )
    return lookup_join(
        index.rows.select("key", "size", "digest"), groups_by_digest, ["digest"], "left"
    ).select(
        "key",
        "size",
        coalesce("first.key", "key").alias("first"),
        coalesce("members", lit(1)).alias("members"),
    )


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents, and return (doc_id, n_shingles, component_id, component_size) for every row.

    Two documents are linked if the Jaccard similarity of their sets of `words`-word shingles is at least `threshold`.
    `component_id` is the smallest id in the connected component; it is null only if all those ids are null. A text
    with fewer than `words` words is a single shingle. A null text, or one with no words, has no shingles or links.
    """
    return _assign_groups(docs, words, threshold).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        col("members").alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id from each of the `near_duplicate_groups`, with all its columns."""
    is_representative = col("key") == col("first")
    grouped = _assign_groups(docs, words, threshold).filter(col("members") > 1)
    duplicate_keys = store(
        grouped.groupBy("key", is_representative.alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1)),
        repeated=count_if("stays"),
    )
    keyed_docs = docs.select(document_key(), row_struct())
    deduplicated = lookup_join(keyed_docs, duplicate_keys, ["key"], "left_anti")
    if duplicate_keys.totals["repeated"]:
        repeated_representatives = lookup_join(
            keyed_docs, duplicate_keys.rows.filter("stays"), ["key"], "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_representatives.groupBy("key").agg(first("row"))
        )
    return deduplicated.select("row.*")
