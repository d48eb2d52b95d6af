"""Approximate nearest neighbour search over balanced posting lists (Chen et al., "SPANN", 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are replicated to several
lists. A query finds its nearest centroids in an in-memory graph and scans only the lists whose centroid distance is
within a given ratio of the smallest one. That ratio and the graph search width are calibrated for a target recall.

Posting lists and their queries are split into blocks, so task memory is bounded even if a third of all vectors are
identical.

Input rows are (vec_id, embedding). A row is ignored if its id or vector is null, or if the vector is all zeros,
contains a null or non-finite component, or does not have the most common dimensionality.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    struct,
    try_divide,
    xxhash64,
)

from vigilog.llm.centroids import (
    SEARCH_BATCH_SIZE,
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from vigilog.llm.documents import bounded_sample
from vigilog.llm.tasks import Batches, map_batches, pack_arrays, unpack_arrays
from vigilog.operators.joins import lookup_join, tiled_join
from vigilog.sources.scratch import materialize

BLOCK_ROWS = 1024
BLOCKS_PER_TILE = 8

# Number of sampled vectors used as queries to calibrate the search.
CALIBRATION_QUERIES = 256

# Minimum sampled vectors per centroid, and minimum lists probed per query regardless of the distance ratio.
MIN_CLUSTER_SIZE = 8
MIN_LISTS = 4

MATCH_DTYPE = np.dtype(
    [("query_id", np.int64), ("score", np.float64), ("vec_id", np.int64)]
)


@dataclass(frozen=True)
class VectorIndex:
    """A SPANN index. `blocks` holds the posting lists as (list, vectors); the other fields are small and in memory."""

    graph: Broadcast
    blocks: DataFrame
    dimensions: int
    search_width: int
    distance_ratio: float


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    typed_df = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return typed_df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dimensions)


def _build_posting_lists(
    rows: DataFrame, dimensions: int, assign_lists: Callable[[np.ndarray], tuple]
) -> DataFrame:
    """Group rows into (list, vectors) blocks according to `assign_lists`. Embeddings are stored as packed doubles."""

    def assign_partition(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, batch.num_rows, SEARCH_BATCH_SIZE):
                chunk = batch.slice(start, SEARCH_BATCH_SIZE)
                matrix = _to_matrix(chunk["embedding"], dimensions)
                row_offsets = np.arange(chunk.num_rows + 1)
                row_indices, list_ids = assign_lists(matrix)
                yield {
                    "vec_id": chunk["vec_id"],
                    "embedding": pack_arrays(matrix.ravel(), row_offsets * dimensions),
                    "lists": pa.ListArray.from_arrays(
                        np.searchsorted(row_indices, row_offsets), list_ids
                    ),
                }

    valid_df = _filter_valid_vectors(rows).filter(size("embedding") == dimensions)
    assigned_df = materialize(
        map_batches(
            valid_df,
            assign_partition,
            "vec_id long, embedding binary, lists array<long>",
        )
    )
    postings_df = assigned_df.select(
        "vec_id", "embedding", explode("lists").alias("list")
    )
    block_counts_df = postings_df.groupBy("list").agg(
        ceil(count("*") / BLOCK_ROWS).alias("blocks")
    )
    return materialize(
        lookup_join(postings_df, block_counts_df, ["list"])
        .groupBy("list", pmod(xxhash64("vec_id", "embedding"), "blocks"))
        .agg(collect_set(struct("vec_id", "embedding")).alias("vectors"))
        .select("list", "vectors")
    )


def _calibrate(
    graph: CentroidGraph,
    sample: np.ndarray,
    assign_lists: Callable,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the search width and distance ratio at which calibration queries reach `target_recall` on the sample."""
    required_widths, required_ratios = [MIN_LISTS], [1.0]
    for query_index in np.unique(
        np.linspace(0, len(sample) - 1, CALIBRATION_QUERIES).astype(int)
    ):
        query = sample[query_index, None]
        neighbours = np.argsort(np.vecdot(sample, sample - 2 * query))[1 : k + 1]
        if len(neighbours):
            distances = np.sqrt(squared_distances(query, graph.centroids)[0])
            row_indices, list_ids = assign_lists(sample[neighbours])
            min_distances = np.minimum.reduceat(
                distances[list_ids],
                np.searchsorted(row_indices, np.arange(len(neighbours))),
            )
            ranks = np.searchsorted(np.sort(distances), min_distances) + 1
            required_widths += ranks.tolist()
            required_ratios += np.where(
                ranks > MIN_LISTS, min_distances / max(distances.min(), 1e-30), 1.0
            ).tolist()
    # Split the allowed recall loss evenly between the two limits.
    width, ratio = (
        np.quantile(values, (1 + target_recall) / 2, method="higher")
        for values in (required_widths, required_ratios)
    )
    return max(int(width), MIN_LISTS), float(ratio)


def build_index(
    vectors_df: DataFrame,
    list_size: int = 128,
    replicas: int = 8,
    slack: float = 0.1,
    target_recall: float = 0.96,
    k: int = 10,
    max_sample_values: int = 2**22,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid rows, calibrating the search for a recall@k of about `target_recall`.

    Centroids are fitted on a sample of at most `max_sample_values` vector components in total. There is one centroid
    per `list_size` rows as long as the sample has eight vectors per centroid; beyond that, the lists grow. See
    `CentroidGraph.assign` for `replicas` and `slack`.
    """
    valid_df = _filter_valid_vectors(vectors_df)
    most_common = (
        valid_df.groupBy(size("embedding").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimensions, row_count = most_common or (1, 0)
    indexable_df = valid_df.filter(size("embedding") == dimensions)
    sample_table = bounded_sample(
        indexable_df, row_count, max(max_sample_values // dimensions, 1), seed
    ).toArrow()
    sample = np.unique(
        _to_matrix(sample_table["embedding"].combine_chunks(), dimensions), axis=0
    )
    sample = sample if len(sample) else np.zeros((1, dimensions))

    num_lists = max(1, min(row_count // list_size, len(sample) // MIN_CLUSTER_SIZE))
    graph = CentroidGraph.build(
        np.array(fit_balanced_centroids(sample, num_lists, np.random.default_rng(seed)))
    )
    width, ratio = _calibrate(
        graph,
        sample,
        partial(graph.assign, replicas=replicas, slack=slack),
        k,
        target_recall,
    )
    broadcast_graph = vectors_df.sparkSession.sparkContext.broadcast(graph)
    blocks_df = _build_posting_lists(
        vectors_df,
        dimensions,
        lambda block: broadcast_graph.value.assign(block, replicas, slack),
    )
    return VectorIndex(broadcast_graph, blocks_df, dimensions, width, ratio)


def _top_k_matches(matches: np.ndarray, k: int) -> np.ndarray:
    """Return the k nearest matches per query, deduplicated by vector id."""
    matches = matches[
        np.lexsort((matches["score"], matches["vec_id"], matches["query_id"]))
    ]
    pairs = matches[["query_id", "vec_id"]]
    matches = np.concatenate([matches[:1], matches[1:][pairs[1:] != pairs[:-1]]])
    matches = matches[np.lexsort((matches["score"], matches["query_id"]))]
    return matches[
        np.arange(len(matches))
        - np.searchsorted(matches["query_id"], matches["query_id"])
        < k
    ]


def _search_block(
    query_block: pa.Array, vector_block: pa.Array, dimensions: int, k: int
) -> np.ndarray:
    """Select candidates with a matrix product, allowing for rounding error, then rerank them by exact distance."""
    query_ids, vec_ids = (
        block.field("vec_id").to_numpy() for block in (query_block, vector_block)
    )
    queries, vectors = (
        unpack_arrays(block.field("embedding"), "f8")[0].reshape(-1, dimensions)
        for block in (query_block, vector_block)
    )
    not_self = query_ids[:, None] != vec_ids
    approx_distances = np.where(not_self, squared_distances(queries, vectors), np.inf)
    kth = min(k + len(vec_ids) - len(np.unique(vec_ids)), len(vec_ids)) - 1
    tolerance = 1e-12 * (
        np.vecdot(queries, queries) + np.vecdot(vectors, vectors).max()
    )
    rows, columns = np.nonzero(
        not_self
        & (
            approx_distances
            <= (np.partition(approx_distances, kth, axis=1)[:, kth] + tolerance)[
                :, None
            ]
        )
    )

    squared_sums = np.zeros(len(rows))
    for query_values, vector_values in zip(queries.T, vectors.T):
        squared_sums += (query_values[rows] - vector_values[columns]) ** 2
    return _top_k_matches(
        np.rec.fromarrays(
            [query_ids[rows], np.sqrt(squared_sums), vec_ids[columns]],
            dtype=MATCH_DTYPE,
        ),
        k,
    )


def _scan_posting_lists(
    query_blocks_df: DataFrame, vector_blocks_df: DataFrame, dimensions: int, k: int
) -> DataFrame:
    """Compare the query and vector blocks of each list. Only the top k per query in each batch are shuffled."""

    def scan_partition(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            block_pairs = zip(batch["queries"], batch["vectors"])
            top_k = _top_k_matches(
                np.concatenate(
                    [
                        _search_block(queries.values, vectors.values, dimensions, k)
                        for queries, vectors in block_pairs
                    ]
                ),
                k,
            )
            yield {name: top_k[name] for name in MATCH_DTYPE.names}

    block_pairs_df = tiled_join(
        query_blocks_df.toDF("list", "queries"),
        vector_blocks_df,
        ["list"],
        BLOCKS_PER_TILE,
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        map_batches(
            block_pairs_df, scan_partition, "query_id long, vec_id long, score double"
        )
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def search(index: VectorIndex, queries_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the approximate k nearest neighbours of each query as (query_id, rank, vec_id, score).

    Rows with the query's own id are excluded. `score` is the exact Euclidean distance in double precision, with ties
    broken by the smaller id. Rows that share an id are deduplicated, keeping the smallest distance. An empty index
    returns no rows.
    """
    graph = index.graph
    width = index.search_width
    ratio = index.distance_ratio

    def select_lists(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        nearest_lists, distances = graph.value.search(block, width)
        probe_mask = (distances <= ratio * distances[:, :1]) | (
            np.arange(nearest_lists.shape[1]) < MIN_LISTS
        )
        return np.nonzero(probe_mask)[0], nearest_lists[probe_mask]

    return _scan_posting_lists(
        _build_posting_lists(queries_df, index.dimensions, select_lists),
        index.blocks,
        index.dimensions,
        k,
    )


def measure_recall(
    index: VectorIndex, vectors_df: DataFrame, queries_df: DataFrame, k: int = 10
) -> float:
    """Return the recall@k of `search`. The ground truth requires a blockwise brute-force scan of all vectors."""

    def build_single_list(rows: DataFrame) -> DataFrame:
        return _build_posting_lists(
            rows,
            index.dimensions,
            lambda block: (np.arange(len(block)), np.zeros(len(block), np.int64)),
        )

    ground_truth_df = _scan_posting_lists(
        build_single_list(queries_df),
        build_single_list(vectors_df),
        index.dimensions,
        k,
    ).select("query_id", "vec_id")
    joined_df = ground_truth_df.join(
        search(index, queries_df, k), ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(
        coalesce(try_divide(count("rank"), count("*")), lit(1.0))
    ).first()[0]
