"""Quality-based data selection by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two hashed bag-of-n-grams models are fitted: one on high-quality target text and one on the raw corpus. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.

The features are unigrams and bigrams of words and of word shapes. Shapes capture all-caps text, repeated words and
garbage characters even in words that neither model has seen.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    when,
)
from xxhash import xxh3_64_intdigest

from vigilog.llm.documents import (
    KEY_TYPE,
    combine_hashes,
    doc_id,
    document_key,
    deterministic_uniform,
    split_words,
    text,
    row_struct,
)
from vigilog.llm.tasks import (
    Batches,
    as_bytes,
    map_batches,
    segment_sums,
    slice_batches,
    sum_vectors,
)
from vigilog.operators.joins import lookup_join
from vigilog.operators.sequences import total, with_running_aggregates
from vigilog.sources.scratch import store

NGRAM_FAMILY_COUNT = 4
BUCKETS = 2**16

# Pseudocount added to each bucket, on the scale of the target counts, so rare n-grams have little effect on the weight.
PRIOR_COUNT = 10

# Log weights of longer documents are normalized to this many words; otherwise length would dominate quality.
PASSAGE_WORDS = 128

# Maps letters and digits to their character class, treating non-ASCII bytes as lowercase. Punctuation is unchanged.
WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)


def _ngram_buckets(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket of the n-gram ending at each word, per n-gram family, and the offsets of the texts."""
    unique_words, codes, offsets = split_words(texts)
    word_bytes = as_bytes(unique_words)
    doc_starts = offsets[:-1][np.diff(offsets) > 0]

    def hash_tokens(values: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))[
            codes
        ]

    def lag(hashes: np.ndarray) -> np.ndarray:
        shifted = np.roll(hashes, 1)
        shifted[doc_starts] = 0
        return shifted

    words = hash_tokens(word_bytes)
    # A shape encodes the classes of a word's first and last two bytes, and whether it repeats the previous word.
    shapes = hash_tokens(
        [(word[:2] + word[-2:]).translate(WORD_SHAPE_TABLE) for word in word_bytes]
    ) + (words == lag(words))
    ngrams = (
        words,
        combine_hashes(lag(words), words),
        shapes,
        combine_hashes(lag(shapes), shapes),
    )
    return [(hashes & BUCKETS - 1).view(np.int64) for hashes in ngrams], offsets


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Fit a bag-of-n-grams model by counting occurrences per n-gram family and hash bucket across all documents."""

    def count_partition(batches: Batches) -> np.ndarray:
        counts = np.zeros((NGRAM_FAMILY_COUNT, BUCKETS))
        for batch in slice_batches(batches):
            counts += [
                np.bincount(buckets, minlength=BUCKETS)
                for buckets in _ngram_buckets(batch["text"])[0]
            ]
        return counts.ravel()

    return sum_vectors(
        docs.select(text()), count_partition, NGRAM_FAMILY_COUNT * BUCKETS
    ).reshape(NGRAM_FAMILY_COUNT, BUCKETS)


def _log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Return target-to-raw log ratios. Both models are smoothed equally, so an n-gram unseen by both has ratio 1."""
    expected_counts = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT))


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Return (key, n_words, log_ratio) per row: the log-likelihood ratio of its text under `target` versus `docs`."""
    log_ratios = docs.sparkSession.sparkContext.broadcast(
        _log_ratios(count_ngrams(target), count_ngrams(docs))
    )

    def compute_weights(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches):
            family_buckets, offsets = _ngram_buckets(batch["text"])
            word_log_ratios = sum(
                table[buckets]
                for table, buckets in zip(log_ratios.value, family_buckets)
            )
            yield {
                "key": batch["key"],
                "n_words": np.diff(offsets),
                "log_ratio": segment_sums(word_log_ratios, offsets),
            }

    return map_batches(
        docs.select(document_key(), text()),
        compute_weights,
        f"key {KEY_TYPE}, n_words long, log_ratio double",
    )


def _kth_smallest(df: DataFrame, column: str, k: int) -> float | None:
    """Return the k-th smallest value of `column`, using a distributed sort because k may be most of the corpus."""
    values = df.select(column, lit(0).alias("corpus"))
    ranked = with_running_aggregates(
        values, ["corpus"], [column], before={"smaller": total(lit(1))}
    )
    return ranked.filter(col("smaller") < k).agg(F.max(column)).first()[0]


def _select_documents(
    docs: DataFrame, target: DataFrame, k: int | None, min_word_ratio: float, seed: int
) -> DataFrame:
    word_count = greatest("n_words", lit(1))
    log_weight = col("log_ratio") * least(lit(1.0), PASSAGE_WORDS / word_count)
    gumbel = -log(-log(deterministic_uniform(seed, "key")))
    sort_key = when(col("n_words") > 0, -(log_weight + gumbel))
    weighted = store(
        importance_weights(docs, target).withColumns(
            {"log_weight": log_weight, "turn": sort_key}
        ),
        plausible=count_if(
            (col("n_words") > 0)
            & (exp(col("log_ratio") / word_count) >= min_word_ratio)
        ),
    )
    eligible = weighted.rows.filter(isnotnull("turn"))
    cutoff = _kth_smallest(
        eligible, "turn", weighted.totals["plausible"] if k is None else k
    )
    return weighted.rows.withColumn(
        "kept", coalesce(col("turn") <= lit(cutoff), lit(False))
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    min_word_ratio: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Sample `k` documents that resemble `target`, and return (doc_id, log_weight, kept) for every row.

    By default, k is the number of documents whose per-word likelihood ratio (target model to raw model) is at least
    `min_word_ratio`. This default suits filtering: nothing is dropped from a corpus with no low-quality documents.

    Documents with no words are never kept. Rows with the same id and text are sampled together, so more than k rows
    may be kept. An empty target gives all documents equal weight.
    """
    return _select_documents(docs, target, k, min_word_ratio, seed).select(
        "key.doc_id", "log_weight", "kept"
    )


def filter_resampled(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    min_word_ratio: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that `resample` keeps, with all their columns."""
    rejected_keys = (
        _select_documents(docs, target, k, min_word_ratio, seed)
        .filter("NOT kept")
        .select("key")
        .distinct()
    )
    return lookup_join(
        docs.select(document_key(), row_struct()), rejected_keys, ["key"], "left_anti"
    ).select("row.*")


def select_high_quality_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a target set of documents whose lowest rating in `labels` (doc_id, quality) is at least 1, ignoring nulls."""
    high_quality = (
        labels.groupBy(doc_id())
        .agg(F.min("quality").alias("quality"))
        .filter(col("quality") >= 1)
    )
    return lookup_join(
        docs.select(doc_id(), text()),
        high_quality.select("doc_id"),
        ["doc_id"],
        "left_semi",
    )
