"""Build word n-gram shingle sets from texts and compare them by exact Jaccard similarity."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from vigilog.llm.documents import combine_hashes
from vigilog.llm.tasks import Batches, as_bytes, map_batches, slice_batches

HASH_DTYPE = np.dtype("<i8")


def shingle_set(content: bytes, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word n-grams, after ASCII lowercasing.

    A text with fewer than `ngram_size` words produces one shingle, and a text with no words produces none.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, content.lower().split()), np.uint64
    )
    shingles = word_hashes
    for shift in range(1, min(ngram_size, len(word_hashes))):
        shingles = combine_hashes(shingles[:-1], word_hashes[shift:])
    shingles = np.sort(shingles.view(HASH_DTYPE))
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def shingle_sets(texts: pa.Array, ngram_size: int) -> list[np.ndarray]:
    return [shingle_set(content, ngram_size) for content in as_bytes(texts)]


def deserialize_shingle_sets(values: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(content, HASH_DTYPE) for content in as_bytes(values)]


def is_similar(overlap, left_size, right_size, threshold: Fraction):
    """Check that Jaccard similarity meets the threshold, in integer arithmetic. Accepts scalars, arrays or columns."""
    return (
        overlap * threshold.denominator
        >= (left_size + right_size - overlap) * threshold.numerator
    )


def verify_pairs(pairs_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Check candidate pairs (a, b, a_shingles, b_shingles) against the Jaccard threshold and return (a, b, linked)."""

    def is_linked(left: np.ndarray, right: np.ndarray) -> bool:
        return is_similar(
            len(np.intersect1d(left, right, assume_unique=True)),
            len(left),
            len(right),
            threshold,
        )

    def verify_partition(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches, "a_shingles"):
            linked_flags = map(
                is_linked,
                deserialize_shingle_sets(batch["a_shingles"]),
                deserialize_shingle_sets(batch["b_shingles"]),
            )
            yield {"a": batch["a"], "b": batch["b"], "linked": list(linked_flags)}

    return map_batches(
        pairs_df.select("a", "b", "a_shingles", "b_shingles"),
        verify_partition,
        "a long, b long, linked boolean",
    )
