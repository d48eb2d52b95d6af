"""Helpers for document keys, deterministic sampling and word tokenization."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id: long, content: long>"


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def document_key() -> Column:
    """Return a join key that is stable across scans, even for null or duplicate ids. Only duplicate rows share a key."""
    return struct(doc_id(), xxhash64(doc_id(), text()).alias("content")).alias("key")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")


def deterministic_uniform(seed: int, *cols: Column | str) -> Column:
    """Hash `seed` and `cols` to a uniform value strictly between 0 and 1 that is stable across retries and reruns."""
    return (shiftrightunsigned(xxhash64(lit(seed), *cols), 12) + 0.5) / 2.0**52


def bounded_sample(
    df: DataFrame, row_count: int, max_rows: int, seed: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` of the `row_count` rows, sorting only slightly more than `max_rows`."""
    sample_key = deterministic_uniform(seed, *df.columns)
    return (
        df.filter(sample_key < 1.2 * max_rows / max(row_count, 1))
        .orderBy(sample_key)
        .limit(max_rows)
    )


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text i has the words `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts into dictionary-encoded words. `distinct` may contain an unreferenced empty word."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, b"").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def combine_hashes(prefix_hashes: np.ndarray, last_hashes: np.ndarray) -> np.ndarray:
    """Compute 64-bit sequence hashes from the hashes of each sequence's prefix and last element."""
    mixed = (prefix_hashes ^ (prefix_hashes >> np.uint64(29))) * np.uint64(
        0x9E3779B97F4A7C15
    )
    return (mixed ^ (mixed >> np.uint64(32))) + last_hashes
