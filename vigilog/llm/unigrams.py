"""Word-level unigram language model of a corpus, with exact counts for a vocabulary of any size.

The counts of the most frequent words are broadcast and cover most tokens in any text. Only occurrences of the remaining
words are joined to the counts table, so that join has no hot keys to cause skew.
"""

import hashlib
import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from vigilog.llm.documents import KEY_TYPE, EncodedWords, split_words
from vigilog.llm.tasks import (
    Batches,
    as_bytes,
    map_batches,
    segment_sums,
    slice_batches,
)
from vigilog.sources.scratch import materialize, store

MAX_BROADCAST_WORDS = 2**18

# Words of at least this many bytes are replaced by their SHA-256 digest, which also bounds the broadcast size in bytes.
DIGEST_BYTES = 32

# End-of-text token. It cannot collide with any word.
END_TOKEN = b""


def _words(texts: pa.Array) -> EncodedWords:
    words = split_words(pc.ascii_lower(texts))
    is_long = pc.greater_equal(pc.binary_length(words.distinct), DIGEST_BYTES)
    digests = pa.array(
        [
            hashlib.sha256(word).digest()
            for word in as_bytes(words.distinct.filter(is_long))
        ],
        pa.binary(),
    )
    return words._replace(
        distinct=pc.replace_with_mask(words.distinct, is_long, digests)
    )


def _count_words(batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches):
        vocabulary, codes, _ = _words(batch["text"])
        counts = np.bincount(codes, minlength=len(vocabulary))
        yield {"word": vocabulary.filter(counts > 0), "count": counts[counts > 0]}
        yield {"word": [END_TOKEN], "count": [batch.num_rows]}


def _top_words_filter(counts: DataFrame, max_words: int) -> Column:
    """Return a predicate on `count` that matches at most `max_words` words, using a histogram of at most 256 bins."""
    log_bin = floor(4 * log2("count"))
    histogram = sorted(counts.groupBy(log_bin).agg(count("*")).collect(), reverse=True)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= max_words
    ]
    return log_bin >= top_bins[-1] if top_bins else lit(False)


def compute_unigram_scores(
    texts: DataFrame, broadcast_words: int = MAX_BROADCAST_WORDS
) -> DataFrame:
    """Return (key, held_out, n_tokens, n_known, train_tokens, base_score) for each input row (key, held_out, text).

    A text's tokens are its ASCII-lowercased words plus an end token. `base_score` sums log10((c + 0.5) /
    (N + 0.5 * (V + 1))) over them, where c is the token's count, N the total token count and V the vocabulary size, all
    computed from the rows that are not held out. `n_known` is the number of tokens with c > 0.
    """
    partial_counts = map_batches(
        texts.filter("NOT held_out").select("text"),
        _count_words,
        "word binary, count long",
    )
    counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        ends=F.sum(when(col("word") == END_TOKEN, col("count"))),
    )
    total_tokens = counts.totals["tokens"] or 0
    end_token_count = counts.totals["ends"] or 0
    is_frequent = _top_words_filter(counts.rows, broadcast_words)
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(
        counts.rows.filter(is_frequent).toArrow().combine_chunks()
    )

    def score_frequent_words(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches):
            vocabulary, codes, offsets = _words(batch["text"])
            lookup_indices = pc.index_in(
                vocabulary, broadcast_counts.value["word"].cast(pa.binary())
            )
            word_counts = (
                broadcast_counts.value["count"]
                .take(lookup_indices)
                .fill_null(0)
                .to_numpy()
            )
            gains = np.log10(2 * word_counts + 1)[codes]
            rare_positions = np.flatnonzero(gains == 0)
            rare_offsets = np.searchsorted(rare_positions, offsets)
            yield {
                "key": batch["key"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(offsets) + 1,
                "known": np.diff(offsets - rare_offsets) + (end_token_count > 0),
                "gain": segment_sums(gains, offsets)
                + math.log10(2 * end_token_count + 1),
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, vocabulary.take(codes[rare_positions])
                ),
            }

    # A token's gain is its log probability minus that of an out-of-vocabulary (OOV) token.
    schema = f"key {KEY_TYPE}, held_out boolean, n_tokens long, known long, gain double, rare array<binary>"
    partial_scores = materialize(
        map_batches(texts, score_frequent_words, schema).withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    rare_scores = (
        partial_scores.select("serial", explode("rare").alias("word"))
        .join(counts.rows.filter(~is_frequent).hint("shuffle_hash"), "word")
        .groupBy("serial")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(2 * col("count") + 1)).alias("rare_gain"),
        )
    )
    oov_log_prob = math.log10(0.5 / (total_tokens + 0.5 * (counts.row_count + 1)))
    return partial_scores.join(rare_scores, "serial", "left").select(
        "key",
        "held_out",
        "n_tokens",
        (col("known") + zeroifnull("rare_known")).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("n_tokens") * oov_log_prob + col("gain") + zeroifnull("rare_gain")).alias(
            "base_score"
        ),
    )
