"""Train a language model on a corpus and score its documents, alongside a word unigram baseline."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from vigilog.llm.attention import ModelConfig, AttentionModel, Lexicon
from vigilog.llm.documents import KEY_TYPE, document_key, deterministic_uniform, text
from vigilog.llm.tasks import (
    Batches,
    map_batches,
    pack_arrays,
    slice_batches,
    sum_vectors,
    unpack_arrays,
)
from vigilog.llm.tokens import Vocabulary
from vigilog.llm.unigrams import compute_unigram_scores
from vigilog.operators.joins import lookup_join
from vigilog.sources.scratch import Stored, store

# Parameters are averaged across tasks after these fractions of the training documents. Averaging early aligns the
# per-task models' latent dimensions before they diverge.
AVERAGING_CHECKPOINTS = (0.02, 0.15, 1.0)


def _unpack_documents(
    batches: Batches, id_dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        unpack_arrays(batch["ids"], id_dtype) for batch in slice_batches(batches, "ids")
    )


def _train(
    tokenized: DataFrame,
    id_dtype: np.dtype,
    vocabulary_size: int,
    model_config: ModelConfig,
    seed: int,
) -> tuple[Lexicon, np.ndarray]:
    """Train for one epoch using local gradient descent and parameter averaging (McDonald, Hall and Mann, 2010)."""

    def count_tokens(batches: Batches) -> np.ndarray:
        counts = (
            np.bincount(ids, minlength=vocabulary_size)
            for ids, _ in _unpack_documents(batches, id_dtype)
        )
        return sum(counts, np.zeros(vocabulary_size))

    lexicon = Lexicon.from_counts(
        sum_vectors(tokenized.select("ids"), count_tokens, vocabulary_size),
        model_config,
    )
    parameters = model_config.initial_parameters(seed)

    def train_partition(batches: Batches) -> np.ndarray:
        model = AttentionModel(model_config, lexicon, parameters)
        token_count = model.train(_unpack_documents(batches, id_dtype))
        return token_count * np.append(model.parameters.astype(np.float64), 1)

    for low, high in pairwise((0.0, *AVERAGING_CHECKPOINTS)):
        round_docs = tokenized.filter(
            (low < deterministic_uniform(seed, "key"))
            & (deterministic_uniform(seed, "key") <= high)
        )
        weighted_sum = sum_vectors(
            round_docs.select("ids"), train_partition, len(parameters) + 1
        )
        if token_count := weighted_sum[-1]:
            parameters = (weighted_sum[:-1] / token_count).astype(np.float32)
    return lexicon, parameters


def _attention_scores(
    texts: DataFrame, vocabulary: Vocabulary, model_config: ModelConfig, seed: int
) -> Stored:
    """Return one (key, n_subwords, score) row per key. Texts are tokenized once and reused across all passes."""
    id_dtype = np.min_scalar_type(vocabulary.size - 1)

    def tokenize(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches):
            ids, offsets = vocabulary.encode(pc.ascii_lower(batch["text"]))
            yield {
                "key": batch["key"],
                "held_out": batch["held_out"],
                "ids": pack_arrays(ids.astype(id_dtype), offsets),
            }

    tokenized = store(
        map_batches(texts, tokenize, f"key {KEY_TYPE}, held_out boolean, ids binary")
    )
    lexicon, parameters = _train(
        tokenized.rows.filter("NOT held_out"),
        id_dtype,
        vocabulary.size,
        model_config,
        seed,
    )

    def score_partition(batches: Batches) -> Iterator[dict]:
        model = AttentionModel(model_config, lexicon, parameters)
        for batch in slice_batches(batches, "ids"):
            ids, offsets = unpack_arrays(batch["ids"], id_dtype)
            scores = model.log10_probabilities(ids, offsets)
            yield {"key": batch["key"], "n_subwords": np.diff(offsets), "score": scores}

    scored = map_batches(
        tokenized.rows,
        score_partition,
        f"key {KEY_TYPE}, n_subwords long, score double",
    )
    scores = store(
        scored.groupBy("key", "n_subwords").agg(F.max("score").alias("score"))
    )
    tokenized.folder.remove()
    return scores


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    model_config: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> DataFrame:
    """Train on every token of the rows that are not `held_out`, then score all rows. ASCII letters are lowercased.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, n_subwords, perplexity).
    `score` is the attention model's log10 probability of the text's subwords and end-of-text token, and `perplexity`
    is per subword. The preceding columns come from `compute_unigram_scores`.

    A null or empty text consists of the end-of-text token only. Rows with a null `held_out` are used for training, and
    duplicate rows all count. With no training data, all subwords are equally likely. Scores vary slightly with the
    partitioning of `docs`.
    """
    texts = docs.select(
        document_key(), coalesce(held_out, lit(False)).alias("held_out"), text()
    )
    scores = _attention_scores(texts, vocabulary, model_config, seed)
    return lookup_join(compute_unigram_scores(texts), scores, ["key"]).select(
        "key.doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        F.pow(10.0, -col("score") / col("n_subwords")).alias("perplexity"),
    )
