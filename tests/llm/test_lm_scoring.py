import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, pmod

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, tokenize_words
from vigilog.llm.attention import ModelConfig, AttentionModel, Lexicon
from vigilog.llm.documents import document_key, text
from vigilog.llm.lm_scoring import score_documents
from vigilog.llm.tasks import lengths_to_offsets
from vigilog.llm.unigrams import compute_unigram_scores
from vigilog.session import run_concurrently

TINY_ARCHITECTURE = ModelConfig(
    width=4, stride=3, classes=5, embedded=8, batch_windows=2
)
TOKENS, END = 12, 1


def concat_documents(*sequences: list[int]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([[*ids, END] for ids in sequences]).astype(
        int
    ), lengths_to_offsets([len(ids) + 1 for ids in sequences])


@pytest.fixture
def model() -> AttentionModel:
    parameters = np.random.default_rng(0).normal(
        0, 0.7, len(TINY_ARCHITECTURE.initial_parameters(0))
    )
    return AttentionModel(
        TINY_ARCHITECTURE,
        Lexicon.from_counts(np.arange(TOKENS) ** 2.0, TINY_ARCHITECTURE),
        parameters,
    )


def reference_log_probs(model: AttentionModel, ids: list[int]) -> list[float]:
    weights = TINY_ARCHITECTURE.split(model.parameters)
    lexicon = model.lexicon
    log_probs = []
    embeddings = weights.embedding[lexicon.rows[[END, *ids]]]
    for position, token in enumerate([*ids, END]):
        context = np.arange(
            max(
                0, (position // TINY_ARCHITECTURE.stride - 1) * TINY_ARCHITECTURE.stride
            ),
            position + 1,
        )
        attention = np.exp(
            embeddings[context] @ (weights.query @ embeddings[position])
            + weights.distance[position - context]
        )
        hidden = np.tanh(
            embeddings[position]
            + attention / attention.sum() @ embeddings[context] @ weights.value.T
        )
        exp_logits = np.exp(
            lexicon.log_shares + (weights.output @ hidden)[lexicon.classes]
        )
        log_probs.append(math.log(exp_logits[token] / exp_logits.sum()))
    return log_probs


def test_batched_windows_score_each_token_once_with_causal_context(model):
    sequences = [[3, 11, 5, 7, 9, 0, 2, 10, 11, 4], [], [8, 8], [6, 2, 9]]
    expected = [
        log_prob for ids in sequences for log_prob in reference_log_probs(model, ids)
    ]
    assert model.token_log_probabilities(
        *concat_documents(*sequences)
    ) == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    corpus = concat_documents([3, 11, 5, 7, 9, 0, 2, 10], [8], [6, 2, 9, 9])
    gradients = model.gradient(model.in_blocks(*corpus))
    base_log_prob = model.token_log_probabilities(*corpus).sum()
    for index, gradient in enumerate(gradients):
        model.parameters[index] += 1e-6
        assert (
            base_log_prob - model.token_log_probabilities(*corpus).sum()
        ) / 1e-6 == pytest.approx(gradient, abs=1e-3)
        model.parameters[index] -= 1e-6


def test_attention_learns_dependencies_beyond_previous_token():
    rng = np.random.default_rng(1)
    config = ModelConfig(classes=10, embedded=16, batch_windows=16)
    sequences = [list(rng.integers(2, 10, 3)) * 10 for _ in range(6000)]
    ids, offsets = concat_documents(*sequences[100:])
    model = AttentionModel(
        config,
        Lexicon.from_counts(np.bincount(ids), config),
        config.initial_parameters(0),
    )
    assert model.train([(ids, offsets)]) == len(ids)
    assert (
        math.exp(
            -model.token_log_probabilities(*concat_documents(*sequences[:100])).mean()
        )
        < 2
    )


def reference_unigram_scores(rows: list[tuple]) -> list[tuple]:
    tokenized_docs = [
        (row[0] or 0, (row[0] or 0) % 5 == 1, [*tokenize_words(row[1]), None])
        for row in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return sorted(
        (
            *(
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                counts.total(),
            ),
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, held_out, tokens in tokenized_docs
    )


def test_unigram_scores_match_reference_for_frequent_and_rare_words(
    spark, as_on_a_cluster
):
    rows = [
        *EDGE_CASE_ROWS,
        (11, "X" * 3000),
        *(
            (doc_id, f"The {random_text(doc_id, 20, 1 + doc_id * 9)}")
            for doc_id in range(100)
        ),
    ]
    held_out = coalesce(pmod("doc_id", 5) == 1, lit(False)).alias("held_out")
    scores_df = compute_unigram_scores(
        documents(spark, rows).select(document_key(), held_out, text()),
        broadcast_words=8,
    )
    actual = sorted((row.key.doc_id or 0, *row[1:]) for row in scores_df.collect())
    assert actual == [
        pytest.approx(row, rel=1e-9) for row in reference_unigram_scores(rows)
    ]


def test_ordered_held_out_text_has_lower_perplexity_than_shuffled(
    spark, vocabulary, plain_ids
):
    rng = random.Random(5)
    sentence = "the quick brown fox jumps over a lazy dog".split() * 8
    rows = [(doc_id, " ".join(sentence[doc_id % 9 :])) for doc_id in range(600)]
    rows += [
        (1000, " ".join(sentence)),
        (1001, " ".join(rng.sample(sentence, len(sentence)))),
        *EDGE_CASE_ROWS,
    ]
    scored_rows, untrained_rows, empty_result = run_concurrently(
        spark,
        *(
            lambda corpus=corpus: score_documents(
                documents(spark, corpus, partitions=2),
                vocabulary,
                col("doc_id") >= 1000,
                ModelConfig(batch_windows=8),
            ).collect()
            for corpus in (rows, [(1000, "a b")], [])
        ),
    )
    expected = Counter((row[0], len(plain_ids(row[1]))) for row in rows)
    assert Counter((row.doc_id, row.n_subwords) for row in scored_rows) == expected
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    perplexity = {row.doc_id: row.perplexity for row in scored_rows}
    assert perplexity[1000] < 3 and perplexity[1001] > 10
    assert untrained_rows[0].perplexity == pytest.approx(vocabulary.size, rel=1e-4)
    assert untrained_rows[0][:6] == (1000, True, 3, 0, 0, 0.0)
    assert empty_result == []
