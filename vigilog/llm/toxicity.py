"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

P(grade > k) = sigmoid(evidence - threshold[k]). The evidence (the linear predictor) is the sum of the weights of the
terms in a text, and all thresholds share those weights. Terms are words and their stems. Weights are non-negative, so
padding abusive content with harmless text cannot lower its score.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import fsum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    lit,
    min_by,
    sqrt,
    stddev_pop,
    try_divide,
)

from vigilog.llm.documents import bounded_sample, doc_id, text
from vigilog.llm.shingles import shingle_set
from vigilog.llm.tasks import (
    Batches,
    as_bytes,
    make_arrow_udf,
    map_batches,
    slice_batches,
)
from vigilog.operators.joins import lookup_join
from vigilog.sources.scratch import scope, store

# Longer alphanumeric runs are split into several words, which bounds the model size.
TERM_PATTERN = re.compile(r"[^\W_]{1,64}")
STEM_LENGTH = 5

# A term is a candidate feature if the grades of its documents are at least this many standard errors above the mean.
MIN_TREND = 5.0

# Abusive terms tend to co-occur, so without a prior the fit would learn only enough of them to explain the training
# set. Each weight is therefore regularized towards this multiple of the term's log odds of indicating a toxic document.
PRIOR_SCALE = 4.0

# Pseudo-count for smoothing those odds, split between the classes in proportion to their frequency.
PRIOR_DOCUMENTS = 4

# Shingle size in words. Examples with the same minimum shingle hash are near-duplicates and are counted once.
DEDUP_SHINGLE_SIZE = 5

FITTING_STEPS = 400


def extract_terms(content: bytes) -> set[str]:
    words = set(TERM_PATTERN.findall(content.decode(errors="replace").casefold()))
    return words | {word[:STEM_LENGTH] for word in words}


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def exceedance(self, texts: list[bytes]) -> np.ndarray:
        """Return P(grade > k) for each text and each k."""
        evidence = [
            fsum(
                self.weights[term]
                for term in self.weights.keys() & extract_terms(content)
            )
            for content in texts
        ]
        return _sigmoid(np.subtract.outer(evidence, self.thresholds))


class _TrainingExamples(NamedTuple):
    """A sparse binary document-term matrix in COO format: example `rows[i]` contains `terms[columns[i]]`."""

    terms: list[str]
    rows: np.ndarray
    columns: np.ndarray
    grades: np.ndarray

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], len(self.grades))


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            shingle_set(content, DEDUP_SHINGLE_SIZE)[:1].sum()
            for content in as_bytes(texts)
        ],
        pa.int64(),
    )


def _count_terms(batches: Batches) -> Iterator[dict]:
    for batch in slice_batches(batches):
        counts_by_grade = defaultdict(Counter)
        for grade, content in zip(batch["grade"].to_pylist(), as_bytes(batch["text"])):
            counts_by_grade[grade].update(extract_terms(content))
        for grade, counts in counts_by_grade.items():
            yield {
                "term": list(counts),
                "grade": [grade] * len(counts),
                "documents": list(counts.values()),
            }


@scope()
def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, column: str, max_examples: int, max_terms: int
) -> _TrainingExamples:
    """Select terms with a trend test on the executors and collect only the document-term matrix, not the texts."""
    valid_labels = (
        labels.select(doc_id(), col(column).cast("int").alias("grade"))
        .dropna()
        .filter(col("grade") >= 0)
    )
    grades = store(valid_labels.groupBy("doc_id").agg(F.max("grade").alias("grade")))
    sample = bounded_sample(grades.rows, grades.row_count, max_examples, seed=0)
    labelled_docs = lookup_join(docs.select(doc_id(), text()), sample, ["doc_id"])
    min_hash = make_arrow_udf(docs.sparkSession, _min_shingle_hashes, "long")("text")
    deduplicated_docs = (
        labelled_docs.groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .withColumn("family", min_hash)
        .groupBy("family", "grade")
        .agg(F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text"))
    )
    training_set = store(
        deduplicated_docs, mean=avg("grade"), spread=stddev_pop("grade")
    )

    deviation_sum = F.sum(
        (col("grade") - lit(training_set.totals["mean"])) * col("documents")
    )
    trend = try_divide(
        deviation_sum, sqrt(F.sum("documents")) * lit(training_set.totals["spread"])
    )
    candidates = (
        map_batches(
            training_set.rows, _count_terms, "term string, grade int, documents long"
        )
        .groupBy("term")
        .agg(F.round(trend, 6).alias("trend"))
        .filter(col("trend") >= MIN_TREND)
    )
    terms = [
        row.term
        for row in candidates.orderBy(desc("trend"), "term").limit(max_terms).collect()
    ]
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}

    def encode_terms(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches):
            term_ids = [
                sorted(map(term_to_id.get, term_to_id.keys() & extract_terms(content)))
                for content in as_bytes(batch["text"])
            ]
            yield {"doc_id": batch["doc_id"], "grade": batch["grade"], "held": term_ids}

    matrix = map_batches(
        training_set.rows, encode_terms, "doc_id long, grade int, held array<int>"
    ).toArrow()
    matrix = matrix.sort_by("doc_id")
    term_ids = matrix["held"].combine_chunks()
    rows = term_ids.value_parent_indices().to_numpy()
    columns = term_ids.flatten().to_numpy().astype(np.int64)
    return _TrainingExamples(terms, rows, columns, matrix["grade"].to_numpy())


def _prior_weights(examples: _TrainingExamples) -> np.ndarray:
    is_toxic = examples.grades > 0
    term_count = len(examples.terms)
    toxic_counts, non_toxic_counts = (
        np.bincount(examples.columns, class_mask[examples.rows], term_count)
        + PRIOR_DOCUMENTS * class_mask.mean()
        for class_mask in (is_toxic, ~is_toxic)
    )
    return PRIOR_SCALE * np.maximum(np.log(toxic_counts / non_toxic_counts), 0)


def _fit(
    examples: _TrainingExamples, grade_count: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the penalized likelihood, using projected Rprop.

    The thresholds are parameterized as the first threshold and the gaps between them, which keeps them ordered.
    """
    # Add a few synthetic examples with no terms, mostly grade 0, to keep the thresholds finite if a grade never occurs.
    examples = examples._replace(
        grades=np.concatenate(
            [examples.grades, [0] * grade_count, range(1, grade_count)]
        )
    )
    grades = examples.grades
    term_count = len(examples.terms)
    prior = _prior_weights(examples)
    min_params = np.concatenate(
        [np.zeros(term_count), [-np.inf], np.full(grade_count - 2, 1e-3)]
    )
    params = np.concatenate([np.zeros(term_count), np.ones(grade_count - 1)])
    step_sizes = np.full(len(params), 0.05)
    prev_direction = np.zeros(len(params))

    for _ in range(FITTING_STEPS):
        cutpoints = np.concatenate(
            [[-np.inf], np.cumsum(params[term_count:]), [np.inf]]
        )
        evidence = examples.evidence(params[:term_count])
        grad_gap = (1 / np.expm1(np.diff(cutpoints)))[grades]
        grad_upper = _sigmoid(evidence - cutpoints[grades + 1]) + grad_gap
        grad_lower = -_sigmoid(cutpoints[grades] - evidence) - grad_gap
        grad_prior = penalty * (prior - params[:term_count])
        grad_weights = grad_prior - np.bincount(
            examples.columns, (grad_upper + grad_lower)[examples.rows], term_count
        )
        grad_thresholds = (
            np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
        )

        direction = np.sign(
            np.concatenate([grad_weights, np.cumsum(grad_thresholds[::-1])[::-1]])
        )
        direction[(params <= min_params) & (direction < 0)] = 0
        sign_product = direction * prev_direction
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1e-6,
            1.0,
        )
        prev_direction = np.where(sign_product < 0, 0, direction)
        params = np.maximum(params + step_sizes * prev_direction, min_params)
    return params[:term_count], np.cumsum(params[term_count:])


def _build_model(
    terms: list[str], weights: np.ndarray, thresholds: np.ndarray
) -> SeverityModel:
    nonzero_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }
    return SeverityModel(nonzero_weights, tuple(thresholds.tolist()))


def fit_to_grades(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "grade",
    max_examples: int = 50_000,
    max_terms: int = 8192,
    penalty: float = 0.2,
) -> SeverityModel:
    """Train a model on ordinal labels (doc_id, `column`), where grade 0 is non-toxic and higher is more severe.

    Training uses a sample of at most `max_examples` labelled documents and at most `max_terms` terms. Labels with a
    null or negative grade are ignored. Duplicate ids resolve to the highest grade and the last text in code point
    order. With no labels, the model classifies everything as non-toxic.
    """
    examples = _collect_training_examples(docs, labels, column, max_examples, max_terms)
    return _build_model(
        examples.terms,
        *_fit(examples, int(examples.grades.max(initial=1)) + 1, penalty),
    )


def fit_to_flags(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    grade_cutoffs: tuple[float, ...] = (0.8, 2.0),
    max_examples: int = 50_000,
    max_terms: int = 8192,
    penalty: float = 0.2,
) -> SeverityModel:
    """Train a model like `fit_to_grades`, but on binary labels. Grades above 1 are inferred, not observed.

    An initial binary fit computes the evidence for each flagged document. Its grade is 1 plus the number of
    `grade_cutoffs` it exceeds. The cutoffs are multiples of the mean evidence of the flagged documents.
    """
    examples = _collect_training_examples(docs, labels, column, max_examples, max_terms)
    flags = np.minimum(examples.grades, 1)
    evidence = examples.evidence(_fit(examples._replace(grades=flags), 2, penalty)[0])
    mean_evidence = evidence @ flags / max(flags.sum(), 1)
    grades = flags * (
        1 + np.searchsorted(np.multiply(grade_cutoffs, mean_evidence), evidence)
    )
    return _build_model(
        examples.terms,
        *_fit(examples._replace(grades=grades), len(grade_cutoffs) + 2, penalty),
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score each row's full text without a shuffle, returning (doc_id, severity, grade, toxic_probability, toxic).

    `severity` is the expected grade and `grade` is the median grade. A null or empty text has zero evidence.
    """

    def score_batches(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches):
            exceedance_probs = model.exceedance(as_bytes(batch["text"]))
            yield {
                "doc_id": batch["doc_id"],
                "severity": exceedance_probs.sum(axis=1),
                "grade": (exceedance_probs > 0.5).sum(axis=1),
                "toxic_probability": exceedance_probs[:, 0],
                "toxic": exceedance_probs[:, 0] > 0.5,
            }

    schema = "doc_id long, severity double, grade int, toxic_probability double, toxic boolean"
    return map_batches(docs.select(doc_id(), text()), score_batches, schema)
