import random

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    row_counts,
)
from vigilog.llm.queries import read_table
from vigilog.llm.toxicity import (
    SeverityModel,
    fit_to_flags,
    fit_to_grades,
    score_severity,
)

# Synthetic toxic words, keyed by severity grade.
TOXIC_WORDS_BY_GRADE = {
    0: [""],
    1: ["grumble", "pfft"],
    2: ["snarl", "blorg"],
    3: ["zzarg", "krrax"],
}


def test_predicts_grades_for_held_out_documents(spark):
    rng = random.Random(4)
    grades = [rng.choice([0, 0, 0, 0, 1, 2, 3]) for _ in range(1500)]

    def generate_toxic_text(grade: int) -> str:
        return ", ".join(
            rng.choice(TOXIC_WORDS_BY_GRADE[level]).upper()
            for level in range(grade + 1)
        )

    docs = documents(
        spark,
        [
            (doc_id, f"{random_text(doc_id, 30, 300)} {generate_toxic_text(grade)}!")
            for doc_id, grade in enumerate(grades)
        ],
    )
    labels = pa.table(
        {"doc_id": [*range(1000), 0, 1, None], "grade": [*grades[:1000], None, -1, 3]}
    )
    model = fit_to_grades(docs, spark.createDataFrame(labels), max_examples=800)

    assert len(model.thresholds) == 3 and list(model.thresholds) == sorted(
        model.thresholds
    )
    held_out_rows = score_severity(docs, model).filter("doc_id >= 1000").collect()
    assert np.mean([row.grade == grades[row.doc_id] for row in held_out_rows]) > 0.97
    assert (
        np.mean([abs(row.severity - grades[row.doc_id]) for row in held_out_rows]) < 0.1
    )


def test_recall_and_false_positive_rate_on_held_out_labels(spark, large_sample_dir):
    docs, labels = (
        read_table(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_to_flags(docs, labels.filter("doc_id % 4 > 0"))
    held_out_df = labels.filter("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic AS flagged"
    )
    confusion_matrix = row_counts(
        score_severity(docs.join(held_out_df, "doc_id"), model).join(
            held_out_df, "doc_id"
        ),
        "flagged",
        "toxic",
    )
    assert confusion_matrix[1, True] >= 0.85 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]


def test_scores_edge_case_rows_and_detects_toxic_word_at_end_of_long_text(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, f"{LONG_TEXT} (Zzargish)")])
    scored_rows = score_severity(
        docs, SeverityModel({"zzarg": 9.0}, (3.0, 6.0, 12.0))
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + 1
    assert [(row.doc_id, row.grade) for row in scored_rows if row.toxic] == [(1, 2)]


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    model = fit_to_flags(
        documents(spark, []), spark.sql("SELECT 1L AS doc_id, 1 AS toxic LIMIT 0")
    )
    assert not model.weights and model.exceedance([b"anything"]).max() < 0.5
    assert score_severity(documents(spark, []), model).collect() == []
