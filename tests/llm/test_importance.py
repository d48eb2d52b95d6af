import math

import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, documents, row_counts
from vigilog.llm.importance import (
    select_high_quality_documents,
    filter_resampled,
    resample,
)
from vigilog.llm.queries import read_table
from vigilog.session import run_concurrently


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    resampled_df = resample(
        docs, select_high_quality_documents(docs, labels.filter("doc_id % 2 = 0"))
    )
    confusion_matrix = row_counts(
        resampled_df.join(labels.filter("doc_id % 2 = 1"), "doc_id"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_samples_k_documents_in_proportion_to_their_weights(spark):
    docs = documents(
        spark, [(doc_id, "cat" if doc_id % 2 else "dog") for doc_id in range(20_000)]
    )
    target_df = documents(
        spark, [(doc_id, "dog" if doc_id % 3 == 0 else "cat") for doc_id in range(3000)]
    )
    counts_by_weight = row_counts(
        resample(docs, target_df, k=1000).filter("kept"), "log_weight"
    )
    ((dog_log_weight,), dog_count), ((cat_log_weight,), cat_count) = sorted(
        counts_by_weight.items()
    )
    assert dog_count + cat_count == 1000
    assert math.exp(cat_log_weight - dog_log_weight) == pytest.approx(4, rel=0.02)
    assert cat_count / dog_count == pytest.approx(4, rel=0.25)


def test_edge_case_rows_and_empty_tables(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_df = documents(spark, [])
    filtered_df, no_target_df, empty_result_df = run_concurrently(
        spark,
        lambda: filter_resampled(docs, docs),
        lambda: resample(docs, empty_df),
        lambda: filter_resampled(empty_df, empty_df),
    )
    non_blank_df = docs.filter(r"text RLIKE '[^\\s]'")
    assert filtered_df.columns == docs.columns
    assert row_counts(filtered_df, "doc_id", "text") == row_counts(
        non_blank_df, "doc_id", "text"
    )
    assert row_counts(no_target_df, "log_weight", "kept") == {
        (0.0, True): 9,
        (0.0, False): 4,
    }
    assert empty_result_df.collect() == []


def test_high_quality_selection_excludes_conflicting_and_null_labels(spark):
    labels = spark.sql(
        "FROM VALUES (1, 1), (1, 1), (2, 1), (2, 0), (3, NULL), (NULL, 1) AS labels(doc_id, quality)"
    )
    docs = documents(spark, [(1, "a"), (2, "b"), (3, "c"), (None, "d")])
    assert row_counts(select_high_quality_documents(docs, labels), "text") == {
        ("a",): 1
    }
