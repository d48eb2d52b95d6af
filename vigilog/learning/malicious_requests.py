"""Scoring of requests by method and URL alone, to detect attacks that fixed signatures miss."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    substring_index,
)

from vigilog.functions.http import url_path
from vigilog.learning import verdicts
from vigilog.sources.scratch import materialize

# Terms are hashed into this many features, which bounds the model size regardless of URL cardinality.
FEATURE_COUNT = 2**14

# Matches a percent escape, or a word with its leading dots and slashes. Numbers are mostly IDs, so are skipped.
_TERM_PATTERN = r"%[0-9][0-9a-f]|[./\\]{0,3}[a-z]+"


def request_terms() -> Column:
    """Tokenize a request into the terms of its full URL, its method, and its method plus first path segment."""
    method_term = concat(lit("method "), "method")
    section_term = concat_ws(" ", method_term, substring_index(url_path(), "/", 2))
    return concat(
        regexp_extract_all(lower("url"), lit(_TERM_PATTERN), 0),
        array(method_term, section_term),
    )


def _predict_scores(web_df: DataFrame, model: PipelineModel) -> DataFrame:
    terms_df = web_df.select("id", request_terms().alias("terms"))
    return verdicts.with_scores(terms_df, model, "malicious_score").drop("terms")


def score_requests(web_df: DataFrame, model_path: str) -> DataFrame:
    """Return (id, malicious_score) using a saved model, without retraining or a shuffle."""
    return _predict_scores(web_df, PipelineModel.load(model_path))


def malicious_request_classifier(
    web_df: DataFrame, labels_df: DataFrame, model_path: str
) -> DataFrame:
    """Learn from verdicts (web_log_id, malicious, holdout), save the model, report its quality, score all."""
    resolved_labels_df = verdicts.resolve_labels(
        labels_df.withColumnRenamed("web_log_id", "id"), "id", "malicious"
    )
    labeled_df = materialize(
        web_df.join(resolved_labels_df, "id").select(
            *resolved_labels_df.columns, request_terms().alias("terms")
        )
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=FEATURE_COUNT, binary=True
    )
    model = verdicts.train(labeled_df, ["terms"], hashing_tf, 0.1, model_path)
    verdicts.report_holdout_auc(
        verdicts.with_scores(labeled_df, model, "malicious_score"),
        "malicious_score",
        model_path,
    )
    scored_df = verdicts.join_labels(
        _predict_scores(web_df, model), labeled_df.drop("terms"), "id"
    )
    return scored_df.select("id", "label_use", "verdict", "malicious_score")
