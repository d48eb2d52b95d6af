"""Shared utilities for the two classifiers: analyst label resolution, training, scoring and evaluation."""

import json
import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_or, col, count_if, isnotnull, lit, when

from vigilog.operators.frames import union_by_name
from vigilog.sources import files
from vigilog.sources.scratch import materialize, store

log = logging.getLogger(__name__)

TRAIN = "train"
HOLDOUT = "holdout"
UNLABELED = "unlabeled"

# Sample weight of the two neutral examples added to every training set.
_PRIOR_WEIGHT = 0.01


def resolve_labels(labels: DataFrame, key_col: str, verdict_col: str) -> DataFrame:
    """Aggregate labels to one `verdict` and `label_use` per key, ignoring rows with a null verdict.

    A key is positive (bad) if any analyst flagged it. It is held out if any of its rows is, which prevents leakage
    between the training and holdout sets.
    """
    label_use = when(bool_or("holdout"), HOLDOUT).otherwise(TRAIN)
    labeled_df = labels.filter(isnotnull(verdict_col))
    return labeled_df.groupBy(key_col).agg(
        label_use.alias("label_use"), bool_or(verdict_col).alias("verdict")
    )


def join_labels(df: DataFrame, labels: DataFrame, join_key: str) -> DataFrame:
    return df.join(labels, join_key, "left").fillna({"label_use": UNLABELED})


def train(
    labeled_df: DataFrame,
    input_cols: Sequence[str],
    encoder: Transformer,
    reg_param: float,
    model_path: str,
) -> PipelineModel:
    """Fit a logistic regression on the training rows, save it to a new path, and return the reloaded model.

    `encoder` builds the `features` column from `input_cols`. One low-weight blank example per class is added, so that
    a single-class or empty training set still yields a model that can be saved and used for scoring.
    """
    train_df = labeled_df.filter(col("label_use") == TRAIN).select(
        *input_cols,
        col("verdict").cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    blank_cols = (
        (array() if dtype.startswith("array") else lit(0)).cast(dtype).alias(name)
        for name, dtype in train_df.select(*input_cols).dtypes
    )
    prior_df = labeled_df.sparkSession.range(0, 2, 1, 1).select(
        *blank_cols,
        col("id").cast("double").alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=reg_param, maxIter=40, tol=1e-4
    )
    model = Pipeline(stages=[encoder, regression]).fit(
        materialize(union_by_name([train_df, prior_df]))
    )
    if model.stages[-1].summary.totalIterations >= regression.getMaxIter():
        log.warning(
            "Training stopped at its limit of %d iterations", regression.getMaxIter()
        )
    model.save(model_path)
    log.info("Saved the model to %s", model_path)
    return PipelineModel.load(model_path)


def with_scores(df: DataFrame, model: PipelineModel, score_col: str) -> DataFrame:
    """Add `score_col`, the positive-class (bad) probability predicted by a model from `train`."""
    return model.transform(df).select(
        *df.columns, vector_to_array(col("probability"))[1].alias(score_col)
    )


def report_holdout_auc(scored_df: DataFrame, score_col: str, model_path: str) -> None:
    """Log the area under the ROC curve on the holdout rows, and keep it with the model in `quality.json`.

    The area is null unless both verdicts occur among them.
    """
    holdout_df = scored_df.filter(col("label_use") == HOLDOUT).select(
        score_col, col("verdict").cast("double").alias("label")
    )
    stored = store(holdout_df, bad=count_if(col("label") == 1))
    positives = stored.totals["bad"]
    negatives = stored.row_count - stored.totals["bad"]
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(stored.rows)
        if positives and negatives
        else None
    )
    metrics = {
        "holdout_bad": positives,
        "holdout_good": negatives,
        "area_under_roc": auc,
    }
    files.create_text(
        scored_df.sparkSession, f"{model_path}/quality.json", json.dumps(metrics)
    )
    log.info("Quality of %s: %s", score_col, metrics)
