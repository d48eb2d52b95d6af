"""Scoring of IP addresses by their behavior in the web and auth logs. The IP itself is never a feature."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, log1p

from vigilog.functions.http import has_printable_escape, is_error, is_traversal
from vigilog.functions.sshd import is_failure, is_login_attempt, is_success
from vigilog.functions.times import seconds_between
from vigilog.learning import verdicts
from vigilog.operators.frames import sum_if
from vigilog.operators.ssh.attack_patterns import ADMIN_ACCOUNTS
from vigilog.sources.scratch import materialize


def _fraction_where(condition: Column) -> Column:
    return count_if(condition) / count("*")


def _web_features(web_df: DataFrame) -> DataFrame:
    status, method = col("status"), col("method")
    flagged_df = web_df.withColumn("probe", is_traversal())
    return flagged_df.groupBy("ip").agg(
        log1p(count("*")).alias("requests"),
        log1p(count_if(status == 404)).alias("misses"),
        log1p(count_if(status == 401)).alias("refusals"),
        log1p(count_if("probe")).alias("probes"),
        _fraction_where(is_error()).alias("error_share"),
        _fraction_where(status == 404).alias("miss_share"),
        _fraction_where(status == 401).alias("refusal_share"),
        _fraction_where(col("probe")).alias("probe_share"),
        _fraction_where(has_printable_escape()).alias("escape_share"),
        _fraction_where(method == "POST").alias("post_share"),
        _fraction_where(~method.isin("GET", "POST")).alias("rare_method_share"),
        avg(log1p(greatest("bytes", lit(0)))).alias("response_size"),
        log1p(seconds_between(F.min("timestamp"), F.max("timestamp"))).alias(
            "web_span"
        ),
    )


def _ssh_features(auth_df: DataFrame) -> DataFrame:
    per_account_df = (
        auth_df.filter(is_login_attempt())
        .groupBy(col("source_ip").alias("ip"), "target_user")
        .agg(
            count_if(is_failure()).alias("failed"),
            count_if(is_success()).alias("entered"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    attempt_count = F.sum(col("failed") + col("entered"))
    never_succeeded = col("entered") == 0
    return per_account_df.groupBy("ip").agg(
        log1p(F.sum("failed")).alias("failures"),
        log1p(F.sum("entered")).alias("logins"),
        log1p(count_if(never_succeeded)).alias("accounts_missed"),
        (F.sum("failed") / attempt_count).alias("failure_share"),
        (sum_if(never_succeeded, "failed") / attempt_count).alias("fruitless_share"),
        (
            sum_if(col("target_user").isin(*ADMIN_ACCOUNTS), "failed") / attempt_count
        ).alias("admin_share"),
        log1p(seconds_between(F.min("first"), F.max("last"))).alias("ssh_span"),
    )


def build_ip_features(web_df: DataFrame, auth_df: DataFrame) -> DataFrame:
    """Build per-IP features (ratios and log-scaled counts), filling with 0 where the IP is absent from a log."""
    return _web_features(web_df).join(_ssh_features(auth_df), "ip", "full").fillna(0)


def score_sources(web_df: DataFrame, auth_df: DataFrame, model_path: str) -> DataFrame:
    """Return (ip, hostile_score) using a saved model, without retraining."""
    scored_df = verdicts.with_scores(
        build_ip_features(web_df, auth_df),
        PipelineModel.load(model_path),
        "hostile_score",
    )
    return scored_df.select("ip", "hostile_score")


def hostile_source_classifier(
    web_df: DataFrame, auth_df: DataFrame, labels_df: DataFrame, model_path: str
) -> DataFrame:
    """Train on labels (ip, hostile, holdout), save the model, report its holdout AUC and score every IP."""
    features_df = build_ip_features(web_df, auth_df)
    feature_cols = features_df.drop("ip").columns
    labeled_df = materialize(
        verdicts.join_labels(
            features_df, verdicts.resolve_labels(labels_df, "ip", "hostile"), "ip"
        )
    )
    model = verdicts.train(
        labeled_df,
        feature_cols,
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        0.01,
        model_path,
    )
    scored_df = verdicts.with_scores(labeled_df, model, "hostile_score")
    verdicts.report_holdout_auc(scored_df, "hostile_score", model_path)
    return scored_df.select("ip", "label_use", "verdict", "hostile_score")
