"""Tests for the ML analyses: holdout accuracy, absence of data leakage, and handling of degenerate input."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.rows import (
    timestamp_at,
    failed_logins,
    auth_lines_df,
    request,
    sshd_line,
    successful_login,
    table,
    values,
)
from vigilog.learning import (
    forecast,
    hostile_sources,
    login_anomalies,
    malicious_requests,
    queries,
)
from vigilog.learning.client_clusters import client_behavior_clusters
from vigilog.operators.ingest import templates
from vigilog.operators.ingest.queries import log_template_mining, parse_coverage_by_file
from vigilog.sources.datasets import read_table, read_tables

HOUR, DAY = 3600, 86400


def holdout_auc(scored_df, score_col: str) -> float:
    holdout = scored_df.where("label_use = 'holdout'").toPandas()
    is_positive = holdout["verdict"].astype(bool)
    ranks = holdout[score_col].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def flip_holdout_labels(labels_df, label_col: str):
    return labels_df.withColumn(label_col, col(label_col) != col("holdout"))


@pytest.mark.parametrize(
    ("classifier", "score"),
    [
        (queries.hostile_source_classifier, "hostile_score"),
        (queries.malicious_request_classifier, "malicious_score"),
    ],
)
def test_holdout_auc_meets_threshold_and_matches_reported_metric(
    spark, large_sample_dir, tmp_path, classifier, score
):
    auc = holdout_auc(classifier(spark, large_sample_dir, f"{tmp_path}/model"), score)
    assert auc >= 0.85
    metrics = json.loads((tmp_path / "model" / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_saved_source_model_scores_are_independent_of_holdout_labels(
    spark, sample_dir, tmp_path
):
    web_df, auth_df, labels_df = read_tables(
        spark, sample_dir, "web_logs", "auth_logs", "source_labels"
    )
    hostile_sources.hostile_source_classifier(
        web_df, auth_df, flip_holdout_labels(labels_df, "hostile"), f"{tmp_path}/model"
    )
    saved_scores = dict(
        values(hostile_sources.score_sources(web_df, auth_df, f"{tmp_path}/model"))
    )
    retrained_scores = dict(
        values(
            queries.hostile_source_classifier(spark, sample_dir), "ip", "hostile_score"
        )
    )
    assert saved_scores == pytest.approx(retrained_scores, abs=1e-9)


def test_saved_request_model_scores_are_independent_of_holdout_labels(
    spark, sample_dir, tmp_path
):
    web_df, labels_df = read_tables(spark, sample_dir, "web_logs", "request_labels")
    malicious_requests.malicious_request_classifier(
        web_df, flip_holdout_labels(labels_df, "malicious"), f"{tmp_path}/model"
    )
    saved_scores_df = malicious_requests.score_requests(web_df, f"{tmp_path}/model")
    retrained_scores = dict(
        values(
            queries.malicious_request_classifier(spark, sample_dir),
            "id",
            "malicious_score",
        )
    )
    assert dict(values(saved_scores_df)) == pytest.approx(retrained_scores, abs=1e-9)
    scored_requests_df = (
        web_df.join(saved_scores_df, "id")
        .select("method", "url", "malicious_score")
        .distinct()
    )
    assert (
        scored_requests_df.count() == web_df.select("method", "url").distinct().count()
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (
            "(1, NULL, true), (9, true, false)",
            [("unlabeled", None), ("unlabeled", None)],
        ),
        (
            "(1, true, NULL), (1, false, NULL), (2, false, true), (2, false, NULL)",
            [("train", True), ("holdout", False)],
        ),
    ],
)
def test_resolves_label_conflicts_and_scores_without_both_classes(
    spark, tmp_path, labels, expected
):
    web_df = table(spark, "web_logs", [request(url=""), request(url="/b")])
    labels_df = spark.sql(
        f"SELECT * FROM VALUES {labels} AS labels(web_log_id, malicious, holdout)"
    )
    scored_df = malicious_requests.malicious_request_classifier(
        web_df, labels_df, f"{tmp_path}/model"
    ).orderBy("id")
    assert values(scored_df, "label_use", "verdict") == expected
    assert all(0 <= score <= 1 for score in values(scored_df, "malicious_score"))


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_clusters_are_compact_and_converged(spark, request, folder):
    clients = queries.client_behavior_clusters(
        spark, request.getfixturevalue(folder)
    ).toPandas()
    features = clients[["error_share", "post_share", "url_variety"]].assign(
        size=np.log(clients["requests"])
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(clients["cluster_no"]).mean()
    distances = pd.DataFrame(
        {
            cluster_no: ((features - centroid) ** 2).sum(axis=1)
            for cluster_no, centroid in centroids.iterrows()
        }
    )
    assert set(centroids.index) <= set(range(6))
    assert (distances.idxmin(axis=1) == clients["cluster_no"]).mean() >= 0.95
    assert (
        (features - centroids.loc[clients["cluster_no"]].to_numpy()) ** 2
    ).sum().sum() <= 0.6 * (features**2).sum().sum()


@pytest.mark.parametrize("clients", ["", "a", "abc"])
def test_identical_clients_form_one_cluster(spark, clients):
    result_df = client_behavior_clusters(
        table(spark, "web_logs", map(request, clients))
    )
    assert values(result_df, "cluster_no") == [0] * len(clients)


def test_forecast_beats_mean_baseline_without_leaking_holdout_week(
    spark, large_sample_dir
):
    web_df = read_table(spark, large_sample_dir, "web_logs")
    hourly_forecast = forecast.traffic_forecast(web_df).orderBy("hour_start").toPandas()
    train_df = web_df.where(
        col("timestamp").cast("string") < str(hourly_forecast["hour_start"][0])
    )
    baseline = train_df.count() / (
        24 * train_df.select(col("timestamp").cast("date")).distinct().count()
    )
    actual = hourly_forecast["actual_requests"]
    assert len(hourly_forecast) == 168
    assert (actual - hourly_forecast["expected_requests"]).abs().mean() <= 0.85 * (
        actual - baseline
    ).abs().mean()

    doubled_holdout_df = forecast.traffic_forecast(
        web_df.union(web_df.exceptAll(train_df))
    ).orderBy("hour_start")
    assert values(doubled_holdout_df, "actual_requests") == list(2 * actual)
    assert values(doubled_holdout_df, "expected_requests") == pytest.approx(
        list(hourly_forecast["expected_requests"])
    )


@pytest.mark.parametrize(
    ("days", "rows"), [([], 0), ([0, 6], 0), ([0, 7], 168), ([0, 30], 168)]
)
def test_forecast_requires_one_day_of_training_data(spark, days, rows):
    web_df = table(spark, "web_logs", [request(second=day * DAY) for day in days])
    predictions = values(forecast.traffic_forecast(web_df), "expected_requests")
    assert len(predictions) == rows and all(0 <= value < 2 for value in predictions)


def test_anomalous_logins_score_highest_with_correct_reason(spark):
    employees = [(f"user{n}", f"desk{n}", "Someone", "Ops") for n in range(5)]
    anomalous_logins = [
        successful_login("desk0", 3 * HOUR, "user0"),
        successful_login("abroad", 9 * HOUR, "user1"),
        successful_login("desk2", 10 * HOUR, "user2"),
    ]
    new_user_login = successful_login("desk4", 9 * HOUR, "user4")
    normal_logins = [
        successful_login(f"desk{n}", day * DAY + 9 * HOUR, f"user{n}")
        for n in range(4)
        for day in range(-20, 0)
    ]
    auth_df = table(
        spark,
        "auth_logs",
        [
            *anomalous_logins,
            new_user_login,
            *normal_logins,
            *failed_logins("desk2", range(10 * HOUR - 9, 10 * HOUR)),
        ],
    )
    directory_df = table(spark, "employee_directory", employees).drop("row_id")
    scores = (
        login_anomalies.login_anomaly_scores(auth_df, directory_df)
        .orderBy("id")
        .collect()
    )
    assert [row.main_reason for row in scores[:3]] == ["time", "address", "failure"]
    with_history = [
        row for row in scores[3:] if row.timestamp >= timestamp_at(-19 * DAY)
    ]
    assert (
        min(row.anomaly_score for row in scores[:3]) > 8
        and max(row.anomaly_score for row in with_history) < 1
    )


def test_repeated_intruder_logins_do_not_lower_first_anomaly_score(spark):
    intrusion_counts = {"once": 1, "often": 10, "always": 100}
    rows = [
        successful_login(f"desk {user}", -day * DAY + 9 * HOUR, user)
        for user in intrusion_counts
        for day in range(1, 9)
    ]
    for user, login_count in intrusion_counts.items():
        rows += [
            successful_login(f"lair {user}", n // 5 * DAY + 3 * HOUR + n, user)
            for n in range(login_count)
        ]
    directory_df = table(
        spark,
        "employee_directory",
        [(user, f"desk {user}", "Someone", "Ops") for user in intrusion_counts],
    )
    scores = login_anomalies.login_anomaly_scores(
        table(spark, "auth_logs", rows), directory_df.drop("row_id")
    ).collect()
    (first_intrusion_score,) = {
        row.anomaly_score for row in scores if row.timestamp == timestamp_at(3 * HOUR)
    }
    assert (
        first_intrusion_score > 20
        and max(
            row.anomaly_score
            for row in scores
            if row.timestamp == timestamp_at(9 * HOUR - DAY)
        )
        < 0.1
    )


def test_templates_keep_constant_tokens_and_mask_variables(spark):
    # Synthetic messages. One account makes up a third of the usernames.
    names = ["backup" if n % 3 == 0 else f"user{n}" for n in range(60)]
    messages = [
        f"Accepted publickey for {name} from 10.0.0.{n} port {n} ssh2"
        for n, name in enumerate(names)
    ]
    messages += [
        f"Connection closed by {name} 2001:db8::{n}"
        for n, name in enumerate(names[:40])
    ]
    messages += [f"Connection reset by peer 10.0.0.{n}" for n in range(30)]
    messages += [f"{name} ran a command" for name in names[:20]]
    parseable_line = sshd_line("Failed password for kim from 10.0.0.1 port 1 ssh2")
    auth_df = auth_lines_df(spark, *map(sshd_line, messages), parseable_line, "")
    system_df = auth_lines_df(
        spark,
        sshd_line(messages[0], "2026-03-03T10:00:00Z gw sshd[1]:"),
        parseable_line,
        "-- MARK --",
        " ",
    )
    result_df = templates.mine_templates(
        templates.find_unparsed_lines(auth_df, system_df)
    )
    assert values(result_df, "process", "template", "auth_lines", "system_lines") == [
        ("sshd", "Accepted publickey for <*> from <ip> port <num> ssh2", 60, 1),
        ("sshd", "Connection closed by <*> <ip>", 40, 0),
        ("sshd", "Connection reset by peer <ip>", 30, 0),
        ("sshd", "<*> ran a command", 20, 0),
        (None, "-- MARK --", 0, 1),
    ]


def test_top_templates_cover_most_skipped_lines(spark, sample_dir):
    mined_templates = log_template_mining(spark, sample_dir).toPandas()
    skipped_counts = values(
        parse_coverage_by_file(spark, sample_dir).where("log_kind = 'auth'"),
        "skipped_lines",
    )
    assert mined_templates["auth_lines"].sum() == sum(skipped_counts)
    assert (
        mined_templates["share"].sum() == pytest.approx(1)
        and mined_templates["share"][:20].sum() > 0.85
    )
