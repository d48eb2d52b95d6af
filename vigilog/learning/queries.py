"""Machine learning queries over a folder of tables. Models are saved to scratch space unless a path is given."""

from pyspark.sql import DataFrame, SparkSession

from vigilog.learning import (
    client_clusters,
    forecast,
    hostile_sources,
    login_anomalies,
    malicious_requests,
)
from vigilog.operators.audit.queries import CURRENT_DIRECTORY_SQL, directory_in_effect
from vigilog.operators.ssh.queries import FAILURES_SQL, SUCCESSES_SQL
from vigilog.sources.datasets import read_table, read_tables
from vigilog.sources.scratch import create_temp_folder


def _temp_model_path(spark: SparkSession) -> str:
    return f"{create_temp_folder(spark, 'model').path}/model"


def hostile_source_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a classifier on analyst labels and score every IP address by its behavior."""
    tables = read_tables(spark, data_dir, "web_logs", "auth_logs", "source_labels")
    return hostile_sources.hostile_source_classifier(
        *tables, model_path or _temp_model_path(spark)
    )


def malicious_request_classifier(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a classifier on analyst labels and score every request by its method and URL."""
    tables = read_tables(spark, data_dir, "web_logs", "request_labels")
    return malicious_requests.malicious_request_classifier(
        *tables, model_path or _temp_model_path(spark)
    )


def client_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group web clients into up to six clusters by behavior."""
    return client_clusters.client_behavior_clusters(
        read_table(spark, data_dir, "web_logs")
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last week's hourly request counts with a forecast from the preceding weeks."""
    return forecast.traffic_forecast(read_table(spark, data_dir, "web_logs"))


def login_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each successful login by how anomalous it is for its account and department."""
    auth_df = read_table(spark, data_dir, "auth_logs")
    return login_anomalies.login_anomaly_scores(
        auth_df, directory_in_effect(spark, data_dir)
    )


def _surprisal_sql(feature: str, base_rate: str) -> str:
    def previous_count(*keys: str) -> str:
        frame = "ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"count(*) FILTER (new_{feature}) OVER (PARTITION BY {', '.join(keys)} {frame})"

    peer_rate = f"({previous_count('department', feature)} + {base_rate}) / ({previous_count('department')} + 1)"
    return f"-log2(({previous_count('account', feature)} + 5 * {peer_rate}) / ({previous_count('account')} + 5))"


LOGIN_ANOMALY_SQL = f"""
WITH logins AS (
    SELECT *, coalesce(target_user, 'Unknown') AS account, (
        SELECT count(*) FROM ({FAILURES_SQL})
        WHERE source_ip = login.source_ip
          AND timestamp BETWEEN login.timestamp - INTERVAL 10 MINUTES AND login.timestamp
    ) AS recent_failures
    FROM ({SUCCESSES_SQL}) AS login
), traits AS (
    SELECT *, hour(timestamp) // 4 AS day_part, nullif(source_ip, approved_ip) AS origin,
           (recent_failures > 0)::INT + (recent_failures > 5)::INT AS trouble,
           timestamp::DATE - DATE '1970-01-01' AS day
    FROM logins LEFT JOIN ({CURRENT_DIRECTORY_SQL}) ON username = account
), once_a_day AS (
    SELECT *, row_number() OVER (PARTITION BY account, day, day_part) = 1 AS new_day_part,
           row_number() OVER (PARTITION BY account, day, origin) = 1 AS new_origin,
           row_number() OVER (PARTITION BY account, day, trouble) = 1 AS new_trouble
    FROM traits
)
SELECT id, timestamp, target_user, department, source_ip, recent_failures,
       {_surprisal_sql("day_part", "1 / 6")} AS time_surprise,
       {_surprisal_sql("origin", "1 / 100")} AS address_surprise,
       CASE WHEN trouble = 0 THEN 0 ELSE {_surprisal_sql("trouble", "1 / 20")} END AS failure_surprise,
       time_surprise + address_surprise + failure_surprise AS anomaly_score,
       CASE greatest(time_surprise, address_surprise, failure_surprise)
           WHEN time_surprise THEN 'time' WHEN failure_surprise THEN 'failure' ELSE 'address' END AS main_reason
FROM once_a_day
"""
