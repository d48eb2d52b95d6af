"""Queries that run table-based jobs on a data directory, each paired with reference SQL for its expected result.

Each query writes to scratch space and reads its output back. To persist the output, run the job directly.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators.audit.queries import CURRENT_DIRECTORY_SQL, directory_in_effect
from vigilog.operators.ingest.queries import STORED_EVENTS_SQL, stripped_sql
from vigilog.operators.ingest.validation import filter_valid_rows, validate_records
from vigilog.operators.ssh.queries import (
    BRUTE_FORCE_COMPROMISES_SQL,
    BRUTE_FORCE_SOURCES_SQL,
)
from vigilog.operators.web.queries import (
    BUSIEST_HOURS_SQL,
    ENCODED_TRAVERSAL_SQL,
    PATH_TRAVERSAL_SQL,
    WEB_LOGIN_GUESSING_SQL,
    WEB_SCANNERS_SQL,
)
from vigilog.plans import cases, ingest, reports, summaries, upkeep
from vigilog.plans.workspace import Workspace
from vigilog.schemas import ACCESS, AUTH, LOG_KINDS, LogKind
from vigilog.session import map_concurrently
from vigilog.sources.batch_tables import BatchId
from vigilog.sources.csv_files import read_export
from vigilog.sources.datasets import read_table
from vigilog.sources.scratch import create_temp_folder

STAGED_TABLES = {ACCESS: "staged_web_rows", AUTH: "staged_auth_rows"}


def _create_scratch_workspace(spark: SparkSession) -> Workspace:
    return Workspace(spark, create_temp_folder(spark, "workspace").path)


def _events(spark: SparkSession, data_dir: str) -> reports.EventSource:
    return lambda kind: read_table(spark, data_dir, kind.table)


def detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the findings of all four detections into one report."""
    report = _create_scratch_workspace(spark).detection_report()
    reports.run_detections(_events(spark, data_dir), report)
    return report.read().drop("finding")


DETECTION_REPORT_SQL = f"""
SELECT 'brute_force_sources' AS detection, source_ip AS ip, attack_start AS event_time, targeted_users AS detail,
       failed_attempts AS event_count
FROM ({BRUTE_FORCE_SOURCES_SQL})
UNION ALL
SELECT 'brute_force_compromises', source_ip, success_time, target_user, failed_count
FROM ({BRUTE_FORCE_COMPROMISES_SQL})
UNION ALL
SELECT 'path_traversal_requests', ip, timestamp, url, 1 FROM ({PATH_TRAVERSAL_SQL})
UNION ALL
SELECT 'busiest_hours', NULL, hour_bucket::TIMESTAMP, NULL, request_count FROM ({BUSIEST_HOURS_SQL})
"""


def incident_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge SSH and web detection findings into one case per IP and attack."""
    return cases.write_cases(
        _create_scratch_workspace(spark),
        _events(spark, data_dir),
        directory_in_effect(spark, data_dir),
    )


INCIDENT_CASES_SQL = f"""
WITH findings(detection, ip, since, until, account) AS (
    SELECT 'brute_force_sources', source_ip, attack_start, attack_end, NULL FROM ({BRUTE_FORCE_SOURCES_SQL})
    UNION ALL
    SELECT 'brute_force_compromises', source_ip, success_time, success_time, target_user
    FROM ({BRUTE_FORCE_COMPROMISES_SQL})
    UNION ALL
    SELECT 'path_traversal_requests', ip, timestamp, timestamp, NULL FROM ({PATH_TRAVERSAL_SQL})
    UNION ALL
    SELECT 'encoded_traversal_requests', ip, timestamp, timestamp, NULL FROM ({ENCODED_TRAVERSAL_SQL})
    UNION ALL
    SELECT 'web_login_guessing', ip, first_fail, last_fail, NULL FROM ({WEB_LOGIN_GUESSING_SQL})
    UNION ALL
    SELECT 'web_scanners', ip, hour_start, hour_start + INTERVAL 3599 SECOND, NULL FROM ({WEB_SCANNERS_SQL})
), compared AS (
    SELECT *, max(until) OVER (PARTITION BY ip ORDER BY since RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS reached
    FROM findings
), assigned AS (
    SELECT *, max(since) FILTER (reached IS NULL OR since > reached + INTERVAL 1 HOUR)
                  OVER (PARTITION BY ip ORDER BY since) AS case_start
    FROM compared
)
SELECT ip, case_start, max(until) AS case_end, count(*) AS findings,
       string_agg(DISTINCT detection, ',' ORDER BY detection) AS detections,
       count(DISTINCT account) AS accounts_entered,
       ip IN (SELECT approved_ip FROM ({CURRENT_DIRECTORY_SQL})) AS staff_address
FROM assigned GROUP BY ip, case_start
"""


def _export_and_read_back(
    spark: SparkSession, data_dir: str, dataset: str
) -> DataFrame:
    events = _events(spark, data_dir)
    path = _create_scratch_workspace(spark).dashboard_csv(dataset)
    reports.export_dashboard(events, dataset, path)
    build_dataset, kind = reports.DASHBOARDS[dataset]
    return read_export(spark, path, build_dataset(events(kind)).schema, in_order=True)


def export_traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's hourly time series to CSV and read it back."""
    return _export_and_read_back(spark, data_dir, "traffic_timeline")


def export_auth_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's SSH activity per IP to CSV and read it back."""
    return _export_and_read_back(spark, data_dir, "auth_activity")


def export_web_attack_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard's path traversal details to CSV and read them back."""
    return _export_and_read_back(spark, data_dir, "web_attack_details")


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged rows and report any required fields missing from each."""
    datasets = {
        name: read_table(spark, data_dir, name)
        for name in (*STAGED_TABLES.values(), "directory_additions")
    }
    return ingest.check_required_fields(
        spark, datasets, create_temp_folder(spark, "checked").path
    )


def _missing_fields_sql(table: str, required: str, normalize=str) -> str:
    case_exprs = ", ".join(
        f"CASE WHEN coalesce({normalize(name)}, '') = '' THEN '{name}' END"
        for name in required.split()
    )
    return f"SELECT '{table}' AS dataset, row_id, concat_ws(',', {case_exprs}) AS missing_fields FROM {table}"


REQUIRED_FIELDS_SQL = f"""
SELECT dataset, row_id, missing_fields = '' AS is_valid, missing_fields FROM (
    {_missing_fields_sql("staged_web_rows", "ip timestamp method url status bytes")}
    UNION ALL
    {_missing_fields_sql("staged_auth_rows", "timestamp source_ip action")}
    UNION ALL
    {_missing_fields_sql("directory_additions", "username approved_ip employee_name department", stripped_sql)}
)
"""


def cluster_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clustered copies of both log tables for fast lookups, and summarize them by day and status or action."""
    events = _events(spark, data_dir)
    output_dir = create_temp_folder(spark, "clustered").path
    clustered_tables = map_concurrently(
        spark,
        lambda kind: upkeep.cluster_logs(events(kind), kind, output_dir),
        LOG_KINDS,
    )
    return upkeep.summarize_layout(clustered_tables)


LAYOUT_SUMMARY_SQL = f"""
SELECT table_name, timestamp::DATE AS event_date, category, count(*) AS row_count,
       count(DISTINCT ip) AS distinct_ips, min(id) AS min_id, max(id) AS max_id
FROM ({STORED_EVENTS_SQL}) GROUP BY ALL
"""


def _apply_staged_batch(spark: SparkSession, data_dir: str, kind: LogKind) -> DataFrame:
    summary = summaries.SUMMARIES[kind](
        spark, create_temp_folder(spark, "summary").path
    )
    batch = BatchId(STAGED_TABLES[kind])
    summary.apply(read_table(spark, data_dir, kind.table), BatchId(kind.table))
    summary.apply(
        filter_valid_rows(
            validate_records(read_table(spark, data_dir, STAGED_TABLES[kind]), kind)
        ),
        batch,
    )
    return summary.changes(batch)


def refresh_traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged requests into the hourly traffic table and return the result."""
    return _apply_staged_batch(spark, data_dir, ACCESS)


_STAGED_TIME_SQL = r"""
CASE WHEN regexp_matches(timestamp, '^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
     THEN try_strptime(replace(timestamp[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') END
"""

VALID_STAGED_REQUESTS_SQL = rf"""
SELECT * FROM (
    SELECT * REPLACE (
        {_STAGED_TIME_SQL} AS timestamp, try_cast(status AS INT) AS status, try_cast(bytes AS BIGINT) AS bytes
    )
    FROM staged_web_rows
    WHERE ip <> '' AND method <> '' AND url <> '' AND regexp_full_match(status || ' ' || bytes, '\d+ \d+')
)
WHERE COLUMNS(*) IS NOT NULL
"""

REFRESHED_TIMELINE_SQL = f"""
SELECT date_trunc('hour', timestamp)::VARCHAR AS timestamp_hour, count(*) AS total_requests,
       count(DISTINCT ip) AS active_ips, count(*) FILTER (status >= 400) AS error_responses,
       CASE WHEN count(id) = 0 THEN 'inserted' WHEN count(row_id) = 0 THEN 'unchanged' ELSE 'updated' END AS change_kind
FROM (SELECT * FROM web_logs UNION ALL BY NAME {VALID_STAGED_REQUESTS_SQL}) GROUP BY ALL
"""


def merge_auth_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged SSH events into the per-IP totals and return the result, marking newly flagged IPs."""
    return _apply_staged_batch(spark, data_dir, AUTH)


VALID_STAGED_SSH_EVENTS_SQL = f"""
SELECT * REPLACE (
    {_STAGED_TIME_SQL} AS timestamp, coalesce(nullif(target_user, ''), 'Unknown') AS target_user,
    nullif(message, '') AS message
)
FROM staged_auth_rows WHERE source_ip <> '' AND action <> '' AND {_STAGED_TIME_SQL} IS NOT NULL
"""

MERGED_AUTH_ACTIVITY_SQL = f"""
SELECT source_ip, action AS auth_result, count(*) AS event_count,
       min(timestamp) AS first_attempt, max(timestamp) AS last_attempt,
       action = 'Failed Login' AND count(id) <= 5 AND count(*) > 5 AS newly_flagged
FROM (SELECT * FROM auth_logs UNION ALL BY NAME {VALID_STAGED_SSH_EVENTS_SQL}) GROUP BY source_ip, action
"""
