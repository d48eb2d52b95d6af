"""Cross-log queries over a data directory, each paired with equivalent reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators.audit.queries import CURRENT_DIRECTORY_SQL, directory_in_effect
from vigilog.operators.ingest.queries import STORED_EVENTS_SQL
from vigilog.operators.investigation import addresses, free_sql
from vigilog.operators.ssh.queries import FAILURES_SQL, BRUTE_FORCE_IPS_SQL
from vigilog.operators.web.queries import IS_PROBE_SQL
from vigilog.schemas import LOG_KINDS
from vigilog.sources.datasets import read_dated_events, read_tables


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per IP from the web logs, auth logs and employee directory."""
    web, auth = read_tables(spark, data_dir, "web_logs", "auth_logs")
    return addresses.source_profiles(web, auth, directory_in_effect(spark, data_dir))


SOURCE_PROFILES_SQL = f"""
SELECT ip, count(url) AS requests, count(*) FILTER (status >= 400) AS error_requests,
       count(*) FILTER ({IS_PROBE_SQL}) AS traversal_requests,
       count(*) FILTER (action = 'Failed Login') AS failed_logins,
       count(*) FILTER (action = 'Successful Login') AS successful_logins,
       count(DISTINCT target_user) AS accounts_tried, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       (SELECT count(*) FROM ({CURRENT_DIRECTORY_SQL}) WHERE approved_ip = ip) AS approved_for
FROM (
    SELECT * FROM web_logs
    UNION ALL BY NAME
    SELECT *, source_ip AS ip FROM auth_logs WHERE action IN ('Failed Login', 'Successful Login')
)
GROUP BY ip
"""


def cross_source_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a combined web and SSH event timeline for each IP that attacked both services."""
    return addresses.cross_source_timeline(
        *read_tables(spark, data_dir, "web_logs", "auth_logs")
    )


CROSS_SOURCE_TIMELINE_SQL = f"""
SELECT ip, row_number() OVER in_turn AS step_no, log_kind, event_id, timestamp, activity, subject,
       date_diff('second', lag(timestamp) OVER in_turn, timestamp) AS gap_seconds
FROM (
    SELECT ip, 'web' AS log_kind, id AS event_id, timestamp, method AS activity, url AS subject FROM web_logs
    UNION ALL
    SELECT source_ip, 'auth', id, timestamp, action, target_user FROM auth_logs
)
WHERE ip IN (SELECT source_ip FROM ({BRUTE_FORCE_IPS_SQL})) AND ip IN (SELECT ip FROM web_logs WHERE {IS_PROBE_SQL})
WINDOW in_turn AS (PARTITION BY ip ORDER BY timestamp, log_kind, event_id)
"""


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = free_sql.DAILY_OVERLAP_STATEMENT,
    export_to: str | None = None,
) -> DataFrame:
    """Run a SQL statement over both log tables. The default reports daily errors, failures and IPs with both."""
    tables = {
        kind.table: read_dated_events(spark, data_dir, kind.table) for kind in LOG_KINDS
    }
    return free_sql.run_sql(spark, statement, export_to, **tables)


DAILY_OVERLAP_SQL = f"""
SELECT event_date,
       (SELECT count(*) FROM web_logs WHERE timestamp::DATE = event_date) AS requests,
       (SELECT count(*) FROM web_logs WHERE timestamp::DATE = event_date AND status >= 400) AS error_requests,
       (SELECT count(*) FROM ({FAILURES_SQL}) WHERE timestamp::DATE = event_date) AS failed_logins,
       (SELECT count(*) FROM (
            SELECT ip FROM web_logs WHERE timestamp::DATE = event_date AND status >= 400
            INTERSECT
            SELECT source_ip FROM ({FAILURES_SQL}) WHERE timestamp::DATE = event_date
       )) AS shared_ips
FROM (SELECT DISTINCT timestamp::DATE AS event_date FROM ({STORED_EVENTS_SQL}))
"""
