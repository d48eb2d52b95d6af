"""Web log queries over the tables in a data directory, each paired with reference SQL for its expected result."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from vigilog.functions.http import TRAVERSAL_MARKERS
from vigilog.operators.ingest.parsing import clean_web_logs, parse_access_log
from vigilog.operators.ingest.queries import VALID_REQUESTS_SQL, stripped_sql
from vigilog.operators.ingest.validation import filter_valid_rows
from vigilog.operators.web import clients, traffic, traversal
from vigilog.sources.datasets import read_table


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _has_marker_sql(url: str) -> str:
    return (
        "("
        + " OR ".join(
            f"contains({_ascii_lower_sql(url)}, '{marker}')"
            for marker in TRAVERSAL_MARKERS
        )
        + ")"
    )


IS_PROBE_SQL = _has_marker_sql("url")


def traffic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request, client and error counts."""
    return traffic.traffic_timeline(read_table(spark, data_dir, "web_logs"))


TRAFFIC_TIMELINE_SQL = """
SELECT date_trunc('hour', timestamp)::VARCHAR AS timestamp_hour, count(*) AS total_requests,
       count(DISTINCT ip) AS active_ips, count(*) FILTER (status >= 400) AS error_responses
FROM web_logs GROUP BY ALL
"""


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five hours with the most web requests."""
    return traffic.busiest_hours(read_table(spark, data_dir, "web_logs"))


BUSIEST_HOURS_SQL = f"""
SELECT * FROM ({TRAFFIC_TIMELINE_SQL}) AS hours(hour_bucket, request_count, unique_ips, error_count)
ORDER BY request_count DESC, hour_bucket LIMIT 5
"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with traffic far above the trailing 24-hour baseline."""
    return traffic.detect_traffic_spikes(read_table(spark, data_dir, "web_logs"))


TRAFFIC_SPIKES_SQL = """
WITH clients AS (
    SELECT date_trunc('hour', timestamp) AS hour_start, ip, count(*) AS requests FROM web_logs GROUP BY ALL
), hours AS (
    SELECT hour_start, coalesce(sum(requests), 0)::BIGINT AS request_count,
           first(ip ORDER BY requests DESC, ip) AS top_ip, max(requests) AS top_ip_requests
    FROM (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM clients)
    LEFT JOIN clients USING (hour_start) GROUP BY hour_start
)
SELECT hour_start, request_count, avg(request_count) OVER baseline AS baseline_mean,
       stddev_pop(request_count) OVER baseline AS baseline_stddev, top_ip, top_ip_requests
FROM hours WINDOW baseline AS (ORDER BY hour_start ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 24 AND request_count > baseline_mean + 3 * baseline_stddev
"""


def server_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of consecutive hours with a high 5xx error rate."""
    return traffic.server_error_incidents(read_table(spark, data_dir, "web_logs"))


SERVER_ERROR_INCIDENTS_SQL = """
WITH troubled AS (
    SELECT *, date_trunc('hour', timestamp) AS hour_start FROM web_logs
    WINDOW same_hour AS (PARTITION BY hour_start)
    QUALIFY count(*) FILTER (status >= 500) OVER same_hour >= greatest(5, count(*) OVER same_hour / 5)
)
SELECT min(hour_start) AS incident_start, max(hour_start) + INTERVAL 1 HOUR AS incident_end, count(*) AS requests,
       count(*) FILTER (status >= 500) AS server_errors, count(DISTINCT ip) FILTER (status >= 500) AS affected_clients
FROM (SELECT *, hour_start - to_hours(dense_rank() OVER (ORDER BY hour_start)) AS incident FROM troubled)
GROUP BY incident
"""


def top_talkers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients per day by bytes received."""
    return traffic.top_talkers_daily(read_table(spark, data_dir, "web_logs"))


TOP_TALKERS_SQL = """
SELECT event_date, (row_number() OVER (PARTITION BY event_date ORDER BY total_bytes DESC, ip))::INT AS place, ip,
       total_bytes, requests, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY event_date), 0) AS byte_share
FROM (
    SELECT timestamp::DATE AS event_date, ip, sum(bytes)::BIGINT AS total_bytes, count(*) AS requests
    FROM web_logs GROUP BY ALL
)
QUALIFY place <= 10
"""


def web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests into visits."""
    return traffic.sessionize_web_visits(read_table(spark, data_dir, "web_logs"))


WEB_VISITS_SQL = f"""
WITH paused AS (
    SELECT *, date_diff('second', lag(timestamp) OVER (PARTITION BY ip ORDER BY timestamp, id), timestamp) AS pause
    FROM web_logs
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY ip ORDER BY timestamp, id) AS visit FROM paused
)
SELECT ip, min(timestamp) AS visit_start, max(timestamp) AS visit_end, first(url ORDER BY timestamp, id) AS entry_url,
       count(*) AS requests, sum(bytes)::BIGINT AS total_bytes, count(*) FILTER (status >= 400) AS error_requests,
       count(*) FILTER ({IS_PROBE_SQL}) AS traversal_requests
FROM numbered GROUP BY ip, visit
"""


def path_traversal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that attempt to escape the web root or read system files."""
    return traversal.path_traversal_requests(read_table(spark, data_dir, "web_logs"))


PATH_TRAVERSAL_SQL = f"SELECT * EXCLUDE (id) FROM web_logs WHERE {IS_PROBE_SQL}"


def web_attack_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return path traversal requests in the schema of the dashboard's detail grid."""
    return traversal.web_attack_details(read_table(spark, data_dir, "web_logs"))


WEB_ATTACK_DETAILS_SQL = f"""
SELECT ip AS attacker_ip, timestamp, method, url AS requested_path, status AS http_status FROM ({PATH_TRAVERSAL_SQL})
"""


def encoded_traversal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traversal probes obfuscated by one or more layers of percent-encoding."""
    return traversal.detect_encoded_traversal(read_table(spark, data_dir, "web_logs"))


ENCODED_TRAVERSAL_SQL = f"""
WITH RECURSIVE decodings(id, decoded_url, rounds) AS (
    SELECT id, url, 0 FROM web_logs WHERE NOT {IS_PROBE_SQL}
    UNION ALL
    SELECT id, array_to_string([
               CASE WHEN len(piece) = 3 THEN chr(('0x' || piece[2:])::INT) ELSE piece END
               FOR piece IN regexp_extract_all(decoded_url, '(?is)%[2-6][0-9a-f]|%7[0-9a-e]|.')
           ], ''), rounds + 1
    FROM decodings WHERE regexp_matches(decoded_url, '(?i)%[2-6][0-9a-f]|%7[0-9a-e]')
)
SELECT id, ip, timestamp, url, status, decoded_url, rounds FROM decodings JOIN web_logs USING (id)
QUALIFY rounds = max(rounds) OVER (PARTITION BY id) AND {_has_marker_sql("decoded_url")}
"""


def traversal_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files targeted by traversal probes, with counts of successful responses."""
    return traversal.traversal_targets(read_table(spark, data_dir, "web_logs"))


TRAVERSAL_TARGETS_SQL = rf"""
SELECT regexp_replace({_ascii_lower_sql("url")}, '(?s)^(.*\.\.)?[/\\]*', '') AS target,
       count(*) AS requests, count(DISTINCT ip) AS attackers, count(*) FILTER (status // 100 = 2) AS served,
       coalesce(sum(bytes) FILTER (status // 100 = 2), 0)::BIGINT AS bytes_served,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ({PATH_TRAVERSAL_SQL}) GROUP BY ALL
"""


def web_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that scan for hidden files by requesting many nonexistent paths."""
    return clients.detect_web_scanners(read_table(spark, data_dir, "web_logs"))


WEB_SCANNERS_SQL = """
SELECT ip, date_trunc('hour', timestamp) AS hour_start, count(*) AS requests,
       count(*) FILTER (status >= 400) AS error_requests,
       count(DISTINCT split_part(url, '?', 1)) FILTER (status = 404) AS missing_paths,
       count(DISTINCT split_part(url, '?', 1)) FILTER (status BETWEEN 200 AND 299) AS found_paths
FROM web_logs GROUP BY ALL HAVING missing_paths >= 10 AND 2 * error_requests >= requests
"""


def web_login_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return password guessing attacks on login forms and whether they succeeded."""
    return clients.web_login_guessing(read_table(spark, data_dir, "web_logs"))


WEB_LOGIN_GUESSING_SQL = """
WITH posts AS (
    SELECT *, split_part(url, '?', 1) AS path,
           min(timestamp) FILTER (status = 401) OVER (PARTITION BY ip, path) AS since,
           status BETWEEN 200 AND 399 AND timestamp >= since AS passed
    FROM web_logs WHERE method = 'POST'
)
SELECT ip, path, count(*) FILTER (status = 401) AS failed_attempts, min(since) AS first_fail,
       max(timestamp) FILTER (status = 401) AS last_fail,
       count(*) FILTER (passed) AS successes, min(timestamp) FILTER (passed) AS first_success
FROM posts GROUP BY ALL HAVING failed_attempts > 5
"""


def beaconing_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients that request the same URL at regular intervals."""
    return clients.detect_beaconing_clients(read_table(spark, data_dir, "web_logs"))


BEACONING_CLIENTS_SQL = """
SELECT ip, url, event_date, count(*) AS calls, avg(gap) AS mean_gap_seconds,
       stddev_pop(gap) / avg(gap) AS gap_variation
FROM (
    SELECT *, epoch(timestamp - lag(timestamp) OVER (PARTITION BY ip, url, event_date ORDER BY timestamp)) AS gap
    FROM (SELECT DISTINCT ip, url, timestamp::DATE AS event_date, timestamp FROM web_logs)
)
GROUP BY ALL HAVING calls >= 12 AND gap_variation < 0.1
"""


def user_agent_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request, error and probe counts per user agent, parsed from the raw access log lines."""
    parsed = parse_access_log(
        read_table(spark, data_dir, "access_lines"), with_agent=True
    )
    return clients.build_user_agent_profiles(filter_valid_rows(clean_web_logs(parsed)))


USER_AGENT_PROFILES_SQL = rf"""
SELECT regexp_extract({stripped_sql("line")},
           '^[^ ]+ [^ ]+ [^ ]+ \[[^\]]+\] "[^ ]+ [^ ]+ [^"]+" \d\d\d (?:\d+|-) "[^"]*" "([^"]*)"', 1) AS user_agent,
       count(*) AS requests, count(DISTINCT ip) AS clients, count(*) FILTER (status >= 400) AS error_requests,
       count(*) FILTER ({IS_PROBE_SQL}) AS traversal_requests,
       count(DISTINCT ip) FILTER ({IS_PROBE_SQL}) AS probing_clients,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM ({VALID_REQUESTS_SQL}) JOIN access_lines USING (line_id) GROUP BY ALL
"""
