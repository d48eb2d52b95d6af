"""Parsing and log quality queries over a data directory, each paired with equivalent reference SQL."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators import frames
from vigilog.operators.frames import union_with_label
from vigilog.operators.ingest import parsing, quality, templates
from vigilog.operators.ingest.validation import filter_valid_rows
from vigilog.schemas import ACCESS, AUTH, LOG_KINDS, LogKind
from vigilog.session import map_concurrently
from vigilog.sources.datasets import read_table, read_tables
from vigilog.sources.text_logs import decode_lines

_WHITESPACE_CHARS = r"\t-\r \x{85}\p{Z}"
SPACE_PATTERN = f"[{_WHITESPACE_CHARS}]+"
TOKEN_PATTERN = f"[^{_WHITESPACE_CHARS}]+"
FAILED_PATTERN = f"Failed password for (?:invalid user )?({TOKEN_PATTERN}) from ({TOKEN_PATTERN}) port [0-9]+"
ACCEPTED_PATTERN = (
    f"Accepted password for ({TOKEN_PATTERN}) from ({TOKEN_PATTERN}) port [0-9]+"
)


def stripped_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE_PATTERN}|{SPACE_PATTERN}$', '', 'g')"


def _analyze_raw_logs(
    spark: SparkSession,
    data_dir: str,
    analysis: Callable[[DataFrame, LogKind], DataFrame],
) -> DataFrame:
    def analyze_log(kind: LogKind) -> tuple[str, DataFrame]:
        return kind.name, analysis(
            read_table(spark, data_dir, f"{kind.name}_lines"), kind
        )

    return union_with_label(
        "log_kind", dict(map_concurrently(spark, analyze_log, LOG_KINDS))
    )


def read_log_lines_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every system log line, dropping bytes that are not valid UTF-8."""
    return decode_lines(read_table(spark, data_dir, "system_log_lines")).drop(
        "log_file"
    )


DECODED_LINES_SQL = r"""
SELECT line_id, decode(kept) AS line, (octet_length(line_bytes) - octet_length(kept))::INT AS dropped_bytes
FROM (
    SELECT *, unhex(regexp_replace(hex(line_bytes),
        '([0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)[89AB].'
        || '|(?:F0[9AB].|F[123][89AB].|F48.)[89AB].[89AB].)|..', '\1', 'g')) AS kept
    FROM system_log_lines
)
"""


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of every line that matches the access log format, before cleaning."""
    parsed = parsing.parse_access_log(read_table(spark, data_dir, "access_lines"))
    return parsed.select("line_id", "log_file", *ACCESS.fields, "offset_minutes")


ACCESS_FIELDS_SQL = rf"""
WITH matched AS (
    SELECT line_id, log_file, unnest(regexp_extract({stripped_sql("line")},
        '^({TOKEN_PATTERN}) {TOKEN_PATTERN} {TOKEN_PATTERN} \[([^\]]+)\] '
        || '"({TOKEN_PATTERN}) ({TOKEN_PATTERN}) [^"]+" (\d\d\d) (\d+|-)',
        ['ip', 'written', 'method', 'url', 'status', 'bytes']))
    FROM access_lines
), timed AS (
    SELECT *, replace(split_part(written, ' ', 2), ':', '') AS zone, regexp_full_match(written,
        '\d\d?/[A-Za-z]{{3}}/\d{{4}}:\d\d?:\d\d?:\d\d? (Z|[+-]([01]\d|2[0-3]):?[0-5]\d)') AS well_formed
    FROM matched WHERE ip <> ''
)
SELECT line_id, log_file, ip,
       CASE WHEN well_formed THEN try_strptime(split_part(written, ' ', 1), '%d/%b/%Y:%H:%M:%S') END AS timestamp,
       method, url, status, bytes,
       CASE WHEN NOT well_formed THEN NULL WHEN zone = 'Z' THEN 0
            ELSE (zone[1] || '1')::INT * (zone[2:3]::INT * 60 + zone[4:5]::INT) END AS offset_minutes
FROM timed
"""


def clean_web_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed requests, with a `reject_reason` for rows that must be quarantined."""
    events = parsing.parse_events(read_table(spark, data_dir, "access_lines"), ACCESS)
    return events.select(
        "line_id", "log_file", *ACCESS.fields, "offset_minutes", "reject_reason"
    )


CLEANED_REQUESTS_SQL = f"""
SELECT *, CASE WHEN timestamp IS NULL THEN 'invalid timestamp' WHEN bytes IS NULL THEN 'invalid bytes' END
          AS reject_reason
FROM (
    SELECT * REPLACE (status::INT AS status, try_cast(replace(bytes, '-', '0') AS BIGINT) AS bytes)
    FROM ({ACCESS_FIELDS_SQL})
)
"""

VALID_REQUESTS_SQL = f"""
SELECT * EXCLUDE (offset_minutes, reject_reason) FROM ({CLEANED_REQUESTS_SQL}) WHERE reject_reason IS NULL
"""


def parse_access_log_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid requests with timestamps normalized from each host's time zone to UTC."""
    parsed = parsing.parse_access_log(
        read_table(spark, data_dir, "access_lines"), to_utc=True
    )
    requests = filter_valid_rows(parsing.clean_web_logs(parsed)).withColumnRenamed(
        "timestamp", "utc_time"
    )
    return requests.select(
        "line_id",
        "ip",
        "utc_time",
        "offset_minutes",
        "method",
        "url",
        "status",
        "bytes",
    )


UTC_REQUESTS_SQL = f"""
SELECT line_id, ip, timestamp - to_minutes(offset_minutes) AS utc_time, offset_minutes, method, url, status, bytes
FROM ({CLEANED_REQUESTS_SQL}) WHERE reject_reason IS NULL
"""


def parse_sshd_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sshd lines from a mixed system log and reconstruct their timestamps."""
    return parsing.parse_sshd_envelope(read_table(spark, data_dir, "auth_lines")).drop(
        "log_file", "line"
    )


SSHD_ENVELOPES_SQL = rf"""
SELECT line_id, try_strptime(concat_ws(' ', 2026, mon, dom, clock), '%Y %b %d %H:%M:%S') AS timestamp,
       host, pid, message
FROM (
    SELECT line_id, unnest(regexp_extract({stripped_sql("line")},
        '^([\p{{L}}\d_]{{3}}){SPACE_PATTERN}(\d+){SPACE_PATTERN}(\d\d:\d\d:\d\d){SPACE_PATTERN}'
        || '({TOKEN_PATTERN}){SPACE_PATTERN}sshd\[(\d+)\]:{SPACE_PATTERN}(.+)$',
        ['mon', 'dom', 'clock', 'host', 'pid', 'message']))
    FROM auth_lines
)
WHERE host <> ''
"""


def classify_auth_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the action, user and source IP from each password or session message, before cleaning."""
    envelopes = parsing.parse_sshd_envelope(read_table(spark, data_dir, "auth_lines"))
    return parsing.classify_auth_events(envelopes).select("line_id", *AUTH.fields)


CLASSIFIED_EVENTS_SQL = rf"""
WITH envelopes AS ({SSHD_ENVELOPES_SQL}), hits AS (
    SELECT *, 1 AS priority, 'Failed Login' AS action, regexp_extract(message, '{FAILED_PATTERN}', 1) AS name,
           regexp_extract(message, '{FAILED_PATTERN}', 2) AS ip
    FROM envelopes UNION ALL
    SELECT *, 2, 'Successful Login', regexp_extract(message, '{ACCEPTED_PATTERN}', 1),
           regexp_extract(message, '{ACCEPTED_PATTERN}', 2)
    FROM envelopes UNION ALL
    SELECT *, 3, 'Session Opened',
           regexp_extract(message, 'pam_unix\(sshd:session\): session opened for user ({TOKEN_PATTERN})', 1), NULL
    FROM envelopes UNION ALL
    SELECT *, 4, 'Session Closed',
           regexp_extract(message, 'pam_unix\(sshd:session\): session closed for user ({TOKEN_PATTERN})', 1), NULL
    FROM envelopes
)
SELECT line_id, timestamp, arg_max(ip, priority) FILTER (ip IS NOT NULL) AS source_ip,
       arg_max(action, priority) AS action, arg_max(name, priority) AS target_user, message
FROM hits WHERE name <> '' GROUP BY line_id, timestamp, message
"""


def clean_auth_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SSH events with defaults for missing values and a `reject_reason` for rows that must be quarantined."""
    events = parsing.parse_events(read_table(spark, data_dir, "auth_lines"), AUTH)
    return events.select("line_id", "log_file", *AUTH.fields, "reject_reason")


CLEANED_SSH_EVENTS_SQL = f"""
SELECT line_id, log_file, timestamp, coalesce(source_ip, '127.0.0.1') AS source_ip, action, target_user, message,
       CASE WHEN timestamp IS NULL THEN 'invalid timestamp' END AS reject_reason
FROM ({CLASSIFIED_EVENTS_SQL}) JOIN auth_lines USING (line_id)
"""

VALID_SSH_EVENTS_SQL = f"SELECT * EXCLUDE (reject_reason) FROM ({CLEANED_SSH_EVENTS_SQL}) WHERE reject_reason IS NULL"

RAW_LINES_SQL = "SELECT 'access' AS log_kind, * FROM access_lines UNION ALL SELECT 'auth', * FROM auth_lines"

MATCHED_LINES_SQL = f"""
SELECT 'access' AS log_kind, line_id, log_file, timestamp, reject_reason IS NULL AS kept FROM ({CLEANED_REQUESTS_SQL})
UNION ALL
SELECT 'auth', line_id, log_file, timestamp, reject_reason IS NULL FROM ({CLEANED_SSH_EVENTS_SQL})
"""


def parse_coverage_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, kept, quarantined and skipped lines in each log file."""
    return _analyze_raw_logs(spark, data_dir, quality.parse_coverage)


PARSE_COVERAGE_SQL = f"""
SELECT log_kind, log_file, count(*) AS total_lines, count(*) FILTER ({stripped_sql("line")} = '') AS blank_lines,
       count(*) FILTER (kept) AS kept_lines, count(*) FILTER (NOT kept) AS quarantined_lines,
       total_lines - blank_lines - kept_lines - quarantined_lines AS skipped_lines
FROM ({RAW_LINES_SQL}) LEFT JOIN ({MATCHED_LINES_SQL}) USING (log_kind, log_file, line_id)
GROUP BY log_kind, log_file
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the out-of-order events and their delays in each log file."""
    return _analyze_raw_logs(spark, data_dir, quality.late_arrivals)


LATE_ARRIVALS_SQL = f"""
SELECT log_kind, log_file, count(*) AS kept_lines, count(*) FILTER (delay > 0) AS late_lines,
       count(*) FILTER (delay > 3600) AS over_an_hour, count(*) FILTER (delay > 86400) AS over_a_day,
       max(delay) AS max_delay_seconds
FROM (
    SELECT *, date_diff('second', timestamp, max(timestamp) OVER so_far) AS delay
    FROM ({MATCHED_LINES_SQL}) WHERE kept
    WINDOW so_far AS (PARTITION BY log_kind, log_file ORDER BY line_id)
)
GROUP BY log_kind, log_file
"""


def ingest_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs whose failed login counts differ between the audit and ingest parsers."""
    return quality.ingest_blind_spots(read_table(spark, data_dir, "auth_lines"))


INGEST_BLIND_SPOTS_SQL = f"""
WITH sightings AS (
    SELECT regexp_extract(line, '{FAILED_PATTERN} ssh2', 2) AS ip, true AS audited FROM auth_lines WHERE ip <> ''
    UNION ALL
    SELECT source_ip, false FROM ({VALID_SSH_EVENTS_SQL}) WHERE action = 'Failed Login'
)
SELECT ip, count(*) FILTER (audited) AS audit_failures, count(*) FILTER (NOT audited) AS ingest_failures,
       audit_failures > 5 AND ingest_failures <= 5 AS missed_alert
FROM sightings GROUP BY ip HAVING audit_failures <> ingest_failures
"""


def log_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes between consecutive events in each table."""
    tables = {kind.table: read_table(spark, data_dir, kind.table) for kind in LOG_KINDS}
    return quality.find_log_gaps(
        union_with_label("table_name", tables), per="table_name"
    )


STORED_EVENTS_SQL = """
SELECT 'web_logs' AS table_name, id, timestamp, ip, status::VARCHAR AS category FROM web_logs
UNION ALL
SELECT 'auth_logs', id, timestamp, source_ip, action FROM auth_logs
"""

LOG_GAPS_SQL = f"""
SELECT table_name, lag(timestamp) OVER (PARTITION BY table_name ORDER BY timestamp) AS silent_from,
       timestamp AS silent_until, date_diff('second', silent_from, timestamp) AS silent_seconds
FROM ({STORED_EVENTS_SQL}) QUALIFY silent_seconds > 900
"""


def repeated_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs whose failure counts are inflated by duplicate rows, and flag alerts caused only by duplicates."""
    return quality.repeated_load_impact(read_table(spark, data_dir, "auth_logs"))


DUPLICATE_LOAD_IMPACT_SQL = """
SELECT source_ip, sum(copies)::BIGINT AS failed_attempts, count(*) AS distinct_attempts, max(copies) AS most_copies,
       failed_attempts > 5 AND distinct_attempts <= 5 AS alert_from_repeats
FROM (
    SELECT source_ip, count(*) AS copies FROM auth_logs WHERE action = 'Failed Login'
    GROUP BY source_ip, timestamp, target_user, message
)
GROUP BY source_ip HAVING most_copies > 1
"""


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each log table."""
    return frames.table_counts(
        **{kind.table: read_table(spark, data_dir, kind.table) for kind in LOG_KINDS}
    )


TABLE_COUNTS_SQL = """
SELECT 'web_logs' AS table_name, count(*) AS row_count FROM web_logs
UNION ALL
SELECT 'auth_logs', count(*) FROM auth_logs
"""


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates from the lines that the ingest and audit parsers skip."""
    auth_lines, system_lines = read_tables(
        spark, data_dir, "auth_lines", "system_log_lines"
    )
    return templates.mine_templates(
        templates.find_unparsed_lines(auth_lines, decode_lines(system_lines))
    )
