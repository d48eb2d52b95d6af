"""Employee directory and audit queries over the tables in a data directory, each with its reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators.audit import directory, exposure, logins
from vigilog.operators.ingest.queries import (
    ACCEPTED_PATTERN,
    DECODED_LINES_SQL,
    FAILED_PATTERN,
    stripped_sql,
)
from vigilog.sources.datasets import read_table
from vigilog.sources.scratch import store
from vigilog.sources.text_logs import decode_lines


def directory_in_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current directory entry for each username."""
    return directory.get_current_directory(
        read_table(spark, data_dir, "employee_directory"), "row_id"
    )


CLEAN_DIRECTORY_RECORDS_SQL = f"""
SELECT row_id, {stripped_sql("COLUMNS(* EXCLUDE (row_id))")} FROM employee_directory WHERE COLUMNS(*) IS NOT NULL
"""

CURRENT_DIRECTORY_SQL = f"""
SELECT * EXCLUDE (row_id) FROM ({CLEAN_DIRECTORY_RECORDS_SQL}) QUALIFY row_id = max(row_id) OVER (PARTITION BY username)
"""

DIRECTORY_WITH_ADDITIONS_SQL = f"""
WITH stored AS ({CURRENT_DIRECTORY_SQL}), additions AS (
    SELECT * EXCLUDE (row_id)
    FROM (SELECT row_id, {stripped_sql("COLUMNS(* EXCLUDE (row_id))")} FROM directory_additions)
    WHERE COLUMNS(* EXCLUDE (row_id)) <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY username)
)
SELECT *, 'kept' AS origin FROM stored ANTI JOIN additions USING (username)
UNION ALL
SELECT *, CASE WHEN username IN (SELECT username FROM stored) THEN 'replaced' ELSE 'added' END FROM additions
"""


def approved_ip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each account's approved IP."""
    return directory.build_approved_ip_history(
        read_table(spark, data_dir, "employee_directory")
    )


APPROVED_IP_HISTORY_SQL = f"""
SELECT username, (row_number() OVER in_turn)::INT AS version_no, approved_ip, row_id AS from_row_id,
       lead(row_id) OVER in_turn AS until_row_id, until_row_id IS NULL AS is_current
FROM (
    SELECT * FROM ({CLEAN_DIRECTORY_RECORDS_SQL})
    QUALIFY approved_ip IS DISTINCT FROM lag(approved_ip) OVER (PARTITION BY username ORDER BY row_id)
)
WINDOW in_turn AS (PARTITION BY username ORDER BY row_id)
"""


def extract_login_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract failed and accepted password logins from system logs with any header format."""
    attempts = logins.extract_login_attempts(
        decode_lines(read_table(spark, data_dir, "system_log_lines"))
    )
    return attempts.select("line_id", "outcome", "username", "ip", "line")


LOGIN_ATTEMPTS_SQL = f"""
WITH lines AS ({DECODED_LINES_SQL}), hits AS (
    SELECT *, 'failed' AS outcome, regexp_extract(line, '{FAILED_PATTERN} ssh2', ['username', 'ip']) AS hit FROM lines
    UNION ALL
    SELECT *, 'accepted', regexp_extract(line, '{ACCEPTED_PATTERN} ssh2', ['username', 'ip']) FROM lines
)
SELECT line_id, outcome, hit.username AS username, hit.ip AS ip, {stripped_sql("line")} AS line
FROM hits WHERE hit.ip <> ''
"""


def verdict_sql(approved_ip: str) -> str:
    known_user_cases = f"WHEN {approved_ip} = ip THEN 'APPROVED' WHEN {approved_ip} <> ip THEN 'IP_MISMATCH'"
    return f"CASE {known_user_cases} ELSE 'UNKNOWN_USER' END"


def audit_verdict_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the login verdicts that the pending directory additions would change."""
    current = store(directory_in_effect(spark, data_dir))
    proposed = directory.preview_additions(
        current.rows, read_table(spark, data_dir, "directory_additions"), "row_id"
    )
    return logins.audit_verdict_changes(
        extract_login_attempts(spark, data_dir), current, proposed
    )


VERDICT_CHANGES_SQL = f"""
SELECT username, ip, {verdict_sql("present.approved_ip")} AS old_verdict,
       {verdict_sql("proposed.approved_ip")} AS new_verdict, count(*) AS logins
FROM ({LOGIN_ATTEMPTS_SQL})
LEFT JOIN ({CURRENT_DIRECTORY_SQL}) AS present USING (username)
LEFT JOIN ({DIRECTORY_WITH_ADDITIONS_SQL}) AS proposed USING (username)
WHERE outcome = 'accepted' AND old_verdict <> new_verdict
GROUP BY ALL
"""


def compromised_employee_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees who need a password reset."""
    auth_logs = read_table(spark, data_dir, "auth_logs")
    return exposure.compromised_employee_accounts(
        auth_logs, directory_in_effect(spark, data_dir)
    )


COMPROMISED_ACCOUNTS_SQL = f"""
SELECT username, employee_name, department, count(*) AS suspect_logins, count(DISTINCT source_ip) AS sources,
       min(timestamp) AS first_login, max(timestamp) AS last_login,
       first(source_ip ORDER BY timestamp, source_ip) AS first_source_ip
FROM auth_logs AS login JOIN ({CURRENT_DIRECTORY_SQL}) ON target_user = username
WHERE action = 'Successful Login' AND source_ip <> approved_ip AND timestamp >= (
    SELECT min(timestamp) FROM auth_logs WHERE source_ip = login.source_ip AND action = 'Failed Login'
    HAVING count(*) > 5
)
GROUP BY ALL
"""


def department_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's failed and successful login counts from approved and unapproved IPs."""
    return exposure.department_exposure(
        read_table(spark, data_dir, "auth_logs"), directory_in_effect(spark, data_dir)
    )


DEPARTMENT_EXPOSURE_SQL = f"""
SELECT department, count(DISTINCT username) AS employees,
       count(DISTINCT username) FILTER (action = 'Failed Login' AND source_ip <> approved_ip) AS targeted_employees,
       count(*) FILTER (action = 'Failed Login' AND source_ip = approved_ip) AS typo_failures,
       count(*) FILTER (action = 'Failed Login' AND source_ip <> approved_ip) AS foreign_failures,
       count(*) FILTER (action = 'Successful Login' AND source_ip = approved_ip) AS approved_logins,
       count(*) FILTER (action = 'Successful Login' AND source_ip <> approved_ip) AS mismatch_logins
FROM ({CURRENT_DIRECTORY_SQL}) LEFT JOIN auth_logs ON target_user = username
GROUP BY department
"""


def stale_directory_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory entries with no successful login from their approved IP."""
    auth_logs = read_table(spark, data_dir, "auth_logs")
    return exposure.stale_directory_entries(
        auth_logs, directory_in_effect(spark, data_dir)
    )


STALE_ENTRIES_SQL = f"""
WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY target_user, source_ip) AS from_there
    FROM auth_logs WHERE action = 'Successful Login'
)
SELECT username, approved_ip, count(id) AS logins, max(timestamp) AS last_login,
       first(source_ip ORDER BY from_there DESC, source_ip) AS usual_ip
FROM ({CURRENT_DIRECTORY_SQL}) LEFT JOIN uses ON target_user = username
GROUP BY ALL HAVING count(*) FILTER (source_ip = approved_ip) = 0
"""
