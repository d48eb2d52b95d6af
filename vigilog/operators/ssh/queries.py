"""SSH queries over a data directory, each paired with reference SQL for the expected result."""

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators.audit.queries import CURRENT_DIRECTORY_SQL, directory_in_effect
from vigilog.operators.ingest.queries import (
    VALID_SSH_EVENTS_SQL,
    SSHD_ENVELOPES_SQL,
    stripped_sql,
)
from vigilog.operators.ssh import activity, attack_patterns, brute_force, response
from vigilog.sources.datasets import read_table, read_tables

FAILURES_SQL = "SELECT * FROM auth_logs WHERE action = 'Failed Login'"
SUCCESSES_SQL = "SELECT * FROM auth_logs WHERE action = 'Successful Login'"

BRUTE_FORCE_IPS_SQL = f"""
SELECT source_ip, count(*) AS failed_count, min(timestamp) AS first_fail, max(timestamp) AS last_fail
FROM ({FAILURES_SQL}) GROUP BY source_ip HAVING count(*) > 5
"""


def brute_force_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source IPs of SSH brute-force attacks."""
    return brute_force.brute_force_sources(read_table(spark, data_dir, "auth_logs"))


BRUTE_FORCE_SOURCES_SQL = f"""
SELECT source_ip, failed_count AS failed_attempts, first_fail AS attack_start, last_fail AS attack_end,
       string_agg(DISTINCT target_user, ',' ORDER BY target_user) AS targeted_users
FROM ({BRUTE_FORCE_IPS_SQL}) JOIN ({FAILURES_SQL}) USING (source_ip) GROUP BY ALL
"""


def brute_force_compromises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful logins from brute-force IPs."""
    return brute_force.brute_force_compromises(read_table(spark, data_dir, "auth_logs"))


BRUTE_FORCE_COMPROMISES_SQL = f"""
SELECT guesser.*, timestamp AS success_time, target_user
FROM ({BRUTE_FORCE_IPS_SQL}) AS guesser JOIN ({SUCCESSES_SQL}) USING (source_ip) WHERE timestamp >= first_fail
"""


def brute_force_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs with more than five failures within one minute."""
    return brute_force.detect_brute_force_bursts(
        read_table(spark, data_dir, "auth_logs")
    )


BRUTE_FORCE_BURSTS_SQL = f"""
SELECT source_ip, max(rate) AS peak_failures, first(timestamp ORDER BY rate DESC, timestamp) AS peak_time,
       min(timestamp) FILTER (rate > 5) AS first_alert, count(*) AS failed_attempts
FROM (
    SELECT *, count(*) OVER (PARTITION BY source_ip ORDER BY timestamp RANGE INTERVAL 59 SECONDS PRECEDING) AS rate
    FROM ({FAILURES_SQL})
)
GROUP BY source_ip HAVING peak_failures > 5
"""


def success_after_failure_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful logins that immediately follow a streak of failed attempts."""
    return brute_force.detect_success_after_failure_streak(
        read_table(spark, data_dir, "auth_logs")
    )


STREAK_ENDING_LOGINS_SQL = """
WITH attempts AS (
    SELECT *, count(*) FILTER (action = 'Successful Login') OVER (
        PARTITION BY source_ip ORDER BY timestamp, action, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS streak
    FROM auth_logs WHERE action IN ('Failed Login', 'Successful Login')
)
SELECT login.id, source_ip, login.timestamp AS success_time, login.target_user, count(*) AS streak_failures,
       min(failure.timestamp) AS streak_start,
       count(*) FILTER (failure.target_user = login.target_user) AS same_user_failures
FROM attempts AS login JOIN attempts AS failure USING (source_ip, streak)
WHERE login.action = 'Successful Login' AND failure.action = 'Failed Login'
GROUP BY ALL HAVING streak_failures > 5
"""


def password_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs that try many accounts only once or twice each, and how many accounts they logged in to."""
    return attack_patterns.detect_password_spraying(
        read_table(spark, data_dir, "auth_logs")
    )


PASSWORD_SPRAYING_SQL = """
SELECT source_ip, timestamp::DATE AS event_date,
       count(DISTINCT target_user) FILTER (action = 'Failed Login') AS accounts_tried,
       count(target_user) FILTER (action = 'Failed Login') AS failed_attempts,
       count(DISTINCT target_user) FILTER (action = 'Successful Login') AS accounts_entered
FROM auth_logs GROUP BY ALL HAVING accounts_tried >= 10 AND failed_attempts <= 2 * accounts_tried
"""


def distributed_account_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts attacked from many IPs within one hour."""
    return attack_patterns.detect_distributed_account_attacks(
        read_table(spark, data_dir, "auth_logs")
    )


DISTRIBUTED_ATTACKS_SQL = f"""
SELECT target_user, date_trunc('hour', timestamp) AS hour_start, count(DISTINCT source_ip) AS sources,
       count(*) AS failed_attempts, count(DISTINCT source_ip) FILTER (in_all <= 5) AS quiet_sources
FROM (SELECT *, count(*) OVER (PARTITION BY source_ip) AS in_all FROM ({FAILURES_SQL}))
WHERE target_user IS NOT NULL GROUP BY ALL HAVING sources > 5
"""


def admin_account_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unapproved IPs that target admin accounts, and whether they succeeded."""
    auth = read_table(spark, data_dir, "auth_logs")
    return attack_patterns.admin_account_attacks(
        auth, directory_in_effect(spark, data_dir)
    )


ADMIN_ACCOUNT_ATTACKS_SQL = f"""
SELECT *, (
    SELECT count(*) FROM ({SUCCESSES_SQL})
    WHERE source_ip = attacker.source_ip AND target_user IN ('root', 'admin') AND timestamp >= first_fail
) AS successes
FROM (
    SELECT source_ip, count(*) FILTER (target_user = 'root') AS root_failures,
           count(*) FILTER (target_user = 'admin') AS admin_failures,
           min(timestamp) AS first_fail, max(timestamp) AS last_fail
    FROM ({FAILURES_SQL}) ANTI JOIN ({CURRENT_DIRECTORY_SQL}) ON source_ip = approved_ip
    WHERE target_user IN ('root', 'admin') GROUP BY source_ip
) AS attacker
"""


def subnet_failure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up failed logins by subnet."""
    return attack_patterns.roll_up_subnet_failures(
        read_table(spark, data_dir, "auth_logs")
    )


_IS_IPV4_SQL = (
    "len(parts) = 4 AND [try_cast(part AS UTINYINT)::VARCHAR FOR part IN parts] = parts"
)

SUBNET_FAILURES_SQL = f"""
WITH addresses AS (
    SELECT string_split(source_ip, '.') AS parts, count(*) AS failures FROM ({FAILURES_SQL}) GROUP BY ALL
), memberships AS (
    SELECT failures, unnest(CASE
        WHEN {_IS_IPV4_SQL}
        THEN [array_to_string(parts[:3], '.') || '.0/24', array_to_string(parts[:2], '.') || '.0.0/16',
              parts[1] || '.0.0.0/8', 'all']
        ELSE ['other', 'all'] END) AS network
    FROM addresses
)
SELECT network, try_cast(split_part(network, '/', 2) AS INT) AS prefix_length,
       sum(failures)::BIGINT AS failed_attempts, count(*) AS sources, count(*) FILTER (failures > 5) AS flagged_sources
FROM memberships GROUP BY network
"""


def auth_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SSH event counts and time ranges per source IP and action."""
    return activity.auth_activity(read_table(spark, data_dir, "auth_logs"))


AUTH_ACTIVITY_SQL = """
SELECT source_ip, action AS auth_result, count(*) AS event_count,
       min(timestamp) AS first_attempt, max(timestamp) AS last_attempt
FROM auth_logs GROUP BY ALL
"""


def ssh_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair session open events with their close events."""
    return activity.build_ssh_sessions(read_table(spark, data_dir, "auth_lines"))


SSH_SESSIONS_SQL = rf"""
WITH events AS (
    SELECT DISTINCT host, pid, regexp_replace(target_user, '\(uid=\d+\)$', '') AS account, timestamp, action
    FROM ({VALID_SSH_EVENTS_SQL}) JOIN ({SSHD_ENVELOPES_SQL}) USING (line_id, timestamp)
    WHERE action LIKE 'Session%'
)
SELECT host, pid, account, timestamp AS opened_at,
       CASE WHEN lead(action) OVER in_turn = 'Session Closed' THEN lead(timestamp) OVER in_turn END AS closed_at,
       date_diff('second', opened_at, closed_at) AS duration_seconds
FROM events
WINDOW in_turn AS (PARTITION BY host, pid, account ORDER BY timestamp, action DESC)
QUALIFY action = 'Session Opened'
"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that had multiple sessions open at once."""
    return activity.concurrent_sessions(ssh_sessions(spark, data_dir))


CONCURRENT_SESSIONS_SQL = f"""
WITH sessions AS MATERIALIZED (SELECT * FROM ({SSH_SESSIONS_SQL}) WHERE duration_seconds > 0), levels AS (
    SELECT account, opened_at, (
        SELECT count(*) FROM sessions
        WHERE account = newest.account AND opened_at <= newest.opened_at AND closed_at > newest.opened_at
    ) AS open_sessions
    FROM sessions AS newest
)
SELECT account, max(open_sessions) AS peak_sessions,
       first(opened_at ORDER BY open_sessions DESC, opened_at) AS peak_time
FROM levels GROUP BY account HAVING peak_sessions > 1
"""


def session_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each session's client IP, since session events are stored with a loopback placeholder."""
    return activity.attribute_session_sources(read_table(spark, data_dir, "auth_logs"))


SESSION_SOURCES_SQL = rf"""
SELECT opening.*, login.id AS login_id, source_ip AS client_ip,
       date_diff('second', timestamp, opened_at) AS lag_seconds
FROM (
    SELECT id, regexp_replace(target_user, '\(uid=\d+\)$', '') AS account, timestamp AS opened_at
    FROM auth_logs WHERE action = 'Session Opened'
) AS opening
LEFT JOIN ({SUCCESSES_SQL}) AS login
    ON target_user = account AND timestamp BETWEEN opened_at - INTERVAL 60 SECONDS AND opened_at
QUALIFY row_number() OVER (PARTITION BY opening.id ORDER BY timestamp DESC, login.id DESC) = 1
"""


def new_login_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first login from each new IP for accounts with an existing login history."""
    return activity.find_new_login_addresses(read_table(spark, data_dir, "auth_logs"))


NEW_LOGIN_ADDRESSES_SQL = f"""
SELECT *, (
    SELECT count(*) FROM ({FAILURES_SQL}) WHERE source_ip = pair.source_ip AND timestamp <= first_login
) AS prior_failures
FROM (
    SELECT target_user, source_ip, min(timestamp) AS first_login, count(*) AS logins,
           rank() OVER (PARTITION BY target_user ORDER BY first_login) - 1 AS known_addresses
    FROM ({SUCCESSES_SQL}) WHERE target_user IS NOT NULL GROUP BY target_user, source_ip
) AS pair
WHERE known_addresses > 0
"""


_IP_LOGIN_STATS_SQL = f"""
SELECT source_ip AS ip, count(*) FILTER (action = 'Failed Login') AS failures,
       bool_or(action = 'Successful Login') AS entered, bool_or(action = 'approved') AS approved
FROM (
    SELECT source_ip, action FROM auth_logs WHERE action IN ('Failed Login', 'Successful Login')
    UNION ALL
    SELECT approved_ip, 'approved' FROM ({CURRENT_DIRECTORY_SQL})
)
GROUP BY ip
"""


def threshold_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert counts, precision and recall for each candidate failure threshold."""
    auth, labels = read_tables(spark, data_dir, "auth_logs", "source_labels")
    return response.threshold_tradeoffs(
        auth, directory_in_effect(spark, data_dir), labels
    )


THRESHOLD_TRADEOFFS_SQL = f"""
SELECT threshold, count(*) FILTER (failures > threshold) AS alerted_sources,
       count(*) FILTER (failures > threshold AND approved) AS employee_sources,
       avg(hostile::INT) FILTER (failures > threshold) AS precision,
       avg((failures > threshold)::INT) FILTER (hostile) AS recall
FROM (
    SELECT *, (SELECT max(hostile) FROM source_labels WHERE ip = address.ip) AS hostile,
           unnest([1, 2, 3, 5, 10, 20, 50]) AS threshold
    FROM ({_IP_LOGIN_STATS_SQL}) AS address WHERE failures > 0
)
GROUP BY threshold
"""


def proposed_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brute-force IPs and subnets to block, and IPs to review because directory users depend on them."""
    return response.propose_blocks(
        read_table(spark, data_dir, "auth_logs"), directory_in_effect(spark, data_dir)
    )


PROPOSED_BLOCKS_SQL = f"""
WITH listed AS ({CURRENT_DIRECTORY_SQL}), uses AS (
    SELECT approved_ip AS used_ip, username FROM listed
    UNION
    SELECT source_ip, username FROM ({SUCCESSES_SQL}) JOIN listed ON target_user = username
), addresses AS (
    SELECT *, failures > 5 AS guesses, (SELECT count(*) FROM uses WHERE used_ip = ip) AS users,
           string_split(ip, '.') AS parts,
           CASE WHEN {_IS_IPV4_SQL} THEN array_to_string(parts[:3], '.') || '.0/24' END AS network
    FROM ({_IP_LOGIN_STATS_SQL})
), judged AS (
    SELECT *, network IS NOT NULL AND count(*) FILTER (guesses) OVER neighbours >= 3
              AND NOT bool_or(users > 0 OR (entered AND NOT guesses)) OVER neighbours AS is_network
    FROM addresses WINDOW neighbours AS (PARTITION BY network)
)
SELECT CASE WHEN is_network THEN network ELSE ip END AS block, is_network,
       CASE WHEN users > 0 THEN 'review' ELSE 'block' END AS decision, count(*) AS guessing_sources,
       sum(failures)::BIGINT AS failed_attempts, sum(users)::BIGINT AS listed_users
FROM judged WHERE guesses GROUP BY ALL
"""


def break_in_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log lines that serve as evidence of each compromise."""
    return response.break_in_evidence(read_table(spark, data_dir, "auth_lines"))


COMPROMISE_EVIDENCE_SQL = f"""
WITH auth_logs AS MATERIALIZED ({VALID_SSH_EVENTS_SQL}), firsts AS (
    SELECT * FROM auth_logs JOIN ({BRUTE_FORCE_IPS_SQL}) USING (source_ip)
    WHERE action IN ('Failed Login', 'Successful Login') AND timestamp >= first_fail
    QUALIFY row_number() OVER (PARTITION BY source_ip, action ORDER BY timestamp, line_id) = 1
)
SELECT source_ip, failed_count AS failed_attempts,
       CASE action WHEN 'Failed Login' THEN 'first_failure' ELSE 'first_login' END AS step,
       timestamp, line_id, log_file, {stripped_sql("line")} AS line
FROM firsts JOIN auth_lines USING (line_id, log_file) QUALIFY count(*) OVER (PARTITION BY source_ip) = 2
"""
