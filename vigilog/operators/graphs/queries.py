"""Graph queries over the tables in a data directory, each paired with reference SQL for its expected result."""

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators.graphs import campaigns, login_graph, wordlists
from vigilog.operators.ssh.queries import (
    FAILURES_SQL,
    BRUTE_FORCE_IPS_SQL,
    SUCCESSES_SQL,
)
from vigilog.sources.datasets import read_table

_ATTEMPTED_USERNAMES_SQL = f"SELECT DISTINCT source_ip, target_user FROM ({FAILURES_SQL}) WHERE target_user IS NOT NULL"

_LOGIN_EDGES_SQL = f"""
WITH logins AS ({SUCCESSES_SQL} AND target_user IS NOT NULL)
SELECT 'ip' AS node_kind, source_ip AS node, 'account' AS peer_kind, target_user AS peer, timestamp FROM logins
UNION ALL
SELECT 'account', target_user, 'ip', source_ip, timestamp FROM logins
"""


def similar_wordlist_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of IPs whose failed logins use similar username wordlists."""
    return wordlists.find_similar_wordlist_sources(
        read_table(spark, data_dir, "auth_logs")
    )


SIMILAR_WORDLISTS_SQL = f"""
WITH lists AS (SELECT *, count(*) OVER (PARTITION BY source_ip) AS size FROM ({_ATTEMPTED_USERNAMES_SQL}) QUALIFY size >= 10)
SELECT a.source_ip AS ip_a, b.source_ip AS ip_b, count(*) AS shared_names,
       shared_names / (a.size + b.size - shared_names) AS similarity
FROM lists AS a JOIN lists AS b ON a.target_user = b.target_user AND a.source_ip < b.source_ip
GROUP BY ip_a, ip_b, a.size, b.size HAVING similarity >= 0.5
"""


def attack_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group brute-force IPs into campaigns by the rare usernames they share."""
    return campaigns.find_attack_campaigns(read_table(spark, data_dir, "auth_logs"))


ATTACK_CAMPAIGNS_SQL = f"""
WITH RECURSIVE attackers AS ({BRUTE_FORCE_IPS_SQL}), rare_uses AS (
    SELECT * FROM ({_ATTEMPTED_USERNAMES_SQL}) ANTI JOIN ({SUCCESSES_SQL}) USING (target_user)
    QUALIFY count(*) OVER (PARTITION BY target_user) <= 20 AND source_ip IN (SELECT source_ip FROM attackers)
), links AS (
    SELECT DISTINCT a.source_ip AS member, b.source_ip AS partner
    FROM rare_uses AS a JOIN rare_uses AS b USING (target_user)
), connected(source_ip, member) AS (
    SELECT source_ip, source_ip FROM attackers
    UNION
    SELECT source_ip, partner FROM connected JOIN links USING (member)
)
SELECT connected.source_ip, min(member) AS campaign, count(*) AS campaign_size,
       sum(failed_count)::BIGINT AS campaign_failures
FROM connected JOIN attackers ON attackers.source_ip = member GROUP BY ALL
"""


def compromise_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account and IP reachable from a brute-force IP through successful logins."""
    return login_graph.trace_compromise_spread(read_table(spark, data_dir, "auth_logs"))


COMPROMISE_SPREAD_SQL = f"""
WITH RECURSIVE reached(node_kind, node, moment, source) AS (
    SELECT 'ip', source_ip, first_fail, true FROM ({BRUTE_FORCE_IPS_SQL})
    UNION
    SELECT peer_kind, peer, timestamp, false FROM reached JOIN ({_LOGIN_EDGES_SQL}) USING (node_kind, node)
    WHERE timestamp >= moment
)
SELECT node_kind, node, min(moment) AS reached_at, bool_or(source) AS is_source FROM reached GROUP BY ALL
"""


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts and IPs by their proximity to brute-force IPs in the graph of successful logins."""
    return login_graph.propagate_risk(read_table(spark, data_dir, "auth_logs"))


RISK_PROPAGATION_SQL = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT * EXCLUDE (timestamp) FROM ({_LOGIN_EDGES_SQL})), degrees AS (
    SELECT node_kind, node, count(*) AS degree,
           (node_kind = 'ip' AND node IN (SELECT source_ip FROM ({BRUTE_FORCE_IPS_SQL})))::DOUBLE AS source
    FROM edges GROUP BY node_kind, node
), nodes AS (
    SELECT *, source / greatest(sum(source) OVER (), 1) AS base FROM degrees
), scores(step, node_kind, node, degree, risk_score) AS (
    SELECT 0, node_kind, node, degree, base FROM nodes
    UNION ALL
    SELECT step + 1, nodes.node_kind, nodes.node, nodes.degree,
           0.15 * any_value(base) + 0.85 * sum(risk_score / scores.degree)
    FROM scores JOIN edges USING (node_kind, node) JOIN nodes ON nodes.node_kind = peer_kind AND nodes.node = peer
    WHERE step < 20 GROUP BY ALL
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 20
"""
