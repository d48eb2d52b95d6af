"""Approximate queries over a data directory, each paired with reference SQL for the exact result.

Sketches are written to temporary storage; use `ClientSketches` and `AddressBloomFilter` directly to persist them.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilog.operators.ingest.parsing import parse_events
from vigilog.operators.ingest.queries import VALID_REQUESTS_SQL, STORED_EVENTS_SQL
from vigilog.operators.ingest.validation import filter_valid_rows
from vigilog.operators.sketches import estimates
from vigilog.operators.sketches.known_addresses import AddressBloomFilter
from vigilog.operators.ssh.queries import FAILURES_SQL
from vigilog.schemas import ACCESS
from vigilog.sources.datasets import read_table, read_tables
from vigilog.sources.scratch import create_temp_folder


def approx_unique_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct web clients per hour, day, week and overall from stored hourly sketches."""
    sketches = estimates.ClientSketches(
        spark, create_temp_folder(spark, "client-sketches").path
    )
    sketches.add(read_table(spark, data_dir, "web_logs"))
    return sketches.unique_clients()


EXACT_UNIQUE_CLIENTS_SQL = """
SELECT grain, date_trunc(grain, timestamp)::TIMESTAMP AS period_start, count(*) AS requests, count(DISTINCT ip) AS ips
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM web_logs) GROUP BY ALL
UNION ALL
SELECT 'total', date_trunc('hour', min(timestamp)), count(*), count(DISTINCT ip) FROM web_logs HAVING count(*) > 0
"""


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent IPs, URLs and usernames in web traffic and failed logins."""
    return estimates.approx_heavy_hitters(
        *read_tables(spark, data_dir, "web_logs", "auth_logs")
    )


EXACT_HEAVY_HITTERS_SQL = f"""
SELECT dimension, item, count(*) AS item_rows, sum(count(*)) OVER (PARTITION BY dimension) AS total_rows
FROM (
    SELECT 'web_ip' AS dimension, ip AS item FROM web_logs
    UNION ALL SELECT 'web_url', url FROM web_logs
    UNION ALL SELECT 'failed_ip', source_ip FROM ({FAILURES_SQL})
    UNION ALL SELECT 'failed_user', target_user FROM ({FAILURES_SQL})
)
WHERE item IS NOT NULL GROUP BY dimension, item QUALIFY 100 * item_rows >= total_rows
"""


def approx_response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response size percentiles per day and status class."""
    return estimates.approx_response_size_percentiles(
        read_table(spark, data_dir, "web_logs")
    )


SORTED_RESPONSE_SIZES_SQL = """
SELECT timestamp::DATE AS event_date, status // 100 AS status_class, list(bytes ORDER BY bytes) AS sizes
FROM web_logs GROUP BY ALL
"""


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the clients in new access logs against a Bloom filter of all historical IPs."""
    bloom_filter = AddressBloomFilter(
        spark, create_temp_folder(spark, "known-addresses").path
    )
    bloom_filter.rebuild(*read_tables(spark, data_dir, "web_logs", "auth_logs"))
    return bloom_filter.screen(
        filter_valid_rows(
            parse_events(read_table(spark, data_dir, "access_lines"), ACCESS)
        )
    )


EXACT_SEEN_BEFORE_SQL = f"""
SELECT ip, count(*) AS requests, min(timestamp) AS first_seen,
       ip IN (SELECT ip FROM ({STORED_EVENTS_SQL})) AS seen_before
FROM ({VALID_REQUESTS_SQL}) GROUP BY ip
"""
