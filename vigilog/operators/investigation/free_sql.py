"""Ad hoc SQL queries over the log tables."""

from pyspark.sql import DataFrame, SparkSession

from vigilog.sources.csv_files import export_csv

# Example Spark SQL query: daily counts of requests, HTTP errors, failed logins, and IPs with both errors and failures.
DAILY_OVERLAP_STATEMENT = """
WITH events AS (
    SELECT timestamp, ip, true AS request, status >= 400 AS error, false AS failure FROM web_logs
    UNION ALL
    SELECT timestamp, source_ip, false, false, action = 'Failed Login' FROM auth_logs
),
address_days AS (
    SELECT CAST(timestamp AS DATE) AS event_date, IF(error OR failure, ip, NULL) AS address,
           count_if(request) AS requests, count_if(error) AS errors, count_if(failure) AS failures
    FROM events
    GROUP BY ALL
)
SELECT event_date, sum(requests) AS requests, sum(errors) AS error_requests, sum(failures) AS failed_logins,
       count_if(errors > 0 AND failures > 0) AS shared_ips
FROM address_days
GROUP BY event_date
"""


def run_sql(
    spark: SparkSession,
    statement: str,
    export_to: str | None = None,
    **tables: DataFrame
) -> DataFrame:
    """Register `tables` as temp views, run one Spark SQL statement, and optionally export the result as CSV.

    An invalid statement raises Spark's AnalysisException or ParseException before anything is written.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = spark.sql(statement)
    if export_to:
        export_csv(result, export_to)
    return result
