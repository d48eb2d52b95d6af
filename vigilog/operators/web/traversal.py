"""Path traversal detection: requests that attempt to escape the web root or read system files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from vigilog.functions import http
from vigilog.functions.http import TRAVERSAL_MARKERS
from vigilog.operators.frames import evaluate_once, sum_if


def path_traversal_requests(
    web: DataFrame, markers: Sequence[str] = TRAVERSAL_MARKERS
) -> DataFrame:
    """Return requests whose raw URL contains a traversal marker, regardless of status, oldest first."""
    probes = web.filter(http.is_traversal("url", markers))
    # A global sort reads its input twice, once for sampling. Shuffle the few matches first to avoid a second table scan.
    ordered = probes.hint("rebalance").orderBy("timestamp", "id")
    return ordered.select("ip", "timestamp", "method", "url", "status", "bytes")


def web_attack_details(
    web: DataFrame, markers: Sequence[str] = TRAVERSAL_MARKERS
) -> DataFrame:
    """Return `path_traversal_requests` in the schema of the dashboard's detail grid."""
    column_mapping = {
        "ip": "attacker_ip",
        "url": "requested_path",
        "status": "http_status",
    }
    return (
        path_traversal_requests(web, markers)
        .drop("bytes")
        .withColumnsRenamed(column_mapping)
    )


def detect_encoded_traversal(
    web: DataFrame, markers: Sequence[str] = TRAVERSAL_MARKERS
) -> DataFrame:
    """Return requests with a traversal marker in the fully percent-decoded URL but not in the raw URL."""
    candidates = web.filter(
        http.has_printable_escape() & ~http.is_traversal("url", markers)
    )
    decoded = evaluate_once(
        candidates.select("id", "ip", "timestamp", "url", "status"),
        decoded=http.url_decode_fully(),
    )
    return (
        decoded.withColumns(
            {"decoded_url": col("decoded.text"), "rounds": col("decoded.layers")}
        )
        .drop("decoded")
        .filter(http.is_traversal("decoded_url", markers))
    )


def traversal_targets(
    web: DataFrame, markers: Sequence[str] = TRAVERSAL_MARKERS
) -> DataFrame:
    """Aggregate traversal probes by target file, including how many received a successful response."""
    return (
        web.filter(http.is_traversal("url", markers))
        .groupBy(http.traversal_target().alias("target"))
        .agg(
            count("*").alias("requests"),
            count_distinct("ip").alias("attackers"),
            count_if(http.is_success_status()).alias("served"),
            sum_if(http.is_success_status(), "bytes").alias("bytes_served"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
