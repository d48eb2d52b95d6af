"""Tests that the sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import connect_duckdb
from tests.rows import request, table, values
from vigilog.operators.sketches import queries
from vigilog.operators.sketches.estimates import (
    ClientSketches,
    approx_response_size_percentiles,
    find_heavy_hitters,
)
from vigilog.operators.sketches.known_addresses import AddressBloomFilter


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_unique_clients(spark, data_dir):
    exact = {
        (grain, start): counts
        for grain, start, *counts in fetch_sql_rows(
            data_dir, queries.EXACT_UNIQUE_CLIENTS_SQL
        )
    }
    actual = values(queries.approx_unique_clients(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for grain, start, request_count, client_count in actual:
        assert request_count == exact[grain, start][0]
        assert client_count == pytest.approx(exact[grain, start][1], rel=0.03, abs=1)


def test_late_arriving_requests_merge_into_hourly_sketch(spark, tmp_path):
    sketches = ClientSketches(spark, str(tmp_path))
    for client_ips in ("ab", "bc"):
        sketches.add(table(spark, "web_logs", map(request, client_ips)))
    assert values(sketches.unique_clients(), "requests", "approx_ips") == [(4, 3)] * 4


def test_heavy_hitters(spark, data_dir):
    exact = fetch_sql_rows(data_dir, queries.EXACT_HEAVY_HITTERS_SQL)
    assert sorted(values(queries.approx_heavy_hitters(spark, data_dir))) == sorted(
        exact
    )


def test_heavy_hitter_at_exact_threshold_is_found_among_unique_values(spark):
    items_df = spark.range(0, 70_000, numPartitions=7).selectExpr(
        "if(id % 100 = 0, -1, id) AS x"
    )
    assert values(find_heavy_hitters(items_df, "x")) == [(-1, 700, 70_000)]


def test_response_size_percentiles(spark, data_dir):
    exact = {
        row[:2]: row[2]
        for row in fetch_sql_rows(data_dir, queries.SORTED_RESPONSE_SIZES_SQL)
    }
    actual = values(queries.approx_response_size_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(exact)
    for day, status_class, request_count, *estimates, max_size in actual:
        sizes = exact[day, status_class]
        assert (request_count, max_size) == (len(sizes), sizes[-1])
        assert estimates == sorted(estimates) and set(estimates) <= set(sizes)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert bisect_left(sizes, estimate) <= (quantile + 0.005) * request_count
            assert bisect_right(sizes, estimate) >= (quantile - 0.005) * request_count


def test_percentiles_preserve_sizes_beyond_double_precision(spark):
    sizes = [7] * 20 + [2**53 + 1] * 50 + [2**60 + 1] * 27 + [2**60 + 3] * 3
    result_df = approx_response_size_percentiles(
        table(spark, "web_logs", [request(size=size) for size in sizes])
    )
    assert values(result_df, "p50_bytes", "p95_bytes", "p99_bytes") == [
        (2**53 + 1, 2**60 + 1, 2**60 + 3)
    ]


def test_seen_before(spark, data_dir):
    exact = sorted(fetch_sql_rows(data_dir, queries.EXACT_SEEN_BEFORE_SQL))
    actual = sorted(values(queries.approx_seen_before(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert all(row[3] for row, exact_row in zip(actual, exact) if exact_row[3])
    false_positive_flags = [
        row[3] for row, exact_row in zip(actual, exact) if not exact_row[3]
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_persisted_bloom_filter_has_low_false_positive_rate(spark, tmp_path):
    clients_df = spark.range(100_000).selectExpr(
        "id", "string(id) AS ip", "string(id) AS source_ip", "id AS timestamp"
    )
    web_df = clients_df.filter("id < 30000")
    auth_df = clients_df.filter("id BETWEEN 20000 AND 49999")
    AddressBloomFilter(spark, str(tmp_path)).rebuild(web_df, auth_df)
    matched_df = (
        AddressBloomFilter(spark, str(tmp_path))
        .screen(clients_df)
        .filter("seen_before")
    )
    assert matched_df.filter("first_seen < 50000").count() == 50_000
    assert matched_df.filter("first_seen >= 50000").count() < 500
    assert (
        sum(part_file.stat().st_size for part_file in tmp_path.rglob("part-*"))
        < 4 * 50_000
    )
