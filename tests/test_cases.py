"""Tests for merging findings into cases. All IP addresses, accounts and requests are synthetic."""

import random

from tests.rows import (
    timestamp_at,
    failed_logins,
    sort_rows,
    request,
    successful_login,
    table,
    collect_sorted,
)
from vigilog.operators.investigation.cases import assign_cases
from vigilog.plans.cases import write_cases
from vigilog.schemas import ACCESS, AUTH


def run_write_cases(workspace, requests=(), auth_events=(), staff=()):
    spark = workspace.spark
    log_dfs = {
        ACCESS: table(spark, "web_logs", requests),
        AUTH: table(spark, "auth_logs", auth_events),
    }
    directory_df = table(
        spark,
        "employee_directory",
        [(f"user{n}", ip, "Name", "Ops") for n, ip in enumerate(staff)],
    )
    return write_cases(workspace, log_dfs.get, directory_df)


def test_findings_merge_only_when_gap_is_at_most_one_hour(workspace):
    probes = [request("a", second, "/../x") for second in (10, 10, 3610, 7211)] + [
        request("A", 20, "/../x")
    ]
    assert collect_sorted(
        run_write_cases(workspace, probes), "ip", "case_start", "case_end", "findings"
    ) == [
        ("A", timestamp_at(20), timestamp_at(20), 1),
        ("a", timestamp_at(10), timestamp_at(3610), 3),
        ("a", timestamp_at(7211), timestamp_at(7211), 1),
    ]
    assert collect_sorted(
        workspace.case_findings().read(), "event_id", "case_start"
    ) == [
        (1, timestamp_at(10)),
        (2, timestamp_at(10)),
        (3, timestamp_at(10)),
        (4, timestamp_at(7211)),
        (5, timestamp_at(20)),
    ]

    assert (
        run_write_cases(workspace).isEmpty()
        and workspace.case_findings().read().isEmpty()
    )


def test_long_attack_merges_all_six_detections_into_one_case(
    workspace, as_on_a_cluster
):
    logins = [
        successful_login("a", 9000),
        successful_login("a", 9001),
        successful_login("a", 9002, "lee"),
        successful_login("a", 9003, None),
    ]
    requests = [
        request("a", 20000, "/../x"),
        request("a", 30000, "/%2e%2e/x"),
        *(request("a", 50000 + n, "/login", 401, method="POST") for n in range(6)),
        *(request("a", 54000 + 3000, f"/missing{n}", 404) for n in range(10)),
        request("b", 0, "/../x"),
    ]
    cases_df = run_write_cases(
        workspace,
        requests,
        failed_logins("a", [0, 1, 2, 3, 4, 50400]) + logins,
        staff=["a", "a"],
    )
    expected_detections = (
        "brute_force_compromises,brute_force_sources,encoded_traversal_requests,"
        "path_traversal_requests,web_login_guessing,web_scanners"
    )
    assert collect_sorted(cases_df) == [
        (
            "a",
            timestamp_at(0),
            timestamp_at(54000 + 3599),
            9,
            expected_detections,
            2,
            True,
        ),
        ("b", timestamp_at(0), timestamp_at(0), 1, "path_traversal_requests", 0, False),
    ]


def test_cases_match_connected_components_of_linked_findings(spark, as_on_a_cluster):
    rng = random.Random(1)
    starts = [rng.randrange(-2000, 2000) for _ in range(300)]
    intervals = [
        (rng.choice("aab"), start, start + rng.choice([0, 0, 0, 5, 90]))
        for start in starts
    ]
    findings_df = spark.createDataFrame(
        [(ip, timestamp_at(start), timestamp_at(end)) for ip, start, end in intervals],
        "ip string, finding_start timestamp_ntz, finding_end timestamp_ntz",
    )

    def find_case_start(ip: str, start: int, gap: int) -> int:
        earliest_start = min(
            other_start
            for other_ip, other_start, other_end in intervals
            if other_ip == ip and other_end + gap >= start
        )
        return (
            start
            if earliest_start == start
            else find_case_start(ip, earliest_start, gap)
        )

    for gap in (0, 20):
        expected = sort_rows(
            (
                ip,
                timestamp_at(start),
                timestamp_at(end),
                timestamp_at(find_case_start(ip, start, gap)),
            )
            for ip, start, end in intervals
        )
        assert collect_sorted(assign_cases(findings_df, gap)) == expected
