"""Edge-case tests that run queries on small synthetic inputs and compare against hand-computed results."""

import pytest

from tests.rows import (
    accepted_password_message,
    access_line,
    timestamp_at,
    auth_event,
    failed_password_message,
    failed_login,
    failed_logins,
    with_row_ids,
    request,
    sshd_line,
    successful_login,
    collect_sorted,
    write_tables,
)
from vigilog.catalog import QUERIES

HOUR = 3600
EMPLOYEES = [
    ("kim", "old desk", "Kim", "Ops"),
    ("kim", "desk", "Kim", "Ops"),
    ("lee", "lab", "Lee", "ops"),
]


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(
        query_name: str, source_labels=(), **tables: list[tuple]
    ) -> list[tuple]:
        tables_with_ids = {name: with_row_ids(rows) for name, rows in tables.items()}
        return collect_sorted(
            QUERIES[query_name](
                spark,
                write_tables(
                    tmp_path, dict(tables_with_ids, source_labels=source_labels)
                ),
            )
        )

    return run_query


def auth_log_row(message: str, second: int = 0, pid: int = 1) -> tuple[str, str]:
    return "auth.log", sshd_line(
        message, f"{timestamp_at(second):%b %d %H:%M:%S} gw sshd[{pid}]:"
    )


def test_admin_account_attacks_treat_superseded_ip_as_unapproved(answer):
    auth_rows = [
        failed_login("old desk", 5),
        failed_login("old desk", 9, "admin"),
        failed_login("desk"),
        failed_login("x", user="Root"),
    ]
    auth_rows += [
        successful_login("old desk", 4, "root"),
        successful_login("old desk", 5, "admin"),
        successful_login("old desk", 6),
    ]
    actual = answer(
        "admin_account_attacks", auth_logs=auth_rows, employee_directory=EMPLOYEES
    )
    assert actual == [("old desk", 1, 1, timestamp_at(5), timestamp_at(9), 1)]


def test_verdict_changes_ignore_incomplete_directory_additions(answer):
    logins = [
        ("kim", "desk"),
        ("kim", "home"),
        ("kim", "home"),
        ("kim", "cafe"),
        ("new", "x"),
        ("lee", "lab"),
    ]
    assert answer(
        "audit_verdict_changes",
        system_log_lines=[
            ("system.log", accepted_password_message(*login).encode())
            for login in logins
        ],
        employee_directory=EMPLOYEES,
        directory_additions=[
            ("kim", "home", "Kim", "Ops"),
            ("new", "y", "New", "Ops"),
            ("lee", "z", " ", "ops"),
        ],
    ) == [
        ("kim", "desk", "APPROVED", "IP_MISMATCH", 1),
        ("kim", "home", "IP_MISMATCH", "APPROVED", 2),
        ("new", "x", "UNKNOWN_USER", "IP_MISMATCH", 1),
    ]


def test_compromised_accounts_exclude_logins_from_approved_ip(answer):
    auth_rows = [
        row for ip in ("desk", "a", "b") for row in failed_logins(ip, range(10, 16))
    ] + failed_logins("five", range(5))
    auth_rows += [
        successful_login("desk", 20),
        successful_login("b", 10),
        successful_login("a", 10),
        successful_login("a", 30),
        successful_login("a", 9, "lee"),
    ]
    actual = answer(
        "compromised_employee_accounts",
        auth_logs=[*auth_rows, successful_login("five", 50)],
        employee_directory=EMPLOYEES,
    )
    assert actual == [
        ("kim", "Kim", "Ops", 3, 2, timestamp_at(10), timestamp_at(30), "a")
    ]


def test_department_without_events_has_zero_counts(answer):
    auth_rows = [
        failed_login("desk", user="kim"),
        *failed_logins("x", [0, 0], "kim"),
        failed_login("x", user="KIM"),
        successful_login("old desk"),
    ]
    actual = answer(
        "department_exposure", auth_logs=auth_rows, employee_directory=EMPLOYEES
    )
    assert actual == [("Ops", 1, 1, 1, 2, 0, 1), ("ops", 1, 0, 0, 0, 0, 0)]


def test_stale_entries_ignore_failed_logins_from_approved_ip(answer):
    auth_rows = [
        failed_login("desk", user="kim"),
        successful_login("b", 1),
        successful_login("a", 2),
        successful_login("post", user="max"),
    ]
    actual = answer(
        "stale_directory_entries",
        auth_logs=auth_rows,
        employee_directory=[*EMPLOYEES, ("max", "post", "M", "Ops")],
    )
    assert actual == [
        ("kim", "desk", 2, timestamp_at(2), "a"),
        ("lee", "lab", 0, None, None),
    ]


def test_blind_spots_flag_alert_missed_due_to_unparsed_header(answer):
    unparsed_row = "auth.log", sshd_line(
        failed_password_message("root", "a"), "2026-03-03T10:00:00Z gw sshd[1]:"
    )
    lines = [auth_log_row(failed_password_message("root", "a"))] * 5 + [
        unparsed_row,
        auth_log_row(failed_password_message("root", "agreed")),
    ]
    lines.append(
        auth_log_row(failed_password_message("root", "b").removesuffix(" ssh2"))
    )
    assert answer("ingest_blind_spots", auth_lines=lines) == [
        ("a", 6, 5, True),
        ("b", 0, 1, False),
    ]


def test_late_arrival_hour_and_day_thresholds_are_exclusive(answer):
    event_times = [
        (3, "10:00:00"),
        (3, "10:00:00"),
        (3, "09:00:00"),
        (2, "10:00:00"),
        (2, "09:59:59"),
    ]
    lines = [
        ("a.log", access_line(time=f"0{day}/Mar/2026:{time_of_day} +0000"))
        for day, time_of_day in event_times
    ]
    actual = answer(
        "late_arrivals",
        access_lines=[*lines, ("b.log", lines[-1][1]), ("c.log", "noise")],
    )
    assert actual == [
        ("access", "a.log", 5, 3, 2, 1, 86401),
        ("access", "b.log", 1, 0, 0, 0, 0),
    ]


def test_duplicate_load_impact_flags_alerts_caused_by_duplicates(answer):
    auth_rows = (
        failed_logins("a", [0, 0, 1, 2, 3, 4], None)
        + failed_logins("b", [0, 0, 0, 1, 2, 3, 4, 5])
        + failed_logins("c", range(9))
    )
    assert answer("repeated_load_impact", auth_logs=auth_rows) == [
        ("a", 6, 5, 2, True),
        ("b", 8, 6, 3, False),
    ]


def test_required_fields_treat_whitespace_as_missing_only_in_directory(answer):
    assert answer(
        "check_required_fields",
        staged_web_rows=[
            (" ", "no time", "GET", "/", "x", "y"),
            ("", "t", "GET", "/", "200", None),
        ],
        staged_auth_rows=[("t", "a", "Failed Login", None, None)],
        directory_additions=[("kim", "\t", None, "Ops")],
    ) == [
        ("directory_additions", 1, False, "approved_ip,employee_name"),
        ("staged_auth_rows", 1, True, ""),
        ("staged_web_rows", 1, True, ""),
        ("staged_web_rows", 2, False, "ip,bytes"),
    ]


def test_table_counts_report_zero_for_empty_table(answer):
    assert answer("table_counts", web_logs=[request()] * 2) == [
        ("auth_logs", 0),
        ("web_logs", 2),
    ]


def test_traversal_targets_group_by_normalized_path_and_count_only_2xx_as_served(
    answer,
):
    web_rows = [
        request("a", 1, "/../..\\ETC/passwd", 299, 70),
        request("b", 2, "/etc/passwd", 300, 9),
    ]
    actual = answer(
        "traversal_targets",
        web_logs=[
            *web_rows,
            request(url="/a/../", status=199),
            request(url="/%2e%2e/x"),
        ],
    )
    assert actual == [
        ("", 1, 1, 0, 0, timestamp_at(0), timestamp_at(0)),
        ("etc/passwd", 2, 2, 1, 70, timestamp_at(1), timestamp_at(2)),
    ]


def test_web_login_guessing_is_counted_per_path(answer):
    def post_request(second: int, status: int, url: str = "/login") -> tuple:
        return request("a", second, url, status, method="POST")

    web_rows = [
        post_request(second, 401, f"/login?try={second}") for second in range(10, 16)
    ] + [post_request(0, 401, "/Login")] * 5
    web_rows += [
        request("a", 0, "/Login", 401),
        post_request(9, 200),
        post_request(10, 399),
        post_request(11, 400),
    ]
    assert answer("web_login_guessing", web_logs=web_rows) == [
        ("a", "/login", 6, timestamp_at(10), timestamp_at(15), 1, timestamp_at(10))
    ]


def test_source_profiles_ignore_session_events_and_null_usernames(answer):
    auth_rows = [
        failed_login("desk", 1, None),
        successful_login("desk", 2),
        auth_event("Session Opened", "desk", 99, "lee"),
    ]
    web_rows = [request("desk", 5, "/BOOT.INI", 400), request("w", 7, status=399)]
    actual = answer(
        "source_profiles",
        web_logs=web_rows,
        auth_logs=auth_rows,
        employee_directory=EMPLOYEES,
    )
    assert actual == [
        ("desk", 1, 1, 1, 1, 1, 1, timestamp_at(1), timestamp_at(5), 1),
        ("w", 1, 0, 0, 0, 0, 0, timestamp_at(7), timestamp_at(7), 0),
    ]


def test_timeline_orders_ssh_before_web_on_timestamp_ties(answer):
    web_rows = [request("a", 3, "/.."), request("a", 0), request("five", 0, "/..")]
    actual = answer(
        "cross_source_timeline",
        web_logs=web_rows,
        auth_logs=failed_logins("a", [3] * 6) + failed_logins("five", range(5)),
    )
    assert actual == [
        ("a", 1, "web", 2, timestamp_at(0), "GET", "/", None),
        ("a", 2, "auth", 1, timestamp_at(3), "Failed Login", "root", 3),
        *(
            (
                "a",
                row_id + 1,
                "auth",
                row_id,
                timestamp_at(3),
                "Failed Login",
                "root",
                0,
            )
            for row_id in range(2, 7)
        ),
        ("a", 8, "web", 1, timestamp_at(3), "GET", "/..", 0),
    ]


def test_concurrent_sessions_exclude_adjacent_and_unclosed_sessions(answer):
    sessions = [
        ("kim", 0, 10),
        ("kim", 9, 20),
        ("lee", 0, 10),
        ("lee", 10, 20),
        ("lee", 5, None),
    ]
    lines = [
        auth_log_row(
            f"pam_unix(sshd:session): session {action} for user {user}", second, pid
        )
        for pid, (user, *seconds) in enumerate(sessions)
        for action, second in zip(("opened", "closed"), seconds)
        if second is not None
    ]
    assert answer("concurrent_sessions", auth_lines=lines) == [
        ("kim", 2, timestamp_at(9))
    ]


def test_alert_threshold_is_exclusive(answer):
    auth_rows = (
        failed_logins("desk", range(3))
        + failed_logins("slow", range(5))
        + failed_logins("fast", range(6))
        + [failed_login("unrated")]
    )
    labels = [
        ("desk", False, False),
        ("slow", True, False),
        ("fast", True, False),
        ("absent", True, False),
    ]
    assert answer(
        "threshold_tradeoffs",
        source_labels=labels,
        auth_logs=auth_rows,
        employee_directory=EMPLOYEES,
    )[1:5] == [
        (2, 3, 1, 2 / 3, 1.0),
        (3, 2, 0, 1.0, 1.0),
        (5, 1, 0, 1.0, 0.5),
        (10, 0, 0, None, 0.0),
    ]


def test_compromise_evidence_returns_first_failure_and_first_login_at_or_after_it(
    answer,
):
    failure_message = failed_password_message("root", "a")
    login_message = accepted_password_message("kim", "a")
    lines = [
        auth_log_row(login_message, 9),
        auth_log_row(login_message, 30),
        auth_log_row(login_message, 10),
        *(auth_log_row(failure_message, 15 - n) for n in range(6)),
    ]
    assert answer(
        "break_in_evidence",
        auth_lines=lines
        + [auth_log_row(failed_password_message("root", "never-in"))] * 6,
    ) == [
        (
            "a",
            6,
            "first_failure",
            timestamp_at(10),
            9,
            *auth_log_row(failure_message, 10),
        ),
        ("a", 6, "first_login", timestamp_at(10), 3, *auth_log_row(login_message, 10)),
    ]


def test_incident_requires_five_server_errors_and_20_percent_error_rate_per_hour(
    answer,
):
    def make_hourly_requests(
        hour: int, error_count: int, other_count: int
    ) -> list[tuple]:
        return [
            request(f"ip{hour}", hour * HOUR, status=status)
            for status in [500] * error_count + [499] * other_count
        ]

    web_rows = (
        make_hourly_requests(0, 5, 20)
        + make_hourly_requests(1, 6, 0)
        + make_hourly_requests(2, 5, 21)
        + make_hourly_requests(3, 4, 0)
        + make_hourly_requests(4, 5, 0)
    )
    actual = answer("server_error_incidents", web_logs=web_rows)
    assert actual == [
        (timestamp_at(0), timestamp_at(2 * HOUR), 31, 11, 2),
        (timestamp_at(4 * HOUR), timestamp_at(5 * HOUR), 5, 5, 1),
    ]
