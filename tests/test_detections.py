"""Boundary tests for the detections, with hand-computed expected results."""

from tests.rows import (
    timestamp_at,
    auth_event,
    failed_login,
    failed_logins,
    auth_lines_df,
    request,
    sshd_line,
    successful_login,
    table,
    collect_sorted,
    values,
)
from vigilog.operators.ingest.quality import find_log_gaps
from vigilog.operators.ssh import activity, attack_patterns, brute_force, response
from vigilog.operators.web import clients, traffic, traversal

HOUR, DAY = 3600, 86400


def test_brute_force_threshold_is_six_failures_over_any_time_span(spark):
    rows = failed_logins("five", range(5)) + failed_logins("nameless", range(7), None)
    rows += [
        failed_login("six", n * DAY, user)
        for n, user in enumerate(["b", "a", "B", None, "b", "a"])
    ]
    assert values(brute_force.brute_force_sources(table(spark, "auth_logs", rows))) == [
        ("nameless", 7, timestamp_at(0), timestamp_at(6), None),
        ("six", 6, timestamp_at(0), timestamp_at(5 * DAY), "B,a,b"),
    ]


def test_compromises_include_every_success_at_or_after_first_failure(spark):
    rows = (
        failed_logins("guesser", range(10, 16))
        + failed_logins("typist", range(5))
        + [successful_login("typist", 9)]
    )
    rows += [
        successful_login("guesser", 9),
        successful_login("guesser", 10, None),
        *[successful_login("guesser", 30 * DAY)] * 2,
    ]
    result_df = brute_force.brute_force_compromises(table(spark, "auth_logs", rows))
    assert values(result_df, "success_time", "target_user") == [
        (timestamp_at(10), None),
        *[(timestamp_at(30 * DAY), "kim")] * 2,
    ]


def test_burst_window_is_under_one_minute_and_can_span_midnight(spark):
    rows = failed_logins("fast", [DAY - 30] * 5 + [DAY + 29]) + failed_logins(
        "slow", [0] * 5 + [60]
    )
    result_df = brute_force.detect_brute_force_bursts(table(spark, "auth_logs", rows))
    assert values(result_df) == [
        ("fast", 6, timestamp_at(DAY + 29), timestamp_at(DAY + 29), 6)
    ]


def test_failure_streak_ends_at_first_success_and_includes_same_second_failures(spark):
    rows = [
        successful_login("a", 5),
        successful_login("a", 5, "lee"),
        *failed_logins("a", range(5)),
        failed_login("a", 5, "kim"),
    ]
    rows += [*failed_logins("a", range(6, 11)), successful_login("a", 11)]
    result_df = brute_force.detect_success_after_failure_streak(
        table(spark, "auth_logs", rows)
    )
    assert values(result_df) == [
        (1, "a", timestamp_at(5), "kim", 6, timestamp_at(0), 1)
    ]


def test_only_strict_ipv4_addresses_roll_up_to_subnets(spark):
    rows = failed_logins("10.1.2.3", range(6)) + [
        failed_login(ip) for ip in ("10.1.9.0", "10.01.2.3", "10.1.2.256", "::1")
    ]
    assert collect_sorted(
        attack_patterns.roll_up_subnet_failures(table(spark, "auth_logs", rows))
    ) == [
        ("10.0.0.0/8", 8, 7, 2, 1),
        ("10.1.0.0/16", 16, 7, 2, 1),
        ("10.1.2.0/24", 24, 6, 1, 1),
        ("10.1.9.0/24", 24, 1, 1, 0),
        ("all", None, 10, 5, 1),
        ("other", None, 3, 3, 0),
    ]


def test_subnet_is_blocked_only_if_it_has_no_known_users(spark):
    attacker_ips = [
        f"10.0.{subnet}.{host}" for subnet in (1, 2, 3) for host in (1, 2, 3)
    ]
    logins = [
        successful_login("10.0.2.9", user="guest"),
        successful_login("10.0.1.1", user="root"),
    ]
    logins += [
        successful_login("proxy"),
        successful_login("proxy"),
        successful_login("proxy", user="lee"),
        successful_login("home"),
    ]
    auth_df = table(
        spark,
        "auth_logs",
        [failed_login(ip) for ip in [*attacker_ips, "proxy", "home"]] * 6 + logins,
    )
    directory_df = table(
        spark,
        "employee_directory",
        [("kim", "10.0.3.3", "Kim", "Ops"), ("lee", "desk", "Lee", "Ops")],
    )
    blocks_df = response.propose_blocks(auth_df, directory_df)
    assert collect_sorted(
        blocks_df, "block", "decision", "guessing_sources", "listed_users"
    ) == [
        ("10.0.1.0/24", "block", 3, 0),
        *((ip, "block", 1, 0) for ip in attacker_ips[3:-1]),
        ("10.0.3.3", "review", 1, 1),
        ("home", "review", 1, 1),
        ("proxy", "review", 1, 2),
    ]


def test_session_is_attributed_to_latest_login_within_preceding_minute(spark):
    rows = [
        successful_login("early", 0),
        successful_login("low id", 10),
        successful_login("high id", 10),
    ]
    rows += [
        auth_event("Session Opened", "127.0.0.1", second, "kim(uid=7)")
        for second in (9, 70, 71)
    ]
    result_df = activity.attribute_session_sources(table(spark, "auth_logs", rows))
    assert collect_sorted(result_df, "id", "client_ip", "lag_seconds") == [
        (4, "early", 9),
        (5, "high id", 60),
        (6, None, None),
    ]


def test_reused_pid_leaves_earlier_session_open(spark):
    def session_line(time: str, action: str) -> str:
        return sshd_line(
            f"pam_unix(sshd:session): session {action} for user kim",
            f"Mar  8 {time} gw sshd[7]:",
        )

    lines_df = auth_lines_df(
        spark,
        session_line("03:00:00", "closed"),
        session_line("00:00:00", "opened"),
        *[session_line("01:00:00", "opened")] * 2,
    )
    assert collect_sorted(
        activity.build_ssh_sessions(lines_df), "opened_at", "duration_seconds"
    ) == [(timestamp_at(0), None), (timestamp_at(HOUR), 7200)]


def test_traversal_matching_ignores_only_ascii_case_and_does_not_decode_urls(spark):
    matching_urls = ["/a/../b", "/ETC/hosts", "/x/win.ini", "/reboot.ini", "/v1..2"]
    non_matching_urls = [
        "/%2e%2e%2fx",
        "/etc",
        "/darwin.ini",
        "/bootxini",
        "/boot.in\u0130",
    ]
    web_df = table(
        spark,
        "web_logs",
        [
            request(second=-n, url=url)
            for n, url in enumerate(matching_urls + non_matching_urls)
        ],
    )
    assert (
        values(traversal.path_traversal_requests(web_df), "url") == matching_urls[::-1]
    )
    assert values(traversal.path_traversal_requests(web_df, ["%2E%2e"]), "url") == [
        "/%2e%2e%2fx"
    ]


def test_encoded_traversal_decodes_any_depth_and_preserves_other_characters(spark):
    deeply_encoded_url = "/.%" + "25" * 300 + "2e"
    web_df = table(
        spark,
        "web_logs",
        [
            request(url=url)
            for url in ("/a+%2E%2e%zz%c3%a9%", deeply_encoded_url, "/..%2e", "/%41")
        ],
    )
    result_df = traversal.detect_encoded_traversal(web_df)
    assert collect_sorted(result_df, "id", "decoded_url", "rounds") == [
        (1, "/a+..%zz%c3%a9%", 1),
        (2, "/..", 301),
    ]


def test_timeline_counts_status_400_and_above_as_errors_and_omits_empty_hours(spark):
    rows = [request(second=2 * HOUR - 1, status=399), request(second=4 * HOUR)]
    rows += [request(second=2 * HOUR, status=400)] * 2
    assert values(traffic.traffic_timeline(table(spark, "web_logs", rows))) == [
        ("2026-03-08 01:00:00", 1, 1, 0),
        ("2026-03-08 02:00:00", 2, 1, 2),
        ("2026-03-08 04:00:00", 1, 1, 0),
    ]


def test_busiest_hours_break_ties_by_earliest_hour(spark):
    web_df = table(
        spark,
        "web_logs",
        [request(second=hour * HOUR) for hour in (6, 6, 5, 4, 3, 2, 1)],
    )
    assert values(traffic.busiest_hours(web_df), "hour_bucket") == [
        str(timestamp_at(hour * HOUR)) for hour in (6, 1, 2, 3, 4)
    ]


def test_spike_must_exceed_three_standard_deviations(spark):
    def collect_spikes(last_hour_requests: int) -> list:
        # Alternating hourly counts of 2 and 0 give a baseline with mean 1 and standard deviation 1.
        rows = [request(second=hour * HOUR) for hour in range(0, 24, 2)] * 2
        rows += [request(f"ip{n % 4}", 24 * HOUR) for n in range(last_hour_requests)]
        return values(traffic.detect_traffic_spikes(table(spark, "web_logs", rows)))

    assert collect_spikes(4) == []
    assert collect_spikes(6) == [(timestamp_at(DAY), 6, 1.0, 1.0, "ip0", 2)]


def test_sessionization_splits_visits_only_on_gaps_over_thirty_minutes(spark):
    web_df = table(
        spark,
        "web_logs",
        [
            request(second=s, url=f"/{n}")
            for n, s in enumerate([1800, 0, 0, 3600, 5401])
        ],
    )
    assert collect_sorted(
        traffic.sessionize_web_visits(web_df),
        "visit_start",
        "visit_end",
        "entry_url",
        "requests",
    ) == [
        (timestamp_at(0), timestamp_at(3600), "/1", 4),
        (timestamp_at(5401), timestamp_at(5401), "/4", 1),
    ]


def test_beaconing_excludes_gap_variation_of_exactly_ten_percent(spark):
    rows = [request("steady", 10 * n) for n in range(12)] * 2 + [
        request("brief", 10 * n) for n in range(11)
    ] * 2
    rows += [request("borderline", 10 * n - n % 2) for n in range(13)]
    result_df = clients.detect_beaconing_clients(table(spark, "web_logs", rows))
    assert values(result_df, "ip", "calls", "mean_gap_seconds", "gap_variation") == [
        ("steady", 12, 10.0, 0.0)
    ]


def test_log_gap_must_exceed_fifteen_minutes_and_can_span_days(spark):
    web_df = table(
        spark,
        "web_logs",
        [request(second=second) for second in (0, 900, 1801, 3 * DAY)],
    )
    expected = [
        ("a", timestamp_at(900), timestamp_at(1801), 901),
        ("a", timestamp_at(1801), timestamp_at(3 * DAY), 3 * DAY - 1801),
    ]
    assert collect_sorted(find_log_gaps(web_df, per="ip")) == expected


def test_password_spraying_requires_ten_accounts_and_at_most_two_attempts_each(spark):
    rows = [
        failed_login(ip, user=f"user{n}")
        for ip in ("sprayer", "insistent")
        for n in range(10)
    ] * 2
    rows += [
        failed_login("insistent", user="user0"),
        failed_login("sprayer", user=None),
        successful_login("sprayer", DAY - 1, "other"),
    ]
    rows += [failed_login("slow", n // 9 * DAY, f"user{n}") for n in range(10)]
    result_df = attack_patterns.detect_password_spraying(
        table(spark, "auth_logs", rows)
    )
    assert values(result_df) == [("sprayer", timestamp_at(0).date(), 10, 20, 1)]


def test_distributed_attack_counts_sources_below_overall_brute_force_threshold(spark):
    rows = [failed_login(f"ip{n}", user="kim") for n in range(6)] + failed_logins(
        "ip0", [DAY] * 5, None
    )
    rows += [failed_login(f"ip{n}", n // 5 * HOUR, "lee") for n in range(6)]
    result_df = attack_patterns.detect_distributed_account_attacks(
        table(spark, "auth_logs", rows)
    )
    assert values(result_df) == [("kim", timestamp_at(0), 6, 6, 5)]


def test_login_ips_first_seen_in_same_second_do_not_count_as_prior_history(spark):
    rows = [
        successful_login("a"),
        successful_login("b"),
        successful_login("c", 10),
        successful_login("c", 20),
        *failed_logins("c", [9, 10, 11], None),
    ]
    assert values(
        activity.find_new_login_addresses(table(spark, "auth_logs", rows))
    ) == [("kim", "c", timestamp_at(10), 2, 2, 2)]


def test_scanner_requires_distinct_paths_and_fifty_percent_error_rate(spark):
    rows = [
        request(ip, url=f"/{n}", status=404)
        for ip in ("scanner", "crawler")
        for n in range(10)
    ]
    rows += [request("scanner", url="/0?x")] * 10 + [request("crawler")] * 11
    rows += [request("retrier", url=f"/gone?{n}", status=404) for n in range(10)]
    assert values(clients.detect_web_scanners(table(spark, "web_logs", rows))) == [
        ("scanner", timestamp_at(0), 20, 10, 10, 1)
    ]


def test_top_talkers_break_ties_by_ip_and_have_null_share_when_total_is_zero(spark):
    rows = [
        request("b", size=2),
        request("a", size=2),
        request("c", size=4),
        request("a", DAY, size=0),
    ]
    result_df = traffic.top_talkers_daily(table(spark, "web_logs", rows), k=2).orderBy(
        "event_date", "place"
    )
    assert values(result_df, "place", "ip", "byte_share") == [
        (1, "c", 0.5),
        (2, "a", 0.25),
        (1, "a", None),
    ]
