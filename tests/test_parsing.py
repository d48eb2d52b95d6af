"""Tests for the log line parsers. All lines, including the malformed ones, are synthetic."""

from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import (
    accepted_password_message,
    access_line,
    failed_password_message,
    auth_lines_df,
    sshd_line,
    table,
    values,
)
from vigilog.operators.audit.logins import extract_login_attempts
from vigilog.operators.ingest import parsing
from vigilog.schemas import ACCESS, AUTH
from vigilog.sources.text_logs import decode_lines

TEN_AM = datetime(2026, 3, 3, 10)
FAILED = failed_password_message("kim", "192.0.2.9")
ACCEPTED = accepted_password_message("lee", "192.0.2.8")
SESSION_OPENED_MESSAGE = (
    "pam_unix(sshd:session): session opened for user kim(uid=1000) by (uid=0)"
)
SESSION_CLOSED_MESSAGE = "pam_unix(sshd:session): session closed for user ann"

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def test_access_fields_are_extracted_verbatim(spark):
    line = (
        "\t"
        + access_line("2001:DB8::1", url="/a/../%2e?q=1", tail='404 0512 "-" "curl/8"')
        + "\xa0\r"
    )
    parsed_df = parsing.parse_access_log(auth_lines_df(spark, line))
    assert values(parsed_df, *ACCESS.fields) == [
        ("2001:DB8::1", TEN_AM, "GET", "/a/../%2e?q=1", "404", "0512")
    ]


@pytest.mark.parametrize(
    ("line", "fate", "time", "size"),
    [
        (access_line(), "kept", TEN_AM, 512),
        (access_line(tail="200 -"), "kept", TEN_AM, 0),
        (access_line(tail="200 5000000000"), "kept", TEN_AM, 5_000_000_000),
        (access_line(tail="200 12kB"), "kept", TEN_AM, 12),
        (access_line(time="3/mar/2026:10:0:0 +05:30"), "kept", TEN_AM, 512),
        (
            access_line(time="08/Mar/2026:02:30:00 Z"),
            "kept",
            datetime(2026, 3, 8, 2, 30),
            512,
        ),
        (access_line(tail=f"200 {2**63}"), "quarantined", TEN_AM, None),
        (access_line(time="31/Feb/2026:10:00:00 +0000"), "quarantined", None, 512),
        (access_line(time="03/Mar/2026:10:00:60 +0000"), "quarantined", None, 512),
        (access_line(time="03/Mar/0000:10:00:00 +0000"), "quarantined", None, 512),
        (access_line(time="03/Mar/2026:10:00:00 +0000 UTC"), "quarantined", None, 512),
        (access_line(time="03/Mar/2026:10:00:00"), "quarantined", None, 512),
        (access_line(tail="20 512"), "skipped", None, None),
        (access_line(tail="\u0662\u0660\u0660 512"), "skipped", None, None),
        ('192.0.2.7 - - [03/Mar/2026:10:00:00 +0000] "-" 400 0', "skipped", None, None),
        (" \xa0", "blank", None, None),
    ],
)
def test_access_line_ingest_status(spark, line, fate, time, size):
    assert values(
        parsing.with_ingest_status(auth_lines_df(spark, line), ACCESS),
        "fate",
        "timestamp",
        "bytes",
    ) == [(fate, time, size)]


@few_examples
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
            st.integers(-1439, 1439),
        ),
        min_size=20,
        max_size=40,
    )
)
def test_timestamps_are_converted_to_utc(spark, times_with_offsets):
    timestamps = [
        time.replace(microsecond=0, tzinfo=timezone(timedelta(minutes=offset)))
        for time, offset in times_with_offsets
    ]
    lines_df = auth_lines_df(
        spark,
        *(
            access_line(time=f"{timestamp:%d/%b/%Y:%H:%M:%S %z}")
            for timestamp in timestamps
        ),
    )
    expected = [
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        for timestamp in timestamps
    ]
    parsed_df = parsing.parse_access_log(lines_df, to_utc=True)
    assert values(parsed_df, "timestamp") == expected
    assert values(parsed_df, "offset_minutes") == [
        offset for _, offset in times_with_offsets
    ]


@pytest.mark.parametrize(
    ("line", "event", "outcomes"),
    [
        (sshd_line(FAILED), ("Failed Login", "kim", "192.0.2.9"), ["failed"]),
        (
            sshd_line(failed_password_message("invalid user guest", "::1")),
            ("Failed Login", "guest", "::1"),
            ["failed"],
        ),
        (
            sshd_line(failed_password_message("null", "::1")),
            ("Failed Login", "null", "::1"),
            ["failed"],
        ),
        (sshd_line(ACCEPTED), ("Successful Login", "lee", "192.0.2.8"), ["accepted"]),
        (
            sshd_line(SESSION_OPENED_MESSAGE),
            ("Session Opened", "kim(uid=1000)", None),
            [],
        ),
        (sshd_line(SESSION_CLOSED_MESSAGE), ("Session Closed", "ann", None), []),
        (
            sshd_line(f"{ACCEPTED} {FAILED}"),
            ("Successful Login", "lee", "192.0.2.8"),
            ["failed", "accepted"],
        ),
        (
            sshd_line(f"{SESSION_CLOSED_MESSAGE} {SESSION_OPENED_MESSAGE} {FAILED}"),
            ("Session Closed", "ann", "192.0.2.9"),
            ["failed"],
        ),
        (
            sshd_line(f"message repeated 3 times: [ {FAILED}]"),
            ("Failed Login", "kim", "192.0.2.9"),
            ["failed"],
        ),
        (
            sshd_line(FAILED.removesuffix(" ssh2")),
            ("Failed Login", "kim", "192.0.2.9"),
            [],
        ),
        (sshd_line(FAILED, "Mar  3 10:00:00 gw sshd-session[41]:"), None, ["failed"]),
        (sshd_line(FAILED, "2026-03-03T10:00:00Z gw sshd[41]:"), None, ["failed"]),
        (sshd_line(failed_password_message("invalid user ", "::1")), None, []),
        (sshd_line(failed_password_message("a\xa0b", "::1")), None, []),
        (sshd_line(ACCEPTED.replace("password", "publickey")), None, []),
    ],
)
def test_auth_line_classification_in_ingest_and_audit(spark, line, event, outcomes):
    events_df = parsing.classify_auth_events(
        parsing.parse_sshd_envelope(auth_lines_df(spark, line))
    )
    assert values(events_df, "action", "target_user", "source_ip") == (
        [event] if event else []
    )
    assert (
        values(extract_login_attempts(auth_lines_df(spark, line)), "outcome")
        == outcomes
    )


def test_session_events_default_to_loopback_address(spark):
    assert values(
        parsing.parse_events(
            auth_lines_df(spark, sshd_line(SESSION_CLOSED_MESSAGE)), AUTH
        ),
        "source_ip",
    ) == ["127.0.0.1"]


@pytest.mark.parametrize(
    ("year", "expected"),
    [(2026, ("quarantined", None)), (2024, ("kept", datetime(2024, 2, 29)))],
)
def test_leap_day_is_valid_only_in_leap_years(spark, year, expected):
    leap_day_df = auth_lines_df(spark, sshd_line(FAILED, "Feb 29 00:00:00 gw sshd[1]:"))
    assert values(
        parsing.with_ingest_status(leap_day_df, AUTH, year), "fate", "timestamp"
    ) == [expected]


def test_very_long_lines_are_not_truncated(spark):
    message = "x  " * 100_000 + FAILED
    assert values(
        parsing.parse_events(auth_lines_df(spark, sshd_line(message)), AUTH), "message"
    ) == [message]
    assert values(
        parsing.parse_events(
            auth_lines_df(spark, access_line(url="/" * 300_000)), ACCESS
        ),
        "url",
    ) == ["/" * 300_000]


_BYTE_FRAGMENTS = [
    bytes([byte])
    for byte in b"a \x00\x7f\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xed\xef\xf0\xf1\xf4\xf5\xff"
]
_BYTE_FRAGMENTS += [character.encode() for character in "é\ufffd\U0001f600"]


@few_examples
@given(
    st.lists(
        st.lists(st.sampled_from(_BYTE_FRAGMENTS), max_size=12).map(b"".join),
        min_size=100,
        max_size=150,
    )
)
def test_lenient_decoding_matches_python_errors_ignore(spark, raw_lines):
    decoded_df = decode_lines(
        table(spark, "system_log_lines", [("test.log", raw) for raw in raw_lines])
    )
    expected_lines = [raw.decode(errors="ignore") for raw in raw_lines]
    expected_dropped_bytes = [
        len(raw) - len(line.encode()) for raw, line in zip(raw_lines, expected_lines)
    ]
    assert values(decoded_df, "line", "dropped_bytes") == list(
        zip(expected_lines, expected_dropped_bytes)
    )
