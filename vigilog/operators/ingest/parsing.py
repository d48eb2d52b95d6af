"""Parsers for web access logs and sshd logs.

Every parser takes a DataFrame with a `line` column and passes its other columns through. No parser shuffles, so
they all support streaming DataFrames too. Unmatched lines are dropped unless `keep_skipped` is set, in which
case they are kept with null event fields.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from vigilog.functions import sshd
from vigilog.functions.text import extract_groups, strip
from vigilog.functions.times import parse_timestamp_parts, offset_minutes
from vigilog.operators.frames import evaluate_once
from vigilog.operators.ingest.validation import nullify_unless_rejected
from vigilog.schemas import (
    ACCESS,
    DEFAULT_YEAR,
    FAILED_LOGIN,
    LOOPBACK_ADDRESS,
    SESSION_CLOSED,
    SESSION_OPENED,
    SUCCESSFUL_LOGIN,
    UNKNOWN_USER,
    LogKind,
)

# Matches the start of a line in the common or combined access log format. A malformed timestamp still matches,
# with empty capture groups, so that the line is quarantined rather than skipped.
_ACCESS_TIME_PATTERN = (
    r"([0-9]{1,2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})"
    r" (Z|[+-](?:[01][0-9]|2[0-3]):?[0-5][0-9])"
)
_ACCESS_LINE_PATTERN = rf'(\S++) \S++ \S++ \[(?:{_ACCESS_TIME_PATTERN}|[^\]]++)\] "(\S++) (\S++) [^"]++" ([0-9]{{3}}) ([0-9]+|-)'
_ACCESS_GROUPS = "ip day month year clock offset method url status bytes".split()

# Additional fields in the combined format: the referrer and user agent, either of which may be empty.
_USER_AGENT_PATTERN = r'(?: "[^"]*+" "([^"]*+)")?'

# A classic syslog line written by the SSH daemon.
_SSHD_LINE_PATTERN = r"([\p{L}0-9_]{3})\s++([0-9]++)\s++([0-9]{2}:[0-9]{2}:[0-9]{2})\s++(\S++)\s++sshd\[([0-9]++)\]:\s++(.*\S)"
_SSHD_GROUPS = "month day clock host pid message".split()


def _extract_groups(
    lines: DataFrame, pattern: str, group_names: list[str], keep_skipped: bool
) -> tuple[DataFrame, dict]:
    """Match each line once, ignoring leading whitespace. Return lines with a `_groups` array and its items by name."""
    matched = evaluate_once(
        lines, _groups=extract_groups(col("line"), rf"\s*+{pattern}", len(group_names))
    )
    is_match = col("_groups")[0] != ""
    if keep_skipped:
        matched = matched.withColumn("_groups", when(is_match, col("_groups")))
    else:
        matched = matched.filter(is_match)
    return matched, {
        name: col("_groups")[index] for index, name in enumerate(group_names)
    }


def parse_access_log(
    lines: DataFrame,
    to_utc: bool = False,
    keep_skipped: bool = False,
    with_agent: bool = False,
) -> DataFrame:
    """Add ip, timestamp, offset_minutes, method, url, status and bytes, leaving the last two as strings.

    `timestamp` is the host's local time, or UTC if `to_utc` is set. `with_agent` adds the raw `user_agent`,
    which is empty if the field is missing or truncated.
    """
    pattern, extra_groups = (
        (_ACCESS_LINE_PATTERN + _USER_AGENT_PATTERN, ["user_agent"])
        if with_agent
        else (_ACCESS_LINE_PATTERN, [])
    )
    matched, groups = _extract_groups(
        lines, pattern, _ACCESS_GROUPS + extra_groups, keep_skipped
    )
    local_time = parse_timestamp_parts(
        groups["year"], groups["month"], groups["day"], groups["clock"]
    )
    offset = offset_minutes(groups["offset"])
    fields = {
        "ip": groups["ip"],
        "timestamp": (
            local_time - offset.cast("interval minute") if to_utc else local_time
        ),
        "offset_minutes": offset,
        **{
            name: groups[name]
            for name in ("method", "url", "status", "bytes", *extra_groups)
        },
    }
    return matched.withColumns(fields).drop("_groups")


def clean_web_logs(parsed: DataFrame) -> DataFrame:
    """Cast status and bytes (`-` becomes 0) to integers, and add a `reject_reason` for an invalid timestamp or size."""
    response_bytes = when(col("bytes") == "-", 0).otherwise(
        col("bytes").try_cast("bigint")
    )
    typed = parsed.withColumns(
        {"status": col("status").try_cast("int"), "bytes": response_bytes}
    )
    reason = when(isnull("timestamp"), "invalid timestamp").when(
        isnull("bytes"), "invalid bytes"
    )
    return typed.withColumn("reject_reason", reason)


def parse_sshd_envelope(
    lines: DataFrame, year: int = DEFAULT_YEAR, keep_skipped: bool = False
) -> DataFrame:
    """Add timestamp, host, pid and message to sshd log lines. Invalid timestamps become null."""
    matched, groups = _extract_groups(
        lines, _SSHD_LINE_PATTERN, _SSHD_GROUPS, keep_skipped
    )
    fields = {
        "timestamp": parse_timestamp_parts(
            lit(f"{year:04d}"), groups["month"], groups["day"], groups["clock"]
        ),
        **{name: groups[name] for name in ("host", "pid", "message")},
    }
    return matched.withColumns(fields).drop("_groups")


def classify_auth_events(envelopes: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Add source_ip, action and target_user to password authentication and session messages.

    If a line contains several concatenated messages, precedence is: session closed, session opened, success, failure.
    Session messages contain no IP, so their source_ip is null unless the line also contains a password message.
    """
    extracted = evaluate_once(
        envelopes,
        _closed=sshd.extract_message("message", sshd.CLOSED_SESSION),
        _opened=sshd.extract_message("message", sshd.OPENED_SESSION),
        _accepted=sshd.extract_message("message", sshd.ACCEPTED_PASSWORD),
        _failed=sshd.extract_message("message", sshd.FAILED_PASSWORD),
    )
    action = (
        when(isnotnull("_closed"), SESSION_CLOSED)
        .when(isnotnull("_opened"), SESSION_OPENED)
        .when(isnotnull("_accepted"), SUCCESSFUL_LOGIN)
        .when(isnotnull("_failed"), FAILED_LOGIN)
    )
    columns_by_precedence = ["_closed", "_opened", "_accepted", "_failed"]
    fields = {
        "source_ip": sshd.extract_address(coalesce("_accepted", "_failed")),
        "action": action,
        "target_user": sshd.extract_user(coalesce(*columns_by_precedence)),
    }
    events = extracted.withColumns(fields).drop(*columns_by_precedence)
    return events if keep_skipped else events.filter(isnotnull("action"))


def clean_auth_logs(parsed: DataFrame) -> DataFrame:
    """Fill null source_ip and target_user with defaults, and add a `reject_reason` for an invalid timestamp."""
    filled = parsed.fillna({"source_ip": LOOPBACK_ADDRESS, "target_user": UNKNOWN_USER})
    return filled.withColumn(
        "reject_reason", when(isnull("timestamp"), "invalid timestamp")
    )


def parse_events(
    lines: DataFrame,
    kind: LogKind,
    year: int = DEFAULT_YEAR,
    keep_skipped: bool = False,
) -> DataFrame:
    """Parse and clean access or auth log lines, adding the event fields and a `reject_reason`."""
    if kind is ACCESS:
        return clean_web_logs(parse_access_log(lines, keep_skipped=keep_skipped))
    return clean_auth_logs(
        classify_auth_events(
            parse_sshd_envelope(lines, year, keep_skipped), keep_skipped
        )
    )


def validate_lines(
    lines: DataFrame, kind: LogKind, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Run `parse_events` and select the columns to persist. Only rejected events keep their raw `line`."""
    parsed = parse_events(lines, kind, year).select(
        *lines.columns, *kind.fields, "reject_reason"
    )
    return nullify_unless_rejected(parsed, "line")


def with_ingest_status(
    lines: DataFrame, kind: LogKind, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return every line with its event fields and ingest status (`fate`): blank, skipped, quarantined or kept."""
    ingest_status = (
        when(
            isnull(kind.category),
            when(strip("line") == "", "blank").otherwise("skipped"),
        )
        .when(isnotnull("reject_reason"), "quarantined")
        .otherwise("kept")
    )
    return parse_events(lines, kind, year, keep_skipped=True).withColumn(
        "fate", ingest_status
    )
