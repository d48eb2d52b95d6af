"""Tests for threat hunting in raw logs: single-log runs and user agent profiles. All log lines are synthetic."""

import logging
from datetime import datetime

import pytest

from tests.rows import (
    accepted_password_message,
    access_line,
    failed_password_message,
    with_row_ids,
    sshd_line,
    collect_sorted,
    write_log,
    write_tables,
)
from vigilog.operators.web.queries import user_agent_profiles
from vigilog.plans.stages import StageFailed, run_detection_pipeline
from vigilog.schemas import ACCESS

TEN = datetime(2026, 3, 3, 10)
ELEVEN = datetime(2026, 3, 3, 11)


def test_auth_log_alone_produces_complete_findings(workspace, tmp_path, caplog):
    caplog.set_level(logging.INFO, "vigilog")
    lines = [sshd_line(failed_password_message('k"im', "a"))] * 6 + [
        sshd_line(accepted_password_message("lee", "a"))
    ]
    findings_df = run_detection_pipeline(
        workspace, auth_paths=write_log(tmp_path / "auth.log", lines)
    )

    columns = (
        "detection",
        "failed_attempts",
        "attack_end",
        "targeted_users",
        "failed_count",
        "target_user",
        "bytes",
    )
    assert collect_sorted(findings_df, *columns) == [
        ("brute_force_compromises", None, None, None, 6, "lee", None),
        ("brute_force_sources", 6, TEN, 'k"im', None, None, None),
    ]
    assert workspace.table(ACCESS).exists() and workspace.events(ACCESS).isEmpty()
    assert (
        "No access log was given" in caplog.text
        and "busiest_hours: nothing found" in caplog.text
    )


def test_missing_log_file_raises_stage_error(workspace, tmp_path):
    with pytest.raises(StageFailed) as exc_info:
        run_detection_pipeline(
            workspace,
            write_log(tmp_path / "access.log", [access_line()]),
            str(tmp_path / "absent.log"),
        )
    assert isinstance(exc_info.value.__cause__, FileNotFoundError)


def test_user_agents_are_grouped_verbatim_and_malformed_ones_as_empty(spark, tmp_path):
    lines = [
        access_line("a", url="/../x", tail='404 - "" "curl/8" "forwarded"'),
        access_line("a", url="/../x", tail='399 1 "http://x/" "curl/8"'),
        access_line("b", "03/Mar/2026:11:00:00 +0100", tail='400 1 "-" "curl/8"'),
        access_line("b", "30/Feb/2026:11:00:00 +0100", tail='200 1 "-" "curl/8"'),
        access_line(tail='200 1 "-" " Curl/8"'),
        access_line(tail='200 1 "-" "-"'),
        *(
            access_line(tail=tail)
            for tail in ("200 1", '200 1 "-" "cut', '200 1kB "-" "x"', '200 1 "-" ""')
        ),
    ]
    data_dir = write_tables(
        tmp_path, {"access_lines": with_row_ids(("web.log", line) for line in lines)}
    )
    assert collect_sorted(user_agent_profiles(spark, data_dir)) == [
        ("", 4, 1, 0, 0, 0, TEN, TEN),
        (" Curl/8", 1, 1, 0, 0, 0, TEN, TEN),
        ("-", 1, 1, 0, 0, 0, TEN, TEN),
        ("curl/8", 3, 2, 2, 2, 1, TEN, ELEVEN),
    ]
