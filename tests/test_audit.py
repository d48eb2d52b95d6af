"""File-based tests for the login audit and employee directory. All people and log lines are synthetic."""

from pathlib import Path

import pytest

from tests.rows import (
    accepted_password_message,
    failed_password_message,
    table,
    collect_sorted,
    values,
    write_log,
)
from vigilog.operators.audit.directory import build_approved_ip_history
from vigilog.plans.audit import Audit, append_directory, load_directory

DIRECTORY_CSV = """department,username,employee_name,approved_ip
Ops,kim,Kim Old,10.9.9.9
 Ops ,kim\t,"Kim, A",10.1.0.1
Sales,lee,Lee B,10.1.0.2
Sales,lee,cut short
,roamer,,
"""


@pytest.fixture
def directory(tmp_path) -> str:
    path = tmp_path / "directory.csv"
    path.write_text(DIRECTORY_CSV)
    return str(path)


def test_load_directory_keeps_latest_complete_record_per_user(spark, directory):
    assert collect_sorted(load_directory(spark, directory)) == [
        ("kim", "10.1.0.1", "Kim, A", "Ops"),
        ("lee", "10.1.0.2", "Lee B", "Sales"),
        ("roamer", "", "", ""),
    ]


def test_failed_login_ips_are_rated_in_first_seen_order(
    spark, tmp_path, directory, tiny_splits
):
    lines = [failed_password_message("root", "203.0.113.1")] * 6 + [
        failed_password_message("kim", "10.1.0.1")
    ] * 9
    lines += [failed_password_message("kim", "192.0.2.9")] * 6 + [
        failed_password_message("lee", "10.1.0.1")
    ]
    lines += [failed_password_message("admin", "10.1.0.2")] * 5
    assert values(
        Audit(spark, write_log(tmp_path / "auth.log", lines), directory).failed_logins()
    ) == [
        ("203.0.113.1", 6, "root", "HIGH", "UNKNOWN SOURCE", True, 0),
        ("10.1.0.1", 10, "kim, lee", "LOW", "EMPLOYEE FAT-FINGER TYPO", False, 1),
        (
            "192.0.2.9",
            6,
            "kim",
            "CRITICAL",
            "ANOMALOUS IP TARGETING EMPLOYEE ACCOUNT",
            True,
            1,
        ),
        ("10.1.0.2", 5, "admin", "HIGH", "UNKNOWN SOURCE", False, 0),
    ]


def test_successful_logins_are_classified_in_log_order(
    spark, tmp_path, directory, tiny_splits
):
    logins = [
        ("kim", "10.1.0.1"),
        ("kim", "10.9.9.9"),
        ("Kim", "10.1.0.1"),
        ("roamer", "10.1.0.1"),
    ] * 5
    log_path = write_log(
        tmp_path / "auth.log", [accepted_password_message(*login) for login in logins]
    )
    assert values(Audit(spark, log_path, directory).successful_logins()) == 5 * [
        ("kim", "10.1.0.1", "APPROVED", "Kim, A", "Ops"),
        ("kim", "10.9.9.9", "IP_MISMATCH", None, None),
        ("Kim", "10.1.0.1", "UNKNOWN_USER", None, None),
        ("roamer", "10.1.0.1", "IP_MISMATCH", None, None),
    ]


def test_missing_directory_warns_and_treats_users_as_unknown(spark, tmp_path, caplog):
    log_path = write_log(
        tmp_path / "auth.log",
        [
            failed_password_message("kim", "10.1.0.1"),
            accepted_password_message("kim", "10.1.0.1"),
        ],
    )
    assert collect_sorted(
        Audit(spark, log_path, str(tmp_path / "absent.csv")).summary(), "rating"
    ) == ["HIGH", "UNKNOWN_USER"]
    assert "No employee directory" in caplog.text


def test_ip_filter_matches_exactly_and_excludes_lines_attributed_to_other_ips(
    spark, tmp_path, directory
):
    target_failure = failed_password_message("lee", "10.1.0.1")
    target_login = accepted_password_message("kim", "10.1.0.1")
    other_failure = failed_password_message("lee", "10.1.0.11")
    other_login = accepted_password_message("kim", "10.1.0.11")
    log_path = write_log(
        tmp_path / "auth.log",
        [
            target_login,
            f"{target_login} {other_failure}",
            f"{target_failure} {other_login}",
        ],
    )
    assert collect_sorted(
        Audit(spark, log_path, directory, "\t10.1.0.1\xa0").summary()
    ) == [
        ("accepted", "10.1.0.1", "kim", 1, "APPROVED", None),
        ("failed", "10.1.0.1", "lee", 1, "CRITICAL", False),
    ]
    assert Audit(spark, log_path, directory, " ").attempts.count() == 5


def test_append_upserts_valid_entries_without_modifying_existing_file(
    spark, directory, caplog
):
    rows = [
        ("kim", "10.1.0.8", "K", "Ops"),
        (" kim", "10.1.0.9 ", 'K "A"', "Ops"),
        ("ann", "10.1.0.3", "A", "Ops"),
    ]
    rows += [("lee", "10.1.0.7", "L", " \t"), (None, "10.1.0.7", "", "Ops")]
    result = append_directory(
        table(spark, "directory_additions", rows), directory, "row_id"
    )
    assert collect_sorted(
        result.entries, "username", "approved_ip", "employee_name", "origin"
    ) == [
        ("ann", "10.1.0.3", "A", "added"),
        ("kim", "10.1.0.9", 'K "A"', "replaced"),
        ("lee", "10.1.0.2", "Lee B", "kept"),
        ("roamer", "", "", "kept"),
    ]
    assert collect_sorted(result.rejected, "row_id", "missing_fields") == [
        (4, "department"),
        (5, "username,employee_name"),
    ]
    assert "Rejected 1 additions without department" in caplog.text
    assert Path(directory).read_text() == DIRECTORY_CSV


def test_appends_create_missing_directory_and_apply_in_order(spark, tmp_path):
    path = str(tmp_path / "new" / "directory.csv")
    for i in range(1, 5):
        append_directory(
            table(spark, "directory_additions", [("kim", f"10.0.0.{i}", "K", "Ops")]),
            path,
            "row_id",
        )
        assert values(load_directory(spark, path), "approved_ip") == [f"10.0.0.{i}"]


def test_ip_history_adds_version_for_reverted_ip_but_not_department_change(spark):
    changes = [
        ("a", "Ops"),
        (" a", "Sales"),
        ("b", "Sales"),
        ("c", None),
        ("a", "Sales"),
    ]
    directory_df = table(
        spark,
        "employee_directory",
        [("kim", ip, "Kim", department) for ip, department in changes],
    )
    assert collect_sorted(build_approved_ip_history(directory_df)) == [
        ("kim", 1, "a", 1, 3, False),
        ("kim", 2, "b", 3, 5, False),
        ("kim", 3, "a", 5, None, True),
    ]
