"""End-to-end CLI tests, from raw files to printed output. All log lines and people are synthetic."""

import pytest

from tests.rows import (
    accepted_password_message,
    access_line,
    failed_password_message,
    sshd_line,
    write_log,
)
from vigilog.cli import main


@pytest.fixture
def vigilog(spark, capsys):
    def run(*args, exit_code: int = 0) -> str:
        assert main([str(arg) for arg in args]) == exit_code
        return capsys.readouterr().out

    return run


@pytest.fixture
def data(tmp_path):
    """Create a data directory with the auth and access tables stored as raw log files."""
    auth_lines = [sshd_line(failed_password_message("kim", "192.0.2.9"))] * 6 + [
        sshd_line(accepted_password_message("kim", "192.0.2.9"))
    ]
    access_lines = [
        access_line("192.0.2.9", url="/../x"),
        access_line(time="01/Jan/2026:00:00:00 Z"),
    ]
    write_log(tmp_path / "tables" / "auth_lines" / "auth.log", auth_lines)
    write_log(tmp_path / "tables" / "access_lines" / "access.log", access_lines)
    return tmp_path / "tables"


def test_end_to_end_from_raw_logs_to_query_results(vigilog, data, tmp_path):
    output = vigilog(
        "run",
        tmp_path,
        "--access",
        data / "access_lines",
        "--auth",
        data / "auth_lines",
    )
    assert "brute_force_compromises|192.0.2.9" in output
    assert "|  7|" in vigilog("sql", data, "SELECT count(*) AS n FROM auth_logs")
    assert "/../x" in vigilog(
        "find", tmp_path, "web_logs", "--address", "192.0.2.9", "--since", "2026-03-03"
    )

    vigilog(
        "directory",
        data / "employee_directory.csv",
        "--add",
        "kim",
        "10.1.0.1",
        "Kim A",
        "Ops",
    )
    assert "Kim A" in vigilog("query", data, "compromised_employee_accounts")
    assert "access.log" in vigilog("query", data, "late_arrivals")
    output = vigilog(
        "audit",
        data / "auth_lines",
        "--directory",
        data / "employee_directory.csv",
        "--ip",
        "192.0.2.9",
    )
    assert "CRITICAL" in output and "IP_MISMATCH" in output

    assert "event_date=2026-01-01" in vigilog("expire", tmp_path)
    assert "2026-01-01" not in vigilog("cluster", tmp_path)
    vigilog("sql", data, "SELECT url FROM web_logs", "--out", tmp_path / "answer")
    assert [
        part_file.read_text() for part_file in (tmp_path / "answer").glob("part-*")
    ] == ["url\n/../x\n"]


def test_auth_only_run_prints_full_findings_and_writes_stable_file_names(
    vigilog, data, tmp_path
):
    output = vigilog("run", tmp_path, "--auth", data / "auth_lines", "--single-file")
    assert all(
        column in output
        for column in ("attack_end", "first_fail", "status", "bytes", "unique_ips")
    )
    assert "|2026-03-03 10:00:00|2026-03-03 10:00:00|           kim|" in output
    assert (
        "192.0.2.9"
        in (tmp_path / "dashboards" / "auth_activity.csv" / "part-all.csv").read_text()
    )

    assert "|  0|" in vigilog(
        "sql",
        data,
        "SELECT count(*) AS n FROM auth_logs",
        "--until",
        "2026-03-03 10:00:00",
    )
    assert "192.0.2.9" not in vigilog(
        "query", data, "brute_force_sources", "--since", "2026-03-04"
    )
    vigilog(
        "sql",
        data,
        "EXPLAIN SELECT id FROM auth_logs WHERE event_date = '2026-03-03'",
        "--out",
        tmp_path / "plan",
    )
    (plan_file,) = (tmp_path / "plan").glob("part-*")
    assert (
        "2026-03-03"
        in plan_file.read_text().split("PartitionFilters: [")[1].split("]")[0]
    )


def test_access_log_alone_produces_findings_cases_and_dashboard_files(
    vigilog, data, tmp_path
):
    assert "|/../x|   200|  512|" in vigilog(
        "hunt", tmp_path, "--access", data / "access_lines"
    )

    cases_args = ("cases", tmp_path, "--directory", tmp_path / "none.csv")
    assert vigilog(*cases_args).count("path_traversal_requests") == 2
    assert "192.0.2.9" not in vigilog(*cases_args, "--since", "2026-03-04")

    output = vigilog("publish", tmp_path, tmp_path / "board")
    assert (
        "tableau_web_attacks.csv: 1 rows" in output
        and "tableau_ssh_attacks.csv: 0 rows" in output
    )
    vigilog("publish", tmp_path / "mistyped", tmp_path / "board", exit_code=1)
    assert "/../x" in (tmp_path / "board" / "tableau_web_attacks.csv").read_text()


def test_storing_named_batch_is_idempotent(vigilog, tmp_path):
    csv_lines = [
        "ip,timestamp,method,url,status,bytes",
        "a,2026-03-03 10:00:00,GET,/only,200,1",
    ]
    csv_path = write_log(tmp_path / "batch.csv", csv_lines)
    for _ in range(2):
        vigilog("store", tmp_path, "web_logs", csv_path, "--batch", "monday")
    assert vigilog("find", tmp_path, "web_logs").count("/only") == 1
    assert "2026-03-03 10:00:00" in vigilog("refresh", tmp_path, "web_logs")


def test_streams_read_raw_log_directories(vigilog, data, tmp_path):
    access_dir = data / "access_lines"
    auth_dir = data / "auth_lines"
    assert "/../x" in vigilog(
        "stream", "probe_then_login", tmp_path / "pairs", access_dir, auth_dir
    )
    output = vigilog(
        "stream",
        "login_audit",
        tmp_path / "audit",
        auth_dir,
        "--directory",
        tmp_path / "none.csv",
    )
    assert "UNKNOWN_USER" in output and "|      7|auth.log|" in output
    assert "192.0.2.9" in vigilog(
        "stream", "brute_force_alerts", tmp_path / "guessers", auth_dir
    )
    write_log(auth_dir / "_gateway.log", ["a line that a stream would never see"])
    vigilog(
        "stream", "brute_force_alerts", tmp_path / "guessers", auth_dir, exit_code=1
    )


def test_score_uses_previously_trained_model(vigilog, awkward_dir, tmp_path):
    assert "label_use" in vigilog("train", "sources", awkward_dir, tmp_path / "model")
    assert "hostile_score" in vigilog(
        "score", "sources", awkward_dir, tmp_path / "model"
    )


def test_failures_return_nonzero_exit_code(
    vigilog, data, awkward_dir, tmp_path, caplog
):
    vigilog(
        "run",
        tmp_path,
        "--access",
        tmp_path / "absent.log",
        "--auth",
        data / "auth_lines",
        exit_code=1,
    )
    assert "Stage parse failed" in caplog.text and "absent.log" in caplog.text
    vigilog("run", tmp_path, exit_code=1)
    assert not (tmp_path / "cleaned").exists() and not (data / "auth_logs").exists()
    for command in (
        ("find", tmp_path, "web_logs"),
        ("cluster", tmp_path),
        ("expire", tmp_path),
    ):
        vigilog(*command, exit_code=1)
    assert "approved_ip" in vigilog(
        "directory",
        tmp_path / "staff.csv",
        "--add",
        "kim",
        " ",
        "Kim",
        "Ops",
        exit_code=1,
    )
    vigilog("sql", awkward_dir, "SELECT nothing FROM web_logs", exit_code=1)
    vigilog("sql", awkward_dir, "SELEKT", exit_code=1)


def test_catalog_describes_every_entry(vigilog):
    entries = [line.split(maxsplit=2) for line in vigilog("catalog").splitlines()]
    assert [
        "query",
        "busiest_hours",
        "The five hours with the most web requests.",
    ] in entries
    assert all(len(entry) == 3 for entry in entries)
