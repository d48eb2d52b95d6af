"""Check that streaming jobs converge to the batch result despite out-of-order data, crashes and restarts."""

import uuid
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.crashes import crash_at_commit
from tests.rows import (
    arrow_table,
    timestamp_at,
    failed_login,
    failed_logins,
    sort_rows,
    with_row_ids,
    successful_login,
    collect_sorted,
    values,
    write_log,
)
from vigilog.operators.audit import logins
from vigilog.operators.audit.queries import directory_in_effect, extract_login_attempts
from vigilog.operators.ingest.parsing import parse_events
from vigilog.operators.ingest.validation import filter_valid_rows, rejected
from vigilog.operators.ssh.brute_force import find_logins_after_brute_force
from vigilog.operators.web.traffic import traffic_timeline
from vigilog.schemas import FAILED_LOGIN, SUCCESSFUL_LOGIN
from vigilog.sources import scratch
from vigilog.sources.batch_tables import BatchId, BatchTable
from vigilog.sources.datasets import read_table
from vigilog.streaming.audit import FailureAudit, LoginAudit
from vigilog.streaming.break_ins import CompromiseAlerts, ProbeLoginCorrelation
from vigilog.streaming.failures import AttackEpisodes, BruteForceAlerts, FailureWindows
from vigilog.streaming.ingest import AccessIngest, AuthIngest, LiveTrafficTimeline
from vigilog.streaming.inputs import start_log_file_stream, stream_parquet


class StreamJobRunner:
    """Run a streaming job one batch at a time, restarting it as a new instance on the same directory for each batch."""

    def __init__(self, spark, folder: Path, job_type: type, *job_args):
        self.spark, self.folder = spark, folder
        self.job = lambda: job_type(spark, str(folder / "job"), *job_args)
        self.inputs = job_type.inputs

    def feed(self, *batches: pa.Table):
        for name, batch in zip(self.inputs, batches):
            (self.folder / name).mkdir(exist_ok=True)
            pq.write_table(batch, self.folder / name / f"{uuid.uuid4()}.parquet")
        return self.job().drain(
            *(
                stream_parquet(self.spark, str(self.folder / name), name)
                for name in self.inputs
            )
        )

    def feed_with_crash(self, data_dir: str, crash_table: str):
        """Feed the input tables in three batches, crashing the second just after it commits to `crash_table`."""
        tables = [pq.read_table(f"{data_dir}/{name}.parquet") for name in self.inputs]
        first, second, third = (
            [table.take(list(range(n, len(table), 3))) for table in tables]
            for n in range(3)
        )
        self.feed(*first)
        with crash_at_commit(crash_table, just_after=True), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            self.feed(*second)
        return self.feed(*third)


def read_parquet_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@pytest.fixture
def failures_by_address(awkward_dir) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for row in sorted(
        read_parquet_rows(awkward_dir, "auth_logs"), key=lambda row: row["timestamp"]
    ):
        if row["action"] == FAILED_LOGIN:
            grouped[row["source_ip"]].append(row)
    return grouped


@pytest.mark.parametrize(
    ("job_type", "stopped_in"), [(AccessIngest, "quarantine"), (AuthIngest, "events")]
)
def test_ingest(spark, awkward_dir, tmp_path, job_type, stopped_in):
    runner = StreamJobRunner(spark, tmp_path, job_type)
    stored_df = runner.feed_with_crash(awkward_dir, stopped_in)
    parsed_df = parse_events(
        read_table(spark, awkward_dir, *job_type.inputs), job_type.kind
    )
    assert collect_sorted(stored_df) == collect_sorted(
        filter_valid_rows(parsed_df), *stored_df.columns
    )
    quarantined_df = runner.job().quarantine.read()
    assert collect_sorted(quarantined_df) == collect_sorted(
        rejected(parsed_df), *quarantined_df.columns
    )


def test_traffic_timeline(spark, awkward_dir, tmp_path):
    timeline_df = StreamJobRunner(spark, tmp_path, LiveTrafficTimeline).feed_with_crash(
        awkward_dir, "hours"
    )
    assert collect_sorted(timeline_df) == collect_sorted(
        traffic_timeline(read_table(spark, awkward_dir, "web_logs"))
    )


@pytest.mark.parametrize("stopped_in", ["alerts", "addresses"])
def test_brute_force_alerts(
    spark, awkward_dir, tmp_path, failures_by_address, stopped_in
):
    expected = [
        (
            ip,
            len(rows),
            rows[0]["timestamp"],
            rows[5]["timestamp"],
            rows[-1]["timestamp"],
        )
        for ip, rows in failures_by_address.items()
        if len(rows) > 5
    ]
    alerts_df = StreamJobRunner(spark, tmp_path, BruteForceAlerts).feed_with_crash(
        awkward_dir, stopped_in
    )
    assert collect_sorted(alerts_df) == sort_rows(expected)


@pytest.mark.parametrize("stopped_in", ["windows", "names"])
def test_failure_windows(spark, awkward_dir, tmp_path, failures_by_address, stopped_in):
    users_by_window = defaultdict(list)
    for ip, rows in failures_by_address.items():
        for row in rows:
            start = row["timestamp"].replace(
                minute=row["timestamp"].minute // 5 * 5, second=0
            )
            for window_start in (start, start - timedelta(minutes=5)):
                users_by_window[ip, window_start].append(row["target_user"])
    expected = [
        (*key, len(users), len(set(users) - {None}))
        for key, users in users_by_window.items()
        if len(users) > 5
    ]
    windows_df = StreamJobRunner(spark, tmp_path, FailureWindows).feed_with_crash(
        awkward_dir, stopped_in
    )
    assert collect_sorted(windows_df) == sort_rows(expected)


def test_attack_episodes(spark, awkward_dir, tmp_path, failures_by_address):
    episodes = []
    for ip, rows in failures_by_address.items():
        for previous, row in zip([None, *rows], rows):
            if previous is None or row["timestamp"] - previous["timestamp"] > timedelta(
                minutes=10
            ):
                episodes.append((ip, []))
            episodes[-1][1].append(row["timestamp"])
    expected = [
        (ip, timestamps[0], timestamps[-1], len(timestamps))
        for ip, timestamps in episodes
        if len(timestamps) > 5
    ]
    episodes_df = StreamJobRunner(spark, tmp_path, AttackEpisodes).feed_with_crash(
        awkward_dir, "episodes"
    )
    assert collect_sorted(episodes_df) == sort_rows(expected)


@pytest.mark.parametrize("stopped_in", ["alerts", "logins", "addresses"])
def test_compromise_alerts(spark, awkward_dir, tmp_path, stopped_in):
    expected_df = find_logins_after_brute_force(
        read_table(spark, awkward_dir, "auth_logs")
    )
    alerts_df = StreamJobRunner(spark, tmp_path, CompromiseAlerts).feed_with_crash(
        awkward_dir, stopped_in
    )
    assert collect_sorted(alerts_df) == collect_sorted(
        expected_df, "id", "source_ip", "timestamp", "target_user"
    )


@pytest.mark.parametrize("stopped_in", ["matches", "events"])
def test_probe_login_correlation(spark, awkward_dir, tmp_path, stopped_in):
    markers = (b"..", b"/etc/", b"/win.ini", b"boot.ini")
    probes = [
        row
        for row in read_parquet_rows(awkward_dir, "web_logs")
        if any(m in row["url"].encode().lower() for m in markers)
    ]
    expected = [
        (probe["id"], login["id"], probe["ip"], probe["timestamp"], probe["url"])
        + (login["timestamp"], login["target_user"])
        for login in read_parquet_rows(awkward_dir, "auth_logs")
        for probe in probes
        if login["action"] == SUCCESSFUL_LOGIN
        and login["source_ip"] == probe["ip"]
        and 0 <= (login["timestamp"] - probe["timestamp"]).total_seconds() <= 3600
    ]
    matches_df = StreamJobRunner(
        spark, tmp_path, ProbeLoginCorrelation
    ).feed_with_crash(awkward_dir, stopped_in)
    assert expected and collect_sorted(matches_df) == sort_rows(expected)


def test_login_audit_with_directory_too_large_to_broadcast(
    spark, awkward_dir, tmp_path, as_on_a_cluster
):
    directory_df = directory_in_effect(spark, awkward_dir)
    verdicts_df = logins.audit_successful_logins(
        extract_login_attempts(spark, awkward_dir), directory_df, "line_id"
    )
    alerts_df = StreamJobRunner(
        spark, tmp_path, LoginAudit, directory_df
    ).feed_with_crash(awkward_dir, "alerts")
    columns = ("username", "ip", "verdict")
    assert collect_sorted(alerts_df, *columns) == collect_sorted(
        verdicts_df.filter("verdict != 'APPROVED'"), *columns
    )


def test_failure_audit_with_directory_too_large_to_broadcast(
    spark, awkward_dir, tmp_path, as_on_a_cluster
):
    directory_df = directory_in_effect(spark, awkward_dir)
    expected_df = logins.audit_failed_logins(
        extract_login_attempts(spark, awkward_dir), directory_df, order="line_id"
    )
    ratings_df = StreamJobRunner(
        spark, tmp_path, FailureAudit, directory_df
    ).feed_with_crash(awkward_dir, "ratings")
    assert collect_sorted(ratings_df) == collect_sorted(
        expected_df, *ratings_df.columns
    )


def events(*rows: tuple, start: int = 1) -> pa.Table:
    return arrow_table("auth_logs", with_row_ids(rows, start))


def test_brute_force_alert_fires_on_sixth_failure_and_updates_on_late_data(
    spark, tmp_path
):
    runner = StreamJobRunner(spark, tmp_path, BruteForceAlerts)
    assert values(runner.feed(events(*failed_logins("a", range(10, 15))))) == []
    assert values(runner.feed(events(failed_login("a", 20)))) == [
        ("a", 6, timestamp_at(10), timestamp_at(20), timestamp_at(20))
    ]
    assert values(runner.feed(events(failed_login("a", 0)))) == [
        ("a", 7, timestamp_at(0), timestamp_at(14), timestamp_at(20))
    ]


def test_compromise_alert_fires_in_first_batch_that_meets_its_conditions(
    spark, tmp_path
):
    runner = StreamJobRunner(spark, tmp_path, CompromiseAlerts)
    assert (
        values(
            runner.feed(
                events(
                    successful_login("a", -200_000),
                    successful_login("a", 10),
                    *failed_logins("a", range(10, 15)),
                )
            )
        )
        == []
    )
    assert collect_sorted(
        runner.feed(events(failed_login("a", 20), start=10)), "id"
    ) == [2]
    assert collect_sorted(
        runner.feed(events(failed_login("a", -200_000), start=20)), "id"
    ) == [1, 2]


def test_state_retains_only_unalerted_logins_and_compaction_preserves_duplicates(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchTable, "MERGE_AT", 2)
    runner = StreamJobRunner(spark, tmp_path, CompromiseAlerts)
    runner.feed(
        events(
            successful_login("a", 5),
            successful_login("a", 50),
            successful_login("b", 5),
            *failed_logins("a", range(10, 16)),
        )
    )
    assert collect_sorted(runner.feed(events(successful_login("a", 5))), "id") == [2]
    assert collect_sorted(runner.job().logins.read(), "id") == [1, 1, 3]
    assert collect_sorted(
        runner.feed(events(failed_login("a", 0), start=20)), "id"
    ) == [1, 1, 2]


def test_failure_audit_updates_ratings_and_flags_across_batches(spark, tmp_path):
    job = FailureAudit(
        spark,
        str(tmp_path),
        spark.sql("SELECT 'kim' AS username, 'a' AS approved_ip"),
        threshold=1,
    )

    def apply_batch(batch_number: int, username: str) -> list[tuple]:
        attempts_df = spark.sql(
            f"SELECT 'failed' AS outcome, '{username}' AS username, explode(array('a', 'b')) AS ip"
        )
        job.apply(attempts_df, BatchId("stream", batch_number))
        return sorted(values(job.read()))

    assert apply_batch(0, "guest") == [("a", 1, "HIGH", False), ("b", 1, "HIGH", False)]
    assert apply_batch(1, "guest") == [("a", 2, "HIGH", True), ("b", 2, "HIGH", True)]
    assert apply_batch(2, "kim") == [("a", 3, "LOW", False), ("b", 3, "CRITICAL", True)]
    assert apply_batch(3, "guest") == [
        ("a", 4, "LOW", False),
        ("b", 4, "CRITICAL", True),
    ]


def test_late_failure_merges_two_episodes(spark, tmp_path):
    runner = StreamJobRunner(spark, tmp_path, AttackEpisodes)
    assert runner.feed(events(*failed_logins("a", [0] * 6 + [1200] * 6))).count() == 2
    assert values(runner.feed(events(failed_login("a", 600)))) == [
        ("a", timestamp_at(0), timestamp_at(1200), 13)
    ]


def test_running_job_compacts_batches_and_cleans_up_scratch_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchTable, "MERGE_AT", 2)
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "scratch")
    )
    (tmp_path / "landing").mkdir()
    for batch_number in range(4):
        pq.write_table(
            events(*failed_logins("a", [-600 * batch_number] * 2)),
            tmp_path / "landing" / f"{batch_number}.parquet",
        )

    job = AttackEpisodes(spark, str(tmp_path / "job"))
    job.reclaim_after = 0
    stream_df = stream_parquet(
        spark, str(tmp_path / "landing"), "auth_logs", maxFilesPerTrigger=1
    )
    query = job.start(stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert values(job.read()) == [("a", timestamp_at(-1800), timestamp_at(0), 8)]
    finally:
        query.stop()
    assert (
        len(job.episodes.manifest().folders) == 1
        and job.episodes.unused_folders() == []
    )
    assert list((tmp_path / "scratch").iterdir()) == []


def test_running_job_warns_about_hidden_log_file(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr("vigilog.streaming.inputs.SEARCH_INTERVAL", 0)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = start_log_file_stream(
        AuthIngest(spark, str(tmp_path / "job")),
        [str(landing_dir)],
        every="100 milliseconds",
    )
    try:
        for filename in ("_gateway.log", "auth.log"):
            Path(write_log(tmp_path / filename, ["any line"])).rename(
                landing_dir / filename
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert "_gateway.log until it is renamed" in caplog.text
