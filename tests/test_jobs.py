"""End-to-end tests for the batch jobs, including crash recovery and reruns. All log lines are synthetic."""

import gzip
import logging
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.crashes import Crash, crash_at_commit
from tests.rows import (
    accepted_password_message,
    access_line,
    failed_password_message,
    failed_logins,
    request,
    sshd_line,
    table,
    collect_sorted,
    values,
    write_log,
)
from vigilog.operators.ingest.parsing import validate_lines
from vigilog.operators.ssh.activity import auth_totals
from vigilog.operators.web.traffic import traffic_timeline
from vigilog.plans import ingest, reports, scheduled_load, stages, summaries
from vigilog.plans.workspace import Workspace
from vigilog.schemas import ACCESS, AUTH
from vigilog.sources.batch_tables import BatchId
from vigilog.sources.datasets import read_table
from vigilog.sources.log_tables import append_logs
from vigilog.sources.text_logs import scan_log_files

INVALID_TIMESTAMP_LINE = access_line(time="31/Feb/2026:10:00:00 +0000")
ACCESS_LOG = [
    access_line(url='/a,"b\\'),
    "noise",
    INVALID_TIMESTAMP_LINE,
    access_line(url="/../x"),
    access_line(),
    access_line(),
]
AUTH_LOG = [sshd_line(failed_password_message("root", "192.0.2.9"))] * 6 + [
    sshd_line(accepted_password_message("NA", "192.0.2.9"))
]
EXPECTED_MANIFEST = {
    "web_logs": 4,
    "auth_logs": 7,
    "brute_force_sources": 1,
    "brute_force_compromises": 1,
    "path_traversal_requests": 1,
    "busiest_hours": 1,
    "traffic_timeline": 1,
    "auth_activity": 2,
    "web_attack_details": 1,
}


@pytest.fixture
def logs(tmp_path) -> tuple[str, str]:
    return write_log(tmp_path / "access.log", ACCESS_LOG), write_log(
        tmp_path / "auth.log", AUTH_LOG
    )


def test_parse_returns_counts_and_preview_and_quarantines_invalid_lines(
    workspace, logs
):
    result = ingest.parse_logs(workspace, ACCESS, logs[0])
    assert (result.rows, result.quarantined) == (4, 1)
    assert [event.url for event in result.preview] == ['/a,"b\\', "/../x", "/"]
    assert values(workspace.rejected_lines(ACCESS).read()) == [
        ("access.log", INVALID_TIMESTAMP_LINE, "invalid timestamp")
    ]
    cleaned_df = ingest.read_clean_csv(
        workspace.spark, workspace.cleaned_csv(ACCESS), ACCESS
    )
    assert values(cleaned_df)[:3] == result.preview


def test_reload_appends_duplicate_rows_with_new_ids(workspace, tmp_path):
    path = tmp_path / "cleaned.csv"
    path.write_text(
        "message,target_user,action,source_ip,timestamp\n"
        ",,Failed Login,a,2026-03-08T02:30:00.9+01:00\n"
        "m,kim,Failed Login,,2026-03-08 02:30:00\n"
        "m,kim,Failed Login,b,2026-02-30 02:30:00\n"
        " m ,null,Failed Login,c,2026-03-01 00:00:00\n"
    )
    assert [ingest.store_logs(workspace, AUTH, str(path)) for _ in range(2)] == [2, 4]
    assert collect_sorted(
        workspace.table(AUTH).events(), "id", "target_user", "message"
    ) == [
        (1, "Unknown", None),
        (2, "null", " m "),
        (3, "Unknown", None),
        (4, "null", " m "),
    ]
    assert collect_sorted(
        workspace.rejected_records(AUTH).read().distinct(),
        "record.timestamp",
        "reject_reason",
    ) == [
        ("2026-02-30 02:30:00", "invalid timestamp"),
        ("2026-03-08 02:30:00", "missing source_ip"),
    ]


def test_overwrite_replaces_table_without_reusing_ids(spark, workspace, logs):
    log_table = workspace.table(ACCESS)
    validated_df = validate_lines(scan_log_files(spark, logs[0]), ACCESS)
    for overwrite in (False, True):
        assert (
            append_logs(
                validated_df,
                log_table,
                workspace.rejected_lines(ACCESS),
                overwrite=overwrite,
            )
            == 4
        )
    assert collect_sorted(log_table.events(), "id", "url") == [
        (5, '/a,"b\\'),
        (6, "/../x"),
        (7, "/"),
        (8, "/"),
    ]


def test_runs_all_stages_end_to_end(workspace, logs):
    assert (
        dict(
            values(stages.logs_to_reports(workspace, *logs, stages=stages.STAGES[::-1]))
        )
        == EXPECTED_MANIFEST
    )
    (part,) = Path(workspace.dashboard_csv("web_attack_details")).glob("part-*")
    assert part.read_text().splitlines() == [
        "attacker_ip,timestamp,method,requested_path,http_status",
        "192.0.2.7,2026-03-03 10:00:00,GET,/../x,200",
    ]


def test_ids_preserve_log_line_order_through_cleaned_csv(
    workspace, logs, tmp_path, tiny_splits, as_on_a_cluster
):
    urls = [f"/{number}" for number in range(40)]
    for name, file_urls in {"a.log": urls[:3], "b.log": urls[3:]}.items():
        write_log(tmp_path / "web" / name, [access_line(url=url) for url in file_urls])
    stages.logs_to_reports(
        workspace, str(tmp_path / "web"), logs[1], stages=["parse", "store"]
    )
    assert collect_sorted(workspace.table(ACCESS).events(), "id", "url") == list(
        enumerate(urls, 1)
    )


def test_combined_and_separate_stage_runs_store_same_rows(spark, awkward_dir, tmp_path):
    log_paths = [
        write_log(
            tmp_path / name,
            values(read_table(spark, awkward_dir, name).orderBy("line_id"), "line"),
        )
        for name in ("access_lines", "auth_lines")
    ]
    combined, separate = (
        Workspace(spark, str(tmp_path / name)) for name in ("at_once", "in_turn")
    )
    stages.logs_to_reports(combined, *log_paths, stages=["parse", "store"])
    for stage in ("parse", "store"):
        stages.logs_to_reports(separate, *log_paths, stages=[stage])
    for kind in (ACCESS, AUTH):
        assert (
            collect_sorted(combined.table(kind).read())
            == collect_sorted(separate.table(kind).read())
            != []
        )


def test_pipeline_stops_at_failed_stage_and_can_resume_from_it(workspace, logs):
    with crash_at_commit("tables/auth_logs"), pytest.raises(
        stages.StageFailed
    ) as exc_info:
        stages.logs_to_reports(workspace, *logs)
    assert exc_info.value.stage == "store"
    assert not workspace.detection_report().exists()

    manifest_rows = [
        row
        for stage in stages.STAGES[1:]
        for row in values(stages.logs_to_reports(workspace, stages=[stage]))
    ]
    assert dict(manifest_rows) == EXPECTED_MANIFEST


def test_newly_parsed_logs_are_not_treated_as_retry_of_partial_load(
    workspace, logs, tmp_path
):
    with crash_at_commit("tables/auth_logs"), pytest.raises(stages.StageFailed):
        stages.logs_to_reports(workspace, *logs)
    next_log = write_log(tmp_path / "next.log", [access_line(url="/next")])
    manifest_df = stages.logs_to_reports(
        workspace, next_log, logs[1], stages=["parse", "store"]
    )
    assert dict(values(manifest_df)) == {"web_logs": 5, "auth_logs": 7}


def test_failed_detection_is_reported_without_blocking_others(spark, workspace, caplog):
    caplog.set_level(logging.INFO, "vigilog")
    workspace.table(AUTH).insert(
        table(spark, "auth_logs", failed_logins("a", range(6)))
    )
    for _ in range(2):
        with pytest.raises(
            reports.DetectionError, match="path_traversal_requests, busiest_hours"
        ):
            reports.run_detections(
                lambda kind: workspace.table(kind).events(),
                workspace.detection_report(),
            )
    assert values(workspace.detection_report().read(), "detection", "ip") == [
        ("brute_force_sources", "a")
    ]
    assert "brute_force_compromises: nothing found" in caplog.text


@pytest.mark.parametrize(
    "stopped_in", ["loaded_files/access", "quarantine/access_lines", "tables/web_logs"]
)
def test_scheduled_load_ingests_each_file_exactly_once(workspace, tmp_path, stopped_in):
    landing_dir = tmp_path / "landing"

    def run_load() -> int:
        return scheduled_load.load_new_files(
            workspace, {ACCESS: str(landing_dir)}, files_per_load=2
        )["access"]

    write_log(landing_dir / "m.log", ACCESS_LOG)
    assert run_load() == 1
    write_log(landing_dir / "web2" / "copy [1].log", ACCESS_LOG)
    with crash_at_commit(stopped_in), pytest.raises(Crash):
        run_load()
    write_log(landing_dir / "a.log", ACCESS_LOG[:1])
    write_log(landing_dir / "noise.log", ["noise"])
    assert run_load() == 3
    version = workspace.table(ACCESS).manifest().version
    assert (run_load(), workspace.table(ACCESS).manifest().version) == (0, version)

    rows_by_file = dict(
        values(
            scheduled_load.summarize_loaded_files(workspace), "log_file", "rows_stored"
        )
    )
    assert rows_by_file == {
        "m.log": 4,
        "web2/copy [1].log": 4,
        "a.log": 1,
        "noise.log": 0,
    }
    assert collect_sorted(workspace.table(ACCESS).events(), "id") == list(range(1, 10))
    assert workspace.rejected_lines(ACCESS).read().count() == 2


def test_log_rotation_with_reused_names_does_not_skip_or_duplicate_files(
    workspace, tmp_path
):
    landing_dir = tmp_path / "landing"

    def write_landing_file(name: str, url: str) -> None:
        # Give all files the same mtime so that a renamed file can only be identified by its content.
        os.utime(write_log(landing_dir / name, [access_line(url=url)]), (1e9, 1e9))

    def run_load() -> int:
        return scheduled_load.load_new_files(workspace, {ACCESS: str(landing_dir)})[
            "access"
        ]

    write_landing_file("web.log.1", "/1")
    write_landing_file("host2/_web.log.1", "/h")
    assert run_load() == 2
    (landing_dir / "web.log.3.gz").write_bytes(
        gzip.compress((landing_dir / "web.log.1").read_bytes())
    )
    os.utime(landing_dir / "web.log.3.gz", (1e9, 1e9))
    write_landing_file("web.log.1", "/2nd")
    with crash_at_commit("tables/web_logs"), pytest.raises(Crash):
        run_load()
    (landing_dir / "web.log.1").rename(landing_dir / "web.log.2")
    write_landing_file("web.log.1", "/3")
    assert (run_load(), run_load()) == (2, 0)
    assert collect_sorted(workspace.table(ACCESS).events(), "url") == [
        "/1",
        "/2nd",
        "/3",
        "/h",
    ]
    rows_by_file = dict(
        values(
            scheduled_load.summarize_loaded_files(workspace), "log_file", "rows_stored"
        )
    )
    assert rows_by_file == {"web.log.1": 3, "host2/_web.log.1": 1}


@pytest.mark.parametrize(
    ("kind", "recount", "stopped_in"),
    [
        (ACCESS, traffic_timeline, "hours"),
        (ACCESS, traffic_timeline, "clients"),
        (AUTH, auth_totals, "summary"),
    ],
)
def test_summary_applies_batches_idempotently(
    spark, awkward_dir, tmp_path, kind, recount, stopped_in
):
    events_df = read_table(spark, awkward_dir, kind.table)
    summary = summaries.SUMMARIES[kind](spark, f"{tmp_path}/summary")
    first_batch = events_df.filter(col("id") % 2 == 0)
    second_batch = events_df.filter(col("id") % 2 != 0)
    summary.apply(first_batch, BatchId("first"))
    with crash_at_commit(stopped_in), pytest.raises(Crash):
        summary.apply(second_batch, BatchId("second"))
    summary.apply(second_batch, BatchId("second"))
    changes = collect_sorted(summary.changes(BatchId("second")))

    summary.apply(second_batch, BatchId("second"))
    summary.apply(first_batch, BatchId("first"))
    assert collect_sorted(summary.changes(BatchId("second"))) == changes
    assert collect_sorted(summary.read()) == collect_sorted(recount(events_df))


def test_summary_catches_up_after_crash_and_subsequent_load(spark, workspace):
    log_table = workspace.table(ACCESS)
    timeline = summaries.TrafficTimeline(spark, workspace.summary_folder(ACCESS))
    web_df = table(spark, "web_logs", map(request, "abbc"))
    log_table.insert(web_df.filter("id = 1"))
    assert values(timeline.catch_up(log_table), "total_requests", "active_ips") == [
        (1, 1)
    ]
    log_table.insert(web_df.filter("id = 2"))
    with crash_at_commit("clients"), pytest.raises(Crash):
        timeline.catch_up(log_table)
    log_table.insert(web_df.filter("id > 2"))
    for _ in range(2):
        assert values(timeline.catch_up(log_table), "total_requests", "active_ips") == [
            (4, 3)
        ]
