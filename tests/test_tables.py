"""Tests for table storage: commits, upserts, clustering and retention."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.conftest import settings_changed
from tests.crashes import Crash, crash_at_commit
from tests.rows import (
    timestamp_at,
    failed_login,
    request,
    table,
    collect_sorted,
    values,
)
from vigilog.plans import upkeep
from vigilog.schemas import ACCESS, AUTH, BIGINT
from vigilog.sources.batch_tables import BatchId, BatchTable, KeyedTable
from vigilog.sources.log_tables import create_log_tables
from vigilog.sources.scratch import store

DAY = 86400


def test_staged_rows_are_invisible_and_batch_appends_are_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "odd [name]"), dict(id=BIGINT))
    uncommitted = batch_table.stage(spark.range(5))
    assert values(batch_table.read()) == []
    for batch_id in (
        BatchId("a", 1),
        BatchId("a", 1),
        BatchId("a", 0),
        BatchId("b", 1),
        None,
    ):
        batch_table.append(spark.range(1), batch_id)
    assert BatchTable(spark, batch_table.path, batch_table.fields).read().count() == 3
    assert batch_table.unused_folders() == [f"{batch_table.path}/batch={uncommitted}"]


def test_concurrent_write_conflict_fails_later_commit(spark, tmp_path):
    slow_writer, fast_writer = (
        BatchTable(spark, str(tmp_path), dict(id=BIGINT)) for _ in range(2)
    )
    staged = slow_writer.stage(spark.range(1))
    fast_writer.append(spark.range(1), BatchId("load"))
    with pytest.raises(FileExistsError):
        slow_writer.commit([staged], BatchId("load"))
    assert slow_writer.read().count() == 1


def test_compaction_merges_batches_into_fewer_folders(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "MERGE_AT", 2)
    partitioned_table = BatchTable(
        spark, str(tmp_path), ACCESS.fields, dated_by="timestamp"
    )
    rows = [request(second=batch_number * 30_000) for batch_number in range(7)]
    for batch_number, row in enumerate(rows):
        partitioned_table.append(
            table(spark, "web_logs", [row]), BatchId("stream", batch_number)
        )
    assert list(partitioned_table.manifest().folders.values()) == [2, 1, 0]
    assert collect_sorted(
        partitioned_table.read(), *ACCESS.fields
    ) == rows and partitioned_table.has(BatchId("stream", 6))


def test_reclaim_deletes_only_superseded_folders_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(BatchTable, "MERGE_AT", 2)
    previous_writer, current_writer = (
        BatchTable(spark, str(tmp_path), dict(id=BIGINT)) for _ in range(2)
    )
    previous_writer.append(spark.range(1))
    for start in (1, 2):
        current_writer.append(spark.range(start, start + 1))
    uncommitted = current_writer.stage(spark.range(3, 4))

    current_writer.reclaim(grace_seconds=3600)
    assert len(current_writer.unused_folders()) == 3
    current_writer.reclaim(grace_seconds=0)
    first_folder, last_folder = map(os.path.basename, current_writer.unused_folders())
    assert (
        first_folder.startswith("batch=0000000001-")
        and last_folder == f"batch={uncommitted}"
    )
    assert collect_sorted(current_writer.read(), "id") == [0, 1, 2]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "MERGE_AT", 2)
    keyed_table = KeyedTable(
        spark, str(tmp_path), dict(id=BIGINT, value=BIGINT), ["id"]
    )
    expected = {}
    for step in range(7):
        deletes_df = spark.range(step - 1, step) if step % 2 else None
        keyed_table.upsert(
            spark.range(step, step + 3).selectExpr("id", f"{step} AS value"),
            removed=deletes_df,
        )
        expected |= dict.fromkeys(range(step, step + 3), step)
        if deletes_df:
            del expected[step - 1]
        assert collect_sorted(keyed_table.read()) == sorted(expected.items())


def test_key_lookup_skips_most_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(BatchTable, "MERGE_AT", 2)
    monkeypatch.setattr(KeyedTable, "ROWS_PER_GROUP", 1000)
    keyed_table = KeyedTable(spark, str(tmp_path), dict(id=BIGINT), ["id"])
    for start in (0, 200_000):
        keyed_table.upsert(spark.range(start, start + 200_000))
    with settings_changed(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = keyed_table.read_matching(store(spark.range(0, 400_000, 20_000)))
        assert collect_sorted(matched_df) == [
            (key,) for key in range(0, 400_000, 20_000)
        ]
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 40 * 1000


def test_create_log_tables_preserves_existing_rows(spark, tmp_path):
    web_table, auth_table = create_log_tables(spark, str(tmp_path))
    web_table.insert(table(spark, "web_logs", [request()]))
    assert [
        log_table.events().count()
        for log_table in create_log_tables(spark, str(tmp_path))
    ] == [1, 0]
    assert auth_table.events().columns == ["id", *AUTH.fields]


def test_clustered_table_is_sorted_and_lookups_prune_partitions(
    spark, tmp_path, capsys
):
    rows = [
        request(f"10.0.0.{n % 7}", n * 1000, status=(200, 404)[n % 2])
        for n in range(400)
    ]
    web_df = table(spark, "web_logs", rows)
    clustered_table = upkeep.cluster_logs(
        upkeep.cluster_logs(web_df, ACCESS, str(tmp_path)).events(),
        ACCESS,
        str(tmp_path),
    )
    assert collect_sorted(clustered_table.events()) == collect_sorted(web_df)
    for path in clustered_table.read().inputFiles():
        sort_keys = [
            (row["status"], row["ip"])
            for row in pq.ParquetFile(path.removeprefix("file://")).read().to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)

    matched_df = clustered_table.find(
        "10.0.0.3", ["404"], since=timestamp_at(101_000), until=timestamp_at(143_000)
    )
    assert collect_sorted(matched_df, "id") == [102, 116, 130]
    matched_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(ip,10.0.0.3)" in plan and "EqualTo(status,404)" in plan
    assert "2026-03-09" in plan.split("PartitionFilters:")[1].splitlines()[0]


@pytest.fixture
def four_days(spark, workspace):
    workspace.table(ACCESS).insert(
        table(spark, "web_logs", [request(second=day * DAY) for day in (2, 1, 0, 0)])
    )
    workspace.table(AUTH).insert(
        table(
            spark,
            "auth_logs",
            [failed_login("a", second) for second in (2 * DAY - 1, 3 * DAY)],
        )
    )
    return workspace


EXPECTED_TIERS = [
    ("auth_logs", date(2026, 3, 9), "archive", 1),
    ("auth_logs", date(2026, 3, 11), "live", 1),
    ("web_logs", date(2026, 3, 8), "archive", 2),
    ("web_logs", date(2026, 3, 9), "archive", 1),
    ("web_logs", date(2026, 3, 10), "live", 1),
]


@pytest.mark.parametrize("stopped_in", ["archive/web_logs", "tables/web_logs"])
def test_expiry_recovers_from_crash_and_is_idempotent(four_days, stopped_in):
    with crash_at_commit(stopped_in), pytest.raises(Crash):
        upkeep.expire_old_logs(four_days, 2)
    assert four_days.table(ACCESS).read().count() == 4
    upkeep.recluster(four_days)
    upkeep.expire_old_logs(four_days, 2)
    assert upkeep.expire_old_logs(four_days, 2) == {"web_logs": 0, "auth_logs": 0}
    assert collect_sorted(upkeep.count_rows_by_tier(four_days)) == EXPECTED_TIERS


def test_late_row_in_expired_partition_stays_live_until_archived(spark, four_days):
    upkeep.expire_old_logs(four_days, 2)
    live_table = four_days.table(ACCESS)
    assert list(map(os.path.basename, live_table.unused_folders())) == [
        "event_date=2026-03-08",
        "event_date=2026-03-09",
    ]
    assert live_table.last_id() == 4

    live_table.insert(table(spark, "web_logs", [request("late")]))
    assert collect_sorted(live_table.read(), "ip") == ["a", "late"]
    assert upkeep.expire_old_logs(four_days, 2)["web_logs"] == 1
    assert collect_sorted(four_days.archive(ACCESS).read(), "ip") == [
        "a",
        "a",
        "a",
        "late",
    ]
