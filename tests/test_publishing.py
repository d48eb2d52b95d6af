"""Tests for publishing the dashboard CSV files. All IP addresses and requests are synthetic."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.functions import col, desc

from tests.rows import failed_login, request, table, collect_sorted
from vigilog.plans.publishing import (
    DASHBOARD_FILES,
    PublicationFailed,
    publish_dashboards,
    read_published_records,
)
from vigilog.schemas import ACCESS, AUTH
from vigilog.sources import files
from vigilog.sources.csv_files import export_csv_file, read_numbered_records

TIMELINE, SSH, WEB = DASHBOARD_FILES


def logs(spark, requests=(), events=()) -> dict:
    return {
        ACCESS: table(spark, "web_logs", requests),
        AUTH: table(spark, "auth_logs", events),
    }


def read_csv_records(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_republish_overwrites_files_with_standard_csv(spark, tmp_path, as_on_a_cluster):
    publish_dashboards(
        spark,
        logs(spark, [request(url="/../old")], [failed_login("a")]).get,
        str(tmp_path),
    )
    urls = [
        '/../a,"b"',
        " /../é\\",
        '/..\\"',
        "/../two\nlines",
        "/../return\r",
        "#/../",
    ]
    traversal_requests = [
        request(second=-n, url=url, method="") for n, url in enumerate(urls)
    ]
    row_counts = publish_dashboards(
        spark, logs(spark, traversal_requests).get, str(tmp_path)
    )

    assert row_counts == {
        f"{tmp_path}/{TIMELINE}": 2,
        f"{tmp_path}/{SSH}": 0,
        f"{tmp_path}/{WEB}": 6,
    }
    assert (
        tmp_path / SSH
    ).read_text() == "source_ip,auth_result,event_count,first_attempt,last_attempt\n"
    assert [record[3] for record in read_csv_records(tmp_path / WEB)] == [
        "requested_path",
        *reversed(urls),
    ]
    assert read_csv_records(tmp_path / WEB)[-1] == [
        "a",
        "2026-03-08 00:00:00",
        "",
        urls[0],
        "200",
    ]
    assert collect_sorted(read_published_records(spark, str(tmp_path))) == sorted(
        (name, number, *[*record, None][:5])
        for name in DASHBOARD_FILES
        for number, record in enumerate(read_csv_records(tmp_path / name))
    )


def test_failed_export_preserves_previous_file_without_blocking_others(
    spark, tmp_path, caplog
):
    publish_dashboards(
        spark, logs(spark, events=[failed_login("a")]).get, str(tmp_path)
    )
    previous_content = (tmp_path / SSH).read_text()

    failing_logs = logs(spark, [request(url="/../new")], [failed_login("b")])
    failing_logs[AUTH] = (
        failing_logs[AUTH]
        .repartition(2)
        .withColumn("action", col("action").cast("int").cast("string"))
    )
    with pytest.raises(PublicationFailed, match=SSH):
        publish_dashboards(spark, failing_logs.get, str(tmp_path))
    assert (tmp_path / SSH).read_text() == previous_content and "/../new" in (
        tmp_path / WEB
    ).read_text()
    assert f"Could not publish {tmp_path}/{SSH}" in caplog.text and not list(
        tmp_path.glob(".draft*")
    )


def test_replace_restores_backup_when_move_fails(spark, tmp_path):
    (tmp_path / "out.csv").write_text("good")
    with pytest.raises(Exception, match="lost-draft"):
        files.replace_with_backup(
            spark, str(tmp_path / "lost-draft"), str(tmp_path / "out.csv")
        )
    assert (tmp_path / "out.csv").read_text() == "good"


def test_file_export_refuses_to_overwrite_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        export_csv_file(spark.range(1), str(tmp_path))


def test_records_are_numbered_across_splits(
    spark, tmp_path, tiny_splits, as_on_a_cluster
):
    path = str(tmp_path / "out.csv")
    export_csv_file(spark.range(1, 501).orderBy(desc("id")), path)
    assert collect_sorted(read_numbered_records(spark, path)) == [
        (0, "id"),
        *((n, str(501 - n)) for n in range(1, 501)),
    ]
