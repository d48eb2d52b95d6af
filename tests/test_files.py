"""Tests for log file reading, CSV import and export, and scratch storage."""

import csv
import gzip
import os
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from tests.rows import (
    timestamp_at,
    sort_rows,
    request,
    table,
    collect_sorted,
    values,
    write_log,
)
from vigilog.sources import scratch
from vigilog.sources.csv_files import export_csv, read_export, read_records
from vigilog.sources.positions import assign_sequential_ids
from vigilog.sources.text_logs import (
    read_log_lines,
    read_log_lines_lenient,
    scan_log_files,
)


def read_csv_rows(folder: Path) -> list[list[str]]:
    """Read all part files with Python's csv module and return a single header followed by the records."""
    parts = []
    for part in sorted(folder.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            parts.append(list(csv.reader(file)))
    return parts[0][:1] + [record for part in parts for record in part[1:]]


def test_lines_are_numbered_across_splits(spark, tmp_path, tiny_splits):
    logs = {
        "a b+%20.log": [f"\t line {n} \r" for n in range(200)],
        "z.log": ["same", "", "same"],
    }
    for name, lines in logs.items():
        write_log(tmp_path / name, lines)
    assert (
        scan_log_files(spark, str(tmp_path)).select("position.split").distinct().count()
        > 5
    )
    expected = [
        (name, n, line.strip())
        for name, lines in logs.items()
        for n, line in enumerate(lines, 1)
    ]
    assert collect_sorted(read_log_lines(spark, str(tmp_path))) == expected


def test_reads_compressed_rotated_files(spark, tmp_path):
    write_log(tmp_path / "auth.log", ["new"])
    (tmp_path / "auth.log.2.gz").write_bytes(gzip.compress(b"old\nolder"))
    expected = [
        ("auth.log", 1, "new"),
        ("auth.log.2.gz", 1, "old"),
        ("auth.log.2.gz", 2, "older"),
    ]
    assert collect_sorted(read_log_lines(spark, f"{tmp_path}/auth.log*")) == expected


def test_reads_hidden_and_nested_log_files(spark, tmp_path, tiny_splits):
    names = [
        "auth.log",
        "_x.log",
        ".x.log",
        "host2/auth.log",
        "_old/deep/a b%.log",
        "_day=1/c.log",
    ]
    for name in names:
        write_log(tmp_path / name, [f"{name} {n}" for n in range(1, 60)])
    (tmp_path / "_packed.gz").write_bytes(gzip.compress(b"packed"))
    expected = [
        (Path(name).name, n, f"{name} {n}") for name in names for n in range(1, 60)
    ]
    for path in (str(tmp_path), f"{tmp_path}/*"):
        assert collect_sorted(read_log_lines(spark, path)) == sorted(
            [*expected, ("_packed.gz", 1, "packed")]
        )
    assert read_log_lines_lenient(spark, str(tmp_path / "_x.log")).count() == 59


def test_reads_part_files_as_single_log(spark, tmp_path):
    for part, lines in {
        "part-00009-x": "ab",
        "part-100000-x": "d",
        "part-20000-x": "c",
    }.items():
        write_log(tmp_path / "big.log.pieces" / part, lines)
    assert collect_sorted(read_log_lines(spark, str(tmp_path))) == [
        ("big.log", *line) for line in enumerate("abcd", 1)
    ]


@pytest.mark.parametrize("name", ["absent.log", "absent*"])
def test_missing_path_raises(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_log_lines(
            spark, [write_log(tmp_path / "there.log", ["x"]), str(tmp_path / name)]
        )


def test_lenient_read_drops_invalid_bytes_and_keeps_all_lines(spark, tmp_path):
    # Synthetic data with deliberately invalid UTF-8.
    (tmp_path / "system.log").write_bytes(b"Fai\xffled\n\xfe\xfe\n\xef\xbf\xbd\xc3\n")
    decoded_df = read_log_lines_lenient(spark, str(tmp_path))
    assert values(decoded_df, "line", "dropped_bytes") == [
        ("Failed", 1),
        ("", 2),
        ("\ufffd", 1),
    ]


def test_ids_follow_file_order_without_gaps(spark, tmp_path, tiny_splits):
    parts = {
        "part-00002-x": range(100),
        "part-20000-x": range(100, 105),
        "part-100000-x": range(105, 400),
    }
    for name, numbers in parts.items():
        write_log(tmp_path / name, map(str, numbers))
    even_df = scan_log_files(spark, str(tmp_path)).filter(
        col("line").cast("int") % 2 == 0
    )
    assert collect_sorted(assign_sequential_ids(even_df, start=50), "id", "line") == [
        (50 + n, str(2 * n)) for n in range(200)
    ]


def test_export_writes_standard_csv_in_row_order(spark, tmp_path, as_on_a_cluster):
    urls = [f'/{n},"q"\\ é ' for n in range(50)]
    df = table(
        spark,
        "web_logs",
        [request(second=7200 + n, url=url) for n, url in enumerate(urls)],
    )
    assert (
        export_csv(df.orderBy("timestamp").select("timestamp", "url"), str(tmp_path))
        == 50
    )
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_csv_rows(tmp_path) == [["timestamp", "url"]] + [
        [str(timestamp_at(7200 + n)), url] for n, url in enumerate(urls)
    ]
    reloaded_df = read_export(
        spark, str(tmp_path), df.select("timestamp", "url").schema, in_order=True
    )
    assert values(reloaded_df, "url") == urls

    assert (
        export_csv(df.orderBy(desc("id")).select("id"), str(tmp_path), single_file=True)
        == 50
    )
    assert len(list(tmp_path.glob("part-*"))) == 1
    assert read_csv_rows(tmp_path) == [["id"]] + [[str(n)] for n in range(50, 0, -1)]


def test_failed_export_preserves_previous_export(spark, tmp_path):
    export_csv(spark.range(2), str(tmp_path / "out"), single_file=True)
    with pytest.raises(Exception, match="half way"):
        export_csv(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('half way')) AS id"),
            str(tmp_path / "out"),
        )
    assert (tmp_path / "out" / "part-all.csv").read_text() == "id\n0\n1\n"
    assert os.listdir(tmp_path) == ["out"]


@pytest.mark.parametrize(
    ("last", "is_split"), [('"a,""b"""', True), ('"a\n7,b"', False)]
)
def test_large_csv_is_split_unless_it_has_multiline_records(
    spark, tmp_path, tiny_splits, last, is_split
):
    path = write_log(
        tmp_path / "large.csv",
        ["n,text", *(f"{n},plain" for n in range(200)), f"200,{last}"],
    )
    records_df = read_records(spark, path, ["n", "text"])
    with open(path, newline="") as file:
        assert (
            values(records_df.orderBy("position"), "n", "text")
            == list(map(tuple, csv.reader(file)))[1:]
        )
    assert (records_df.select("position.split").distinct().count() > 1) == is_split


def test_empty_export_writes_header(spark, tmp_path):
    assert export_csv(spark.range(0), str(tmp_path)) == 0
    assert read_csv_rows(tmp_path) == [["id"]]


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        export_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


_TEXTS = st.none() | st.text("a,\"'\\ \t\n\r#\x00\xa0\ufeff\U0001f600", max_size=5)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(_TEXTS, _TEXTS, _TEXTS, _TEXTS), min_size=40, max_size=60))
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, records):
    df = table(spark, "employee_directory", records).drop("row_id")
    path = str(tmp_path_factory.mktemp("export"))
    export_csv(df, path)
    assert collect_sorted(read_export(spark, path, df.schema)) == sort_rows(records)


def test_reads_columns_by_header_name_with_null_for_missing_fields(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_bytes(
        '\ufeffb,other,a\r\n1,x,2\r\n,x,\r\n"3,,",x\r\n4,x,,extra\r\n"5\n6",x,"7"""\r\n8\r\n'.encode()
    )
    expected = [
        ("2", "1"),
        ("", ""),
        (None, "3,,"),
        ("", "4"),
        ('7"', "5\n6"),
        (None, "8"),
    ]
    assert values(read_records(spark, str(path), ["a", "b"]), "a", "b") == expected
    with pytest.raises(ValueError, match="no column c"):
        read_records(spark, str(path), ["a", "c"])


def test_scratch_store_writes_to_shared_folder_and_collects_metrics(spark):
    stored = scratch.store(
        spark.range(10).select("id", lit("x" * 1000).alias("text")), top=F.max("id")
    )
    assert stored.folder.path.startswith(scratch.shared_folder(spark))
    assert (stored.row_count, stored.totals) == (10, {"top": 9})
    assert stored.byte_count > 10_000


def test_scratch_scope_cleans_up_only_its_own_results(spark):
    outside_scope = scratch.store(spark.range(1))
    with scratch.scope():
        inside_scope = scratch.store(spark.range(1))
    assert os.path.exists(outside_scope.folder.path) and not os.path.exists(
        inside_scope.folder.path
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_session(master: str) -> Mock:
        context = Mock(master=master, getCheckpointDir=lambda: None)
        return Mock(sparkContext=context, conf={})

    assert scratch.shared_folder(mock_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(mock_session("yarn"))
