"""Helpers for building small test tables. All IP addresses, names and log lines in the tests are synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from vigilog.schemas import FAILED_LOGIN, SUCCESSFUL_LOGIN, TABLE_SCHEMAS

# Two hours before a DST gap: 02:00 does not exist on this date in the test session's time zone.
START_TIME = datetime(2026, 3, 8)


def timestamp_at(seconds: int) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every table in TABLE_SCHEMAS to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def with_row_ids(rows: Iterable[Sequence], start: int = 1) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, start)]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the named table's schema, prepending a 1-based sequential ID to each row."""
    return spark.createDataFrame(
        arrow_table(name, with_row_ids(rows)), TABLE_SCHEMAS[name]
    )


def auth_lines_df(spark: SparkSession, *lines: str) -> DataFrame:
    return table(spark, "auth_lines", [("test.log", line) for line in lines])


def auth_event(action: str, ip: str, second: int, user: str | None) -> tuple:
    return timestamp_at(second), ip, action, user, f"{action} of {user}"


def failed_login(ip: str, second: int = 0, user: str | None = "root") -> tuple:
    return auth_event(FAILED_LOGIN, ip, second, user)


def failed_logins(
    ip: str, seconds: Iterable[int], user: str | None = "root"
) -> list[tuple]:
    return [failed_login(ip, second, user) for second in seconds]


def successful_login(ip: str, second: int = 0, user: str | None = "kim") -> tuple:
    return auth_event(SUCCESSFUL_LOGIN, ip, second, user)


def request(
    ip: str = "a",
    second: int = 0,
    url: str = "/",
    status: int = 200,
    size: int = 1,
    method: str = "GET",
):
    return ip, timestamp_at(second), method, url, status, size


def access_line(
    ip: str = "192.0.2.7",
    time: str = "03/Mar/2026:10:00:00 +0000",
    url: str = "/",
    tail: str = "200 512",
):
    return f'{ip} - - [{time}] "GET {url} HTTP/1.1" {tail}'


def sshd_line(message: str, header: str = "Mar  3 10:00:00 gw sshd[41]:") -> str:
    return f"{header} {message}"


def failed_password_message(user: str, ip: str) -> str:
    return f"Failed password for {user} from {ip} port 5000 ssh2"


def accepted_password_message(user: str, ip: str) -> str:
    return f"Accepted password for {user} from {ip} port 5000 ssh2"


def write_log(path: Path, lines: Iterable[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples, or as scalars if exactly one column is given."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def collect_sorted(df: DataFrame, *columns: str) -> list:
    return sort_rows(values(df, *columns))


def sort_rows(rows: Iterable) -> list:
    """Sort rows in ascending order with nulls last."""
    return sorted(
        rows,
        key=lambda row: [
            (v is None, v) for v in (row if isinstance(row, tuple) else (row,))
        ],
    )
