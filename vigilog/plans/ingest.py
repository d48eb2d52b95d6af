"""Ingestion jobs that parse raw logs into cleaned CSVs and load those into log tables."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from vigilog.operators.frames import union_by_name, union_with_label
from vigilog.operators.ingest.parsing import validate_lines
from vigilog.operators.ingest.validation import (
    REQUIRED_FIELDS,
    filter_valid_rows,
    validate_records,
    split_by_completeness,
    rejected,
)
from vigilog.plans.workspace import Workspace
from vigilog.schemas import ACCESS, AUTH, DEFAULT_YEAR, DIRECTORY_FIELDS, LogKind
from vigilog.session import map_concurrently, run_concurrently
from vigilog.sources import files, scratch
from vigilog.sources.batch_tables import BatchId, BatchTable
from vigilog.sources.csv_files import export_csv, read_records
from vigilog.sources.log_tables import LogTable, append_logs, verify_count
from vigilog.sources.positions import assign_sequential_ids
from vigilog.sources.text_logs import scan_log_files

log = logging.getLogger(__name__)

PREVIEW_ROWS = 3


@dataclass(frozen=True)
class ParseResult:
    rows: int
    quarantined: int
    preview: list[Row]


def write_clean_csv(events: DataFrame, path: str, kind: LogKind) -> int:
    """Overwrite a cleaned CSV with `events`, excluding ids, and return the row count."""
    return export_csv(events.select(*kind.fields), path)


def read_clean_csv(spark: SparkSession, path: str, kind: LogKind) -> DataFrame:
    """Read the valid events from a cleaned CSV, cast to the log table's column types."""
    records = read_records(spark, path, list(kind.fields))
    return filter_valid_rows(validate_records(records, kind)).select(*kind.fields)


def _write_parse_output(
    workspace: Workspace,
    kind: LogKind,
    parsed: DataFrame,
    order_by: str,
    in_order: bool,
) -> ParseResult:
    ordered = filter_valid_rows(parsed).orderBy(order_by)
    row_count, quarantined_count, preview, _ = run_concurrently(
        workspace.spark,
        lambda: write_clean_csv(
            ordered if in_order else filter_valid_rows(parsed),
            workspace.cleaned_csv(kind),
            kind,
        ),
        rejected(parsed).count,
        lambda: ordered.select(*kind.fields).take(PREVIEW_ROWS),
        lambda: workspace.rejected_lines(kind).append(rejected(parsed)),
    )
    log.info(
        "Parsed %d %s events and quarantined %d lines. The first are:",
        row_count,
        kind.name,
        quarantined_count,
    )
    for event in preview:
        log.info("  %s", " | ".join(map(str, event)))
    return ParseResult(row_count, quarantined_count, preview)


@scratch.scope()
def parse_logs(
    workspace: Workspace, kind: LogKind, paths: files.Paths, year: int = DEFAULT_YEAR
) -> ParseResult:
    """Parse raw log files into the workspace's cleaned CSV, quarantining lines with an invalid timestamp or size.

    There is no shuffle, so line order is preserved only within each file split.
    """
    parsed = scratch.materialize(
        validate_lines(scan_log_files(workspace.spark, paths), kind, year)
    )
    return _write_parse_output(workspace, kind, parsed, "position", in_order=False)


def parse_in_order(
    workspace: Workspace, kind: LogKind, lines: DataFrame, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Like `parse_logs`, but preserve line order. Return the valid events, with ids from 1, backed by scratch space."""
    parsed_with_ids = assign_sequential_ids(
        validate_lines(lines, kind, year), only=isnull("reject_reason")
    )
    _write_parse_output(workspace, kind, parsed_with_ids, "id", in_order=True)
    return filter_valid_rows(parsed_with_ids)


def _append_and_verify(table: LogTable, append_fn: Callable[[], int]) -> int:
    table.create()
    expected_count = table.read().count() + append_fn()
    verify_count(table.path, table.read().count(), expected_count)
    log.info("%s now holds %d rows", table.kind.table, expected_count)
    return expected_count


def store_parsed(table: LogTable, events: DataFrame, batch: BatchId) -> int:
    """Append the output of `parse_in_order` to `table`. Equivalent to `store_logs`, without re-reading the CSV."""
    renumbered = events.withColumn("id", col("id") + (table.last_id() or 0)).select(
        "id", *table.kind.fields
    )
    return _append_and_verify(table, lambda: table.insert(renumbered, batch))


@scratch.scope()
def store_logs(
    workspace: Workspace, kind: LogKind, csv_path: str, batch: BatchId | None = None
) -> int:
    """Append the valid rows of a cleaned CSV to the log table with new ids, and return the table's row count.

    Reloading the same CSV duplicates its rows unless both loads use the same `batch`.
    """
    validated = validate_records(
        read_records(workspace.spark, csv_path, list(kind.fields)), kind
    )
    table = workspace.table(kind)
    return _append_and_verify(
        table,
        lambda: append_logs(validated, table, workspace.rejected_records(kind), batch),
    )


# Maps each staged dataset to its required fields and whether whitespace-only values count as missing.
_STAGED_DATASETS = {
    "staged_web_rows": (REQUIRED_FIELDS[ACCESS], False),
    "staged_auth_rows": (REQUIRED_FIELDS[AUTH], False),
    "directory_additions": (DIRECTORY_FIELDS, True),
}


def check_required_fields(
    spark: SparkSession, datasets: Mapping[str, DataFrame], output_dir: str
) -> DataFrame:
    """Write staged rows, with all their columns, to `valid/<dataset>` or `quarantine/<dataset>` under `output_dir`.

    Return the validation result for each row: (dataset, row_id, is_valid, missing_fields).
    """

    def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
        table = BatchTable(
            spark, path, {field.name: field.dataType for field in df.schema}
        )
        table.overwrite(df)
        return table.read()

    def validate_dataset(name: str) -> DataFrame:
        valid_df, rejected_df = split_by_completeness(
            datasets[name], *_STAGED_DATASETS[name]
        )
        return union_by_name(
            [
                write_and_read_back(valid_df, f"{output_dir}/valid/{name}"),
                write_and_read_back(rejected_df, f"{output_dir}/quarantine/{name}"),
            ]
        )

    results = union_with_label(
        "dataset",
        dict(zip(datasets, map_concurrently(spark, validate_dataset, datasets))),
    )
    missing_fields = coalesce("missing_fields", lit("")).alias("missing_fields")
    return results.select(
        "dataset", "row_id", isnull("missing_fields").alias("is_valid"), missing_fields
    )
