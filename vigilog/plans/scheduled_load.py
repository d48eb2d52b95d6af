"""Scheduled, exactly-once ingestion of log files from landing folders.

A load first records its files in the ledger under the next load number, then commits their rows under that number. If a
recorded load is missing from the table, the next run completes it with the same files before ingesting new ones.

Files are identified by modification time and a checksum of their lines, not by name, so log rotation can rename or
compress a loaded file and reuse its name. Files must be complete on arrival: a file that grows is treated as new.
"""

import logging
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    floor,
    isnull,
    lit,
    row_number,
    unix_millis,
    when,
    xxhash64,
)

from vigilog.operators.frames import union_with_label
from vigilog.operators.ingest.parsing import validate_lines
from vigilog.plans.workspace import Workspace
from vigilog.schemas import DEFAULT_YEAR, LOG_KINDS, LogKind
from vigilog.session import map_concurrently
from vigilog.sources import files, scratch
from vigilog.sources.batch_tables import BatchId, KeyedTable
from vigilog.sources.listing import file_uri, read_all_files
from vigilog.sources.log_tables import append_logs, create_log_tables
from vigilog.sources.positions import relative_log_path
from vigilog.sources.text_logs import scan_log_files

log = logging.getLogger(__name__)

_BATCH_SOURCE = "landing"

# A backlog is processed in loads of at most this many files, which bounds the path list collected to the driver.
FILES_PER_LOAD = 50_000

# A file that matches the ledger on these columns is considered unchanged and is not read again.
_FILE_IDENTITY_COLUMNS = ["path", "size", "modified"]


def _list_files(spark: SparkSession, landing_folder: str) -> DataFrame:
    modified = unix_millis("modificationTime").alias("modified")
    files_df = read_all_files(spark, landing_folder, "binaryFile")
    return scratch.materialize(
        files_df.select(file_uri().alias("path"), col("length").alias("size"), modified)
    )


def _collect_paths(files_df: DataFrame) -> list[str]:
    """Collect the file paths to the driver, where Spark needs them to plan the scan."""
    return [
        files.escape_glob(unquote(row.path))
        for row in files_df.select("path").collect()
    ]


def _compute_checksums(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return (path, checksum) per file. The checksum sums line hashes, so a file can be split across tasks."""
    checksum = (
        F.sum(xxhash64("line").cast("decimal(28, 0)")).cast("string").alias("checksum")
    )
    return (
        scan_log_files(spark, paths)
        .groupBy(col("position.file").alias("path"))
        .agg(checksum)
    )


def _track_renames(ledger: KeyedTable, listing: DataFrame) -> None:
    """Update the ledger with the new path of each recorded file that was renamed or moved."""
    if not ledger.exists():
        return
    # Compression preserves the modification time, but not always with sub-second precision.
    second = floor(col("modified") / 1000)
    missing = (
        ledger.read()
        .join(listing, _FILE_IDENTITY_COLUMNS, "left_anti")
        .withColumn("second", second)
        .drop(*_FILE_IDENTITY_COLUMNS)
    )
    untracked = listing.join(
        ledger.read(), _FILE_IDENTITY_COLUMNS, "left_anti"
    ).withColumn("second", second)
    if paths := _collect_paths(untracked.join(missing, "second", "left_semi")):
        match_window = Window.partitionBy("second", "checksum")
        candidates = untracked.join(_compute_checksums(ledger.spark, paths), "path")
        # Add a row number to the join key so that files with the same checksum and time match one-to-one.
        candidates = candidates.withColumn(
            "twin", row_number().over(match_window.orderBy("path"))
        )
        missing = missing.withColumn(
            "twin",
            row_number().over(match_window.orderBy(desc("load_no"), "first_path")),
        )
        ledger.upsert(missing.join(candidates, ["second", "checksum", "twin"]))


def _record_next_load(
    ledger: KeyedTable, listing: DataFrame, landing_folder: str, files_per_load: int
) -> int:
    """Record up to `files_per_load` pending files in the ledger as the next load, and return the file count."""
    pending = listing.join(ledger.read(), _FILE_IDENTITY_COLUMNS, "left_anti")
    selected = scratch.store(pending.orderBy("path").limit(files_per_load))
    if selected.row_count:
        batch = BatchId(
            _BATCH_SOURCE, ledger.manifest().applied.get(_BATCH_SOURCE, 0) + 1
        )
        log_file = relative_log_path(
            col("path"), files.depth(ledger.spark, landing_folder)
        )
        entries = selected.rows.join(
            _compute_checksums(ledger.spark, _collect_paths(selected.rows)),
            "path",
            "left",
        )
        lineage_columns = {
            "load_no": lit(batch.number),
            "first_path": col("path"),
            "log_file": log_file,
        }
        ledger.upsert(entries.withColumns(lineage_columns), batch)
    return selected.row_count


def _complete_last_load(
    workspace: Workspace, kind: LogKind, listing: DataFrame, year: int
) -> int:
    """Append the rows of the last recorded load unless already committed, and return the number of files loaded."""
    ledger = workspace.loaded_files(kind)
    table = workspace.table(kind)
    batch = BatchId(_BATCH_SOURCE, ledger.manifest().applied.get(_BATCH_SOURCE, 0))
    if not batch.number or table.has(batch):
        return 0
    recorded = ledger.read().filter(col("load_no") == batch.number)
    entries = scratch.store(
        recorded.join(
            listing.withColumn("present", lit(True)), _FILE_IDENTITY_COLUMNS, "left"
        ),
        lost=F.max(when(isnull("present"), col("path"))),
    )
    if missing_path := entries.totals["lost"]:
        raise FileNotFoundError(
            f"{missing_path} was changed or removed before load {batch.number} had stored it"
        )
    # Safe to broadcast: a load has at most `files_per_load` file names.
    file_names = broadcast(entries.rows.select("path", "log_file"))
    lines = scan_log_files(workspace.spark, _collect_paths(entries.rows)).drop(
        "log_file"
    )
    named_lines = lines.join(
        file_names, col("position.file") == col("path"), "left"
    ).drop("path")
    row_count = append_logs(
        validate_lines(named_lines, kind, year),
        table,
        workspace.rejected_lines(kind),
        batch,
    )
    log.info(
        "Load %d stored %d rows from %d %s files",
        batch.number,
        row_count,
        entries.row_count,
        kind.name,
    )
    return entries.row_count


def load_new_files(
    workspace: Workspace,
    landing_folders: Mapping[LogKind, str],
    year: int = DEFAULT_YEAR,
    files_per_load: int = FILES_PER_LOAD,
) -> dict[str, int]:
    """Load all files in the landing folders that are not yet stored, and return the file count per log kind."""

    @scratch.scope()
    def load_backlog(kind: LogKind) -> int:
        ledger = workspace.loaded_files(kind)
        listing = _list_files(workspace.spark, landing_folders[kind])
        _track_renames(ledger, listing)
        with scratch.scope():
            loaded_count, recorded_count = (
                _complete_last_load(workspace, kind, listing, year),
                files_per_load,
            )
        while recorded_count == files_per_load:
            with scratch.scope():
                recorded_count = _record_next_load(
                    ledger, listing, landing_folders[kind], files_per_load
                )
                loaded_count += _complete_last_load(workspace, kind, listing, year)
        return loaded_count

    create_log_tables(workspace.spark, workspace.tables_folder)
    return dict(
        zip(
            (kind.name for kind in landing_folders),
            map_concurrently(workspace.spark, load_backlog, landing_folders),
        )
    )


def summarize_loaded_files(workspace: Workspace) -> DataFrame:
    """Return the row count and event time range per original file path, relative to its landing folder."""

    def summarize(kind: LogKind) -> DataFrame:
        file_names = workspace.loaded_files(kind).read().select("log_file")
        rows_by_file = workspace.table(kind).read().groupBy("log_file")
        totals = rows_by_file.agg(
            count("*").alias("rows_stored"),
            F.min("timestamp").alias("first_event"),
            F.max("timestamp").alias("last_event"),
        )
        return (
            file_names.distinct()
            .join(totals, "log_file", "left")
            .fillna({"rows_stored": 0})
        )

    return union_with_label(
        "log_kind", {kind.name: summarize(kind) for kind in LOG_KINDS}
    )
