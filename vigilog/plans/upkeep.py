"""Log table maintenance: clustering, compaction and archival of expired days."""

import logging
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from vigilog.operators.frames import union_with_label
from vigilog.plans.workspace import Workspace
from vigilog.schemas import LOG_KINDS, LogKind
from vigilog.session import map_concurrently
from vigilog.sources.log_tables import LogTable

log = logging.getLogger(__name__)


def cluster_logs(events: DataFrame, kind: LogKind, folder: str) -> LogTable:
    """Overwrite the table in `folder` with a verified copy of `events`, clustered for `LogTable.find`."""
    table = LogTable(events.sparkSession, folder, kind)
    table.insert(events, overwrite=True, clustered=True)
    return table


def summarize_layout(tables: Iterable[LogTable]) -> DataFrame:
    """Return the row count, distinct IP count and id range per table, date and category (status or action)."""

    def summarize(table: LogTable) -> DataFrame:
        category = col(table.kind.category).cast("string").alias("category")
        groups = table.read().groupBy("event_date", category)
        return groups.agg(
            count("*").alias("row_count"),
            count_distinct(table.kind.address).alias("distinct_ips"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )

    return union_with_label(
        "table_name", {table.kind.table: summarize(table) for table in tables}
    )


def _delete_archived_rows(live: LogTable, archive: LogTable) -> None:
    """Delete from the live table the rows covered by the archive's latest checkpoint."""
    if checkpoint := archive.manifest().notes.get("taken"):
        live.retire_days(checkpoint["folders"], checkpoint["before"])


def recluster(workspace: Workspace) -> list[LogTable]:
    """Rewrite both log tables with a clustered layout, which also compacts the small files left by many loads."""

    def rewrite(live: LogTable) -> LogTable:
        _delete_archived_rows(live, workspace.archive(live.kind))
        return cluster_logs(live.read(), live.kind, workspace.tables_folder)

    return map_concurrently(
        workspace.spark,
        rewrite,
        [workspace.table(kind).required() for kind in LOG_KINDS],
    )


def _archive_days(live: LogTable, archive: LogTable, cutoff_date: date) -> int:
    """Archive rows before `cutoff_date`. Rows and checkpoint commit atomically, so an interrupted run can resume."""
    _delete_archived_rows(live, archive)
    checkpoint = {
        "folders": list(live.manifest().folders),
        "before": cutoff_date.isoformat(),
    }
    expired = live.read().filter(col("event_date") < checkpoint["before"])
    if expired.isEmpty():
        return 0
    archived_count = archive.insert(expired, taken=checkpoint)
    _delete_archived_rows(live, archive)
    return archived_count


def expire_old_logs(workspace: Workspace, retention_days: int = 14) -> dict[str, int]:
    """Move all but the last `retention_days` of both tables to the archive, and return the rows moved per table.

    Retention is measured from the latest event in either table. Files for expired days are no longer read, and
    `unused_folders` lists them for storage cleanup.
    """
    if retention_days < 1:
        raise ValueError("At least one day must be kept")
    dates_by_table = {
        kind.table: workspace.table(kind).required().read().select("event_date")
        for kind in LOG_KINDS
    }
    latest_date = (
        union_with_label("table_name", dates_by_table)
        .agg(F.max("event_date"))
        .first()[0]
    )
    if latest_date is None:
        return dict.fromkeys(dates_by_table, 0)
    cutoff_date = latest_date - timedelta(days=retention_days - 1)

    def archive_table(kind: LogKind) -> int:
        return _archive_days(
            workspace.table(kind), workspace.archive(kind), cutoff_date
        )

    archived_counts = dict(
        zip(dates_by_table, map_concurrently(workspace.spark, archive_table, LOG_KINDS))
    )
    log.info("Archived the rows before %s: %s", cutoff_date, archived_counts)
    return archived_counts


def count_rows_by_tier(workspace: Workspace) -> DataFrame:
    """Return the row count per table, date and storage tier (live or archive)."""

    def count_rows(kind: LogKind) -> DataFrame:
        tiers = {
            "live": workspace.table(kind).read(),
            "archive": workspace.archive(kind).read(),
        }
        return (
            union_with_label("tier", tiers)
            .groupBy("event_date", "tier")
            .agg(count("*").alias("row_count"))
        )

    return union_with_label(
        "table_name", {kind.table: count_rows(kind) for kind in LOG_KINDS}
    )
