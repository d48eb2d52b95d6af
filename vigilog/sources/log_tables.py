"""The two stored event tables, `web_logs` and `auth_logs`."""

import logging
import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from vigilog.operators.ingest.validation import filter_valid_rows, rejected
from vigilog.schemas import BIGINT, LOG_KINDS, STRING, LogKind
from vigilog.session import run_concurrently
from vigilog.sources import files
from vigilog.sources.batch_tables import BatchId, BatchTable
from vigilog.sources.positions import assign_sequential_ids

log = logging.getLogger(__name__)


class RowCountMismatchError(RuntimeError):
    """The number of rows written differs from the number of input rows."""


def verify_count(label: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise RowCountMismatchError(
            f"{label} has {actual} rows where {expected} were expected"
        )


def filter_by_period(
    df: DataFrame, since: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter events to [`since`, `until`). The predicates on `event_date` enable partition pruning."""
    if since is not None:
        start = lit(since.isoformat()).cast("timestamp_ntz")
        df = df.filter(
            (col("event_date") >= start.cast("date")) & (col("timestamp") >= start)
        )
    if until is not None:
        end = lit(until.isoformat()).cast("timestamp_ntz")
        df = df.filter(
            (col("event_date") <= end.cast("date")) & (col("timestamp") < end)
        )
    return df


class LogTable(BatchTable):
    """The event table for one kind of log, stored in `<folder>/<table name>` and partitioned by date.

    In addition to the event fields, each row has an `id` assigned in load order and its source `log_file`, if known.
    """

    # Loads are too large to compact automatically on commit, so compaction is left to `recluster`.
    MERGE_AT = math.inf

    def __init__(self, spark: SparkSession, folder: str, kind: LogKind):
        fields = dict(id=BIGINT, **kind.fields, log_file=STRING)
        super().__init__(
            spark, f"{folder.rstrip('/')}/{kind.table}", fields, dated_by="timestamp"
        )
        self.kind = kind

    def events(self) -> DataFrame:
        """Return the `id` and fields of every event. Raises if the table does not exist."""
        return self.required().read().select("id", *self.kind.fields)

    def last_id(self) -> int | None:
        """Return the ID high-water mark, which prevents ID reuse after rows expire or are overwritten."""
        return self.manifest().notes.get("last_id")

    def insert(
        self,
        events_df: DataFrame,
        batch: BatchId | None = None,
        overwrite: bool = False,
        clustered: bool = False,
        **notes,
    ) -> int:
        """Insert events that already have IDs and return the row count. Commits only if all rows were written.

        `clustered` sorts each date partition by status or action, address and timestamp, and adds a Bloom filter on
        the address, so that `find` can skip most files and row groups.
        """
        if "log_file" not in events_df.columns:
            events_df = events_df.withColumn("log_file", lit(None))
        stage_fn = self._stage_clustered if clustered else self.stage
        name, input_count = run_concurrently(
            self.spark, lambda: stage_fn(events_df), events_df.count
        )
        written_count, batch_max_id = (
            self.read_folders([name]).agg(count("*"), F.max("id")).first()
        )
        verify_count(f"The new batch of {self.path}", written_count, input_count)
        max_ids = [
            max_id for max_id in (batch_max_id, self.last_id()) if max_id is not None
        ]
        self.commit(
            [name], batch, overwrite, last_id=max(max_ids, default=None), **notes
        )
        log.info("Stored %d rows in %s", written_count, self.path)
        return written_count

    def _stage_clustered(self, events_df: DataFrame) -> str:
        bloom_options = {
            f"parquet.bloom.filter.enabled#{self.kind.address}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        return self.stage(
            events_df,
            [self.kind.category, self.kind.address, "timestamp", "id"],
            **bloom_options,
        )

    def _first_days(self) -> dict[str, str]:
        """Return the earliest retained date for each committed folder that has a retention cutoff."""
        cutoffs = self._seen.notes.get("first_days", {})
        return {
            name: cutoff
            for name, cutoff in cutoffs.items()
            if name in self._seen.folders
        }

    def retire_days(self, names: Sequence[str], cutoff_date: str) -> None:
        """Expire partitions before an ISO date in the given folders. Rows that arrive later are not affected."""
        folders = self.manifest().folders
        cutoffs = self._first_days()
        new_cutoffs = cutoffs | {
            name: max(cutoffs.get(name, ""), cutoff_date)
            for name in names
            if name in folders
        }
        if new_cutoffs != cutoffs:
            self.commit([], first_days=new_cutoffs)

    def _visible_rows(self) -> DataFrame:
        df = super()._visible_rows()
        cutoffs = self._first_days()
        for cutoff in set(cutoffs.values()):
            names = [name for name in cutoffs if cutoffs[name] == cutoff]
            df = df.filter(~col("batch").isin(names) | (col("event_date") >= cutoff))
        return df

    def unused_folders(self) -> list[str]:
        unused_paths = super().unused_folders()
        for name, cutoff in self._first_days().items():
            folder = self._folder_path(name)
            partitions = (
                entry
                for entry in files.list_names(self.spark, folder)
                if entry.startswith("event_date=")
            )
            unused_paths += [
                f"{folder}/{partition}"
                for partition in partitions
                if partition < f"event_date={cutoff}"
            ]
        return unused_paths

    def find(
        self,
        address: str | None = None,
        categories: Sequence[int | str] = (),
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> DataFrame:
        """Look up events by address, status or action, and time range. `until` is exclusive."""
        df = self.required().read()
        if address is not None:
            df = df.filter(col(self.kind.address) == address)
        if categories:
            data_type = self.kind.fields[self.kind.category]
            df = df.filter(
                col(self.kind.category).isin(
                    [lit(category).cast(data_type) for category in categories]
                )
            )
        return filter_by_period(df, since, until).drop("event_date")


def create_log_tables(spark: SparkSession, folder: str) -> list[LogTable]:
    """Return both log tables in a folder, creating them if they do not exist."""
    tables = [LogTable(spark, folder, kind) for kind in LOG_KINDS]
    for table in tables:
        table.create()
    return tables


def append_logs(
    validated_df: DataFrame,
    table: LogTable,
    quarantine: BatchTable,
    batch: BatchId | None = None,
    overwrite: bool = False,
) -> int:
    """Assign the next available IDs to the valid rows, store them, and return their count.

    The source files are read once, and rejected rows go to the quarantine table. Rows are not deduplicated, since
    identical events within the same second are legitimate. Only an already committed `batch` is skipped.
    """
    if table.has(batch):
        return 0
    numbered_df = assign_sequential_ids(
        validated_df, (table.last_id() or 0) + 1, only=isnull("reject_reason")
    )
    quarantine.append(rejected(numbered_df), batch)
    return table.insert(filter_valid_rows(numbered_df), batch, overwrite)
