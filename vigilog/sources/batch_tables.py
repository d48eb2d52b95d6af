"""Parquet tables with atomic, idempotent batch writes.

Plain `mode("append")` cannot guarantee this after a crash. Instead, each batch is written to a new folder and
becomes visible only once a small manifest lists it:

    table/batch=0000000007-1f3a9c2e/event_date=2026-03-01/part-....parquet
    table/_manifests/7.json

Files are immutable and deleted only by `reclaim`, so readers need no locks. A table supports one writer at a time.
"""

import json
import math
import time
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from itertools import takewhile
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    unix_date,
    xxhash64,
)
from pyspark.sql.types import DataType

from vigilog.functions.times import event_date
from vigilog.operators.frames import empty_dataframe, union_by_name
from vigilog.operators.joins import lookup_join
from vigilog.schemas import BOOLEAN, DATE, INT, STRING, build_schema
from vigilog.session import map_concurrently
from vigilog.sources import files
from vigilog.sources.scratch import Stored


class BatchId(NamedTuple):
    """Identifies a batch so that a table can detect replays. Batch numbers must increase within each source."""

    source: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.source}#{self.number}"


@dataclass(frozen=True)
class Manifest:
    """The state of a table at one version.

    `folders` maps each committed folder, oldest first, to its compaction level.
    `applied` holds the last committed batch number per source, and `notes` holds job-defined commit metadata.
    """

    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class BatchTable:
    """An append-only table, partitioned by the `event_date` of the timestamp column `dated_by` if one is given."""

    # Number of similarly sized folders that triggers a compaction. This keeps both the folder count and write
    # amplification logarithmic in the number of batches, however long a stream runs.
    MERGE_AT = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: dict[str, DataType],
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.fields = fields
        self.dated_by = dated_by
        self._partitions = {"event_date": DATE} if dated_by else {}
        self._seen = Manifest()
        self._staged_here: dict[str, files.ManagedFolder] = {}
        self._superseded_at: dict[files.ManagedFolder, float] = {}

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version}.json"

    def _folder_path(self, name: str) -> str:
        return f"{self.path}/batch={name}"

    def manifest(self) -> Manifest:
        """Return the latest manifest, found by exponential search from the cached version."""
        version, step = self._seen.version, 1
        while step:
            found = files.exists(self.spark, self._manifest_path(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if version != self._seen.version:
            self._seen = Manifest(
                **json.loads(files.read_text(self.spark, self._manifest_path(version)))
            )
        return self._seen

    def exists(self) -> bool:
        return self.manifest().version > 0

    def required(self) -> Self:
        """Return this table, or raise if it does not exist. A mistyped path would otherwise read as empty."""
        if not self.exists():
            raise FileNotFoundError(f"No stored table at {self.path}")
        return self

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.commit([])

    def has(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.manifest().applied.get(batch.source, -math.inf) >= batch.number
        )

    def stage(
        self, rows: DataFrame, clustered_by: Sequence[str] = (), **options: str
    ) -> str:
        """Write rows to a new folder that stays invisible until `commit`, and return its name."""
        name = f"{self.manifest().version + 1:010d}-{uuid.uuid4().hex[:8]}"
        output_df = rows.select(
            *(col(column).cast(data_type) for column, data_type in self.fields.items())
        )
        if self.dated_by:
            output_df = output_df.withColumn("event_date", event_date(self.dated_by))
        if clustered_by:
            sort_columns = [*self._partitions, *clustered_by]
            output_df = output_df.repartitionByRange(
                *sort_columns
            ).sortWithinPartitions(*sort_columns)
        elif self.dated_by and "event_date" not in rows.columns:
            # Rebalance input that is not yet partitioned by date to avoid small files. Large dates are still split.
            output_df = output_df.hint("rebalance", "event_date")
        self._staged_here[name] = files.ManagedFolder(
            self.spark, self._folder_path(name)
        )
        writer = output_df.write.options(**files.NO_SUCCESS_MARKER, **options)
        writer.partitionBy(*self._partitions).parquet(self._folder_path(name))
        return name

    def _publish(
        self, folders: dict[str, int], batch: BatchId | None = None, **notes
    ) -> None:
        applied = self._seen.applied | ({batch.source: batch.number} if batch else {})
        manifest = Manifest(
            self._seen.version + 1, folders, applied, self._seen.notes | notes
        )
        files.create_text(
            self.spark,
            self._manifest_path(manifest.version),
            json.dumps(asdict(manifest)),
        )
        for name in (
            self._seen.folders.keys() - folders.keys()
        ) & self._staged_here.keys():
            self._superseded_at[self._staged_here.pop(name)] = time.monotonic()
        self._seen = manifest

    def commit(
        self,
        names: Sequence[str],
        batch: BatchId | None = None,
        overwrite: bool = False,
        **notes,
    ) -> None:
        """Commit staged folders, appending to or overwriting the existing ones.

        Fails if another job has committed since they were staged, for example when scheduled runs overlap.
        """
        current = self.manifest()
        if self.has(batch) or any(
            int(name.partition("-")[0]) != current.version + 1 for name in names
        ):
            raise FileExistsError(
                f"{self.path} was changed by another job in the meantime"
            )
        self._publish(
            ({} if overwrite else current.folders) | dict.fromkeys(names, 0),
            batch,
            **notes,
        )
        self._merge_newest_folders()

    def _merge_newest_folders(self) -> None:
        folders = self._seen.folders
        level = next(reversed(folders.values()), 0)
        candidates = list(
            takewhile(lambda name: folders[name] <= level, reversed(folders))
        )
        if len(candidates) >= self.MERGE_AT:
            # Drop the partition column so that `stage` rebalances the rows into fewer files.
            compacted = self.stage(
                self._condensed(self.read_folders(candidates)).drop("event_date")
            )
            self._publish(
                {name: folders[name] for name in folders if name not in candidates}
                | {compacted: level + 1}
            )
            self._merge_newest_folders()

    def _condensed(self, rows: DataFrame) -> DataFrame:
        """Return the rows to retain when compacting several folders."""
        return rows

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows, matching columns by name, unless the batch is already committed."""
        if not self.has(batch):
            self.commit([self.stage(rows)], batch)

    def overwrite(self, rows: DataFrame) -> None:
        self.commit([self.stage(rows)], overwrite=True)

    def read_folders(self, names: Sequence[str]) -> DataFrame:
        """Read the given staged or committed folders, with the folder name in a `batch` column."""
        schema = build_schema(**self.fields, batch=STRING, **self._partitions)
        if not names:
            return empty_dataframe(self.spark, schema)
        paths = (files.escape_glob(self._folder_path(name)) for name in names)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _visible_rows(self) -> DataFrame:
        return self.read_folders(list(self.manifest().folders))

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later commits do not affect the returned DataFrame."""
        return self._visible_rows().drop("batch")

    def read_days(self, days: Sequence[int]) -> DataFrame:
        """Read the date partitions for `days`, as returned by `collect_days_within`."""
        return self.read().filter(unix_date("event_date").isin(days))

    def reclaim(self, grace_seconds: float) -> None:
        """Delete folders that this instance wrote and then compacted or overwrote at least `grace_seconds` ago.

        This invalidates older snapshots, so allow for the slowest reader. Folders from earlier runs are not deleted.
        """
        for folder, superseded_at in list(self._superseded_at.items()):
            if time.monotonic() - superseded_at >= grace_seconds:
                folder.remove()
                del self._superseded_at[folder]

    def unused_folders(self) -> list[str]:
        """List folders the table no longer references, for external cleanup while no job is writing."""
        active_paths = {self._folder_path(name) for name in self.manifest().folders}
        entries = (
            entry
            for entry in files.list_names(self.spark, self.path)
            if entry.startswith("batch=")
        )
        return sorted({f"{self.path}/{entry}" for entry in entries} - active_paths)


class BucketedTable(BatchTable):
    """An append-only table optimized for key lookups on one column.

    Files are sorted by a hash bucket of that column and use small row groups, so looking up a few keys reads only a few
    row groups regardless of table size.
    """

    BUCKETS = 2**16
    ROWS_PER_GROUP = 20_000

    # Above this many keys a lookup touches nearly every row group, so the bucket filter is not pushed down.
    FEW_KEYS = 10_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: dict[str, DataType],
        bucketed_by: str,
    ):
        super().__init__(spark, path, dict(fields, _bucket=INT))
        self.bucketed_by = bucketed_by

    def _bucket(self) -> Column:
        return pmod(
            F.hash(col(self.bucketed_by).cast(self.fields[self.bucketed_by])),
            self.BUCKETS,
        )

    def stage(
        self, rows: DataFrame, clustered_by: Sequence[str] = (), **options: str
    ) -> str:
        # Rows that already have a bucket come from compaction, whose output holds most of the table. Hashing all
        # columns acts as a salt that spreads a skewed key across tasks.
        input_df = (
            rows.repartitionByRange("_bucket", xxhash64(*self.fields))
            if "_bucket" in rows.columns
            else rows
        )
        bucketed_df = input_df.withColumn(
            "_bucket", self._bucket()
        ).sortWithinPartitions("_bucket")
        row_group_options = {"parquet.block.row.count.limit": str(self.ROWS_PER_GROUP)}
        return super().stage(bucketed_df, clustered_by, **row_group_options, **options)

    def read_buckets(self, lookup_keys: Stored) -> DataFrame:
        """Return a superset of the rows matching `lookup_keys`. Callers must join to remove false positives."""
        df = self._visible_rows()
        if (
            not any(self._seen.folders.values())
            or lookup_keys.row_count > self.FEW_KEYS
        ):
            return df
        buckets = {
            bucket for (bucket,) in lookup_keys.rows.select(self._bucket()).collect()
        }
        # Scan files written without buckets separately, since Parquet cannot skip data on both predicates at once.
        pruned_df = df.filter(f"_bucket IN ({', '.join(map(str, buckets or [-1]))})")
        return pruned_df.union(df.filter(isnull("_bucket")))


class KeyedTable(BucketedTable):
    """A merge-on-read table with one row per key. Upserts write only changes; reads take the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: dict[str, DataType],
        keys: Sequence[str],
    ):
        super().__init__(
            spark, path, dict(fields, _removed=BOOLEAN), bucketed_by=keys[0]
        )
        self.keys = list(keys)

    def stage(
        self, rows: DataFrame, clustered_by: Sequence[str] = (), **options: str
    ) -> str:
        flagged_df = (
            rows
            if "_removed" in rows.columns
            else rows.withColumn("_removed", lit(None))
        )
        return super().stage(flagged_df, clustered_by, **options)

    def upsert(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` and delete the keys in `removed` (disjoint from `rows`), unless the batch is committed."""
        if removed is not None:
            rows = union_by_name(
                [rows, removed.select(*self.keys, lit(True).alias("_removed"))]
            )
        self.append(rows, batch)

    def _condensed(self, rows: DataFrame) -> DataFrame:
        # Each key has at most one row per folder, which bounds the window size.
        version_rank = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch"))
        )
        return rows.withColumn("_age", version_rank).filter(col("_age") == 1)

    def _current(self, rows: DataFrame) -> DataFrame:
        latest_df = self._condensed(rows) if len(self._seen.folders) > 1 else rows
        return (
            latest_df.filter(isnull("_removed"))
            .select(*self.fields)
            .drop("_removed", "_bucket")
        )

    def read(self) -> DataFrame:
        return self._current(self._visible_rows())

    def read_matching(
        self, lookup_keys: Stored, pushdown_filter: Column | bool = True
    ) -> DataFrame:
        """Return the current rows that match `lookup_keys` on the key columns it contains.

        `pushdown_filter` is applied at scan time, before deduplication, so no upsert may turn it from true to false.
        """
        join_keys = [key for key in self.keys if key in lookup_keys.rows.columns]
        versions_df = self.read_buckets(lookup_keys).filter(
            lit(pushdown_filter) | isnotnull("_removed")
        )
        return self._current(
            lookup_join(versions_df, lookup_keys, join_keys, "left_semi")
        )


def append_in_order(batch: BatchId, changes: dict[BatchTable, DataFrame]) -> None:
    """Append one batch to several tables, staging concurrently and committing in the given order.

    List each table before the tables it is derived from. On a retry after a failure, any table still missing the
    batch then sees its sources unchanged and receives the same rows.
    """
    pending_tables = [table for table in changes if not table.has(batch)]
    if pending_tables:
        names = map_concurrently(
            pending_tables[0].spark,
            lambda table: table.stage(changes[table]),
            pending_tables,
        )
        for table, name in zip(pending_tables, names):
            table.commit([name], batch)
