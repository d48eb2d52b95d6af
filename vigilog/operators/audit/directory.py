"""The employee directory: an append-only table in which the latest record per username is the current one.

The caller chooses the ordering column: `position` for records read from CSV, `row_id` for a table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, max_by, struct

from vigilog.functions.text import strip
from vigilog.operators.frames import union_by_name
from vigilog.operators.ingest.validation import split_by_completeness
from vigilog.operators.sequences import (
    running_max,
    running_min,
    total,
    with_running_aggregates,
)
from vigilog.schemas import DIRECTORY_FIELDS


def _strip_fields(records: DataFrame) -> DataFrame:
    return records.withColumns({name: strip(name) for name in DIRECTORY_FIELDS})


def clean_directory_records(records: DataFrame) -> DataFrame:
    """Trim all fields and drop records with a null field, so a truncated record never overwrites a valid one."""
    return _strip_fields(records.dropna(subset=list(DIRECTORY_FIELDS)))


def get_current_directory(records: DataFrame, order: str = "position") -> DataFrame:
    """Return the latest valid record for each username, without merging fields across records."""
    latest_entry = max_by(struct(*DIRECTORY_FIELDS[1:]), order).alias("entry")
    return (
        clean_directory_records(records)
        .groupBy("username")
        .agg(latest_entry)
        .select("username", "entry.*")
    )


def validate_additions(additions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split new entries into valid rows (trimmed) and rejected rows with a null or blank field (unmodified)."""
    complete, incomplete = split_by_completeness(
        additions, DIRECTORY_FIELDS, blank_is_missing=True
    )
    return _strip_fields(complete), incomplete


def preview_additions(
    directory: DataFrame, additions: DataFrame, order: str = "position"
) -> DataFrame:
    """Return the directory that would result from upserting `additions`, without writing anything."""
    updates = get_current_directory(validate_additions(additions)[0], order)
    generations = [
        directory.withColumn("generation", lit(0)),
        updates.withColumn("generation", lit(1)),
    ]
    return get_current_directory(union_by_name(generations), "generation")


def build_approved_ip_history(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account's approved IP, with a `row_id` validity range per version."""
    keys, order = ["username"], ["row_id"]
    cleaned = clean_directory_records(records).select(
        "username", "row_id", "approved_ip"
    )
    with_previous = with_running_aggregates(
        cleaned,
        keys,
        order,
        before={"previous": running_max(struct("row_id", "approved_ip"))},
    )
    changes = with_previous.filter(
        ~col("approved_ip").eqNullSafe(col("previous.approved_ip"))
    ).drop("previous")
    versions = with_running_aggregates(
        changes,
        keys,
        order,
        before={"earlier": total(lit(1))},
        after={"next": running_min("row_id")},
    )
    return versions.select(
        "username",
        (col("earlier") + 1).cast("int").alias("version_no"),
        "approved_ip",
        col("row_id").alias("from_row_id"),
        col("next").alias("until_row_id"),
        isnull("next").alias("is_current"),
    )
