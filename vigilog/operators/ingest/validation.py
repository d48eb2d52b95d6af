"""Row validation before writing. Parquet does not enforce constraints, so they are checked here.

Validated rows have a `reject_reason` column, which is null for valid rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from vigilog.functions.text import is_null_or_empty, strip, parse_unsigned_int
from vigilog.functions.times import parse_iso_timestamp
from vigilog.schemas import ACCESS, AUTH, UNKNOWN_USER, LogKind

REQUIRED_FIELDS = {
    ACCESS: ("ip", "timestamp", "method", "url", "status", "bytes"),
    AUTH: ("timestamp", "source_ip", "action"),
}


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnull("reject_reason")).drop("reject_reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(isnotnull("reject_reason"))


def nullify_unless_rejected(validated_df: DataFrame, column: str) -> DataFrame:
    """Set a large column to null in valid rows, since only quarantined rows need it."""
    return validated_df.withColumn(
        column, when(isnotnull("reject_reason"), col(column))
    )


def missing_fields(required: Sequence[str], blank_is_missing: bool = False) -> Column:
    """Return the comma-separated names of the required fields that are null or empty."""
    values = {
        name: strip(name) if blank_is_missing else col(name).cast("string")
        for name in required
    }
    return concat_ws(
        ",", *(when(is_null_or_empty(value), name) for name, value in values.items())
    )


def split_by_completeness(
    df: DataFrame, required: Sequence[str], blank_is_missing: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (complete, incomplete). Incomplete rows get a `missing_fields` column."""
    missing = missing_fields(required, blank_is_missing)
    return df.filter(missing == ""), df.filter(missing != "").withColumn(
        "missing_fields", missing
    )


def _get_field_casts(kind: LogKind) -> dict[str, Column]:
    """Return the expressions that convert a record's string fields to the table schema."""
    timestamp = parse_iso_timestamp("timestamp")
    if kind is ACCESS:
        return dict(
            timestamp=timestamp,
            status=parse_unsigned_int("status", "int"),
            bytes=parse_unsigned_int("bytes", "bigint"),
        )
    # Only a null or empty username counts as missing: attackers do try accounts named `null` or `NA`.
    user = when(is_null_or_empty("target_user"), UNKNOWN_USER).otherwise(
        col("target_user")
    )
    return dict(
        timestamp=timestamp, target_user=user, message=nullif(col("message"), lit(""))
    )


def validate_records(records: DataFrame, kind: LogKind) -> DataFrame:
    """Cast and validate the string records of a cleaned CSV. Rejected rows keep their raw fields in `record`."""
    required = REQUIRED_FIELDS[kind]
    casts = _get_field_casts(kind)
    typed_df = records.withColumns(
        {"record": struct(*kind.fields), "_missing": missing_fields(required), **casts}
    )
    reason = when(col("_missing") != "", concat(lit("missing "), "_missing"))
    for name in casts:
        if name in required:
            reason = reason.when(isnull(name), f"invalid {name}")
    return nullify_unless_rejected(
        typed_df.withColumn("reject_reason", reason).drop("_missing"), "record"
    )
