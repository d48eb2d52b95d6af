"""Read and write CSV compatible with spreadsheet and dashboard tools: header row, doubled quotes, no trimming."""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from vigilog.schemas import STRING, build_schema
from vigilog.sources import files
from vigilog.sources.positions import assign_sequential_ids, position

log = logging.getLogger(__name__)

_CSV_DIALECT = dict(
    header=True,
    escape='"',
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
)

# Null is written as an empty field and the empty string as "". By default Spark reads both as null and treats NUL
# as an escape character. Unicode noncharacters serve as sentinels to override both defaults.
_READ_OPTIONS = dict(
    _CSV_DIALECT,
    nullValue="\ufdd0\ufdd0",
    charToEscapeQuoteEscaping="\ufdd1",
    enforceSchema=False,
    columnPruning=False,
)
_WRITE_OPTIONS = dict(_CSV_DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss")

# Matches the names Spark creates in the folder of a complete or partial export.
_EXPORT_FILE_PATTERN = re.compile(r"\.?(part-.*\.csv|_SUCCESS|_temporary)(\.crc)?")

# Part file name for single-file exports. It is stable, so saved dashboards can rely on it.
SINGLE_PART_NAME = "part-all.csv"

# Matches a line that is a complete record: each field is either properly quoted or contains no quotes.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def _require_replaceable(spark: SparkSession, path: str) -> None:
    if files.is_file(spark, path) or not all(
        map(_EXPORT_FILE_PATTERN.fullmatch, files.list_names(spark, path))
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier export, and is left as it is"
        )


@contextmanager
def _staged_export(rows: DataFrame, path: str) -> Iterator[tuple[str, int]]:
    """Write rows to a staging folder next to `path`, and yield its path and row count for the caller to publish."""
    temp_folder = files.TemporaryFolder(
        rows.sparkSession, path[: path.rfind("/") + 1] or ".", ".draft"
    )
    staging_path = f"{temp_folder.path}/export"
    observation = Observation()
    try:
        rows.observe(observation, count("*").alias("rows")).write.options(
            **_WRITE_OPTIONS
        ).csv(staging_path)
        yield staging_path, observation.get["rows"]
    finally:
        temp_folder.remove()
    log.info("Wrote %d rows to %s", observation.get["rows"], path)


def _get_single_part_path(spark: SparkSession, folder: str) -> str:
    (part_name,) = (
        name for name in files.list_names(spark, folder) if name.startswith("part-")
    )
    return f"{folder}/{part_name}"


def export_csv(rows: DataFrame, path: str, single_file: bool = False) -> int:
    """Write rows to a folder of CSV part files and return the row count. Only a previous export may be overwritten.

    Part files preserve row order when sorted by name. `single_file` writes `SINGLE_PART_NAME` from one task and is
    meant for small results. The previous export stays in place until the new one is complete, and is then moved to
    `<path>.replaced/` for external cleanup.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    _require_replaceable(spark, path)
    with _staged_export(rows.coalesce(1) if single_file else rows, path) as (
        staging_path,
        row_count,
    ):
        if single_file:
            files.publish(
                spark,
                _get_single_part_path(spark, staging_path),
                f"{staging_path}/{SINGLE_PART_NAME}",
            )
        files.replace_with_backup(spark, staging_path, path)
    return row_count


def export_csv_file(rows: DataFrame, path: str) -> int:
    """Like `export_csv`, but write one plain file for tools that cannot read a folder.

    The header is written even if there are no rows. A single task writes the file, so use a folder for large results.
    """
    spark = rows.sparkSession
    if files.exists(spark, path) and not files.is_file(spark, path):
        raise FileExistsError(f"{path} is a folder, and is left as it is")
    with _staged_export(rows.coalesce(1), path) as (staging_path, row_count):
        files.replace_with_backup(
            spark, _get_single_part_path(spark, staging_path), path
        )
    return row_count


def _is_splittable(spark: SparkSession, path: files.Paths) -> bool:
    """Return whether any file is large enough to split and a parallel scan finds no multiline records."""
    if not files.has_splittable_file(spark, path):
        return False
    line = col("value")
    return (
        spark.read.text(path)
        .filter(line.contains('"') & ~line.rlike(_RECORD_PATTERN))
        .isEmpty()
    )


def read_records(
    spark: SparkSession, path: files.Paths, fields: Sequence[str]
) -> DataFrame:
    """Read the named fields as strings, regardless of column order, along with each record's `position`.

    Empty fields become empty strings; fields missing from a short record become null. Large files are split across
    tasks unless a field contains a line break, in which case one task must read each file to find record boundaries.
    """
    reader = spark.read.options(
        multiLine=not _is_splittable(spark, path), **_READ_OPTIONS
    )
    header = reader.csv(files.require_paths(spark, path)).columns
    if missing_fields := [field for field in fields if header and field not in header]:
        raise ValueError(f"{path} has no column {', '.join(missing_fields)}")
    header = header or list(fields)

    # Spark populates the corrupt record column only for records with too few or too many fields.
    schema = build_schema(**dict.fromkeys(header, STRING), _uneven=STRING)
    records_df = (
        reader.schema(schema).option("columnNameOfCorruptRecord", "_uneven").csv(path)
    )
    unquoted_text = regexp_replace("_uneven", r'(?<![^,])"(?:[^"]++|"")*+"', "")
    comma_count = coalesce(regexp_count(unquoted_text, lit(",")), lit(len(header)))
    columns = (
        coalesce(field, when(comma_count >= header.index(field), "")).alias(field)
        for field in fields
    )
    return records_df.select(*columns, position())


def read_export(
    spark: SparkSession, path: str, schema: StructType, in_order: bool = False
) -> DataFrame:
    """Read the output of `export_csv`, casting to `schema` and optionally restoring the original row order."""
    string_schema = build_schema(**dict.fromkeys(schema.names, STRING))
    reader = spark.read.options(multiLine=True, lineSep="\n", **_READ_OPTIONS).schema(
        string_schema
    )
    records_df = reader.csv(files.escape_glob(path))
    if in_order and len(records_df.inputFiles()) > 1:
        # Spark orders part files by size, not by name.
        records_df = records_df.select("*", position()).orderBy("position")
    return records_df.select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )


def read_numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported file as (record_no, field_1, ...), with the header as record 0. Fields are never null."""
    path = files.escape_glob(path)
    options = dict(
        _READ_OPTIONS,
        header=False,
        lineSep="\n",
        multiLine=not _is_splittable(spark, path),
    )
    records_df = spark.read.options(**options).csv(path)
    fields = (
        coalesce(name, lit("")).alias(f"field_{index}")
        for index, name in enumerate(records_df.columns, 1)
    )
    return assign_sequential_ids(
        records_df.select(*fields, position()), start=0, name="record_no"
    )
