"""Read and append to the employee directory.

The directory consists of a base CSV file or folder, followed by the batches in `<path>.appended/`. Batches are
numbered because part files have no inherent order. Existing rows are never rewritten.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from vigilog.operators.frames import empty_dataframe, union_by_name
from vigilog.schemas import BIGINT, DIRECTORY_FIELDS, STRING, build_schema
from vigilog.sources import files
from vigilog.sources.csv_files import export_csv, read_records

log = logging.getLogger(__name__)


def _list_batch_numbers(spark: SparkSession, path: str) -> list[int]:
    return [
        int(name)
        for name in files.list_names(spark, f"{path}.appended")
        if name.isdigit()
    ]


def _batch_path(path: str, batch_number: int) -> str:
    return f"{path}.appended/{batch_number:010d}"


def read_directory(
    spark: SparkSession, path: str, missing_ok: bool = True
) -> DataFrame:
    """Read all raw records with a `position` sort key. With `missing_ok`, a missing directory is treated as empty."""
    path = path.rstrip("/")
    if missing_ok and not files.exists(spark, path):
        log.warning("No employee directory at %s; continuing with an empty one", path)
        return empty_dataframe(
            spark,
            build_schema(**dict.fromkeys(DIRECTORY_FIELDS, STRING), position=BIGINT),
        )

    batch_paths = [
        files.escape_glob(_batch_path(path, number))
        for number in _list_batch_numbers(spark, path)
    ]
    path_groups = (
        [files.escape_glob(path), batch_paths]
        if batch_paths
        else [files.escape_glob(path)]
    )
    return union_by_name(
        read_records(spark, path_group, DIRECTORY_FIELDS).withColumn(
            "position", struct(lit(index).alias("part"), "position.*")
        )
        for index, path_group in enumerate(path_groups)
    )


def append_records(records_df: DataFrame, path: str) -> int:
    """Append records in order, creating the directory if needed, and return the number of rows written."""
    spark = records_df.sparkSession
    path = path.rstrip("/")
    staging_path = f"{path}.appended/draft-{uuid.uuid4().hex}"
    row_count = export_csv(records_df.select(*DIRECTORY_FIELDS), staging_path)
    next_batch_path = _batch_path(
        path, max(_list_batch_numbers(spark, path), default=0) + 1
    )
    files.publish(
        spark, staging_path, next_batch_path if files.exists(spark, path) else path
    )
    return row_count
