"""Track each row's position in its source files and assign sequential IDs in read order."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from vigilog.operators.joins import lookup_join
from vigilog.sources.listing import file_uri
from vigilog.sources.scratch import materialize

# A log too large for a single writer may be stored as a NAME.pieces folder of chunk files, ordered by name.
CHUNKS_SUFFIX = ".pieces"


def position() -> Column:
    """Return a (file, split, row) struct that sorts the rows of a file scan in read order."""
    return struct(
        file_uri().alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    ).alias("position")


def _strip_chunk_suffix(uri: Column) -> Column:
    return when(
        uri.contains(f"{CHUNKS_SUFFIX}/"),
        regexp_replace(uri, rf"\{CHUNKS_SUFFIX}/[^/]*$", ""),
    ).otherwise(uri)


def _percent_decode(name: Column) -> Column:
    return when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)


def file_name() -> Column:
    """Return the percent-decoded base name of the source log in a file scan."""
    return _percent_decode(substring_index(_strip_chunk_suffix(file_uri()), "/", -1))


def relative_log_path(uri: Column, depth: int) -> Column:
    """Return the log's percent-decoded path without its first `depth` folders."""
    return _percent_decode(
        regexp_replace(
            _strip_chunk_suffix(uri), f"^[^/]*(//[^/]*)?/([^/]+/){{0,{depth}}}", ""
        )
    )


def _read_order_columns() -> list[Column | str]:
    # Spark pads part numbers to five digits only, so part 100000 would sort before part 20000.
    padded_path = regexp_replace("_file", r"/part-(?=[0-9]+-[^/]*$)", "/part-0000000")
    return [
        regexp_replace(padded_path, r"/part-0*([0-9]{12}-[^/]*)$", "/part-$1"),
        "_file",
        "_split",
    ]


def _add_row_numbers(
    df: DataFrame, name: str, start: int, only: Column, split_window: WindowSpec
) -> DataFrame:
    """Number the rows within each split, then offset each split by the row count of the preceding splits.

    The rows are not shuffled; the window processes one row per split. They are materialized first because two
    scans of the same files may produce different splits.
    """
    data_columns = [column for column in df.columns if column != "position"]
    split_columns = [
        col("position.file").alias("_file"),
        col("position.split").alias("_split"),
    ]
    # The counter advances only when evaluated, so rows that fail `only` leave no gaps.
    counter = when(only, monotonically_increasing_id()).alias("_counter")
    indexed_df = materialize(df.select(*data_columns, *split_columns, counter))

    split_size = count("_counter").alias("size")
    min_counter = F.min("_counter").alias("first")
    preceding_count = F.sum("size").over(split_window) - col("size")
    offsets_df = (
        indexed_df.groupBy("_file", "_split")
        .agg(split_size, min_counter)
        .select(
            "_file", "_split", (preceding_count - col("first") + start).alias("_shift")
        )
    )
    joined_df = lookup_join(indexed_df, offsets_df, ["_file", "_split"])
    return joined_df.select(
        (col("_counter") + col("_shift")).alias(name), *data_columns
    )


def assign_sequential_ids(
    df: DataFrame, start: int = 1, name: str = "id", only: Column | bool = True
) -> DataFrame:
    """Replace `position` with sequential IDs in read order. Rows that fail `only` get a null ID.

    `df` must be a file scan, optionally filtered but not shuffled. The result does not re-read the source files.
    """
    return _add_row_numbers(
        df, name, start, lit(only), Window.orderBy(*_read_order_columns())
    )


def assign_ids_per_file(df: DataFrame, name: str) -> DataFrame:
    """Like `assign_sequential_ids`, but restart at 1 for each log file."""
    file_window = Window.partitionBy(_strip_chunk_suffix(col("_file"))).orderBy(
        *_read_order_columns()
    )
    return _add_row_numbers(df, name, 1, lit(True), file_window)
