"""DataFrame helpers used throughout the library."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with `union_by_name`, prepending a `label_col` column that holds each one's key in `dfs`."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def evaluate_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into every filter that uses it, but not across a generator.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return input_df.select("*", inline(array(struct(*fields))))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Return an aggregate expression that sums `value` over the rows matching `condition`, or 0 if none match."""
    return F.sum(
        when(condition, col(value) if isinstance(value, str) else value).otherwise(0)
    )


def table_counts(**tables: DataFrame) -> DataFrame:
    """Return the row count of each table as (table_name, row_count)."""
    counts = {
        name: table.agg(count("*").alias("row_count")) for name, table in tables.items()
    }
    return union_with_label("table_name", counts)
