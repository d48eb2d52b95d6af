"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally, included to catch name collisions.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "size",
    "count",
    "digest",
    "group",
    "node",
    "keep",
    "target",
    "_key",
    "_lane",
    "odd.name",
]

LONG_TEXT = " ".join(f"w{i % 5003}" + "\n" * (i % 11 == 0) for i in range(60_000))

EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "a"),
    (None, "a document without an id", "b"),
    (None, None, None),
    (9004, "this very row comes twice", "b"),
    (9004, "this very row comes twice", "b"),
    (9005, "one id", "a"),
    (9005, "but two texts", "a"),
    (9006, "ÉCOLE Straße \x1c 漢字 🙂 é <|endoftext|> IT'S", "é"),
    (9007, LONG_TEXT, "b"),
    (9008, "x" * 3000, "b"),
    (-(2**63), "lowest", "a"),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding columns whose names may collide."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES] + [
        create_map(lit(1), lit(2)).alias("tags")
    ]
    return spark.createDataFrame(table).coalesce(partitions).select("*", *extra_columns)


def random_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"t{rng.randrange(vocabulary)}" for _ in range(num_words))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
