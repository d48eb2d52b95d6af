"""Run the corpus operators on a folder of tables with production settings, with equivalent SQL where expressible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from vigilog.llm import (
    exact_dedup,
    importance,
    jaccard_join,
    line_dedup,
    lm_scoring,
    mixing,
    neighbours,
    toxicity,
)
from vigilog.llm.documents import WORD_PATTERN
from vigilog.llm.packing import explode_pieces, pack_documents
from vigilog.llm.token_shards import TokenShards, write_token_shards
from vigilog.llm.tokens import load_vocabulary
from vigilog.sources.files import escape_glob
from vigilog.sources.scratch import create_temp_folder

# Assigned to the sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(
        escape_glob(f"{data_dir.rstrip('/')}/{table_name}.parquet")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter(col("vec_id") % 100 == 0)
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with a Jaccard similarity of at least 0.9 on 3-word shingles."""
    return jaccard_join.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, targeting those labelled high quality."""
    docs_df = read_table(spark, data_dir, "documents")
    return importance.resample(
        docs_df,
        importance.select_high_quality_documents(
            docs_df, read_table(spark, data_dir, "labels")
        ),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words a corpus-sized mixture takes from each document, with at most three copies of each."""
    return mixing.mixture_plan(
        read_table(spark, data_dir, "documents"),
        mixing.round_robin_weights(*SOURCE_WEIGHTS),
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and return line counts and a hash of each remaining text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned_df = line_dedup.dedup_lines(docs_df, min_documents=10, keep_first=False)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards, then read them back and return each document's position and checksum."""
    path = f"{create_temp_folder(spark, 'tokens').path}/shards"
    write_token_shards(
        read_table(spark, data_dir, "documents"), path, load_vocabulary(spark)
    )
    stored_df = TokenShards(spark, path).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("tokens").alias("ids_crc32")
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity, from 0 to 3, with a model trained on the toxicity flags."""
    docs_df = read_table(spark, data_dir, "documents")
    return toxicity.score_severity(
        docs_df, toxicity.fit_to_flags(docs_df, read_table(spark, data_dir, "labels"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of each piece."""
    return explode_pieces(
        pack_documents(read_table(spark, data_dir, "documents"), load_vocabulary(spark))
    ).drop("ids")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on an 80% split, chosen by id checksum."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), load_vocabulary(spark), is_held_out
    )


def _ascii_lower_sql(sql_expr: str) -> str:
    return f"translate({sql_expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


_TEXT_SQL = "coalesce(text, '')"
_WORDS_SQL = f"regexp_extract_all({_ascii_lower_sql(_TEXT_SQL)}, '{WORD_PATTERN}')"
_STRIPPED_LINE_SQL = (
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(range(1, greatest(len(words) - 1, 2))) AS i FROM worded WHERE len(words) > 0),
shingles AS (SELECT DISTINCT doc_id, concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS shingle FROM starts),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 90 * (x.size + y.size - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

BOILERPLATE_REMOVAL_SQL = f"""
WITH split AS (SELECT doc_id, string_split({_TEXT_SQL}, chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (SELECT *, {_ascii_lower_sql(_STRIPPED_LINE_SQL)} AS key FROM lines),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id, sha256({_ascii_lower_sql(_TEXT_SQL)}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""
