"""Pipeline from raw documents to training sequences: quality filtering, exact and near dedup, source mixing and packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of input tables, and processes the full output
of the previous stage. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilog.llm.exact_dedup import drop_exact_duplicates
from vigilog.llm.importance import select_high_quality_documents, filter_resampled
from vigilog.llm.jaccard_join import drop_near_duplicates
from vigilog.llm.mixing import round_robin_weights, mix_sources
from vigilog.llm.packing import explode_pieces, pack_documents
from vigilog.llm.queries import SOURCE_WEIGHTS, read_table
from vigilog.llm.tokens import load_vocabulary
from vigilog.sources.scratch import materialize


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents similar to those labelled high quality, using importance resampling."""
    return filter_resampled(
        docs, select_high_quality_documents(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Repeated documents keep their original ID."""
    return mix_sources(docs, round_robin_weights(*SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return one row per document piece, with its token IDs."""
    return explode_pieces(pack_documents(docs, load_vocabulary(spark)))


STAGES = [
    ("quality", select_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
