"""Store a tokenized corpus as binary shards that can be queried without decoding.

Each shard is one compressed file containing a wavelet matrix of its token ids and an index of its documents. It is
stored as single-record Parquet, so Spark can commit it safely on any file system and a data loader needs only
`open_shard`. Shards contain whole documents in ascending order of document id.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_overlap,
    col,
    exists,
    lit,
    spark_partition_id,
)

from vigilog.llm.documents import document_key, text
from vigilog.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    lengths_to_offsets,
    pack_arrays,
    slice_batches,
)
from vigilog.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from vigilog.llm.wavelet import WaveletMatrix
from vigilog.operators.joins import lookup_join
from vigilog.sources.files import escape_glob

# `part` is the shard's range partition of document ids, and `offset` is the token count of that partition's earlier shards.
SHARD_SCHEMA = """
part int, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, alphabet array<long>, planes binary
"""
WRITE_OPTIONS = {
    "compression": "zstd",
    "maxRecordsPerFile": "1",
    "parquet.enable.dictionary": "false",
}


class Shard(NamedTuple):
    """An in-memory shard. Document i occupies positions `offsets[i]:offsets[i + 1]` of the matrix."""

    matrix: WaveletMatrix
    doc_ids: pa.Array
    offsets: np.ndarray


def _record_to_shard(records: pa.RecordBatch | pa.Table, row_index: int) -> Shard:
    alphabet = records["alphabet"][row_index].values.to_numpy().astype(TOKEN_ID_DTYPE)
    planes = np.frombuffer(records["planes"][row_index].as_buffer(), np.uint8)
    matrix = WaveletMatrix(alphabet, planes, records["n_tokens"][row_index].as_py())
    return Shard(
        matrix,
        records["doc_ids"][row_index].values,
        lengths_to_offsets(records["doc_lengths"][row_index].values.to_numpy()),
    )


def open_shard(path: str) -> Shard:
    """Load a single shard file without Spark."""
    return _record_to_shard(pq.read_table(path), 0)


def _fill_shards(
    batches: Batches, vocabulary: Vocabulary, shard_tokens: int
) -> Iterator[tuple[list, list, bytearray]]:
    """Yield each shard's document ids, lengths and tokens. A shard ends with the document that reaches the limit."""
    doc_ids, lengths, tokens = [], [], bytearray()
    for batch in slice_batches(batches):
        token_ids, offsets = vocabulary.encode(batch["text"])
        for doc_id, (start, stop) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            doc_ids.append(doc_id)
            lengths.append(stop - start)
            tokens += token_ids[start:stop].data
            if len(tokens) >= shard_tokens * TOKEN_ID_DTYPE.itemsize:
                yield doc_ids, lengths, tokens
                doc_ids, lengths, tokens = [], [], bytearray()
    if doc_ids:
        yield doc_ids, lengths, tokens


def write_token_shards(
    docs_df: DataFrame, path: str, vocabulary: Vocabulary, shard_tokens: int = 2**24
) -> None:
    """Tokenize all documents and write them to a new folder as shards of up to about `shard_tokens` tokens.

    A null or empty text is encoded as just the end token. Null document ids sort first. Rows that share an id are all
    written, in a deterministic order based on their text. An empty input produces a folder that reads back as empty.
    """

    def encode_partition(batches: Batches) -> Iterator[dict]:
        offset = 0
        for doc_ids, lengths, tokens in _fill_shards(batches, vocabulary, shard_tokens):
            matrix = WaveletMatrix.build(np.frombuffer(tokens, TOKEN_ID_DTYPE))
            yield {
                "part": [TaskContext.get().partitionId()],
                "offset": [offset],
                "n_tokens": [matrix.length],
                "doc_ids": [doc_ids],
                "doc_lengths": [lengths],
                "alphabet": [matrix.alphabet.tolist()],
                "planes": pack_arrays(
                    matrix.packed, lengths_to_offsets([len(matrix.packed)])
                ),
            }
            offset += matrix.length

    texts_df = docs_df.select(
        document_key(), text(), spark_partition_id().alias("split")
    ).select("key.*", "text", "split")
    sorted_df = texts_df.repartitionByRange(
        "doc_id", "content", "split"
    ).sortWithinPartitions("doc_id", "content")
    map_batches(sorted_df, encode_partition, SHARD_SCHEMA).write.options(
        **WRITE_OPTIONS
    ).parquet(path)


class TokenShards:
    """Reader for a folder written by `write_token_shards`. Positions are zero-based, corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, path: str):
        shards_df = spark.read.schema(SHARD_SCHEMA).parquet(escape_glob(path))
        # The unpartitioned window is safe because its input has only one row per write task.
        part_sizes_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        part_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
        joined_df = lookup_join(
            shards_df,
            part_sizes_df.select("part", part_offset.alias("earlier")),
            ["part"],
        )
        self._shards = joined_df.withColumn("start", col("earlier") + col("offset"))

    def _ask(
        self,
        query_shard: Callable[[Shard, int], Iterator[dict]],
        schema: str,
        shard_filter: Column,
    ) -> DataFrame:
        def query_partition(batches: Batches) -> Iterator[dict]:
            for batch in batches:
                for row_index, shard_start in enumerate(batch["start"].to_pylist()):
                    yield from query_shard(
                        _record_to_shard(batch, row_index), shard_start
                    )

        return map_batches(self._shards.filter(shard_filter), query_partition, schema)

    def documents(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, tokens) for every document. `tokens` holds little-endian 32-bit ids."""

        def decode_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            token_ids = shard.matrix.decode()
            split_points = (
                np.flatnonzero(
                    np.diff(shard.offsets[1:] * token_ids.itemsize // SLICE_BYTES)
                )
                + 1
            )
            for start, stop in pairwise([0, *split_points, len(shard.doc_ids)]):
                offsets = shard.offsets[start : stop + 1]
                yield {
                    "doc_id": shard.doc_ids[start:stop],
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "tokens": pack_arrays(
                        token_ids[offsets[0] : offsets[-1]], offsets - offsets[0]
                    ),
                }

        return self._ask(
            decode_shard,
            "doc_id long, start long, n_tokens long, tokens binary",
            lit(True),
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return (position, token_id) for the given positions, omitting any that are out of range."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: Shard, shard_start: int) -> Iterator[dict]:
            positions_in_shard = unique_positions[
                (shard_start <= unique_positions)
                & (unique_positions < shard_start + shard.matrix.length)
            ]
            yield {
                "position": positions_in_shard,
                "token_id": shard.matrix.access(positions_in_shard - shard_start),
            }

        first_position = col("start")
        last_position = col("start") + col("n_tokens") - 1
        contains_position = exists(
            lit(unique_positions),
            lambda position: position.between(first_position, last_position),
        )
        return self._ask(
            lookup_tokens, "position long, token_id long", contains_position
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return (token_id, occurrences) for the given token ids, omitting any that never occur."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: Shard, _: int) -> Iterator[dict]:
            present_ids = unique_ids[np.isin(unique_ids, shard.matrix.alphabet)]
            yield {
                "token_id": present_ids,
                "occurrences": [
                    shard.matrix.count(token_id) for token_id in present_ids
                ],
            }

        shard_counts_df = self._ask(
            count_tokens,
            "token_id long, occurrences long",
            arrays_overlap("alphabet", lit(unique_ids)),
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return (position, doc_id, offset) for every occurrence of a token. `offset` is relative to the document."""

        def locate_token(shard: Shard, shard_start: int) -> Iterator[dict]:
            local_positions = shard.matrix.locate(token_id)
            doc_indices = np.searchsorted(shard.offsets, local_positions, "right") - 1
            offsets = local_positions - shard.offsets[doc_indices]
            yield {
                "position": shard_start + local_positions,
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
            }

        return self._ask(
            locate_token,
            "position long, doc_id long, offset long",
            array_contains("alphabet", token_id),
        )
