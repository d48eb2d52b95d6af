"""Corpus-wide line deduplication that shuffles line hashes rather than the lines themselves.

Line hashes are range-partitioned and sorted by hash, document and position. A single pass over each partition then
sees each key's first occurrence first and keeps a running count of its documents. The result is joined back to each
document as a compressed bitmap of the lines to keep.

Range partitioning splits a hot key across tasks, which avoids skew. The few occurrences whose outcome depends on
another partition are resolved in a small second step.
"""

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    dense_rank,
    lit,
    rank,
    spark_partition_id,
    struct,
)

from vigilog.llm.documents import document_key, text, row_struct
from vigilog.llm.tasks import (
    Batches,
    as_bytes,
    make_arrow_udf,
    batch_to_dict,
    map_batches,
    slice_batches,
)
from vigilog.operators.joins import lookup_join
from vigilog.sources.scratch import materialize, store

OCCURRENCE_SCHEMA = "hash binary, doc_id long, content long, position int, n_lines int"
SORT_ORDER = ["hash", "doc_id", "content", "position"]


def _extract_line_occurrences(batches: Batches, min_length: int) -> Iterator[dict]:
    for batch in slice_batches(batches):
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        keys, offsets = (
            pc.ascii_trim_whitespace(lines.flatten()),
            lines.offsets.to_numpy(),
        )
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
        doc_indices = np.searchsorted(offsets, line_indices, "right") - 1
        yield {
            "hash": [
                hashlib.sha256(key).digest()[:16]
                for key in as_bytes(keys.take(line_indices))
            ],
            "doc_id": batch["doc_id"].take(doc_indices),
            "content": batch["content"].take(doc_indices),
            "position": line_indices - offsets[doc_indices],
            "n_lines": np.diff(offsets)[doc_indices],
        }


def _run_start_mask(values: pa.Array) -> np.ndarray:
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _flag_duplicate_lines(
    batches: Batches, min_documents: int, keep_first: bool
) -> Iterator[dict]:
    """Stream a sorted partition, yielding the occurrences to drop and, with `settled` false, those still pending.

    Only a key's first `min_documents` documents can be pending, so only those are carried over to the next batch.
    """
    carryover, partition_first_key = [], None
    for batch in batches:
        lines = pa.concat_batches([*carryover, batch])
        partition_first_key = partition_first_key or lines["hash"][0].as_py()
        is_new_key = _run_start_mask(lines["hash"])
        run_starts = np.flatnonzero(is_new_key)
        run_ids = np.cumsum(is_new_key) - 1
        running_doc_count = np.cumsum(is_new_key | _run_start_mask(lines["content"]))
        doc_rank = running_doc_count - running_doc_count[run_starts][run_ids]
        positions = lines["position"].to_numpy()

        is_frequent = (
            np.maximum.reduceat(doc_rank, run_starts)[run_ids] + 1 >= min_documents
        )
        is_kept_first = (
            keep_first & (doc_rank == 0) & (positions == positions[run_starts][run_ids])
        )
        is_first_key = (run_ids == 0) & (
            lines["hash"][0].as_py() == partition_first_key
        )
        is_last_key = run_ids == run_ids[-1]
        is_pending = (doc_rank < min_documents) & (is_first_key | is_last_key)

        carryover = [lines.filter(is_pending & is_last_key)]
        emit_mask = np.where(is_pending, ~is_last_key, is_frequent & ~is_kept_first)
        yield batch_to_dict(lines.filter(emit_mask)) | {
            "settled": ~is_pending[emit_mask]
        }
    for lines in carryover:
        yield batch_to_dict(lines) | {"settled": np.zeros(lines.num_rows, bool)}


def _resolve_pending_occurrences(
    pending: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the pending occurrences to drop. A key has at most `min_documents` documents here per partition it spans."""
    key_window = Window.partitionBy("hash")
    ranked = pending.withColumns(
        {
            "document": dense_rank().over(key_window.orderBy("doc_id", "content")),
            "first": rank().over(key_window.orderBy("doc_id", "content", "position"))
            == 1,
        }
    ).withColumn("documents", F.max("document").over(key_window))
    return ranked.filter(
        (col("documents") >= min_documents) & ~(col("first") & keep_first)
    ).select(pending.columns)


def _encode_bitmaps(line_counts: pa.Array, dropped: pa.Array) -> pa.Array:
    def encode_bitmap(n_lines: int, positions: list[int]) -> bytes:
        keep_mask = np.ones(n_lines, bool)
        keep_mask[positions] = False
        return zlib.compress(np.packbits(keep_mask), wbits=-zlib.MAX_WBITS)

    return pa.array(
        map(encode_bitmap, line_counts.to_pylist(), dropped.to_pylist()), pa.binary()
    )


def decode_keep_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a keep bitmap: one bit per line, most significant bit first, compressed with raw DEFLATE."""
    return np.unpackbits(
        np.frombuffer(zlib.decompress(bitmap, -zlib.MAX_WBITS), np.uint8), count=n_lines
    )


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return (key, keep) for each document from which `dedup_lines` drops a line; see `decode_keep_bitmap`."""
    texts = docs.select(document_key(), text()).select("key.*", "text")
    # Materialize first, because repartitionByRange reads its input a second time to sample the range boundaries.
    occurrences = store(
        map_batches(
            texts,
            partial(_extract_line_occurrences, min_length=min_length),
            OCCURRENCE_SCHEMA,
        )
    )
    sorted_occurrences = (
        occurrences.rows.withColumn("split", spark_partition_id())
        .repartitionByRange(*SORT_ORDER, "split")
        .sortWithinPartitions(*SORT_ORDER)
    )
    flag_duplicates = partial(
        _flag_duplicate_lines, min_documents=min_documents, keep_first=keep_first
    )
    flagged = materialize(
        map_batches(
            sorted_occurrences, flag_duplicates, f"{OCCURRENCE_SCHEMA}, settled boolean"
        )
    )
    occurrences.folder.remove()

    dropped = flagged.filter("settled").union(
        _resolve_pending_occurrences(
            flagged.filter("NOT settled"), min_documents, keep_first
        )
    )
    dropped_by_doc = dropped.groupBy("doc_id", "content", "n_lines").agg(
        collect_set("position").alias("positions")
    )
    bitmap = make_arrow_udf(docs.sparkSession, _encode_bitmaps, "binary")(
        "n_lines", "positions"
    )
    return dropped_by_doc.select(
        struct("doc_id", "content").alias("key"), bitmap.alias("keep")
    )


def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    output_texts = as_bytes(texts)
    line_counts = []
    dropped_counts = []
    for i, bitmap in enumerate(bitmaps.to_pylist()):
        kept_lines = lines = output_texts[i].split(b"\n")
        if bitmap is not None:
            kept_lines = list(compress(lines, decode_keep_bitmap(bitmap, len(lines))))
            output_texts[i] = b"\n".join(kept_lines)
        line_counts.append(len(lines))
        dropped_counts.append(len(lines) - len(kept_lines))
    count_arrays = (
        pa.array(counts, pa.int64()) for counts in (line_counts, dropped_counts)
    )
    fields = [pa.array(output_texts, pa.binary()).view(pa.string()), *count_arrays]
    return pa.StructArray.from_arrays(fields, ["text", "n_lines", "n_dropped"])


def dedup_lines(
    docs: DataFrame,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Return every row with duplicate lines removed from `text`, adding the counts `n_lines` and `n_dropped`.

    A line's key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If a key has at least
    `min_length` code points and occurs in at least `min_documents` documents, all its occurrences are dropped or, with
    `keep_first`, all but the first by id (nulls first) and position. The defaults keep each line once in the corpus.

    A null or empty text counts as one empty line. Rows with the same id and text count as one document and get the
    same result. Existing `n_lines` and `n_dropped` columns are overwritten.
    """
    keyed_docs = docs.select(document_key(), row_struct())
    with_bitmaps = lookup_join(
        keyed_docs,
        build_keep_bitmaps(docs, min_documents, keep_first, min_length),
        ["key"],
        "left",
    )
    apply_bitmaps_udf = make_arrow_udf(
        docs.sparkSession, _apply_bitmaps, "text string, n_lines long, n_dropped long"
    )
    deduplicated = with_bitmaps.select(
        "row", apply_bitmaps_udf(coalesce("row.text", lit("")), "keep").alias("result")
    )
    struct_by_column = dict.fromkeys(docs.columns, "row") | dict.fromkeys(
        ["text", "n_lines", "n_dropped"], "result"
    )
    return deduplicated.select(
        *(
            col(struct_name)[name].alias(name)
            for name, struct_name in struct_by_column.items()
        )
    )
