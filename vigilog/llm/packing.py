"""Pack tokenized documents into training sequences using online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open. A document is added to the best-fitting window; if none
fits, the fullest window is emitted to make room. Windows still open at the end of the partition are consolidated.
This leaves one leftover window per partition, and only those are shuffled and then merged in the same way.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr, inline, substring

from vigilog.llm.documents import doc_id, text
from vigilog.llm.tasks import Batches, map_batches, map_groups, slice_batches
from vigilog.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from vigilog.sources.scratch import materialize

SEQUENCE_SCHEMA = """
sequence_id long, n_tokens long, tokens binary,
pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>, leftover boolean
"""

# Number of partitions whose leftover windows are merged in one task.
MERGED_PARTITIONS = 64

# Size of each partition's sequence id range. The upper half is reserved for merged sequences.
IDS_PER_PARTITION = 2**32


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class OpenWindow(NamedTuple):
    room: int
    pieces: list[Piece]


@dataclass
class BestFitPacker:
    """Best-fit bin packer with at most `limit` open windows, sorted by ascending remaining capacity."""

    length: int
    limit: int
    max_padding: int
    windows: list[OpenWindow] = field(default_factory=list)

    def reopen(self, window: OpenWindow) -> None:
        insort(self.windows, window, key=attrgetter("room"))

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Pack a piece, splitting it if necessary, and yield any windows closed as a result."""
        while size := len(piece.ids):
            best_fit_index = bisect_left(self.windows, size, key=attrgetter("room"))
            if best_fit_index < len(self.windows):
                capacity, pieces = self.windows.pop(best_fit_index)
            elif size >= self.length or len(self.windows) < self.limit:
                capacity, pieces = self.length, []
            else:
                capacity, pieces = self.windows.pop(0)
                if capacity <= self.max_padding:
                    yield pieces
                    continue
            head, piece = piece.cut(capacity)
            pieces.append(head)
            if size < capacity:
                self.reopen(OpenWindow(capacity - size, pieces))
            else:
                yield pieces

    def consolidate(self) -> Iterator[list[Piece]]:
        """Repack the emptiest window into the others until at most one is open, yielding the closed windows."""
        self.limit = 1
        while len(self.windows) > 1:
            for piece in self.windows.pop().pieces:
                yield from self.place(piece)

    def drain(self) -> Iterator[list[Piece]]:
        """Close and yield all windows. Only the last can have more than `max_padding` unused positions."""
        yield from self.consolidate()
        while self.windows:
            yield self.windows.pop().pieces


def _windows_to_sequences(
    windows: Iterable[list[Piece]],
    sequence_ids: Iterator[int],
    length: int,
    pad_id: int,
    leftover: bool,
) -> dict:
    padding = np.full(length, pad_id, TOKEN_ID_DTYPE)
    columns = {
        "sequence_id": [],
        "n_tokens": [],
        "tokens": [],
        "pieces": [],
        "leftover": [],
    }
    for pieces in windows:
        piece_metadata, n_tokens = [], 0
        for piece in pieces:
            piece_metadata.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
            )
            n_tokens += len(piece.ids)
        token_chunks = [piece.ids for piece in pieces] + (
            [] if n_tokens.bit_count() == 1 else [padding[n_tokens:]]
        )
        for column, value in zip(
            columns.values(),
            (
                next(sequence_ids),
                n_tokens,
                b"".join(token_chunks),
                piece_metadata,
                leftover,
            ),
        ):
            column.append(value)
    return columns


def _sequence_to_window(sequence: dict, length: int) -> OpenWindow:
    tokens = np.frombuffer(sequence["tokens"], TOKEN_ID_DTYPE)
    pieces = [
        Piece(
            piece["doc_id"],
            piece["start"],
            piece["doc_tokens"],
            tokens[piece["offset"] :][: piece["length"]],
        )
        for piece in sequence["pieces"]
    ]
    return OpenWindow(length - sequence["n_tokens"], pieces)


def pack_documents(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    length: int = 2048,
    open_windows: int = 128,
    max_padding: int = 16,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into (sequence_id, n_tokens, tokens, pieces) rows that contain every token exactly once.

    `tokens` holds little-endian 32-bit token ids, padded to `length` unless `n_tokens` is a power of two, which can be
    batched as is. `pieces` maps each offset to its source document span. Sequence ids are unique but not consecutive.

    A document is split only if it is longer than `length`, or to fill a window that would otherwise be emitted with
    more than `max_padding` unused positions. At most one sequence per 64 partitions therefore exceeds that padding.

    A null or empty text is encoded as just the end token. Duplicate rows are each packed under their shared `doc_id`.
    """

    def pack_partition(batches: Batches) -> Iterator[dict]:
        packer = BestFitPacker(length, open_windows, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() * IDS_PER_PARTITION)
        for batch in slice_batches(batches):
            token_ids, offsets = vocabulary.encode(batch["text"])
            closed_windows = []
            for document_id, (start, stop) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                # Copy so that an open window does not keep the whole batch's token array in memory.
                closed_windows += packer.place(
                    Piece(document_id, 0, stop - start, token_ids[start:stop].copy())
                )
            yield _windows_to_sequences(
                closed_windows, sequence_ids, length, pad_id, leftover=False
            )
        yield _windows_to_sequences(
            packer.consolidate(), sequence_ids, length, pad_id, leftover=False
        )
        yield _windows_to_sequences(
            packer.drain(), sequence_ids, length, pad_id, leftover=True
        )

    def merge_leftovers(leftovers: pa.Table) -> dict:
        packer = BestFitPacker(length, open_windows, max_padding)
        sequences = leftovers.sort_by("sequence_id").to_pylist()
        for sequence in sequences:
            packer.reopen(_sequence_to_window(sequence, length))
        sequence_ids = count(sequences[0]["sequence_id"] + IDS_PER_PARTITION // 2)
        return _windows_to_sequences(
            packer.drain(), sequence_ids, length, pad_id, leftover=False
        )

    # Materialize so that both downstream branches and any task retries see the same windows.
    packed_df = materialize(
        map_batches(docs_df.select(doc_id(), text()), pack_partition, SEQUENCE_SCHEMA)
    )
    merge_key = expr(f"sequence_id div {IDS_PER_PARTITION * MERGED_PARTITIONS}")
    merged_df = map_groups(
        packed_df.filter("leftover").withColumn("near", merge_key),
        "near",
        merge_leftovers,
        SEQUENCE_SCHEMA,
    )
    return packed_df.filter("NOT leftover").union(merged_df).drop("leftover")


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token `ids` and their checksum."""
    token_ids = substring(
        "tokens",
        col("offset") * TOKEN_ID_DTYPE.itemsize + 1,
        col("length") * TOKEN_ID_DTYPE.itemsize,
    )
    pieces_df = sequences_df.select(
        "sequence_id", "tokens", inline("pieces")
    ).withColumn("ids", token_ids)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
