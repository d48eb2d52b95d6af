import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from vigilog.llm.packing import BestFitPacker, Piece, explode_pieces, pack_documents


def place_all(packer: BestFitPacker, sizes: list[int]) -> list[list[Piece]]:
    return [
        window
        for doc_id, size in enumerate(sizes)
        for window in packer.place(Piece(doc_id, 0, size, np.arange(size)))
    ]


def test_uses_best_fit_and_flushes_fullest_window_when_none_fits():
    packer = BestFitPacker(length=10, limit=2, max_padding=10)
    assert [
        [piece.doc_id for piece in window] for window in place_all(packer, [5, 7, 2, 6])
    ] == [[1, 2]]
    assert [window.room for window in packer.windows] == [4, 5]


@given(st.lists(st.integers(1, 90), max_size=60), st.integers(1, 6), st.integers(0, 8))
def test_respects_window_and_padding_limits_without_losing_tokens(
    sizes, max_open_windows, max_padding
):
    packer = BestFitPacker(32, max_open_windows, max_padding)
    windows = place_all(packer, sizes)
    assert len(packer.windows) <= max_open_windows
    windows += packer.drain()
    token_counts = sorted(sum(len(piece.ids) for piece in window) for window in windows)
    assert all(32 - max_padding <= count <= 32 for count in token_counts[1:])
    packed_tokens = sorted(
        (piece.doc_id, int(position))
        for window in windows
        for piece in window
        for position in piece.ids
    )
    assert packed_tokens == [
        (doc_id, position)
        for doc_id, size in enumerate(sizes)
        for position in range(size)
    ]


def test_every_token_appears_in_exactly_one_piece(spark, vocabulary, plain_ids):
    rng = random.Random(3)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, random_text(doc_id, rng.randrange(80))) for doc_id in range(400)),
    ]
    packed_df = pack_documents(
        documents(spark, rows), vocabulary, length=256, open_windows=8, max_padding=4
    )
    sequences, actual = packed_df.collect(), Counter()
    for sequence in sequences:
        tokens, token_count = np.frombuffer(sequence.tokens, "<u4").tolist(), 0
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert offset == token_count
            actual.update(
                (doc_id, doc_tokens, start + i, tokens[offset + i])
                for i in range(length)
            )
            token_count += length
        assert token_count == sequence.n_tokens
        assert tokens[token_count:] == (
            [] if token_count.bit_count() == 1 else [0] * (256 - token_count)
        )

    encoded = [(row[0], plain_ids(row[1])) for row in rows]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert sum(sequence.n_tokens < 252 for sequence in sequences) <= 1

    for piece in explode_pieces(packed_df).filter("doc_id BETWEEN 0 AND 400").collect():
        ids = dict(encoded)[piece.doc_id][piece.start :][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))


def test_power_of_two_length_sequence_is_not_padded(spark, vocabulary):
    (sequence,) = pack_documents(
        documents(spark, [(1, "a b"), (2, None)]), vocabulary
    ).collect()
    assert (sequence.n_tokens, len(sequence.tokens)) == (4, 16)


def test_empty_table(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).collect() == []
