import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from vigilog.llm import tokens
from vigilog.llm.token_shards import TokenShards, open_shard, write_token_shards
from vigilog.llm.wavelet import WaveletMatrix

TRICKY_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x0b", "\x1c", "\x85", " ", "́", "'s", "Σ", "İ", "<|endoftext|>", "ab"]
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(TRICKY_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, plain_ids, texts):
    ids, offsets = vocabulary.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(plain_ids, texts)
    )


def test_encoding_matches_reference_tokenizer_across_code_points(vocabulary, plain_ids):
    text = " ".join(f"{char} a{char}. {char}b?!" for char in map(chr, range(33, 0x530)))
    assert vocabulary.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_word_cache_eviction_does_not_change_encoding(
    vocabulary, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 500)
    for text in (random_text(seed, 300, vocabulary=400) for seed in range(4)):
        assert vocabulary.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "two  words\n"
    ids, _ = tokens.load_vocabulary(spark, path, end_id=50256).encode(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 50256]


@pytest.mark.parametrize(
    ("length", "alphabet"),
    [(1, 1), (511, 2), (512, 256), (3000, 257), (200_000, 100_000)],
)
def test_wavelet_matrix_queries_match_source_array(length, alphabet):
    rng = np.random.default_rng(length)
    ids = rng.integers(7, 7 + alphabet, length).astype(np.uint32)
    matrix = WaveletMatrix.build(ids)
    positions = rng.integers(0, length, 500)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token_id in [0, *ids[positions[:10]]]:
        assert np.array_equal(matrix.locate(token_id), np.flatnonzero(ids == token_id))
        assert matrix.count(token_id, length // 3, length // 2) == np.sum(
            ids[length // 3 : length // 2] == token_id
        )


def test_round_trip_and_lookups(
    spark, vocabulary, plain_ids, tmp_path, as_on_a_cluster
):
    rows = [
        *EDGE_CASE_ROWS,
        *((i * 37 % 200, random_text(i, i % 60)) for i in range(200)),
    ]
    write_token_shards(
        documents(spark, rows), str(tmp_path / "shards"), vocabulary, shard_tokens=2000
    )
    shards = TokenShards(spark, str(tmp_path / "shards"))

    stored_rows, token_stream = (
        sorted(shards.documents().collect(), key=lambda row: row.start),
        [],
    )
    for row in stored_rows:
        assert (row.start, row.n_tokens) == (len(token_stream), len(row.tokens) // 4)
        token_stream += np.frombuffer(row.tokens, "<u4").tolist()
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    expected = Counter(
        (row[0], np.array(plain_ids(row[1]), "<u4").tobytes()) for row in rows
    )
    assert Counter((row.doc_id, bytes(row.tokens)) for row in stored_rows) == expected

    shard_files = sorted((tmp_path / "shards").glob("*.parquet"))
    assert len(shard_files) > 8
    assert [
        token
        for file in shard_files
        for token in open_shard(str(file)).matrix.decode().tolist()
    ] == token_stream

    positions = [0, 1999, 2000, len(token_stream) - 1]
    assert dict(shards.tokens_at([*positions, len(token_stream)]).collect()) == {
        pos: token_stream[pos] for pos in positions
    }
    assert dict(shards.counts([1, token_stream[50], 49406]).collect()) == {
        1: len(rows),
        token_stream[50]: token_stream.count(token_stream[50]),
    }
    eos_occurrences = {
        (row.start + row.n_tokens - 1, row.doc_id, row.n_tokens - 1)
        for row in stored_rows
    }
    assert set(map(tuple, shards.occurrences(1).collect())) == eos_occurrences


def test_empty_table(spark, vocabulary, tmp_path):
    write_token_shards(documents(spark, []), str(tmp_path / "shards"), vocabulary)
    assert TokenShards(spark, str(tmp_path / "shards")).documents().collect() == []
