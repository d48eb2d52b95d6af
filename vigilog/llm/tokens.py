"""Encode texts as token ids with a pretrained tokenizer."""

import hashlib
import os
import re
import struct
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from vigilog.llm.documents import split_words
from vigilog.llm.tasks import as_bytes, lengths_to_offsets, pack_arrays, unpack_arrays

TOKEN_ID_DTYPE = np.dtype("<u4")

# Size limit of each worker's LRU cache of token ids by word, enough for about a million words.
REMEMBERED_BYTES = 36 * 2**20

WORDS_PER_CALL = 256

# A whitespace-insensitive tokenizer produces the same ids whether it encodes this text whole or word by word.
SPACING_PROBE = " It's  a\tSmall\n\ntest, of 12 wörds. \r\n"

# Latin or Cyrillic letters with a one-to-one lowercase mapping, plus any trailing punctuation. Matches most words.
PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁ]+)([.,;:!?]*)")

# The fast path matches the tokenizer on these words if it only lowercases, splits off punctuation and byte-encodes.
PLAIN_WORD_PROBES = (
    "a",
    "Tokenizers,",
    "camelCase.",
    "ÉCOLE?!",
    "Straße;",
    "Łódź:",
    "Привет...",
)

# Maps non-printable bytes to the printable code points that byte-level tokenizers use to represent them.
BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate([*range(33), *range(127, 161), 173])
}


class _Encoder:
    """Tokenizer wrapper with two fast paths, each enabled only if it matches the tokenizer on probe inputs.

    For a whitespace-insensitive tokenizer, ids are cached per word and only cache misses are tokenized. Plain words
    can then go directly to the BPE model, bypassing the normalizer and pre-tokenizer, which take 75% of the time.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._mark_ids = lru_cache(256)(self._piece_ids)
        self._words = self._ids = pa.array([], pa.binary())
        self._ages = np.zeros(0, np.int32)
        self._word_by_word = self._text_ids(SPACING_PROBE) == b"".join(
            self._word_ids(SPACING_PROBE.split())
        )
        self._plain_words = all(
            self._plain_word_ids(word) == self._text_ids(word)
            for word in PLAIN_WORD_PROBES
        )

    def _text_ids(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        ).tobytes()

    def _word_ids(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return as_bytes(
            pack_arrays(
                np.array(encoding.ids, TOKEN_ID_DTYPE), lengths_to_offsets(lengths)
            )
        )

    def _piece_ids(self, piece: str) -> bytes:
        tokens = self._merge(
            piece
            if piece.isascii()
            else piece.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
        )
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def _plain_word_ids(self, word: str) -> bytes | None:
        match = PLAIN_WORD_PATTERN.fullmatch(word)
        return match and self._piece_ids(match[1].lower()) + self._mark_ids(match[2])

    def _new_word_ids(self, uncached_words: pa.Array) -> pa.Array:
        words = [word.decode(errors="replace") for word in as_bytes(uncached_words)]
        encoded_words = (
            list(map(self._plain_word_ids, words))
            if self._plain_words
            else [None] * len(words)
        )
        fallback_indices = [
            index for index, token_ids in enumerate(encoded_words) if token_ids is None
        ]
        for start in range(0, len(fallback_indices), WORDS_PER_CALL):
            batch_indices = fallback_indices[start : start + WORDS_PER_CALL]
            for index, token_ids in zip(
                batch_indices, self._word_ids([words[index] for index in batch_indices])
            ):
                encoded_words[index] = token_ids
        return pa.array(encoded_words, pa.binary())

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words via the cache, whose Arrow arrays use a fifth of a dict's memory."""
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            is_recent = self._ages < np.quantile(self._ages, 0.75)
            self._words, self._ids = self._words.filter(is_recent), self._ids.filter(
                is_recent
            )
            self._ages = self._ages[is_recent]
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses], uncached_words = len(self._words) + np.arange(
            len(misses)
        ), words.take(misses)

        self._ids = pa.concat_arrays([self._ids, self._new_word_ids(uncached_words)])
        self._words, self._ages = pa.concat_arrays(
            [self._words, uncached_words]
        ), np.pad(self._ages + 1, (0, len(misses)))
        self._ages[hits] = 0
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._word_by_word:
            encoded_texts = [
                self._text_ids(text.decode(errors="replace"))
                for text in as_bytes(texts)
            ]
            return unpack_arrays(pa.array(encoded_texts, pa.binary()), TOKEN_ID_DTYPE)
        words = split_words(texts)
        token_ids, word_offsets = unpack_arrays(
            self._recall(words.distinct).take(words.codes), TOKEN_ID_DTYPE
        )
        return token_ids, word_offsets[words.offsets]


_encoder_cache: dict[str, _Encoder] = {}


@dataclass(frozen=True)
class Vocabulary:
    """Serializable handle to a broadcast tokenizer. Each worker loads it once and caches it until another is needed."""

    definition: Broadcast
    fingerprint: str
    size: int
    end_id: int

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the texts, with `end_id` after each text, and the per-text offsets.

        Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        if self.fingerprint not in _encoder_cache:
            _encoder_cache.clear()
            _encoder_cache[self.fingerprint] = _Encoder(self.definition.value)
        token_ids, offsets = _encoder_cache[self.fingerprint].encode(texts)
        return np.insert(token_ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def load_vocabulary(
    spark: SparkSession, path: str | None = None, end_id: int = 1
) -> Vocabulary:
    """Read a file of the `tokenizers` library, by default `word_bpe_49k.json` in the folder `$TOKENIZER_DIR`."""
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ).read_text(encoding="utf-8")
    vocab_size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1)
    fingerprint = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    return Vocabulary(
        spark.sparkContext.broadcast(tokenizer_json), fingerprint, vocab_size, end_id
    )
