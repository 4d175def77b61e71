"""Text tokenization in Spark tasks, using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import os
import string
import struct
from codecs import charmap_decode
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardstar.errors import ConfigurationError
from wardstar.llm.batches import from_binary_array, offsets
from wardstar.llm.words import NON_SPACE, Words

# Storage format of token ids in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Word cache limits: the maximum number of entries (about 150 bytes each) and the maximum word length.
MEMO_WORDS = 650_000
MAX_CACHED_WORD_BYTES = 32

# Latin-1 letters, which are unchanged by Unicode NFC normalisation.
_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)

# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

_PROBE_TEXT = "Don't  Stop,\tat 12 CamelCased unheardof?! \r\ne\u0301té \u0301x\x0b\x0c東京 ΟΔΟΣ. Mr.; Größe's Día) ÿÞ' "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError(
            "name the folder of the tokenizers, or set TOKENIZER_DIR"
        )
    return str(Path(folder, name))


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordCache(dict):
    """Bounded cache that maps words to packed token ids, encoding them on a miss."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        self._encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = _pack_token_ids(self._encode(word))
        if len(self) >= MEMO_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids

    def look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.view(pa.binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array([self[word] for word in distinct_words], pa.binary()).take(
            dict_encoded.indices
        )


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split words into a lowercased alphabetic stem and trailing punctuation. Non-matching words get a null stem."""
    words = words.view(pa.string())
    matched = pc.if_else(
        pc.match_substring_regex(words, f"^[{_LETTERS}]+[[:punct:]]*$"), words, None
    )
    return pc.utf8_lower(pc.ascii_rtrim(matched, string.punctuation)), pc.coalesce(
        pc.utf8_ltrim(matched, _LETTERS), words
    )


class _Encoder:
    """Encodes each distinct word once if the tokenizer is case-insensitive and splits on whitespace and punctuation.

    This is several times faster than encoding whole texts, which is the fallback for other tokenizers.
    """

    def __init__(self, tokenizer_json: str, literal_specials: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        self._model = self._tokenizer.model
        self._stems, self._rests = _WordCache(self._stem_ids), _WordCache(
            self._text_ids
        )
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array(
            [f"{_PROBE_TEXT}{added_tokens} {added_tokens.upper()}".encode()]
        )
        self._by_word = np.array_equal(
            self._encode_words(probe)[0], self._encode_texts(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._encode_words(texts) if self._by_word else self._encode_texts(texts)

    def _text_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def _stem_ids(self, stem: bytes) -> list[int]:
        """Encode a stem directly with the tokenizer's model, since it needs no normalisation or pre-tokenization."""
        return [
            token.id
            for token in self._model.tokenize(
                charmap_decode(stem, "strict", _BYTE_LEVEL_ALPHABET)[0]
            )
        ]

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        packed = [_pack_token_ids(self._text_ids(text)) for text in texts.to_pylist()]
        return from_binary_array(pa.array(packed, pa.binary()), TOKEN_ID_DTYPE)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, NON_SPACE)
        dict_encoded = words.strings().dictionary_encode()
        stems, suffixes = _split_trailing_punctuation(dict_encoded.dictionary)
        packed = pc.binary_join_element_wise(
            self._stems.look_up(stems).fill_null(b""),
            self._rests.look_up(suffixes),
            b"",
        )
        ids, counts = from_binary_array(
            packed.take(dict_encoded.indices), TOKEN_ID_DTYPE
        )
        return ids, words.count_by_text(counts)


_get_encoder = lru_cache(maxsize=1)(_Encoder)


class Tokenization:
    """A broadcast tokenizer and its end-of-document token id, for use in Spark tasks.

    The tokenizer file is read on the driver and broadcast; its size scales with the vocabulary. With
    `literal_specials`, special token strings are encoded as ordinary text, so input never produces their ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        literal_specials: bool = False,
    ):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.id_limit = max(
            end_id + 1, Tokenizer.from_str(tokenizer_json).get_vocab_size()
        )
        self._definition = spark.sparkContext.broadcast(tokenizer_json)
        self._literal_specials = literal_specials

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts, appending the end id to each. Return the concatenated ids and per-text token counts."""
        ids, counts = _get_encoder(
            self._definition.value, self._literal_specials
        ).encode(texts)
        return (
            np.insert(ids, offsets(counts)[1:], self.end_id),
            counts.astype(np.int64) + 1,
        )
