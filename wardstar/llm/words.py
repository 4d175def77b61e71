"""Vectorized word tokenization for batches of texts, using offsets into a shared byte buffer."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from wardstar.llm.batches import to_binary_array, to_list_array, offsets, concat_ranges


def _build_translation_table(word_byte_pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all other bytes to 0."""
    return bytes(
        bool(re.match(word_byte_pattern, bytes([value]))) for value in range(256)
    )


NON_SPACE = _build_translation_table(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = _build_translation_table(rb"[0-9A-Za-z\x80-\xff]")

SPANS_TYPE = "array<struct<start: long, end: long>>"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


class Words:
    """A tokenized batch of binary texts, with words indexed consecutively across the batch.

    Word i is `data[starts[i]:ends[i]]`. Text t contains `counts[t]` words, starting at index `first[t]`.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes, lower_case: bool = False
    ):
        contents = texts.to_pylist()
        # Spaces separate the texts and pad the buffer so an 8-byte read from within any word stays in bounds.
        joined = b" ".join([b"", *contents, b" " * 8])
        self.data = joined.lower() if lower_case else joined
        self._inside = np.frombuffer(self.data.translate(translation_table), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = (
            offsets(np.array([len(text) + 1 for text in contents], np.int64)) + 1
        )
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self))

    def strings(self) -> pa.Array:
        return to_binary_array(
            np.frombuffer(self.data, np.uint8)[self._inside], self.ends - self.starts
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word offsets within it."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        keep_mask = self._inside.copy()
        buffer[self.ends], keep_mask[self.ends] = ord(" "), True
        return buffer[keep_mask].tobytes(), offsets(self.ends - self.starts + 1)

    def prefixes(self, size: int) -> np.ndarray:
        """Pack up to the first `size` bytes of each word into an integer. `size` must be at most 8."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, size))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from its length and all of its bytes."""
        sizes = self.ends - self.starts
        hashes = splitmix64_mix(self.prefixes(8)) + sizes.astype(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tails = self._read(
            self.starts[word_indices] + tail_offsets,
            np.minimum(sizes[word_indices] - tail_offsets, 8),
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64_mix(tails ^ splitmix64_mix(tail_offsets)),
            offsets(tail_counts)[:-1],
        )
        return hashes

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a mask of the words that fall in any of the given half-open word index ranges."""
        deltas = np.bincount(starts, minlength=len(self) + 1) - np.bincount(
            stops, minlength=len(self) + 1
        )
        return np.cumsum(deltas[:-1]) > 0

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        return np.diff(offsets(mask)[self.first])

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's byte spans (`SPANS_TYPE`) for runs of consecutive words selected by `mask`."""
        run_continues = mask & np.roll(mask, -1) & (self.remaining() > 1)
        run_starts = np.flatnonzero(mask & ~np.roll(run_continues, 1))
        run_ends = np.flatnonzero(mask & ~run_continues)
        text_ids = self.text_of(run_starts)
        bounds = [
            self.starts[run_starts] - self.text_starts[text_ids],
            self.ends[run_ends] - self.text_starts[text_ids],
        ]
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return to_list_array(spans, np.bincount(text_ids, minlength=len(self.counts)))

    def in_spans(self, spans: pa.Array) -> np.ndarray:
        """Convert per-text byte spans to a word mask. This is the inverse of `Words.spans`."""
        text_offsets = self.text_starts[spans.value_parent_indices().to_numpy()]
        starts, ends = (
            bound.to_numpy() + text_offsets for bound in spans.flatten().flatten()
        )
        return self.covered(
            np.searchsorted(self.starts, starts), np.searchsorted(self.starts, ends)
        )

    def _read(self, byte_offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return (
            np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)[byte_offsets]
            & _LOW_BYTE_MASKS[sizes]
        )


class WindowHashes:
    """Polynomial rolling hashes for arbitrary windows of a sequence, computed from prefix sums."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray):
        powers, self._inverses = (
            np.cumprod(
                np.full(len(values), pow(self._BASE, exponent, 2**64), np.uint64)
            )
            for exponent in (1, -1)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(values * powers)]
        )

    def at(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + length] - self._sums[starts]) * self._inverses[
            starts
        ]


def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove sorted, disjoint spans from binary texts, preserving the separators around each span."""

    def iter_retained_segments(text: bytes, text_spans: list[dict]) -> Iterable[bytes]:
        bounds = [
            0,
            *(bound for span in text_spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        return (text[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))

    return pa.array(
        [
            b"".join(iter_retained_segments(*row))
            for row in zip(texts.to_pylist(), spans.to_pylist())
        ],
        pa.binary(),
    )
