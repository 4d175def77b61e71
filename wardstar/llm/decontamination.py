"""Detect benchmark contamination by n-gram overlap and remove the affected passages or training documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import (
    to_list_array,
    offsets,
    concat_ranges,
    make_text_udf,
    encode_utf8,
)
from wardstar.llm.words import (
    ALPHANUMERIC,
    SPANS_TYPE,
    WindowHashes,
    Words,
    splitmix64_mix,
    without_spans,
)
from wardstar.sources.scratch import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least 1 / CONTAMINATION_RATIO of its words match the benchmark.
CONTAMINATION_RATIO = 20

# Bytes of benchmark text per broadcast. The resulting n-gram set is about six times this size.
BROADCAST_TEXT_BYTES = 16 << 20


class NgramSet:
    """A hash index of the distinct n-grams in benchmark items. Matches are verified word by word."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        words = Words(texts, ALPHANUMERIC, lower_case=True)
        encoded = words.strings().dictionary_encode()
        self.item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        ngram_lengths = np.minimum(words.counts, window)
        ngrams_per_item = np.where(
            words.counts > 0, words.counts - ngram_lengths + 1, 0
        )
        starts = concat_ranges(words.first[:-1], ngrams_per_item)
        lengths = np.repeat(ngram_lengths, ngrams_per_item)
        # Find a seed with no hash collisions between distinct n-grams, so each hit has one candidate to verify.
        for self._seed in count():
            hashes = self._window_hashes(self._codes).at(starts, lengths)
            unique_hashes, first_indices, ngram_ids = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            self._starts = starts[first_indices].astype(np.int32)
            self._lengths = lengths[first_indices].astype(np.int32)
            if self._equal(self._codes, starts, lengths, ngram_ids).all():
                break
        self._hashes = pd.Index(unique_hashes)
        self._sizes = np.unique(lengths).tolist()
        pair_ngram_ids, self._items = _distinct_pairs(
            ngram_ids, np.repeat(np.arange(len(texts)), ngrams_per_item)
        )
        self._item_offsets = offsets(np.bincount(pair_ngram_ids))

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starting word index, length and n-gram id of every match in `words`."""
        codes = pc.index_in(words.strings(), self._vocabulary).fill_null(-1).to_numpy()
        # A match cannot cross a text boundary or include an out-of-vocabulary word.
        positions = np.arange(len(codes))
        next_unknown = np.minimum.accumulate(
            np.where(codes < 0, positions, len(codes))[::-1]
        )[::-1]
        max_lengths = np.minimum(words.remaining(), next_unknown - positions)
        hashes = self._window_hashes(codes)
        hits = [np.empty((3, 0), np.int64)]
        for size in self._sizes:
            starts = np.flatnonzero(max_lengths >= size)
            ngram_ids = self._hashes.get_indexer(hashes.at(starts, size))
            hits.append(
                np.stack([starts, np.full_like(starts, size), ngram_ids])[
                    :, ngram_ids >= 0
                ]
            )
        candidates = np.concatenate(hits, axis=1)
        return tuple(candidates[:, self._equal(codes, *candidates)])

    def items(
        self, texts: np.ndarray, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (text index, n-gram id) pairs to sorted, distinct (text index, item index) pairs."""
        texts, ngram_ids = _distinct_pairs(texts, ngram_ids)
        item_counts = self._item_offsets[ngram_ids + 1] - self._item_offsets[ngram_ids]
        return _distinct_pairs(
            np.repeat(texts, item_counts),
            self._items[concat_ranges(self._item_offsets[ngram_ids], item_counts)],
        )

    def _window_hashes(self, codes: np.ndarray) -> WindowHashes:
        return WindowHashes(splitmix64_mix(codes.astype(np.int64) + (self._seed << 32)))

    def _equal(
        self,
        codes: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        ngram_ids: np.ndarray,
    ) -> np.ndarray:
        is_equal = lengths == self._lengths[ngram_ids]
        for offset in range(lengths.max(initial=0)):
            active = np.flatnonzero(is_equal & (lengths > offset))
            is_equal[active] = (
                codes[starts[active] + offset]
                == self._codes[self._starts[ngram_ids[active]] + offset]
            )
        return is_equal


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((major.astype(np.int64) << 32) | minor)
    return pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int32)


def _build_ngram_sets(
    benchmark_df: DataFrame, window: int, max_bytes: int
) -> Iterator[NgramSet]:
    """Yield one or more n-gram sets, each built from at most `max_bytes` of text or a single oversized item."""
    id_type = benchmark_df.select("item_id").limit(0).toArrow().schema[0].type
    item_ids, texts, chunk_bytes = [], [], 0
    for item_id, text in benchmark_df.select(
        "item_id", encode_utf8()
    ).toLocalIterator():
        if texts and chunk_bytes + len(text) > max_bytes:
            yield NgramSet(
                pa.array(item_ids, id_type), pa.array(texts, pa.binary()), window
            )
            item_ids, texts, chunk_bytes = [], [], 0
        item_ids.append(item_id)
        texts.append(bytes(text))
        chunk_bytes += len(text) + 1
    yield NgramSet(pa.array(item_ids, id_type), pa.array(texts, pa.binary()), window)


def _scan_for_hits(
    shared: Broadcast, texts: pa.Array, earlier_spans: pa.Array
) -> pa.Array:
    ngrams = shared.value
    words = Words(texts, ALPHANUMERIC, lower_case=True)
    starts, lengths, ngram_ids = ngrams.occurrences(words)
    hit_mask = words.covered(starts, starts + lengths) | words.in_spans(earlier_spans)
    text_indices, item_indices = ngrams.items(words.text_of(starts), ngram_ids)
    item_ids = to_list_array(
        ngrams.item_ids.take(item_indices),
        np.bincount(text_indices, minlength=len(texts)),
    )
    fields = [
        words.counts,
        words.count_by_text(hit_mask),
        words.spans(hit_mask),
        item_ids,
    ]
    return pa.StructArray.from_arrays(fields, ["n_words", "n_hit", "spans", "item_ids"])


def _with_hits(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return each input row as a `document` struct, along with `n_words`, `n_hit`, `spans` and `item_ids`.

    The benchmark is broadcast to avoid a shuffle. If it exceeds `broadcast_bytes`, it is split into chunks
    and the documents are scanned once per chunk, accumulating hits across scans.
    """
    spark = documents_df.sparkSession
    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    hits_df = documents_df.select(
        F.struct("*").alias("document"),
        F.array().cast(SPANS_TYPE).alias("spans"),
        F.array().cast(f"array<{id_type}>").alias("item_ids"),
    )
    return_type = (
        f"n_words long, n_hit long, spans {SPANS_TYPE}, item_ids array<{id_type}>"
    )
    shared = None
    for ngrams in _build_ngram_sets(benchmark_df, window, broadcast_bytes):
        if shared:
            hits_df = materialize(hits_df)
            shared.destroy()
        shared = spark.sparkContext.broadcast(ngrams)
        scan_udf = make_text_udf(spark, partial(_scan_for_hits, shared), return_type)
        item_ids = F.sort_array(
            F.array_compact(F.array_union("item_ids", "new.item_ids"))
        ).alias("item_ids")
        hits_df = hits_df.withColumn(
            "new", scan_udf(encode_utf8("document.text"), "spans")
        ).select("document", "new.n_words", "new.n_hit", "new.spans", item_ids)
    return hits_df


def _is_contaminated(ratio: int) -> Column:
    return (F.col("n_hit") > 0) & (ratio * F.col("n_hit") >= F.col("n_words"))


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    ratio: int = CONTAMINATION_RATIO,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans` (byte offsets), `item_ids` and `contaminated` per document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each benchmark item
    (`item_id`, `text`) is split into overlapping n-grams of `window` words; a shorter item forms a single n-gram.
    A document word counts as a hit if it is part of any matching n-gram.

    Null texts have no words. Rows are evaluated independently, and `item_ids` is deduplicated. Items with a
    null id still produce hits but are omitted from `item_ids`.
    """
    hits_df = _with_hits(
        documents_df.select("doc_id", "text"), benchmark_df, window, broadcast_bytes
    )
    return hits_df.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        "spans",
        "item_ids",
        _is_contaminated(ratio).alias("contaminated"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    ratio: int = CONTAMINATION_RATIO,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated and return the rest unchanged."""
    return (
        _with_hits(documents_df, benchmark_df, window, broadcast_bytes)
        .where(~_is_contaminated(ratio))
        .select("document.*")
    )


def strip_benchmark_passages(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from `text`, keeping all rows. Null texts stay null."""
    stripped_bytes = make_text_udf(documents_df.sparkSession, without_spans, "binary")(
        encode_utf8("document.text"), "spans"
    )
    text = F.when(F.isnotnull("document.text"), stripped_bytes.cast("string"))
    hits_df = _with_hits(documents_df, benchmark_df, window, broadcast_bytes)
    return hits_df.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")
