"""Remove passages that occur earlier in the corpus, found by doubling the match length at each level.

A window can only be a duplicate if both of its halves are. Short windows are therefore matched first, and only
the duplicates are extended to twice their length and matched again.

The text is stored once, in chunks, and never shuffled. At each level, a chunk sends one key per distinct
candidate window to that key's hash bucket, which returns the duplicates. This limits skew: even a window that
makes up a third of the corpus reaches its bucket only once per chunk. One bit per word is kept between levels.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.batches import (
    Batches,
    to_binary_array,
    from_binary_array,
    map_batches,
    offsets,
    slice_batches,
    encode_utf8,
)
from wardstar.llm.task_files import create_file, open_file
from wardstar.llm.words import NON_SPACE, SPANS_TYPE, WindowHashes, Words, without_spans
from wardstar.sources.scratch import materialize, new_scratch_folder
from wardstar.sources.tables import create_local_df

WINDOW_WORDS = 20

# Nearly all windows shorter than this are duplicates, so matching them would not prune any candidates.
SEED_WORDS = 5

CHUNK_BYTES = 4 << 20
WORDS_PER_TASK = 4_000_000
WINDOWS_PER_BUCKET = 1_000_000

_CHUNK_SCHEMA = "chunk long, path string, batch long, n_marked long, marks binary"
_MESSAGE_SCHEMA = "bucket long, chunk long, keys binary, positions binary, doc_ids binary, marks binary"
_REPLY_SCHEMA = "chunk long, positions binary, marks binary"
_IPC_WRITE_OPTIONS = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
_IPC_READ_OPTIONS = pa.ipc.IpcReadOptions(use_threads=False)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class _MatchLevel:
    """A matching pass over windows of `length` words.

    If `after` is nonzero, only windows made of two marked windows of that length are candidates.

    A prefilter level compares 32 hash bits in addition to the bucket and marks every occurrence, as a false
    positive only adds a candidate. With `decides`, it compares 128 bits of SHA-256 over the words themselves.
    With `spare_first`, the first occurrence is left unmarked.
    """

    length: int
    after: int
    decides: bool = False
    spare_first: bool = False

    def candidates(self, words: Words, marks: np.ndarray) -> np.ndarray:
        is_candidate = words.remaining() >= self.length
        if self.after:
            is_candidate &= marks & np.roll(marks, self.after - self.length)
        return np.flatnonzero(is_candidate)

    def keys(self, words: Words, starts: np.ndarray) -> np.ndarray:
        """Return a row of uint32 values per window: the first selects its bucket, and the rest form its key."""
        if not self.decides:
            return (
                WindowHashes(words.hashes())
                .at(starts, self.length)
                .view("<u4")
                .reshape(-1, 2)
            )
        normalized_text, word_offsets = words.spaced()
        bounds = zip(
            word_offsets[starts].tolist(), word_offsets[starts + self.length].tolist()
        )
        digests = b"".join(
            [sha256(normalized_text[start:end]).digest() for start, end in bounds]
        )
        return np.frombuffer(digests, "<u4").reshape(-1, 8)[:, :5]

    def compare(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the first occurrences and the duplicates to mark, given keys in corpus order."""
        key_type = pa.binary(keys.shape[1] * keys.itemsize)
        key_array = pa.Array.from_buffers(
            key_type, len(keys), [None, pa.py_buffer(keys.tobytes())]
        )
        # Dictionary codes are assigned in order of appearance, so a first occurrence raises the running maximum.
        codes = key_array.dictionary_encode().indices.to_numpy()
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        return is_first, (
            ~is_first if self.spare_first else np.bincount(codes)[codes] > 1
        )


def _store_chunks(folder: str, chunk_bytes: int, batches: Batches) -> Batches:
    """Write chunks to an Arrow IPC file and yield a metadata row for each.

    Each task attempt writes its own file, so a chunk is immutable once a committed row references it.
    """
    path = f"{folder}/{uuid.uuid4().hex}.arrow"
    first_batch = next(batches)
    with create_file(path) as file, pa.ipc.new_file(
        file, first_batch.schema, options=_IPC_WRITE_OPTIONS
    ) as writer:
        for batch_idx, chunk in enumerate(
            slice_batches(chain([first_batch], batches), chunk_bytes)
        ):
            writer.write_batch(chunk.sort_by("doc_id"))
            metadata = {
                "chunk": (TaskContext.get().partitionId() << 32) + batch_idx,
                "path": path,
                "batch": batch_idx,
            }
            yield pa.RecordBatch.from_pylist(
                [
                    metadata
                    | {"n_marked": len(Words(chunk["text"], NON_SPACE)), "marks": b""}
                ]
            )


def _positions_to_bitmap(positions: np.ndarray) -> bytes:
    return np.packbits(np.bincount(positions) > 0).tobytes()


def _bitmap_to_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _read_chunks(
    batches: Batches,
) -> Iterator[tuple[int, pa.RecordBatch, Words, np.ndarray]]:
    """Yield the id, documents, words and marks of each stored chunk."""
    for metadata in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(metadata["path"]) as file:
            documents = pa.ipc.open_file(file, options=_IPC_READ_OPTIONS).get_batch(
                metadata["batch"]
            )
        words = Words(documents["text"], NON_SPACE)
        marks = np.zeros(len(words), bool)
        marks[_bitmap_to_positions(metadata["marks"])] = True
        yield metadata["chunk"], documents, words, marks


def _emit_bucket_messages(
    level: _MatchLevel, buckets: int, batches: Batches
) -> Batches:
    """Emit each chunk's distinct keys by bucket, plus a pass-through message that marks duplicates within the chunk."""
    for chunk_id, documents, words, marks in _read_chunks(batches):
        starts = level.candidates(words, marks)
        keys = level.keys(words, starts)
        is_first, is_duplicate = level.compare(keys)
        key_buckets = (keys[is_first, 0] % buckets).astype(np.min_scalar_type(buckets))
        distinct_idx = np.flatnonzero(is_first)[np.argsort(key_buckets, kind="stable")]
        bucket_ids, counts = np.unique(key_buckets, return_counts=True)
        doc_ids = np.empty(0, "<i8")
        if level.spare_first:
            doc_ids = np.repeat(
                documents["doc_id"].fill_null(2**63 - 1).to_numpy(), words.counts
            )[starts[distinct_idx]]
        messages = pa.record_batch(
            {
                "bucket": bucket_ids.astype(np.int64),
                "chunk": np.full(len(counts), chunk_id),
                "keys": to_binary_array(
                    keys[distinct_idx, 1:].ravel(), counts * (keys.shape[1] - 1)
                ),
                "positions": to_binary_array(
                    starts[distinct_idx].astype("<u4"), counts
                ),
                "doc_ids": to_binary_array(doc_ids, counts * level.spare_first),
                "marks": pa.repeat(b"", len(counts)),
            }
        )
        local_message = {
            "bucket": -1 - chunk_id,
            "chunk": chunk_id,
            "positions": b"",
            "marks": _positions_to_bitmap(starts[is_duplicate]),
        }
        yield from (
            messages,
            pa.RecordBatch.from_pylist([local_message], messages.schema),
        )


def _match_bucket(level: _MatchLevel, messages: pa.Table) -> pa.Table:
    """Find the duplicate keys in one bucket and return their positions per chunk."""
    if messages["bucket"][0].as_py() < 0:
        return messages.select(["chunk", "positions", "marks"])
    messages = messages.sort_by("chunk")
    positions, counts = from_binary_array(messages["positions"], "<u4")
    keys = from_binary_array(messages["keys"], "<u4")[0].reshape(len(positions), -1)
    order = (
        np.argsort(from_binary_array(messages["doc_ids"], "<i8")[0], kind="stable")
        if level.spare_first
        else slice(None)
    )
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = level.compare(keys[order])[1]
    duplicate_positions = to_binary_array(
        positions[is_duplicate], np.diff(offsets(is_duplicate)[offsets(counts)])
    )
    return pa.table(
        {
            "chunk": messages["chunk"],
            "positions": duplicate_positions,
            "marks": messages["marks"],
        }
    )


def _apply_replies(chunk: pa.Table, replies: pa.Table) -> pa.Table:
    local_positions = _bitmap_to_positions(b"".join(replies["marks"].to_pylist()))
    marks = _positions_to_bitmap(
        np.concatenate(
            [local_positions, from_binary_array(replies["positions"], "<u4")[0]]
        )
    )
    return pa.Table.from_pylist(
        [
            chunk.to_pylist()[0]
            | {"n_marked": len(_bitmap_to_positions(marks)), "marks": marks}
        ]
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files when it finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


class _ChunkedCorpus:
    """Stored chunks and their duplicate marks from the latest level. Initially, every word counts as marked."""

    def __init__(self, documents_df: DataFrame, chunk_bytes: int):
        self._spark = documents_df.sparkSession
        texts_df = documents_df.select(
            F.col("doc_id").cast("long"),
            encode_utf8(),
            F.isnull("text").alias("is_null"),
        )
        self._store(
            map_batches(
                texts_df,
                partial(_store_chunks, new_scratch_folder(self._spark), chunk_bytes),
                _CHUNK_SCHEMA,
            )
        )
        self._tasks = max(
            math.ceil(self.marked / WORDS_PER_TASK),
            self._spark.sparkContext.defaultParallelism,
        )

    def chunks(self) -> DataFrame:
        """Return the chunk metadata, repartitioned explicitly because its small rows understate the work per chunk."""
        return self._chunks.repartition(self._tasks)

    def advance(self, level: _MatchLevel) -> None:
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = max(
            math.ceil(self.marked / WINDOWS_PER_BUCKET), 2 * num_partitions
        )
        messages_df = map_batches(
            self.chunks(),
            partial(_emit_bucket_messages, level, num_buckets),
            _MESSAGE_SCHEMA,
        )
        replies_df = messages_df.groupBy("bucket").applyInArrow(
            lambda bucket: _match_bucket(level, bucket), _REPLY_SCHEMA
        )
        cogrouped = self._chunks.groupBy("chunk").cogroup(replies_df.groupBy("chunk"))
        with _enable_shuffle_cleanup(self._spark):
            self._store(cogrouped.applyInArrow(_apply_replies, _CHUNK_SCHEMA))

    def _store(self, chunks_df: DataFrame) -> None:
        self._chunks = materialize(chunks_df)
        self.marked = self._chunks.agg(F.sum("n_marked")).first()[0] or 0


def _remove_duplicate_spans(window: int, batches: Batches) -> Batches:
    for _, documents, words, marks in _read_chunks(batches):
        starts = np.flatnonzero(marks)
        is_removed = words.covered(starts, starts + window)
        spans = words.spans(is_removed)
        count_cols = {
            "n_words": words.counts,
            "n_removed": words.count_by_text(is_removed),
        }
        text_cols = {
            "text": without_spans(documents["text"], spans),
            "is_null": documents["is_null"],
        }
        yield pa.record_batch(
            {"doc_id": documents["doc_id"], **text_cols, **count_cols, "spans": spans}
        )


def remove_repeated_passages(
    documents_df: DataFrame,
    window: int = WINDOW_WORDS,
    seed_words: int = SEED_WORDS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each.

    Returns one row per document: `doc_id`, the remaining `text`, `n_words`, `n_removed` and the removed byte `spans`.

    Words are split on ASCII whitespace. A word is removed if it is part of `window` consecutive words that also
    start earlier, either in a document with a smaller id or in the same document. The match length doubles from
    about `seed_words` until no candidates remain or it reaches `window`. Longer duplicates are covered by their
    overlapping windows.

    Null text stays null. Rows with the same id are treated as consecutive documents, so only one of them keeps
    a shared passage. Null ids sort last.
    """
    if window < 1 or seed_words < 1:
        raise ValueError("window and seed_words must be positive")
    lengths = [window]
    while lengths[0] >= 2 * seed_words:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    corpus = _ChunkedCorpus(documents_df, chunk_bytes)
    for previous_length, length in zip([0, *lengths], lengths):
        if not corpus.marked:
            break
        corpus.advance(
            _MatchLevel(
                length,
                previous_length,
                decides=length == window,
                spare_first=length == window,
            )
        )
    schema = f"doc_id long, text binary, is_null boolean, n_words long, n_removed long, spans {SPANS_TYPE}"
    deduplicated_df = map_batches(
        corpus.chunks(), partial(_remove_duplicate_spans, window), schema
    )
    return deduplicated_df.withColumn(
        "text", F.when(~F.col("is_null"), F.col("text").cast("string"))
    ).drop("is_null")


def profile_repeat_lengths(
    documents_df: DataFrame,
    seed_words: int = SEED_WORDS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Count the duplicate `windows` at each `length`, doubling until none remain, to help choose a window size.

    The first level is only a prefilter, so the results start at twice `seed_words`.
    """
    corpus = _ChunkedCorpus(documents_df, chunk_bytes)
    length = seed_words
    counts = []
    corpus.advance(_MatchLevel(length, after=0))
    while corpus.marked:
        corpus.advance(_MatchLevel(2 * length, length, decides=True))
        length *= 2
        counts.append((length, corpus.marked))
    return create_local_df(
        documents_df.sparkSession, counts, "length long, windows long"
    )
