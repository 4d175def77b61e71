"""Compressed storage for a tokenized corpus, with random access to any range of tokens.

A store is a folder containing a Parquet table `manifest` and the files it lists. File layout (little-endian):

    data: the documents' concatenated token ids, encoded with `patched_blocks`
    block index: the start offset of each block and the end offset of the last (8 bytes each)
    document index: each document's id (8), id validity flag (1) and exclusive end token position (8)
    footer: the block count (8), the document count (8) and the `MAGIC` bytes
"""

from __future__ import annotations

import struct
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.errors import IntegrityError
from wardstar.llm import patched_blocks
from wardstar.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    offsets,
    split_by_size,
    slice_batches,
    encode_utf8,
)
from wardstar.llm.patched_blocks import BLOCK_SIZE
from wardstar.llm.prefix_scan import partition_by_range
from wardstar.llm.task_files import create_file, open_file, unused_folder
from wardstar.llm.tokenization import TOKEN_ID_DTYPE, Tokenization
from wardstar.sources.filesystem import SharedPath

MAGIC = b"PFORTOK1"

# Number of tokens encoded or decoded at a time. Must be a multiple of the block size.
TOKENS_PER_BATCH = 1 << 18

_FOOTER = struct.Struct("<qq8s")
_DOCUMENT_INDEX_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])


class TokenFileWriter:
    """Streaming token file writer. Buffers only the two indexes and less than one block of token ids."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._block_sizes, self._documents = [], []
        self.n_tokens = self.n_documents = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray
    ) -> None:
        columns = [
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            self.n_tokens + np.cumsum(token_counts),
        ]
        self._documents.append(
            np.rec.fromarrays(columns, _DOCUMENT_INDEX_DTYPE).tobytes()
        )
        self.n_tokens += len(token_ids)
        self.n_documents += len(token_counts)
        token_ids = np.concatenate([self._pending, token_ids])
        full_blocks, self._pending = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_SIZE]
        )
        for start in range(0, len(full_blocks), TOKENS_PER_BATCH):
            self._write_blocks(full_blocks[start : start + TOKENS_PER_BATCH])

    def finish(self) -> None:
        self._write_blocks(self._pending)
        block_starts = offsets(np.concatenate(self._block_sizes)).astype("<i8")
        footer = _FOOTER.pack(len(block_starts) - 1, self.n_documents, MAGIC)
        self._file.write(b"".join([block_starts.tobytes(), *self._documents, footer]))

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        data, sizes = patched_blocks.encode(token_ids)
        self._file.write(data)
        self._block_sizes.append(sizes)


class TokenFileReader:
    """Token file reader that loads the indexes eagerly and reads blocks on demand."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_offset)
        ).endswith(MAGIC):
            raise IntegrityError("not a complete token file")
        n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        index_size = 8 * (n_blocks + 1) + _DOCUMENT_INDEX_DTYPE.itemsize * n_documents
        index_bytes = file.read_at(index_size, footer_offset - index_size)
        self._file = file
        self._block_starts = np.frombuffer(index_bytes, "<i8", n_blocks + 1)
        entries = np.frombuffer(
            index_bytes, _DOCUMENT_INDEX_DTYPE, offset=self._block_starts.nbytes
        )
        self.doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
        self.document_starts = np.append(0, entries["end"])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`."""
        block_starts = self._block_starts[
            start // BLOCK_SIZE : -(-stop // BLOCK_SIZE) + 1
        ]
        data = np.frombuffer(
            self._file.read_at(block_starts[-1] - block_starts[0], block_starts[0]),
            np.uint8,
        )
        return patched_blocks.decode(data, block_starts[:-1] - block_starts[0])[
            start % BLOCK_SIZE :
        ][: stop - start]


def _write_file(folder: str, tokenization: Tokenization, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    filename = f"part-{partition_id:06d}.pfor"
    with create_file(f"{folder}/{filename}") as file:
        writer = TokenFileWriter(file)
        for batch in slice_batches(batches):
            writer.add(batch["doc_id"], *tokenization.encode(batch["text"]))
        writer.finish()
        stats = {
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
            "n_bytes": file.tell(),
        }
    yield pa.RecordBatch.from_pylist([{"part": partition_id, "file": filename} | stats])


def write_token_store(
    documents: DataFrame, folder: str, tokenization: Tokenization
) -> DataFrame:
    """Write the documents' token ids to a new folder in ascending `doc_id` order and return the manifest.

    Each range partition becomes one file, so `spark.sql.shuffle.partitions` controls the file size. A retried
    task writes an identical file. The manifest is committed last; its `start` column is the number of tokens
    in all preceding files.

    A null text produces only the end id. Null `doc_id`s sort first; rows sharing a `doc_id` are all stored consecutively.
    """
    spark = documents.sparkSession
    folder = unused_folder(spark, folder)
    texts = documents.select(F.col("doc_id").cast("long"), encode_utf8()).withColumn(
        "tie", F.xxhash64("text")
    )
    files = map_batches(
        partition_by_range(texts, ["doc_id", "tie"]).sortWithinPartitions(
            "doc_id", "tie"
        ),
        partial(_write_file, folder, tokenization),
        "part long, file string, n_documents long, n_tokens long, n_bytes long",
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    files.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _read_files(folder: str, batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{entry['file']}") as file:
            reader = TokenFileReader(file)
            starts, counts = reader.document_starts, np.diff(reader.document_starts)
            for first, stop in split_by_size(counts, TOKENS_PER_BATCH):
                columns = {
                    "doc_id": reader.doc_ids[first:stop],
                    "start": entry["start"] + starts[first:stop],
                    "n_tokens": counts[first:stop],
                    "token_ids": to_binary_array(
                        reader.read(starts[first], starts[stop]), counts[first:stop]
                    ),
                }
                yield pa.record_batch(columns)


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    `token_ids` is a binary column of little-endian unsigned 32-bit integers. Each file is read by its own task.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    n_partitions = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    return map_batches(
        manifest.repartitionById(n_partitions, F.col("part").cast("int")),
        partial(_read_files, str(SharedPath(spark, folder))),
        "doc_id long, start long, n_tokens long, token_ids binary",
    )
