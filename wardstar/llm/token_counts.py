"""Per-document token counts for flat token files, which have no index and delimit documents with a separator id."""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.batches import Batches, map_batches, slice_batches, encode_utf8
from wardstar.llm.prefix_scan import exclusive_scan
from wardstar.llm.task_files import create_file, open_file, unused_folder
from wardstar.llm.tokenization import Tokenization
from wardstar.sources.filesystem import SharedPath
from wardstar.sources.scratch import materialize
from wardstar.sources.tables import create_local_df

BLOCK_TOKENS = 4 << 20
BLOCKS_PER_TASK = 16


def _write_file(
    folder: str, tokenization: Tokenization, id_type: str, batches: Batches
) -> Batches:
    path = f"{folder}/part-{TaskContext.get().partitionId():06d}.bin"
    n_written = 0
    with create_file(path) as file:
        for batch in slice_batches(batches):
            file.write(tokenization.encode(batch["text"])[0].astype(id_type))
            ordinals = n_written + np.arange(len(batch))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "path": [path] * len(batch),
                    "ordinal": ordinals,
                }
            )
            n_written += len(batch)


def write_flat_files(
    documents: DataFrame, folder: str, tokenization: Tokenization, id_type: str = "<u2"
) -> DataFrame:
    """Write the documents' concatenated token ids to a new folder, one file per partition, without a shuffle.

    Returns the `path` of each `doc_id` and its `ordinal` in that file. A null text produces only the end id.
    Rows are sorted within partitions so that a retried task writes an identical file.
    """
    if tokenization.id_limit > np.iinfo(id_type).max + 1:
        raise ValueError(f"the tokenizer's ids do not fit {id_type}")
    write_partition = partial(
        _write_file,
        unused_folder(documents.sparkSession, folder),
        tokenization,
        id_type,
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), encode_utf8()
    ).sortWithinPartitions("doc_id", "text")
    return materialize(
        map_batches(texts, write_partition, "doc_id long, path string, ordinal long")
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    if not SharedPath(spark, folder).exists():
        return create_local_df(spark, [], "path string, length long")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", "length")
    )


def _scan_blocks(end_id: int, id_type: str, batches: Batches) -> Batches:
    """For each block, yield the exclusive end positions, relative to the file, of the documents that end in it."""
    id_size = np.dtype(id_type).itemsize
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(block["path"]) as file:
            ids = np.frombuffer(
                file.read_at(
                    (block["stop"] - block["start"]) * id_size, block["start"] * id_size
                ),
                id_type,
            )
        is_end = ids == end_id
        truncated = block["is_last"] and not is_end[-1]
        is_end[-1] |= truncated
        ends = pa.array(
            [block["start"] + np.flatnonzero(is_end) + 1], pa.list_(pa.int64())
        )
        yield pa.record_batch(
            {
                "path": [block["path"]],
                "block": [block["start"]],
                "ends": ends,
                "cut_off": [truncated],
            }
        )


def count_tokens(
    spark: SparkSession,
    folder: str,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return one row per document in a folder's files: `path`, `ordinal`, `start`, `n_tokens` and `terminated`.

    Files are split into blocks that are scanned for the separator independently, so a file of any size can be
    processed in parallel. A per-file prefix scan then gives each block the number of preceding documents and
    the end position of the last one, which handles documents that span any number of blocks.

    `n_tokens` includes the separator, so two consecutive separators produce a one-token document. Ids after a
    file's last separator form a document that is not `terminated`; trailing bytes of an incomplete id are
    ignored. Empty files and missing folders produce no rows.
    """
    files = _list_files(spark, folder).selectExpr(
        "path", f"length div {np.dtype(id_type).itemsize} AS tokens"
    )
    block_start = F.explode(
        F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(block_tokens))
    )
    blocks = materialize(
        files.filter(F.col("tokens") > 0)
        .withColumn("start", block_start)
        .withColumn("stop", F.least(F.col("start") + block_tokens, "tokens"))
        .select(
            "path", "start", "stop", (F.col("stop") == F.col("tokens")).alias("is_last")
        )
    )
    n_partitions = max(
        blocks.count() // BLOCKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    document_ends = materialize(
        map_batches(
            blocks.repartition(n_partitions, "path", "start"),
            partial(_scan_blocks, end_id, id_type),
            "path string, block long, ends array<long>, cut_off boolean",
        )
    )
    aggregations = {
        "ended": (F.sum, F.size("ends")),
        "last_end": (F.max, F.array_max("ends")),
    }
    with_offsets = exclusive_scan(
        document_ends, ["block"], aggregations, within=["path"]
    )
    bounds = F.arrays_zip(
        F.concat(F.array("last_end"), "ends").alias("start"), F.col("ends").alias("end")
    )
    return (
        with_offsets.withColumn("closed", F.size("ends") - F.col("cut_off").cast("int"))
        .select(
            "path", "ended", "closed", F.posexplode(bounds).alias("place", "document")
        )
        .filter(F.isnotnull("document.end"))
        .select(
            "path",
            (F.col("ended") + F.col("place")).alias("ordinal"),
            "document.start",
            (F.col("document.end") - F.col("document.start")).alias("n_tokens"),
            (F.col("place") < F.col("closed")).alias("terminated"),
        )
    )
