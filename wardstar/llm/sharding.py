"""Split a corpus into contiguous shards of nearly equal byte size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import encode_utf8
from wardstar.llm.prefix_scan import exclusive_scan, partition_by_range
from wardstar.sources.scratch import materialize

# Bytes of storage per document in addition to its text.
RECORD_OVERHEAD = 16

# Capped because one row per shard is broadcast.
MAX_SHARDS = 1_000_000


def _shard_for_offset(
    doubled_offset: Column, total_bytes: int, num_shards: int
) -> Column:
    """Map a doubled byte offset to one of `num_shards` equal ranges. Decimals keep the product exact."""
    scaled_offset = doubled_offset.cast("decimal(20,0)") * num_shards
    return F.call_function(
        "div", scaled_offset, F.lit(2 * total_bytes).cast("decimal(20,0)")
    ).cast("int")


def plan_shards(
    documents_df: DataFrame, num_shards: int, overhead: int = RECORD_OVERHEAD
) -> DataFrame:
    """Build a manifest with one row per document: `doc_id`, `size`, `text_crc32`, `byte_offset`, `shard` and `slot`.

    Documents get cumulative byte offsets in id order, and the total size is split into equal ranges. Each
    document is assigned to the range containing its midpoint, so a shard misses its target size by at most one
    document. `slot` is the zero-based index within a shard. No text is shuffled, and no shard has to fit in a
    single task.

    Null text is treated as empty, and null ids sort first. Rows with the same id are ordered by size and
    checksum, and each gets its own slot. Shards can be empty if there are too few documents, or next to a
    document that spans several ranges.
    """
    if not 1 <= num_shards <= MAX_SHARDS or overhead < 1:
        raise ValueError(
            f"shards must be from 1 to {MAX_SHARDS}, and the overhead positive"
        )
    size = F.octet_length(encode_utf8()).cast("long") + overhead
    sizes_df = materialize(
        documents_df.select(
            "doc_id", size.alias("size"), F.crc32(encode_utf8()).alias("text_crc32")
        )
    )
    total_bytes = sizes_df.agg(F.sum("size")).first()[0] or 1
    scans = {"byte_offset": (F.sum, F.col("size")), "position": (F.sum, F.lit(1))}
    doubled_midpoint = 2 * F.col("byte_offset") + F.col("size")
    assigned_df = exclusive_scan(sizes_df, sizes_df.columns, scans).withColumn(
        "shard", _shard_for_offset(doubled_midpoint, total_bytes, num_shards)
    )
    shard_starts_df = assigned_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (F.col("position") - F.col("first")).alias("slot")
    return assigned_df.join(F.broadcast(shard_starts_df), "shard").select(
        *sizes_df.columns, "byte_offset", "shard", slot
    )


def get_shard_ranges(manifest_df: DataFrame) -> DataFrame:
    """Return each shard's `doc_id` range, document count and byte size, so that a reader can scan only its shard."""
    return manifest_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        F.count("*").alias("documents"),
        F.sum("size").alias("bytes"),
    )


def write_shards(
    documents_df: DataFrame, manifest_df: DataFrame, output_dir: str
) -> None:
    """Write the documents as Parquet, partitioned into `shard=<n>` directories according to the manifest.

    The text is shuffled once, by id range, so a large shard is written by multiple tasks and its files hold the
    documents in order. Rows with the same id all go to the first shard containing that id. An existing `shard`
    column is replaced.
    """
    null_sentinel = np.iinfo(np.int64).min
    shard_ranges = get_shard_ranges(manifest_df).orderBy("shard").toArrow()
    shard_ids = shard_ranges["shard"].to_numpy()
    max_doc_ids = (
        shard_ranges["last_id"].cast(pa.int64()).fill_null(null_sentinel).to_numpy()
    )

    @F.arrow_udf("int")
    def lookup_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            shard_ids[
                np.searchsorted(
                    max_doc_ids, doc_ids.cast(pa.int64()).fill_null(null_sentinel)
                )
            ]
        )

    nested_df = documents_df.drop("shard").select(
        "doc_id", F.struct("*").alias("document")
    )
    assigned_df = partition_by_range(nested_df, ["doc_id"]).select(
        "document.*", lookup_shard("doc_id").alias("shard")
    )
    assigned_df.sortWithinPartitions("shard", "doc_id").write.partitionBy(
        "shard"
    ).parquet(output_dir)
