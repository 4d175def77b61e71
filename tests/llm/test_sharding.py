from __future__ import annotations

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_mixed_rows
from tests.support import assert_same_rows
from wardstar.llm.sharding import plan_shards, get_shard_ranges, write_shards


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_shard_plan_matches_sequential_reference(spark, as_if_large, shards):
    rows = generate_mixed_rows()
    rows += [(None, "no id"), *[rows[1]] * 40]
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    encoded_rows.sort(key=lambda row: (row[0] is not None, row))
    total_bytes = sum(len(text) + 16 for _, text in encoded_rows)
    offset = 0
    shard_counts = Counter()
    expected = []
    for doc_id, text in encoded_rows:
        size = len(text) + 16
        shard = int((offset + size / 2) * shards / total_bytes)
        expected.append((doc_id, size, crc32(text), offset, shard, shard_counts[shard]))
        shard_counts[shard] += 1
        offset += size
    assert_same_rows(plan_shards(documents(spark, rows), shards), expected)


def test_shards_are_contiguous_and_within_one_document_of_target_size(spark):
    rows = [(doc_id, "é" * (doc_id * 37 % 100)) for doc_id in range(2_000)]
    ranges = (
        get_shard_ranges(plan_shards(documents(spark, rows), 40))
        .orderBy("shard")
        .collect()
    )
    target_bytes = sum(shard.bytes for shard in ranges) / 40
    assert len(ranges) == 40 and all(
        abs(shard.bytes - target_bytes) <= 214 for shard in ranges
    )
    assert [shard.first_id for shard in ranges[1:]] == [
        shard.last_id + 1 for shard in ranges[:-1]
    ]


@pytest.mark.parametrize("rows", [[*generate_mixed_rows()[:-1], (None, "no id")], []])
def test_written_shards_contain_complete_documents_in_order(
    spark, as_if_large, tmp_path, rows
):
    docs = documents(spark, rows)
    output_dir = tmp_path / "shards"
    manifest = plan_shards(docs, 3)
    write_shards(docs.withColumn("shard", F.lit("old")), manifest, str(output_dir))
    files = sorted(output_dir.glob("*/*.parquet"))
    written_rows = [
        (file.parent.name, row)
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    docs_by_id = {row.doc_id: row.asDict() for row in docs.collect()}
    assert written_rows == [
        (f"shard={row.shard}", docs_by_id[row.doc_id])
        for row in manifest.sort("shard", "slot").collect()
    ]


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert plan_shards(documents(spark, []), 40).isEmpty()
    with pytest.raises(ValueError):
        plan_shards(documents(spark, []), 0)
