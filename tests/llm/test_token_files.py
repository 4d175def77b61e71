"""Tests for flat token files, separator scanning, patched block encoding and the token store."""

from __future__ import annotations

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_mixed_rows, token_ids
from tests.support import assert_same_rows
from wardstar.errors import ConfigurationError, IntegrityError
from wardstar.llm import patched_blocks
from wardstar.llm.batches import offsets
from wardstar.llm.jobs import TOKENIZER
from wardstar.llm.token_counts import count_tokens, write_flat_files
from wardstar.llm.token_store import (
    TokenFileReader,
    TokenFileWriter,
    read_token_store,
    write_token_store,
)
from wardstar.llm.tokenization import Tokenization, get_tokenizer_path


@pytest.mark.parametrize(
    ("block_tokens", "id_type"), [(1, "<u2"), (7, "<u4"), (10_000, "<u2")]
)
def test_count_tokens_handles_documents_spanning_blocks(
    spark, as_if_large, tmp_path, block_tokens, id_type
):
    files = {
        "whole.bin": [9, 9, 1, 2, 9, *[9 << 8] * 60, 9, 3, 9],
        "cut off 100%.bin": [1, 9, 2, 3],
        "no separator.bin": [5] * 30,
        "empty.bin": [],
    }
    expected = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x09" * ("cut" in name)
        )
        boundaries = sorted(
            {0, len(ids), *(i + 1 for i, value in enumerate(ids) if value == 9)}
        )
        for ordinal, (start, end) in enumerate(pairwise(boundaries)):
            expected.append(
                (
                    f"file:{tmp_path / name}",
                    ordinal,
                    start,
                    end - start,
                    ids[end - 1] == 9,
                )
            )
    assert_same_rows(
        count_tokens(spark, str(tmp_path), 9, id_type, block_tokens), expected
    )


@pytest.mark.parametrize(
    "rows",
    [[*generate_mixed_rows(), (None, "no id"), (500, "twice"), (500, "twice")], []],
)
def test_flat_file_token_counts_match_tokenizer(spark, tmp_path, rows):
    output_dir = str(tmp_path / "flat")
    end_id = 65_000
    locations_df = write_flat_files(
        documents(spark, rows),
        output_dir,
        Tokenization(spark, get_tokenizer_path(TOKENIZER), end_id),
    )
    counts_df = count_tokens(spark, output_dir, end_id, block_tokens=1_000).join(
        locations_df, ["path", "ordinal"], "full"
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(token_ids(text, end_id))) for doc_id, text in rows],
    )


def test_literal_special_token_does_not_split_document(spark, tmp_path):
    tokenization = Tokenization(
        spark, get_tokenizer_path(TOKENIZER), 49_407, literal_specials=True
    )
    write_flat_files(
        documents(spark, [(1, "a <|endoftext|> b")]), str(tmp_path), tokenization
    )
    assert count_tokens(spark, str(tmp_path), 49_407).count() == 1
    with pytest.raises(ValueError):
        write_flat_files(
            documents(spark, []), str(tmp_path / "narrow"), tokenization, "u1"
        )


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**32 - 1) | st.integers(100, 110), st.integers(1, 130)
        ),
        max_size=30,
    ),
    st.sampled_from([0.0, 0.5, 0.9, 1.0]),
)
def test_block_encoding_round_trip_is_lossless(runs, percentile):
    values = [value for value, count in runs for _ in range(count)]
    data, sizes = patched_blocks.encode(np.array(values, np.uint32), percentile)
    assert (
        patched_blocks.decode(data, offsets(sizes)[:-1])[: len(values)].tolist()
        == values
    )


def test_outlier_is_encoded_as_exception_without_increasing_bit_width():
    values = 1_000_000 + np.arange(128, dtype=np.uint32) % 8
    values[77] = 2**32 - 1
    header_bytes = 7
    packed_bytes = 128 * 3 // 8
    exception_bytes = 1 + 4
    assert patched_blocks.encode(values)[1].tolist() == [
        header_bytes + packed_bytes + exception_bytes
    ]


def test_block_index_supports_range_reads():
    ids = np.random.default_rng(0).zipf(1.3, 5_000).astype(np.uint32)
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink)
    writer.add(pa.array([None, 4], pa.int64()), ids[:300], np.array([1, 299]))
    writer.add(pa.array([8]), ids[300:], np.array([4_700]))
    writer.finish()
    content = sink.getvalue()
    reader = TokenFileReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [
        None,
        4,
        8,
    ] and reader.document_starts.tolist() == [0, 1, 300, 5_000]
    for start, stop in [(0, 5_000), (0, 0), (127, 129), (128, 256), (4_999, 5_000)]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(IntegrityError):
        TokenFileReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize(
    "rows", [[*generate_mixed_rows(), (None, "no id"), *[(500, "often")] * 40], []]
)
def test_token_store_round_trips_documents_in_id_order(
    spark, as_if_large, tmp_path, rows
):
    store_dir = str(tmp_path / "a store")
    tokenization = Tokenization(spark, get_tokenizer_path(TOKENIZER), 1)
    manifest_df = write_token_store(documents(spark, rows), store_dir, tokenization)
    sorted_docs = [
        (doc_id, token_ids(text, 1))
        for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    ]
    starts = accumulate((len(ids) for _, ids in sorted_docs), initial=0)
    assert manifest_df.count() > 1 or not rows
    assert_same_rows(
        read_token_store(spark, store_dir),
        [
            (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
            for (doc_id, ids), start in zip(sorted_docs, starts)
        ],
    )
    with pytest.raises(ConfigurationError):
        write_token_store(documents(spark, rows), store_dir, tokenization)
