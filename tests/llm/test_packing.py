from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_mixed_rows, token_ids
from tests.support import assert_same_rows
from wardstar.llm.jobs import TOKENIZER
from wardstar.llm.packing import TournamentTree, assemble_sequences, pack_documents
from wardstar.llm.tokenization import Tokenization, get_tokenizer_path

ROWS = [
    *generate_mixed_rows(count=200),
    (None, "no id"),
    (900, "a " * 511),
    (901, "twice"),
    (901, "twice"),
]


@pytest.fixture(scope="module")
def tokenization(spark):
    return Tokenization(spark, get_tokenizer_path(TOKENIZER), end_id=2)


def unpack_token_ids(row):
    return np.frombuffer(row.token_ids, "<u4").tolist()


def test_tournament_tree_matches_linear_first_fit():
    sizes = Random(1).choices(range(1, 101), k=500)
    tree = TournamentTree(len(sizes), 100)
    bin_loads = [0] * len(sizes)
    for size in sizes:
        expected_bin = next(i for i, load in enumerate(bin_loads) if load + size <= 100)
        assert tree.place(size) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += size
    with pytest.raises(ValueError):
        tree.place(101)


def get_sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and piece.length == len(unpack_token_ids(piece)) > 0
        )
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_each_token_is_packed_once_and_sequences_are_nearly_full(
    spark, tokenization, as_if_large
):
    pieces = pack_documents(
        documents(spark, ROWS), tokenization, capacity=512, group_bytes=150_000
    ).collect()
    tokenized_rows = [(doc_id, token_ids(text, 2)) for doc_id, text in ROWS]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(unpack_token_ids(piece), piece.start)
    ) == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_rows
        for token in enumerate(ids)
    )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths.values()) == 512 and sum(lengths.values()) > 0.98 * 512 * len(
        lengths
    )
    assert len({sequence_id >> 32 for sequence_id in lengths}) > 1

    repacked_df = pack_documents(
        documents(spark, ROWS[::-1]).repartition(5), tokenization, 512, 150_000
    )
    assert_same_rows(repacked_df, pieces)


def test_zero_min_fill_splits_only_documents_over_capacity(spark, tokenization):
    pieces = pack_documents(
        documents(spark, ROWS), tokenization, capacity=512, min_fill=0
    ).collect()
    tokenized_rows = [(doc_id, token_ids(text, 2)) for doc_id, text in ROWS]
    assert_same_rows(
        [
            (piece.doc_id, piece.start, piece.doc_tokens, unpack_token_ids(piece))
            for piece in pieces
        ],
        [
            (doc_id, start, len(ids), ids[start : start + 512])
            for doc_id, ids in tokenized_rows
            for start in range(0, len(ids), 512)
        ],
    )
    assert max(get_sequence_lengths(pieces).values()) == 512


def test_duplicates_just_over_half_capacity_pack_without_padding(spark, tokenization):
    pieces = pack_documents(
        documents(spark, enumerate(["a " * 8] * 32)), tokenization, capacity=16
    ).collect()
    assert list(get_sequence_lengths(pieces).values()) == [16] * 18


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_distributed_across_groups(
    spark, tokenization, doc_id
):
    rows = [
        *[(doc_id, "the same")] * 5_000,
        *((i, "the rest") for i in range(100, 1_100)),
    ]
    pieces = pack_documents(
        documents(spark, rows), tokenization, capacity=64, group_bytes=24_000
    ).collect()
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == Counter(
        row[0] for row in rows
    )
    assert sum(get_sequence_lengths(pieces).values()) == 3 * len(rows)
    assert (
        max(Counter(piece.sequence_id >> 32 for piece in pieces).values())
        < len(rows) / 5
    )


@pytest.mark.parametrize(
    ("texts", "padding"), [(["a b c", "d"], 10), (["a b c d e", "f"], 0)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenization, texts, padding
):
    pieces_df = pack_documents(
        documents(spark, enumerate(texts)), tokenization, capacity=16
    )
    (sequence,) = assemble_sequences(pieces_df, pad_id=300, capacity=16).collect()
    first_ids, second_ids = (token_ids(text, 2) for text in texts)
    assert unpack_token_ids(sequence) == first_ids + second_ids + [300] * padding
    assert sequence.offsets == [0, len(first_ids)] and sequence.n_tokens == len(
        first_ids + second_ids
    )


def test_empty_input_produces_no_pieces(spark, tokenization):
    assert pack_documents(documents(spark, []), tokenization).isEmpty()
