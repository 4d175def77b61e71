"""Pack documents into fixed-length training sequences with little padding."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import (
    Batches,
    to_binary_array,
    from_binary_array,
    map_batches,
    offsets,
    concat_ranges,
    slice_batches,
    encode_utf8,
)
from wardstar.llm.tokenization import TOKEN_ID_DTYPE, Tokenization
from wardstar.operators.joins import find_hot_keys

CAPACITY = 4096

# Target text size per packing group. A group fills several hundred sequences, and only the last is left half empty.
GROUP_BYTES = 8 << 20

# Minimum fill ratio of a group's sequences. First-fit decreasing reaches it on typical length distributions.
MIN_FILL = 0.99

# Per-piece overhead used when sizing groups, so that a group of empty texts is also bounded.
PIECE_OVERHEAD = 32

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


class TournamentTree:
    """Binary tree that tracks the free space of each bin. Every node stores the maximum of its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough space, in O(log n). Return the bin index and offset."""
        free_space, node = self._room, 1
        if size > free_space[node]:
            raise ValueError(f"no bin has room for {size}")
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def _split_into_pieces(
    tokenization: Tokenization, capacity: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        token_ids, token_counts = tokenization.encode(batch["text"])
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
        starts = capacity * concat_ranges(0, piece_counts)
        lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
        columns = [
            batch["doc_id"].take(doc_idx),
            starts,
            lengths,
            token_counts[doc_idx],
            to_binary_array(token_ids, lengths),
        ]
        yield pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "token_ids"]
        )


def _hash_partition_pieces(
    texts_df: DataFrame,
    tokenization: Tokenization,
    capacity: int,
    num_groups: int,
    seed: int,
) -> DataFrame:
    """Split the texts into pieces and assign each piece a `group` by hash.

    Rows with the same id and text would all hash to one group, so if any id is a hot key, the hash is salted
    with the piece's position. Partitions are sorted first to keep the assignment deterministic on task retry.
    """
    hash_cols = [F.lit(seed), "doc_id", "start", "token_ids"]
    if find_hot_keys(texts_df, [["doc_id"]]):
        texts_df = texts_df.sortWithinPartitions("doc_id", "text")
        hash_cols.append(F.monotonically_increasing_id())
    pieces_df = map_batches(
        texts_df, partial(_split_into_pieces, tokenization, capacity), _PIECE_SCHEMA
    )
    return pieces_df.withColumn(
        "group", F.pmod(F.xxhash64(*hash_cols), num_groups).cast("int")
    )


def _first_fit_decreasing(pieces: pa.Table, capacity: int) -> pa.Table:
    # Break ties on every column so that packing is deterministic on task retry.
    sorted_pieces = pieces.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in pieces.column_names),
        ]
    )
    tree = TournamentTree(len(sorted_pieces), capacity)
    bin_ids, bin_offsets = np.array(
        [tree.place(length) for length in sorted_pieces["length"].to_pylist()]
    ).T
    return sorted_pieces.append_column("bin", [bin_ids]).append_column(
        "offset", [bin_offsets]
    )


def _compact_bins(packed: pa.Table, capacity: int, min_fill: float) -> pa.Table:
    """Remove the emptiest bins until the rest reach `min_fill`, splitting their pieces across the largest gaps."""
    bin_ids = packed["bin"].to_numpy()
    bin_loads = np.bincount(bin_ids, packed["length"].to_numpy()).astype(np.int64)
    min_bins = bin_loads.sum() / capacity
    if min_bins >= min_fill * len(bin_loads) or math.ceil(min_bins) == len(bin_loads):
        return packed
    source_bins, target_bins = np.split(
        np.argsort(bin_loads, kind="stable"),
        [-max(math.ceil(min_bins), int(min_bins / min_fill))],
    )
    is_moved = np.isin(bin_ids, source_bins)
    moved_pieces = packed.filter(is_moved)
    token_ids, token_counts = from_binary_array(
        moved_pieces["token_ids"], TOKEN_ID_DTYPE
    )
    # Compute cumulative offsets for the moved pieces and for the gaps, then split at every boundary of either.
    piece_bounds = offsets(token_counts)
    gap_bounds = offsets(capacity - bin_loads[target_bins])
    split_points = np.union1d(piece_bounds, gap_bounds[gap_bounds < len(token_ids)])
    starts = split_points[:-1]
    lengths = np.diff(split_points)
    piece_idx, gap_idx = (
        np.searchsorted(bounds, starts, "right") - 1
        for bounds in (piece_bounds, gap_bounds)
    )
    fragments = {
        "doc_id": moved_pieces["doc_id"].take(piece_idx),
        "start": moved_pieces["start"].to_numpy()[piece_idx]
        + starts
        - piece_bounds[piece_idx],
        "length": lengths,
        "doc_tokens": moved_pieces["doc_tokens"].take(piece_idx),
        "token_ids": to_binary_array(token_ids, lengths),
        "bin": target_bins[gap_idx],
        "offset": bin_loads[target_bins[gap_idx]] + starts - gap_bounds[gap_idx],
    }
    return pa.concat_tables(
        [packed.filter(~is_moved), pa.table(fragments, packed.schema)]
    )


def pack_documents(
    documents_df: DataFrame,
    tokenization: Tokenization,
    capacity: int = CAPACITY,
    group_bytes: int = GROUP_BYTES,
    min_fill: float = MIN_FILL,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and bin-pack their pieces into sequences.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, `token_ids`, `sequence_id` and `offset`.

    A document longer than `capacity` is split into full sequences and a remainder. A seeded hash partitions the
    pieces into groups of about `group_bytes` of text. This mixes sources and spreads both long and heavily
    duplicated documents across groups, regardless of their ids. Each group is packed with first-fit decreasing.
    Sequence ids are unique but not consecutive.

    Many pieces of just over half the capacity cannot be packed tightly, so a group that falls below `min_fill`
    has a few of its pieces split further. Set `min_fill` to 0 to disable this.

    A null text yields only the end token. Rows with null or duplicate ids are packed too. Pieces of equal
    length are placed in id order.
    """
    texts_df = documents_df.select(F.col("doc_id").cast("long"), encode_utf8())
    total_bytes = (
        texts_df.agg(
            F.sum(F.octet_length("text").cast("long") + PIECE_OVERHEAD)
        ).first()[0]
        or 1
    )
    num_groups = math.ceil(total_bytes / group_bytes)
    num_partitions = min(
        num_groups,
        int(documents_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def pack_group(key, table):
        packed = _compact_bins(
            _first_fit_decreasing(table.drop_columns("group"), capacity),
            capacity,
            min_fill,
        )
        sequence_ids = (key[0].as_py() << 32) + packed["bin"].to_numpy()
        return packed.set_column(
            packed.column_names.index("bin"), "sequence_id", [sequence_ids]
        )

    grouped = (
        _hash_partition_pieces(texts_df, tokenization, capacity, num_groups, seed)
        .repartitionById(num_partitions, "group")
        .groupBy("group")
    )
    return grouped.applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate packed pieces into padded sequences.

    Returns one row per sequence: `sequence_id`, `token_ids`, `n_tokens` (before padding) and the piece `offsets`.
    A sequence is padded to `capacity` unless its length is a power of two, which a trainer can batch as is.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        token_ids,
        (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    piece_offsets = F.col("pieces.offset").alias("offsets")
    return sequences_df.select(
        "sequence_id", padded_ids.alias("token_ids"), "n_tokens", piece_offsets
    )
