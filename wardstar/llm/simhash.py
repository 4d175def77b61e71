"""Detect near-duplicate documents using SimHash fingerprints and Golay-code fuzzy hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardstar.llm import golay
from wardstar.llm.batches import Batches, map_batches, make_text_udf, encode_utf8
from wardstar.operators.copies import with_original_id
from wardstar.operators.graphs import connected_components, contract_edges
from wardstar.operators.joins import Lookup, find_hot_keys_from_counts, lookup_all
from wardstar.sources.scratch import materialize

SEED = 42

# The (bit offset, width) of each fingerprint block. Any two blocks fit in one Golay word.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        (xxh64_intdigest(shingle, SEED) for shingle in map(b" ".join, shingles)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_simhash(text, shingle_words) for text in texts.to_pylist()],
        pa.int64(),
    )


def compute_fingerprints(documents_df: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each `doc_id` with its 64-bit `fingerprint`: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. Null or blank text has a fingerprint of zero.
    """
    simhash_udf = make_text_udf(
        documents_df.sparkSession,
        partial(_compute_simhash_batch, shingle_words),
        "long",
    )
    return documents_df.select(
        "doc_id", simhash_udf(encode_utf8()).alias("fingerprint")
    )


@dataclass(frozen=True)
class _BlockLayout:
    """A split of a fingerprint into a two-block `segment` that tolerates bit errors and bits that must match exactly."""

    segment: tuple[tuple[int, int], ...]
    exact_bits: int

    def segments(self, fingerprints: np.ndarray) -> np.ndarray:
        words = np.zeros_like(fingerprints)
        for bit_offset, width in self.segment:
            words = (words << width) | (
                (fingerprints >> bit_offset) & ((1 << width) - 1)
            )
        return words


def _build_block_layouts(max_distance: int) -> list[_BlockLayout]:
    """Build layouts such that, by the pigeonhole principle, at least one tolerates any `max_distance` bit errors.

    A segment's Golay keys tolerate two errors. For each additional error, a layout ignores one more block.
    """
    if not 0 <= max_distance <= golay.MAX_BIT_ERRORS + 1:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_BIT_ERRORS + 1}")
    layouts = []
    for segment in combinations(BLOCKS, golay.MAX_BIT_ERRORS):
        other_blocks = [block for block in BLOCKS if block not in segment]
        for exact_blocks in combinations(
            other_blocks,
            len(other_blocks) - max(0, max_distance - golay.MAX_BIT_ERRORS),
        ):
            mask = sum(
                ((1 << width) - 1) << bit_offset for bit_offset, width in exact_blocks
            )
            layouts.append(_BlockLayout(segment, int(np.uint64(mask).view(np.int64))))
    return layouts


def _rebatch_by_route(batches: Batches) -> Iterator[pa.Table]:
    """Regroup batches sorted by `route` so that no route is split across batches."""
    pending_batches = []
    for batch in batches:
        routes = batch["route"].to_numpy()
        last_route_start = np.searchsorted(routes, routes[-1])
        if last_route_start:
            yield pa.Table.from_batches([*pending_batches, batch[:last_route_start]])
            pending_batches = []
        pending_batches.append(batch[last_route_start:])
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _find_verified_pairs(
    max_distance: int, batches: Batches
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Self-join fingerprints by sorting on their keys, and yield the pairs within Hamming distance `max_distance`."""
    for table in _rebatch_by_route(batches):
        routes, layout_ids, fingerprints = (
            table[name].to_numpy() for name in ("route", "layout", "fingerprint")
        )
        segments = np.zeros_like(fingerprints)
        for layout_id, layout in enumerate(_build_block_layouts(max_distance)):
            segments[layout_ids == layout_id] = layout.segments(
                fingerprints[layout_ids == layout_id]
            )
        row_idx, codeword_idx = golay.find_nearby_indices(segments)
        keys = (
            np.unique(routes, return_inverse=True)[1][row_idx] << golay.INDEX_BITS
        ) | codeword_idx
        order = np.argsort(keys)
        keys = np.append(keys[order], -1)
        sorted_fingerprints = fingerprints[row_idx[order]]
        left_idx = np.arange(len(sorted_fingerprints))
        offset = 1
        while len(left_idx := left_idx[keys[left_idx] == keys[left_idx + offset]]):
            match_idx = left_idx[
                np.bitwise_count(
                    (
                        sorted_fingerprints[left_idx]
                        ^ sorted_fingerprints[left_idx + offset]
                    ).view(np.uint64)
                )
                <= max_distance
            ]
            yield sorted_fingerprints[match_idx], sorted_fingerprints[
                match_idx + offset
            ]
            offset += 1


def _build_spanning_edges(max_distance: int, batches: Batches) -> Batches:
    for nodes, roots in contract_edges(_find_verified_pairs(max_distance, batches)):
        yield pa.record_batch(
            {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
        )


def link_fingerprints(distinct_df: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connectivity as all distinct fingerprint pairs within `max_distance` bits.

    A fingerprint has up to six join keys in each of 15 layouts: its exact-match bits combined with the index of
    each Golay codeword near its segment. Fingerprints within the distance always share a key. Because the keys
    of a layout share their exact-match bits, only one row per layout is shuffled, and the keys are decoded
    after the shuffle.

    For distances up to two, a key fixes at least 54 bits, so unrelated documents rarely collide. Regardless of
    corpus size, at most 2^22 fingerprints share a route and 9,109 share a key. Each task emits only a spanning
    forest of its verified pairs.
    """
    routes = [
        F.xxhash64(F.lit(layout_id), F.col("fingerprint").bitwiseAND(layout.exact_bits))
        for layout_id, layout in enumerate(_build_block_layouts(max_distance))
    ]
    exploded_df = distinct_df.select(
        "fingerprint", F.posexplode(F.array(*routes)).alias("layout", "route")
    )
    partitioned_df = exploded_df.repartition("route").sortWithinPartitions("route")
    return map_batches(
        partitioned_df,
        partial(_build_spanning_edges, max_distance),
        "src long, dst long",
    )


def group_fingerprints(fingerprints_df: DataFrame, max_distance: int = 2) -> DataFrame:
    """Add `component_id`, the smallest `doc_id` in each connected component of near-duplicate fingerprints.

    Fingerprints are deduplicated first, so exact duplicates add no linking cost.
    """
    fingerprints_df = materialize(fingerprints_df.select("doc_id", "fingerprint"))
    counts_df = materialize(fingerprints_df.groupBy("fingerprint").count())
    components_df = connected_components(
        link_fingerprints(counts_df, max_distance)
    ).toDF("fingerprint", "component")
    hot_keys = find_hot_keys_from_counts(counts_df, ["fingerprint"], "count")
    joined_df = lookup_all(
        fingerprints_df, [Lookup(components_df, ["fingerprint"], salted=True)], hot_keys
    )
    members_df = materialize(
        joined_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    labeled_df = with_original_id(members_df, ["component"], "doc_id", "leader")
    return labeled_df.select(
        "doc_id", "fingerprint", F.coalesce("leader", "doc_id").alias("component_id")
    )


def find_near_duplicate_groups(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document: `doc_id`, `fingerprint` and the `component_id` shared by its near-duplicates.

    Null and blank texts count as duplicates of each other. Duplicate input rows are preserved. A null id is
    never used as the `component_id` of a group that contains a non-null id.
    """
    return group_fingerprints(
        compute_fingerprints(documents_df, shingle_words), max_distance
    )


def drop_near_duplicates(
    documents_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Documents are identified by id: rows with the same id are kept or dropped together, and null ids are kept.
    """
    groups_df = find_near_duplicate_groups(documents_df, shingle_words, max_distance)
    duplicates_df = materialize(
        groups_df.filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    return documents_df.join(
        duplicates_df, documents_df["doc_id"] == duplicates_df["doc_id"], "anti"
    )
