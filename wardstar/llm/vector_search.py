"""Exact maximum inner product search (MIPS) using vector-approximation files (VA-files).

The index quantises each dimension into cells and stores only each component's cell; the exact vectors are stored in
separate files. The cells give lower and upper bounds on every inner product. Exact vectors are read in descending
order of their upper bound until no remaining candidate can enter the top k.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.llm.batches import Batches, map_batches, offsets, concat_ranges
from wardstar.llm.task_files import create_file, open_file
from wardstar.operators.ordering import number_stored_rows
from wardstar.sources.scratch import materialize, new_scratch_folder, write_scratch

CELL_BITS = 6
VECTORS_PER_PAGE = 4096
QUERY_BATCH_SIZE = 512

# Number of exact vectors each active query reads before rechecking its k-th best score.
READS_PER_STEP = 8

# Number of contiguous exact vectors fetched per file read.
VECTORS_PER_FETCH = 32

# Approximate per-task size limit, applied separately to the queries held and the exact vectors searched.
TILE_BYTES = 64 << 20

_NUM_CELLS = 1 << CELL_BITS
_INT64_INFO = np.iinfo(np.int64)


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to the index's `dimensions`."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max())), np.int64)
    matrix[np.repeat(np.arange(len(vectors)), lengths), concat_ranges(0, lengths)] = (
        vectors.flatten()
    )
    return matrix[:, :dimensions]


def _compute_exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, clamped to the int64 range."""
    scores = np.einsum("ij,ij->i", queries, vectors)
    magnitude_bound = np.einsum(
        "ij,ij->i", np.abs(queries, dtype=float), np.abs(vectors, dtype=float)
    )
    for row in np.flatnonzero(magnitude_bound >= 2.0**62):
        scores[row] = min(
            max(
                queries[row].astype(object) @ vectors[row].astype(object),
                _INT64_INFO.min,
            ),
            _INT64_INFO.max,
        )
    return scores


def build_page(file: pa.NativeFile, ids: np.ndarray, vectors: np.ndarray) -> dict:
    """Append exact vectors to a file and return their index page.

    Cells are equal-frequency bins, each described by its minimum and maximum value.
    """
    offset = file.tell()
    file.write(vectors.astype("<i8").tobytes())
    sorted_values = np.sort(vectors, axis=0)
    quantiles = sorted_values[np.arange(1, _NUM_CELLS) * len(vectors) // _NUM_CELLS]
    cells = sum((vectors >= quantile).astype(np.uint8) for quantile in quantiles)
    counts_below = np.array(
        [(sorted_values < quantile).sum(axis=0) for quantile in quantiles]
    )
    cell_max = np.take_along_axis(
        sorted_values, np.maximum(counts_below - 1, 0), axis=0
    )
    return {
        "ids": ids.astype("<i8").tobytes(),
        "limits": np.vstack([sorted_values[0], quantiles, cell_max, sorted_values[-1]])
        .astype("<f8")
        .tobytes(),
        "cells": np.packbits(
            np.unpackbits(cells).reshape(-1, 8)[:, -CELL_BITS:]
        ).tobytes(),
        "offset": offset,
    }


class IndexPage:
    """An index page opened for searching. `reads` counts the exact vectors requested."""

    def __init__(
        self, file: pa.NativeFile, offset: int, ids: bytes, limits: bytes, cells: bytes
    ):
        self.ids = np.frombuffer(ids, "<i8")
        self.reads = 0
        cell_bounds = np.frombuffer(limits, "<f8").reshape(2, _NUM_CELLS, -1)
        self._file = file
        self._offset = offset
        self._fetched = set()
        self._exact = np.empty((len(self.ids), cell_bounds.shape[-1]), np.int64)
        bits = np.unpackbits(
            np.frombuffer(cells, np.uint8), count=self._exact.size * CELL_BITS
        )
        cell_ids = (
            bits.reshape(-1, CELL_BITS) @ (1 << np.arange(CELL_BITS))[::-1]
        ).reshape(self._exact.shape)
        cell_min, cell_max = (
            np.take_along_axis(bound, cell_ids, axis=0) for bound in cell_bounds
        )
        self._centres = (cell_min + cell_max) / 2
        # Widen the cells by a tolerance well above floating-point rounding error.
        self._radii = (cell_max - cell_min) / 2 + 1e-9 * (
            np.abs(cell_min) + np.abs(cell_max)
        )

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds for each query-vector pair, using only the cells."""
        estimate = queries.astype(float) @ self._centres.T
        margin = np.abs(queries, dtype=float) @ self._radii.T
        return tuple(
            np.clip(bound, _INT64_INFO.min, _INT64_INFO.max, out=bound)
            for bound in (estimate - margin, estimate + margin)
        )

    def read(self, rows: np.ndarray) -> np.ndarray:
        self.reads += len(rows)
        for start in (
            set(np.unique(rows - rows % VECTORS_PER_FETCH).tolist()) - self._fetched
        ):
            chunk = self._exact[start : start + VECTORS_PER_FETCH]
            data = self._file.read_at(
                chunk.nbytes, self._offset + start * chunk[0].nbytes
            )
            chunk[:] = np.frombuffer(data, "<i8").reshape(chunk.shape)
            self._fetched.add(start)
        return self._exact[rows]


class TopKSearch:
    """Tracks the top-k matches for a batch of queries across the pages visited so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self._ids = ids
        self._queries = queries
        self._k = k
        self._best = np.empty((3, 0), np.int64)
        self._to_beat = np.full(len(ids), -np.inf)

    def visit(self, page: IndexPage) -> None:
        lower, upper = page.bounds(self._queries)
        not_self = self._ids[:, None] != page.ids
        if len(page.ids) >= self._k:
            kth_lower = np.partition(
                np.where(not_self, lower, -np.inf), -self._k, axis=1
            )[:, -self._k]
            self._to_beat = np.maximum(self._to_beat, kth_lower)
        query_idx, row_idx = np.nonzero(not_self & (upper >= self._to_beat[:, None]))
        order = np.lexsort((-upper[query_idx, row_idx], query_idx))
        query_idx = query_idx[order]
        row_idx = row_idx[order]
        candidate_upper = upper[query_idx, row_idx]
        query_offsets = offsets(np.bincount(query_idx))
        cursors, ends = query_offsets[:-1], query_offsets[1:]
        while len(cursors):
            batch = concat_ranges(cursors, np.minimum(ends - cursors, READS_PER_STEP))
            batch = batch[candidate_upper[batch] >= self._to_beat[query_idx[batch]]]
            self._admit(
                query_idx[batch],
                page.ids[row_idx[batch]],
                _compute_exact_scores(
                    self._queries[query_idx[batch]], page.read(row_idx[batch])
                ),
            )
            cursors, ends = (
                positions[cursors + READS_PER_STEP < ends]
                for positions in (cursors + READS_PER_STEP, ends)
            )
            is_active = candidate_upper[cursors] >= self._to_beat[query_idx[cursors]]
            cursors, ends = cursors[is_active], ends[is_active]

    def results(self) -> pa.Table:
        query_idx, vec_id, score = self._best
        return pa.table(
            {"query_id": self._ids[query_idx], "vec_id": vec_id, "score": score}
        )

    def _admit(self, *candidates: np.ndarray) -> None:
        query_idx, vec_id, score = merged = np.hstack(
            [self._best, np.stack(candidates)]
        )
        merged = merged[:, np.lexsort((vec_id, ~score, query_idx))]
        rank = concat_ranges(1, np.bincount(query_idx))
        self._best = np.ascontiguousarray(merged[:, rank <= self._k])
        queries_with_k, _, kth_score = merged[:, rank == self._k]
        self._to_beat[queries_with_k] = np.maximum(
            self._to_beat[queries_with_k], kth_score
        )


@dataclass(frozen=True)
class ApproximationIndex:
    """A VA-file index: the stored `pages`, the number of indexed `vectors` and their maximum `dimensions`."""

    pages: DataFrame
    vectors: int
    dimensions: int


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    non_null = vectors.filter(F.isnotnull("vec_id") & ~F.exists("vector", F.isnull))
    typed = non_null.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return materialize(typed.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _build_pages(
    folder: str, dimensions: int, page_vectors: int, batches: Batches
) -> Batches:
    """Build a partition's pages. Each task attempt writes its own file, so files of committed pages are immutable."""
    path = f"{folder}/{uuid.uuid4().hex}.vectors"
    with create_file(path) as file:
        for batch in batches:
            for start in range(0, len(batch), page_vectors):
                rows = batch.slice(start, page_vectors)
                page = build_page(
                    file,
                    rows["vec_id"].to_numpy(),
                    _to_matrix(rows["vector"], dimensions),
                )
                yield pa.RecordBatch.from_pylist([page | {"path": path}])


def build_index(
    vectors: DataFrame, page_vectors: int = VECTORS_PER_PAGE
) -> ApproximationIndex:
    """Index rows of (`vec_id`, integer `vector`). Each page is quantised independently, so no sampling is needed.

    Rows with a null id, vector or component are dropped. Duplicate ids keep their lexicographically smallest
    vector. Shorter vectors are zero-padded.
    """
    prepared = _prepare_vectors(vectors)
    n_vectors, dimensions = prepared.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    index_partition = partial(
        _build_pages, new_scratch_folder(vectors.sparkSession), dimensions, page_vectors
    )
    pages = map_batches(
        prepared,
        index_partition,
        "ids binary, limits binary, cells binary, offset long, path string",
    )
    numbered_pages = number_stored_rows(
        vectors.sparkSession, write_scratch(pages), "page"
    )
    return ApproximationIndex(materialize(numbered_pages), n_vectors, dimensions)


def _search_tile(
    k: int, dimensions: int, pages: pa.Table, queries: pa.Table
) -> pa.Table:
    searches = [
        TopKSearch(
            batch["vec_id"].to_numpy(), _to_matrix(batch["vector"], dimensions), k
        )
        for batch in queries.to_batches(QUERY_BATCH_SIZE)
        if len(batch)
    ]
    if not searches:
        return TopKSearch(np.empty(0, np.int64), np.empty((0, dimensions)), k).results()
    for page_idx in range(len(pages)):
        (page_record,) = pages.drop_columns("tile").slice(page_idx, 1).to_pylist()
        with open_file(page_record.pop("path")) as file:
            page = IndexPage(file, **page_record)
            for search in searches:
                search.visit(page)
    return pa.concat_tables(search.results() for search in searches)


def search_top_k(
    index: ApproximationIndex, queries: DataFrame, k: int, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return up to `k` largest inner products per query: `query_id`, `rank`, `vec_id`, `score`.

    Queries have the same schema as the indexed rows. Self-matches by id are excluded, and ties go to the smaller id.
    Pages and queries are each split into shards of bounded size, and each task searches one tile: a pair of one
    page shard and one query shard. Neither side is broadcast, no indexed vector is shuffled, and each task emits
    at most `k` rows per query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = _prepare_vectors(queries)
    shard_size = max(tile_bytes // (8 * index.dimensions), 1)
    n_query_shards, n_page_shards = (
        max(math.ceil(count / shard_size), 1)
        for count in (queries.count(), index.vectors)
    )
    # Use more page shards if the cluster has more cores than tiles.
    n_page_shards = max(
        n_page_shards,
        queries.sparkSession.sparkContext.defaultParallelism // n_query_shards,
    )

    def explode_tile_ids(start: Column, count: int, step: int) -> Column:
        return F.explode(
            F.sequence(start, start + (count - 1) * step, F.lit(step)).cast(
                "array<int>"
            )
        )

    def search_cogroup(page_shard, query_shard):
        return _search_tile(k, dimensions, page_shard, query_shard)

    dimensions = index.dimensions
    tiled_pages = index.pages.withColumn(
        "tile",
        explode_tile_ids(
            F.col("page") % n_page_shards * n_query_shards, n_query_shards, 1
        ),
    ).drop("page")
    tiled_queries = queries.withColumn(
        "tile",
        explode_tile_ids(
            F.pmod(F.xxhash64("vec_id"), n_query_shards), n_page_shards, n_query_shards
        ),
    )
    tiled_pages, tiled_queries = (
        df.repartitionById(n_page_shards * n_query_shards, "tile").groupBy("tile")
        for df in (tiled_pages, tiled_queries)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        tiled_pages.cogroup(tiled_queries)
        .applyInArrow(search_cogroup, "query_id long, vec_id long, score long")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )
