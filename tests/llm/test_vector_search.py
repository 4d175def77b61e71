from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, get_query_plan
from wardstar.llm.vector_search import (
    IndexPage,
    TopKSearch,
    build_index,
    build_page,
    search_top_k,
)
from wardstar.sources.tables import create_local_df


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


def create_vectors_df(spark, rows):
    return create_local_df(
        spark,
        [(*row, 1, 1) for row in rows],
        "vec_id long, vector array<long>, score int, tile int",
    )


def search_brute_force(vectors, queries, k):
    for query_id, query in queries.items():
        dot_products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
        )
        candidates = [
            (score, vec_id) for score, vec_id in dot_products if vec_id != query_id
        ]
        ranked = sorted(
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id)
            for score, vec_id in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        )


def test_cell_bounds_contain_all_scores_and_prune_most_exact_reads():
    vectors = np.random.default_rng(0).normal(0, 32, (4_000, 64)).astype(np.int64)
    file, queries = CountingFile(), vectors[:50]
    page = IndexPage(
        pa.PythonFile(file, "r"), **build_page(file, np.arange(4_000), vectors)
    )
    lower_bounds, upper_bounds = page.bounds(queries)
    assert (lower_bounds <= queries @ vectors.T).all() and (
        queries @ vectors.T <= upper_bounds
    ).all()
    TopKSearch(np.arange(1), queries[:1], 1).visit(page)
    assert 0 < file.bytes_read < vectors.nbytes / 2
    TopKSearch(np.arange(50), queries, 5).visit(page)
    assert 50 * 5 <= page.reads < 50 * 4_000 / 10


@pytest.mark.parametrize(
    ("page_vectors", "tile_bytes"),
    [(4_096, 1 << 20), (7, 1_500)],
    ids=["large", "small tiles"],
)
def test_search_matches_brute_force_with_ties_and_skew(
    spark, as_if_large, page_vectors, tile_bytes
):
    samples = np.random.default_rng(1).integers(-3, 4, (600, 6)).tolist()
    vectors = {
        vec_id - 100: samples[0 if vec_id % 3 == 0 else vec_id] for vec_id in range(600)
    } | {1_000: [0] * 6}
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 10 == 0}
    index = build_index(create_vectors_df(spark, vectors.items()), page_vectors)
    result_df = search_top_k(
        index, create_vectors_df(spark, queries.items()), 5, tile_bytes
    )
    assert_same_rows(result_df, search_brute_force(vectors, queries, 5))
    assert "Join" not in get_query_plan(
        result_df
    ) and "Cartesian" not in get_query_plan(result_df)


def test_search_handles_edge_case_vectors(spark):
    vectors = {1: [1, 2, 3], 2: [], 3: [5], 4: [2**40 + 1, -(2**40), 1]}
    vectors |= {5: [2**62, 2**62], 6: [-(2**63)], 7: [2**61] * 3}
    vectors_df = create_vectors_df(
        spark,
        [
            *vectors.items(),
            (1, [1, 2, 3]),
            (3, [6]),
            (8, None),
            (9, [1, None]),
            (None, [9]),
        ],
    )
    index = build_index(vectors_df)
    for k in (1, 10):
        assert_same_rows(
            search_top_k(index, vectors_df, k), search_brute_force(vectors, vectors, k)
        )
    higher_dim_queries = {20: [1, 1, 1, 99]}
    assert_same_rows(
        search_top_k(index, create_vectors_df(spark, higher_dim_queries.items()), 3),
        search_brute_force(vectors, higher_dim_queries, 3),
    )


def test_search_returns_no_rows_for_empty_inputs_or_self_match(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(0, [1, 2])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert search_top_k(build_index(vectors_df), queries_df, 5).isEmpty()
