"""Compare distributed operators with brute-force results on skewed data where one key has a third of the rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    compute_exact_page_rank,
    get_query_plan,
    settings,
)
from wardstar.operators.copies import possible_copies, thin_copies, with_original_id
from wardstar.operators.graphs import connected_components, page_rank
from wardstar.operators.joins import (
    Lookup,
    prefilter_by_keys,
    find_hot_keys,
    lookup,
    lookup_all,
)
from wardstar.operators.leaders import running_top_n
from wardstar.operators.ordering import (
    with_global_row_number,
    number_stored_rows,
    with_running_totals,
    with_previous_row,
)
from wardstar.operators.quantiles import exact_quantiles
from wardstar.operators.similarity import generate_one_edit_blocks
from wardstar.sources.scratch import materialize, write_scratch
from wardstar.sources.tables import create_local_df

_random = Random(5)
ROWS = [
    (
        row_id,
        "hot" if row_id % 3 == 0 else _random.choice([None, *"abcdefgh"]),
        _random.choice([None, *range(-9, 60)]),
    )
    for row_id in range(600)
]


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(create_local_df(spark, ROWS, "id long, key string, value long"))


def create_skewed_keys_df(spark, row_count):
    return spark.range(row_count, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )


@pytest.mark.parametrize("sizes", [{}, LARGE_TABLE_CONF], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_results_are_independent_of_join_strategy(
    spark, rows, sizes, nulls_match
):
    labels = {"hot": 1, "a": 2, "unused": 3, None: 4}
    lookup_df = create_local_df(spark, list(labels.items()), "key string, label long")
    left_join_rows = [
        (*row, labels.get(row[1]) if nulls_match or row[1] else None) for row in ROWS
    ]
    expected_by_join_type = {
        "left": left_join_rows,
        "inner": [row for row in left_join_rows if row[-1]],
        "semi": [row[:-1] for row in left_join_rows if row[-1]],
        "anti": [row[:-1] for row in left_join_rows if not row[-1]],
    }
    with settings(spark, sizes):
        for how, expected in expected_by_join_type.items():
            assert_same_rows(
                lookup(rows, lookup_df, ["key"], how, nulls_match), expected
            )


def test_large_lookup_salts_hot_key_without_broadcast(spark, as_if_large):
    row_count = 60_000
    lookup_df = spark.range(row_count).withColumn("label", -F.col("id"))
    joined_df = lookup(
        create_skewed_keys_df(spark, row_count), lookup_df, ["id"], salted=True
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("label") == -F.col("id")))
        .collect()
    )
    assert "Broadcast" not in get_query_plan(joined_df)
    assert sum(row[1] for row in partition_counts) == joined_df.count() == row_count
    assert max(row[1] for row in partition_counts) < row_count / 4


def test_multiple_lookups_find_hot_keys_in_one_pass_and_match_unsalted_results(
    spark, as_if_large
):
    row_count = 30_000
    facts_df = create_skewed_keys_df(spark, row_count).selectExpr(
        "id", "if(id % 2 = 0, null, id) AS other"
    )
    lookup_df = spark.range(0, row_count, 5).selectExpr("id", "nullif(id, 0) AS other")
    assert len(find_hot_keys(facts_df, [["id"], ["other"]])) == 2
    for how in ("left", "inner", "semi", "anti"):
        salted_df, unsalted_df = (
            lookup_all(
                facts_df,
                [
                    Lookup(lookup_df.select(key), [key], how, True, use_salt)
                    for key in lookup_df.columns
                ],
            )
            for use_salt in (True, False)
        )
        assert Counter(salted_df.collect()) == Counter(unsalted_df.collect())


def test_prefilter_uses_broadcast_semi_join_for_small_key_set(spark):
    large_df = spark.range(3_000_000).selectExpr("nullif(id, 0) AS id", "-id AS label")
    filtered_df = prefilter_by_keys(
        large_df, create_local_df(spark, [(7,), (7,), (None,), (-1,)], "id long")
    )
    assert_same_rows(filtered_df, [(7, -7), (None, 0)])
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(filtered_df)


def test_stored_row_numbers_are_contiguous_and_independent_of_partitioning(spark, rows):
    numbered_df = number_stored_rows(spark, write_scratch(rows), "number", after=2**40)
    initial_rows = numbered_df.collect()
    assert len(numbered_df.inputFiles()) > 1
    assert sorted(row.number for row in initial_rows) == list(
        range(2**40 + 1, 2**40 + 1 + len(ROWS))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert_same_rows(numbered_df.select("*"), initial_rows)


def test_global_row_number_follows_sort_order_across_partitions(rows, as_if_large):
    sorted_rows = sorted(ROWS, key=lambda row: (row[1] is None, row[1], -row[0]))
    numbered_df = with_global_row_number(
        rows, [F.asc_nulls_last("key"), F.desc("id")], "place"
    )
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_running_totals_and_lag_are_correct_across_partitions(rows, as_if_large):
    totals = Counter()
    last_id_by_key = {}
    expected_totals = []
    expected_previous_ids = []
    for row_id, key, value in ROWS:
        totals[key] += value or 0
        expected_totals.append((row_id, totals[key]))
        expected_previous_ids.append((row_id, last_id_by_key.get(key)))
        last_id_by_key[key] = row_id
    assert_same_rows(
        with_running_totals(rows, ["id"], {"sum": F.col("value")}, ["key"]).select(
            "id", "sum"
        ),
        expected_totals,
    )
    assert_same_rows(
        with_previous_row(rows, ["id"], ["id"], ["key"]).select("id", "previous.id"),
        expected_previous_ids,
    )


def test_running_top_n_is_correct_across_partitions(spark, as_if_large):
    totals, scores, expected = Counter(), [], []
    for step in range(len(ROWS) // 5):
        scores.append((step, None, None))
        for _, key, value in ROWS[5 * step : 5 * step + 5 * (step % 40 > 19)]:
            if key:
                totals[key] += abs(value or 0) % 3
                scores.append((step, key, totals[key]))
        top_entries = sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))[
            :3
        ]
        expected += [
            (step, rank, *entry) for rank, entry in enumerate(top_entries, start=1)
        ]
    latest_scores_df = create_local_df(
        spark,
        list({row[:2]: row for row in scores}.values()),
        "step int, name string, score int",
    )
    assert_same_rows(running_top_n(latest_scores_df, ["step"], 3), expected)


def test_quantiles_are_exact(spark, as_if_large):
    rng = Random(2)
    groups = {
        "wide": [rng.lognormvariate(0, 9) * rng.choice([-1, 1]) for _ in range(500)],
        "within one bin": [1e6 + rng.random() for _ in range(500)],
        "mostly equal": [0.0] * 400 + [-0.0, 5.0] * 50,
        None: [3.0],
    }
    values = [
        (key, value) for key, group in groups.items() for value in (*group, None)
    ] + [("no values", None)]
    probabilities = {
        "lowest": 0.0,
        "quartile": 0.25,
        "median": 0.5,
        "high": 0.999,
        "highest": 1.0,
    }
    assert_same_rows(
        exact_quantiles(
            create_local_df(spark, values, "key string, value double"),
            ["key"],
            "value",
            probabilities,
        ),
        [
            (key, *np.quantile(group, list(probabilities.values())).tolist())
            for key, group in groups.items()
        ],
    )


def test_duplicates_reference_first_occurrence(rows, as_if_large):
    ids_by_content = defaultdict(list)
    for row_id, *content in ROWS:
        ids_by_content[tuple(content)].append(row_id)
    assert_same_rows(
        with_original_id(rows, ["key", "value"], "id", "first").select("id", "first"),
        [
            (row_id, group[0] if row_id != group[0] else None)
            for group in ids_by_content.values()
            for row_id in group
        ],
    )
    assert_same_rows(
        possible_copies(rows, ["key", "value"]),
        [row for row in ROWS if len(ids_by_content[row[1:]]) > 1],
    )


def test_partition_local_deduplication_keeps_all_values_without_shuffle(spark):
    deduplicated_df = thin_copies(create_skewed_keys_df(spark, 9_000), ["id"])
    counts_by_id = Counter(row.id for row in deduplicated_df.collect())
    assert counts_by_id.keys() == {
        0,
        *(row_id for row_id in range(9_000) if row_id % 3),
    }
    assert counts_by_id[0] == 32 and "Exchange" not in get_query_plan(deduplicated_df)


@pytest.mark.parametrize(
    "sizes", [{}, LARGE_TABLE_CONF], ids=["few tasks", "many tasks"]
)
def test_connected_components_of_chain_star_and_disjoint_pairs(spark, sizes):
    chain = range(2**40, 2**40 + 400)
    leaves = range(-300, 0)
    pairs = [(node, node + 1) for node in range(10, 90, 2)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 0) for leaf in leaves),
        *pairs,
        *pairs,
        (5, 5),
    ]
    components = defaultdict(list)
    with settings(spark, sizes | {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        for row in connected_components(
            create_local_df(spark, edges, "src long, dst long"), 100
        ).collect():
            components[row.component].append(row.node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, [*leaves, 0], *pairs, [5]])
    )
    assert all(label in nodes for label, nodes in components.items())


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 5), (2, 1, 1), (2, 3, 3), (4, 3, 1)],
        [(1, 2, 1), (2, 1, 1), (3, 1, 2), (3, 4, 1)],
        [],
    ],
    ids=["open", "closed cycle", "no edges"],
)
def test_page_rank_matches_exact_solution(spark, edges, as_if_large):
    nodes = [1, 2, 3, 4, 2**40]
    ranks_df = page_rank(
        create_local_df(spark, [(node,) for node in nodes], "node long"),
        create_local_df(spark, edges, "src long, dst long, weight long"),
        damping=0.5,
    )
    assert dict(ranks_df.collect()) == pytest.approx(
        compute_exact_page_rank(nodes, edges, damping=0.5), abs=1e-10
    )


def test_strings_share_a_block_iff_edit_distance_is_one(spark):
    alphabet = "aé\N{HOSPITAL}"
    texts = Random(4).sample(
        [
            "".join(chars)
            for length in range(1, 6)
            for chars in product(alphabet, repeat=length)
        ],
        150,
    )
    texts = [*dict.fromkeys([*texts, "", "a"])]

    def generate_single_edits(text):
        splits = [
            (text[:position], text[position + num_deleted :])
            for position in range(len(text) + 1)
            for num_deleted in (0, 1)
        ]
        return {
            prefix + inserted + suffix
            for prefix, suffix in splits
            for inserted in ("", *alphabet)
        }

    blocks = defaultdict(list)
    for row in generate_one_edit_blocks(
        create_local_df(spark, list(enumerate(texts)), "text_id long, text string")
    ).collect():
        blocks[row.family].append(row.text)
    matched_pairs = {
        pair for members in blocks.values() for pair in combinations(sorted(members), 2)
    }
    assert matched_pairs == {
        (first, second)
        for first, second in combinations(sorted(texts), 2)
        if second in generate_single_edits(first)
    }
