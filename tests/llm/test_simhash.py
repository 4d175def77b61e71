from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import documents, generate_mixed_rows, generate_text
from tests.support import assert_same_rows, settings
from wardstar.llm.golay import find_nearby_indices
from wardstar.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    link_fingerprints,
    find_near_duplicate_groups,
)
from wardstar.sources.tables import create_local_df


def signed(value):
    return value - (value >> 63 << 64)


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_groups(fingerprints, max_distance=2):
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (
            fingerprints[left_id] ^ fingerprints[right_id]
        ).bit_count() <= max_distance and groups[left_id] is not groups[right_id]:
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, signed(fingerprints[doc_id]), min(groups[doc_id]))
        for doc_id in fingerprints
    ]


def test_words_within_hamming_distance_two_share_golay_index():
    error_masks = [1 << i | 1 << j for i in range(23) for j in range(i + 1)]
    for word in [0, 1, 3, 7, *Random(1).sample(range(1 << 23), 50)]:
        indices = defaultdict(set)
        for position, index in zip(
            *find_nearby_indices(
                np.array([word, *(word ^ mask for mask in error_masks)])
            )
        ):
            indices[position].add(index)
        assert all(
            len(word_indices) in (1, 6)
            and max(word_indices) < 4096
            and word_indices & indices[0]
            for word_indices in indices.values()
        )


def test_links_fingerprints_at_hamming_distance_one_or_two_but_not_three(spark):
    rng = Random(2)
    error_masks = [1 << i | 1 << j for i in range(64) for j in range(i + 1)]
    error_masks += [
        sum(1 << bit for bit in rng.sample(range(22), 3)) for _ in range(500)
    ]
    pairs = [(base := rng.getrandbits(64), base ^ mask) for mask in error_masks]
    fingerprints_df = create_local_df(
        spark,
        [(signed(value),) for pair in pairs for value in pair],
        "fingerprint long",
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 777}):
        edges = {
            frozenset(edge) for edge in link_fingerprints(fingerprints_df).collect()
        }
    assert edges == {frozenset(map(signed, pair)) for pair in pairs[:-500]}


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_groups_match_brute_force_on_dense_cluster_and_long_chain(
    spark, as_if_large, max_distance
):
    rng = Random(3)
    centre = rng.getrandbits(64)
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(6)))
        for _ in range(300)
    ]
    chain = [(1 << bits) - 1 for bits in range(0, 65, 2)]
    fingerprints = dict(
        zip(rng.sample(range(10_000), 1_000), [*cluster, *chain, *[centre] * 150])
    )
    rows = [(doc_id, signed(value)) for doc_id, value in fingerprints.items()]
    fingerprints_df = create_local_df(spark, rows, "doc_id long, fingerprint long")
    assert_same_rows(
        group_fingerprints(fingerprints_df, max_distance),
        compute_reference_groups(fingerprints, max_distance),
    )


def test_document_groups_match_brute_force_and_dedup_keeps_smallest_id(spark):
    long_text = generate_text(Random(4), 3_000)
    rows = [
        *generate_mixed_rows(),
        (900, long_text),
        (901, f"{long_text} more"),
        (902, long_text.replace("Word", "WORD")),
    ]
    expected = compute_reference_groups(
        {doc_id: compute_reference_fingerprint(text) for doc_id, text in rows}
    )
    assert [row[2] for row in expected[-3:]] == [900] * 3
    docs = documents(spark, rows)
    assert_same_rows(find_near_duplicate_groups(docs), expected)
    canonical_ids = {row[2] for row in expected}
    assert_same_rows(
        drop_near_duplicates(docs),
        [row for row in docs.collect() if row.doc_id in canonical_ids],
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(2, "a b c"), (2, "a b c"), (None, "a b c"), (3, "A  b c"), (None, "alone")]
    groups_df = find_near_duplicate_groups(documents(spark, rows)).drop("fingerprint")
    assert_same_rows(groups_df, [(2, 2), (2, 2), (None, 2), (3, 2), (None, None)])
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
