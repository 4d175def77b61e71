from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import documents, generate_mixed_rows, generate_text
from tests.support import assert_same_rows
from wardstar.llm.substring_dedup import (
    remove_repeated_passages,
    profile_repeat_lengths,
)


def tokenize_words(text):
    return (text or "").encode().split()


def get_sliding_windows(words, window_size):
    return [
        tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)
    ]


def deduplicate_brute_force(rows, window_size):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = tokenize_words(text), set()
        for i, window in enumerate(get_sliding_windows(words, window_size)):
            if window in seen:
                removed_positions.update(range(i, i + window_size))
            seen.add(window)
        yield doc_id, len(words), len(removed_positions), [
            word for i, word in enumerate(words) if i not in removed_positions
        ]


def generate_edge_case_rows():
    rng = Random(11)
    passage = generate_text(rng, 70).split()
    texts = [
        " ".join(passage),
        "\n\t".join([*generate_text(rng, 9).split(), *passage[5:25], "end"]),
        " ".join(passage[30:49]),
        " ".join(passage[40:50] + passage[0:10]),
        " ".join(passage[:35]),
        " ".join(passage[35:]),
        " ".join(passage).upper(),
        "ha " * 50,
        " ".join(rng.choices("ab", k=600)),
    ]
    return [
        *generate_mixed_rows(),
        *zip(rng.sample(range(300, 400), len(texts)), texts),
        (None, texts[0]),
    ]


@pytest.mark.parametrize(("window", "seed_words"), [(20, 5), (13, 2), (1, 5)])
def test_dedup_matches_brute_force_across_chunks(
    spark, as_if_large, window, seed_words
):
    duplicate_row = (500, generate_text(Random(1), 40))
    rows = [*generate_edge_case_rows(), duplicate_row, duplicate_row]
    deduplicated_rows = remove_repeated_passages(
        documents(spark, rows), window, seed_words, chunk_bytes=3_000
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tokenize_words(row.text))
        for row in deduplicated_rows
    ]
    assert_same_rows(actual, deduplicate_brute_force(rows, window))
    for row in deduplicated_rows:
        source_text = dict(rows)[row.doc_id]
        assert row.n_removed == sum(
            len(source_text.encode()[start:end].split()) for start, end in row.spans
        )
        assert row.n_removed or row.text == source_text


def test_profile_doubles_window_length_until_no_repeats_remain(spark):
    rows, expected = generate_edge_case_rows(), []
    for length in (10, 20, 40, 80):
        counts = Counter(
            window
            for _, text in rows
            for window in get_sliding_windows(tokenize_words(text), length)
        )
        expected.append((length, sum(count for count in counts.values() if count > 1)))
    assert expected[-1] == (80, 0)
    assert_same_rows(profile_repeat_lengths(documents(spark, rows)), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")], [(1, generate_text(Random(2), 100))]]
)
def test_corpus_without_repeats_is_unchanged(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"), rows
    )
