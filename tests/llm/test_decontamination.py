from __future__ import annotations

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_mixed_rows,
    generate_text,
)
from tests.support import assert_same_rows, get_query_plan
from wardstar.llm.decontamination import (
    NgramSet,
    strip_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from wardstar.llm.words import ALPHANUMERIC, WindowHashes, Words
from wardstar.sources.tables import create_local_df

_random = Random(7)
QUESTION = generate_text(_random, 30)
ANSWER = generate_text(_random, 13)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, ANSWER),
    (9, ANSWER),
    (2, f"{ANSWER} too"),
    (3, "Two, words!"),
    (4, "one"),
    (5, None),
]
BENCHMARK_ITEMS += [(6, "?!"), (None, "nameless item")]
ROWS = [
    *generate_mixed_rows(),
    *enumerate(
        [
            QUESTION,
            QUESTION.replace(" ", ",\n").replace("w", "W"),
            " ".join(QUESTION.split()[3:15]),
            " ".join(QUESTION.split()[15:]),
            f"{generate_text(_random, 247)} {ANSWER}",
            f"{ANSWER} {generate_text(_random, 248)}",
            f"{ANSWER} {ANSWER} é {QUESTION}",
            "a nameless item, and two",
            "words alone",
        ],
        start=1_000,
    ),
    (1_000, QUESTION),
    (None, ANSWER),
]


def tokenize_words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def find_reference_hits(text):
    """Return the words, the word positions covered by benchmark n-grams, and the matching item IDs."""
    words = tokenize_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if item_words
        }
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return words, hit_positions, sorted(item_ids - {None})


def is_contaminated(text):
    words, hit_positions, _ = find_reference_hits(text)
    return bool(hit_positions) and 20 * len(hit_positions) >= len(words)


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return create_local_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 350], ids=["one broadcast", "several"]
)
def test_hits_match_brute_force_without_shuffle(
    spark, benchmark_items, broadcast_bytes
):
    result_df = find_contamination(
        documents(spark, ROWS), benchmark_items, broadcast_bytes=broadcast_bytes
    )
    expected_hits = [
        (doc_id, *find_reference_hits(text), is_contaminated(text))
        for doc_id, text in ROWS
    ]
    assert_same_rows(
        result_df.drop("spans"),
        [
            (doc_id, len(words), len(hit_positions), *rest)
            for doc_id, words, hit_positions, *rest in expected_hits
        ],
    )
    assert "Exchange" not in get_query_plan(result_df)


def test_drops_contaminated_documents_and_leaves_others_unchanged(
    spark, benchmark_items
):
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, benchmark_items)
    assert (
        clean_df.columns == docs.columns
        and get_query_plan(clean_df).count(") ArrowEvalPython") == 1
    )
    assert_same_rows(
        clean_df, [row for row in docs.collect() if not is_contaminated(row.text)]
    )
    assert [is_contaminated(dict(ROWS)[doc_id]) for doc_id in (1_004, 1_005)] == [
        True,
        False,
    ]


def test_stripping_passages_removes_exactly_the_matched_words(spark, benchmark_items):
    for row in strip_benchmark_passages(
        documents(spark, ROWS), benchmark_items
    ).collect():
        source_text = dict(ROWS)[row.doc_id]
        words, hit_positions, _ = find_reference_hits(source_text)
        assert tokenize_words(row.text) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]
        assert (hit_positions or row.text == source_text) and row[
            3:
        ] == CONFLICTING_COLUMNS


def test_hash_collision_does_not_cause_false_positive(monkeypatch):
    monkeypatch.setattr(
        WindowHashes,
        "at",
        lambda self, starts, length: np.zeros(len(starts), np.uint64),
    )
    ngrams = NgramSet(pa.array([1]), pa.array([b"a b c"]), window=13)
    starts, _, _ = ngrams.occurrences(Words(pa.array([b"c b a b c a"]), ALPHANUMERIC))
    assert starts.tolist() == [2]


def test_empty_tables(spark, benchmark_items):
    assert find_contamination(documents(spark, []), benchmark_items).isEmpty()
    assert drop_contaminated(
        documents(spark, ROWS), benchmark_items.limit(0)
    ).count() == len(ROWS)
