"""Test vectorised word splitting, tokenization and prefix scans against reference implementations."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import generate_mixed_rows, token_ids
from tests.support import assert_same_rows
from wardstar.llm import tokenization
from wardstar.llm.jobs import TOKENIZER
from wardstar.llm.prefix_scan import exclusive_scan
from wardstar.llm.tokenization import Tokenization, get_tokenizer_path
from wardstar.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    WindowHashes,
    Words,
    without_spans,
)
from wardstar.sources.tables import create_local_df

TEXTS = st.lists(st.text("aB1é\x00,- \t\n", max_size=40).map(str.encode), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_words_match_regex_and_hash_consistently(texts):
    for alphabet, pattern in (
        (NON_SPACE, rb"\S+"),
        (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        words = Words(pa.array(texts, pa.binary()), alphabet, lower_case=True)
        expected = [re.findall(pattern, text.lower()) for text in texts]
        flat_words = sum(expected, [])
        assert (
            words.strings().to_pylist() == flat_words
            and words.counts.tolist() == list(map(len, expected))
        )
        assert words.spaced()[0] == b"".join(word + b" " for word in flat_words)
        hashes = words.hashes().tolist()
        assert (
            len(set(flat_words))
            == len(set(hashes))
            == len(set(zip(flat_words, hashes)))
        )


@settings(database=None, deadline=None)
@given(TEXTS, st.randoms())
def test_spans_cover_exactly_the_masked_words(texts, rng):
    text_array = pa.array(texts, pa.binary())
    words = Words(text_array, NON_SPACE)
    mask = np.array([rng.random() < 0.6 for _ in range(len(words))], bool)
    spans = words.spans(mask)
    assert words.in_spans(spans).tolist() == mask.tolist()
    assert Words(
        without_spans(text_array, spans), NON_SPACE
    ).strings() == words.strings().filter(pa.array(~mask))


def test_window_hash_is_position_independent():
    hashes = (
        WindowHashes(np.array([7, 8, 9, 7, 8, 7], np.uint64))
        .at(np.arange(5), 2)
        .tolist()
    )
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encode_matches_full_text_tokenization_on_cache_overflow(
    spark, name, monkeypatch
):
    monkeypatch.setattr(tokenization, "MEMO_WORDS", 100)
    encoder = Tokenization(spark, get_tokenizer_path(name), end_id=1)
    for seed in range(2):
        texts = [text or "" for _, text in generate_mixed_rows(seed)]
        ids, counts = encoder.encode(pa.array([text.encode() for text in texts]))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == [
            token_ids(text, 1, name) for text in texts
        ]


def test_encode_matches_tokenizer_on_arbitrary_text(spark):
    encoder = Tokenization(spark, get_tokenizer_path(TOKENIZER), end_id=1)
    fragments = [
        " ",
        " ",
        "\n",
        "'s",
        "'",
        ".",
        "?!",
        "J",
        "Word",
        "Íß",
        "×",
        "\u030c",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @settings(database=None, deadline=None, max_examples=500)
    @given(st.lists(st.text(max_size=5) | st.sampled_from(fragments)).map("".join))
    def assert_matches_tokenizer(text):
        assert encoder.encode(pa.array([text.encode()]))[0].tolist() == token_ids(
            text, 1
        )

    assert_matches_tokenizer()


def test_exclusive_scan_accumulates_across_partitions_and_resets_per_group(
    spark, as_if_large
):
    rows = [
        (
            "hot" if position % 3 else [None, "a"][position % 2],
            position,
            position * 7 % 11 or None,
        )
        for position in range(300)
    ]
    prior_values, expected = defaultdict(list), []
    for key, position, value in rows:
        expected.append(
            (
                key,
                position,
                value,
                sum(prior_values[key]),
                max(prior_values[key], default=0),
            )
        )
        prior_values[key].append(value or 0)
    df = create_local_df(spark, rows[::-1], "key string, place long, value long")
    scans = {"total": (F.sum, F.col("value")), "peak": (F.max, F.col("value"))}
    assert_same_rows(exclusive_scan(df, ["place"], scans, within=["key"]), expected)
