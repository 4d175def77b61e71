"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, generate_mixed_rows
from tests.support import assert_same_rows, get_query_plan
from wardstar.llm.deobfuscation import OBFUSCATION_HINT, DeobfuscatedText
from wardstar.llm.pii import detect, find_pii, mask, mask_pii

FRAGMENTS = [*"a@.-_+ ()0", "b.c", "@x.y", "+1", "25", "256", "1.2", "4111 1111", "é"]
OBFUSCATIONS = [
    " at ",
    " AT ",
    "[at]",
    " (Dot) ",
    " dot ",
    "five",
    "UN",
    "Fünf",
    " plus ",
    "​",
    "７",
    "о",
    " @ ",
    "ſix",
]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    weighted_digits = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
    )
    return sum(map(int, weighted_digits)) % 10 == 0


def find_reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(database=None, deadline=None, max_examples=1_000)
@given(
    st.lists(
        st.sampled_from(FRAGMENTS * 3 + OBFUSCATIONS), min_size=10, max_size=40
    ).map("".join)
)
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = detect(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert not detect(mask(text))


@settings(database=None, deadline=None, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS + OBFUSCATIONS), max_size=6).map("".join))
def test_obfuscation_hint_has_no_false_negatives(text):
    matches_hint = pc.match_substring_regex(
        pa.array([text]), OBFUSCATION_HINT, ignore_case=True
    )[0].as_py()
    assert matches_hint or DeobfuscatedText(text).text == text


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "velmo [at] example [dot] org"),
        ("email", "velmo.brask(AT)mail{.}example.org"),
        ("email", "velmo dot brask at example dot co dot uk"),
        ("email", "velmo AT example.org"),
        ("email", "velmo_at_example_dot_org"),
        ("email", "vеlmо＠ехаmple．org"),
        ("email", "vel​mo@exam­ple.o‍rg"),
        ("email", "oﬃce@example.ﬁ"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("card", "four one one one 1111 1111 one-one-one-one"),
        ("card", "４１１１ １１１１–𝟏𝟏𝟏𝟏 ١١١١"),
        ("phone", "plus one fivefivefive (010) Zero, One, Nine, Nine"),
        ("phone", "+49 drei null fünf fünf fünf 0199"),
        ("phone", "+33 un deux trois quatre cinq six sept huit"),
    ],
)
def test_obfuscated_pii_maps_back_to_source_offsets(kind, disguised):
    prefix = "\N{HOSPITAL} ﬁrst​… see: "
    suffix = "; thanks"
    assert (kind, len(prefix), len(prefix + disguised), True) in detect(
        prefix + disguised + suffix
    )
    assert mask(prefix + disguised + suffix) == f"{prefix}<{kind.upper()}>{suffix}"


@pytest.mark.parametrize(
    "text",
    [
        "The report is available at example.org, or meet us at noon.",
        "One or two of the nine dots, plus one more.",
        "un un 411111111111111 and 411111111111111 one",
        "Привет, это обычный текст. Version 1.2.3, part 256.1.1.1",
    ],
)
def test_ordinary_prose_is_not_flagged(text):
    assert not detect(text)


def test_adjacent_numbers_are_all_masked():
    assert (
        mask("+1 (555) 010-0199 4111111111111111 4111-1111-1111-1111 7")
        == "<PHONE> <CARD> <CARD> 7"
    )
    assert (
        mask("4111111111111112 4111111111111113") == "4111111111111112 4111111111111113"
    )


def test_detection_takes_linear_time_on_repetitive_input():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "1 ",
        "0.",
        "@a",
        "a@b.c_",
        "+1",
        " ",
        "[ ",
        "one",
        "one ",
        " at a",
        "​",
    ):
        detect(fragment * 30_000 + "1.2.3.4")
    assert time.process_time() - start_time < 10


def test_reports_and_masks_pii_without_shuffle(spark):
    pii_row = (
        900,
        "Mail é@ v@example.org or v[at]example.org 10.0.0.1 4111111111111111",
    )
    rows = [*generate_mixed_rows(), pii_row, pii_row, (None, "+1 (555) 010-0199")]
    expected_spans = {
        900: [("email", 8, 21, False), ("email", 25, 41, True), ("ip", 42, 50, False)],
        None: [("phone", 0, 17, False)],
    }
    expected_texts = {900: "Mail é@ <EMAIL> or <EMAIL> <IP> <CARD>", None: "<PHONE>"}
    actual_spans = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in find_pii(documents(spark, rows)).collect()
    ]
    assert_same_rows(
        actual_spans, [(doc_id, expected_spans.get(doc_id, [])) for doc_id, _ in rows]
    )
    masked_df = mask_pii(documents(spark, rows))
    assert_same_rows(
        masked_df,
        [
            (doc_id, expected_texts.get(doc_id, text), "en", *CONFLICTING_COLUMNS)
            for doc_id, text in rows
        ],
    )
    assert (
        "Exchange" not in get_query_plan(masked_df)
        and mask_pii(documents(spark, [])).isEmpty()
    )
