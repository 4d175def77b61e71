"""Test column functions against pure Python equivalents. All names and malformed strings are synthetic."""

from __future__ import annotations

import csv
import io
import math
import re
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.awkward import HASH_COLLISION_STRINGS
from tests.support import create_df, raw
from wardstar.functions import csv_text, names
from wardstar.functions.amounts import percent, to_cents
from wardstar.functions.dates import arrival_sort_key, calendar_fields, parse_iso_date
from wardstar.functions.fingerprints import admission_fingerprint
from wardstar.functions.rules import broken_rules
from wardstar.operators.frames import alias_columns
from wardstar.schema import RAW
from wardstar.sources.tables import create_local_df

SPACES = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\N{NO-BREAK SPACE}",
    "\N{EM SPACE}",
    "\N{NEXT LINE}",
    "",
]


@pytest.fixture
def apply(spark):
    def evaluate(expression, values, data_type="string"):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate


def generate_fuzz_strings(words, count=3000):
    rng = Random(7)
    fragments = [word + space for word in words for space in SPACES]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(4))) + rng.choice(words)
        for _ in range(count)
    ]


def test_clean_person_name_examples(apply):
    examples = {
        "mrs. aNA o'keld-sold DVM": "Ana O'Keld-Sold",
        "Ana MD Sold": "Ana Sold",
        "Ana Sold Jr.": "Ana Sold Jr.",
        "Mr. Dr. sold": "Dr. Sold",
        " Mr. sold": "Mr. Sold",
        "Anna  Sold": "Anna  Sold",
        "Anna Sold Iii": "Anna Sold",
        "ŁUCJA ÑANDÚ": "Łucja Ñandú",
        "Dr. ": "",
        None: None,
    }
    assert apply(names.clean_person_name("value"), examples) == list(examples.values())


def test_person_name_functions_match_python_reference(apply):
    titles = "Mr. mrs. MS. Dr.".split()
    suffixes = "Jr. sr. II iii IV DDS md PhD dvm".split()
    other_words = [
        "Prof.",
        "Miss.",
        "Esq",
        "V",
        "Velmo",
        "Brask",
        "bRASK",
        "Iván",
        "é",
        "o'",
        "d’",
        "-",
        "2",
        "_",
        ",",
        "",
    ]
    texts = generate_fuzz_strings([*titles, *suffixes, *other_words])
    title_pattern = rf"^({'|'.join(map(re.escape, titles))})\s+"
    suffix_pattern = rf"\b({'|'.join(map(re.escape, suffixes))})\b"
    affix_regex = re.compile(rf"{title_pattern}|\s+{suffix_pattern}", re.IGNORECASE)
    assert apply(names.clean_person_name("value"), texts) == [
        affix_regex.sub("", text).strip().title() for text in texts
    ]
    assert apply(names.suffixes("value"), texts) == [
        re.findall(suffix_pattern, text, re.IGNORECASE) for text in texts
    ]
    assert apply(names.opening_titles("value"), texts) == [
        re.findall(r"^(\w+\.)\s", text) or None for text in texts
    ]


def test_clean_hospital_name_matches_python_reference(apply):
    texts = generate_fuzz_strings(
        ["and", "AND", "a,nd", "Anders", "Upland", "Kelwick", "Clínica", ",", ""]
    )
    stripped_texts = (
        re.sub(r"^and\s+|\s+and$", "", text.replace(",", ""), flags=re.IGNORECASE)
        for text in texts
    )
    assert apply(names.clean_hospital_name("value"), texts) == [
        " ".join(text.split()) for text in stripped_texts
    ]


def test_parse_iso_date_accepts_only_valid_dates_in_strict_format(apply):
    valid_dates = [
        date(2024, 2, 29),
        date(1, 1, 1),
        date(1582, 10, 10),
        date(9999, 12, 31),
    ]
    invalid_dates = [
        "2025-02-29",
        "2025-1-05",
        "2025-01-05 ",
        "2025-01-05\n",
        "2025-01-05T10",
        "0000-01-01",
        "20250105",
        "",
    ]
    assert apply(
        parse_iso_date("value"), [*map(date.isoformat, valid_dates), *invalid_dates]
    ) == valid_dates + [None] * len(invalid_dates)


def test_calendar_fields(apply):
    fields = F.struct(*alias_columns(calendar_fields("value")))
    assert apply(fields, [date(2024, 10, 3)], "date") == [(20241003, 2024, 10, 3, 4)]


def test_to_cents_rounds_decimal_representation_half_up(apply):
    valid_amounts = {
        1.005: "1.01",
        -0.125: "-0.13",
        2.675: "2.68",
        1e-9: "0.00",
        9999999999.994: "9999999999.99",
    }
    invalid_amounts = [9999999999.995, -1e10, math.nan, math.inf, None]
    assert apply(to_cents("value"), [*valid_amounts, *invalid_amounts], "double") == [
        *map(Decimal, valid_amounts.values()),
        *[None] * len(invalid_amounts),
    ]


def test_percent_is_null_for_zero_or_null_denominator(apply):
    assert apply(percent(F.lit(1), "value"), [8, 0, None], "long") == [12.5, None, None]


def test_rules_measure_length_in_characters_and_report_all_violations(spark):
    rows = [
        raw(1, patient_name="\N{HOSPITAL}" * 100, doctor=None),
        raw(2, patient_name=None, blood_type="é" * 11, billing_amount=-math.inf),
    ]
    valid_row_violations, invalid_row_violations = (
        row[0] for row in create_df(spark, RAW, rows).select(broken_rules()).collect()
    )
    assert valid_row_violations is None
    assert invalid_row_violations == [
        ("not_null", "patient_name"),
        ("too_long", "blood_type"),
        ("out_of_range", "billing_amount"),
    ]


def test_csv_splitting_matches_stdlib_csv(apply):
    rng = Random(3)
    fragments = ["a", "é", " ", ",", ",", '"', '"', '""', "\n", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    expected = [
        [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in texts
    ]
    assert (
        apply(
            F.transform(csv_text.split_records("value"), csv_text.split_fields), texts
        )
        == expected
    )


def test_unclosed_quote_is_detected_only_at_field_start(apply):
    examples = {
        'a,"b': True,
        '"b""': True,
        'a,"b"': False,
        '5" patch': False,
        '"a"b"': False,
        "a": False,
    }
    assert apply(csv_text.has_unclosed_quote(F.col("value")), examples) == list(
        examples.values()
    )


def test_long_fields_and_wide_records_are_not_truncated(apply):
    long_field = 'say "x",\n' * 100_000
    text = '"' + long_field.replace('"', '""') + '"' + ",y" * 100_000
    fields = csv_text.split_fields(csv_text.extract_first_record("value"))
    assert apply(fields, [text]) == [[long_field, *["y"] * 100_000]]


def test_fingerprints_match_only_for_duplicate_admissions(spark):
    distinct_rows = [
        raw(1, gender="x", blood_type=None),
        raw(2, gender=None, blood_type="x"),
        raw(3, gender="", blood_type="x"),
        raw(4, gender="x", blood_type=""),
        raw(7, gender="x:1", blood_type="y"),
        raw(8, gender="x", blood_type="1:y"),
        *(raw(9, medication=text) for text in HASH_COLLISION_STRINGS),
        raw(5, billing_amount=0.0),
    ]
    df = create_df(
        spark, RAW, [*distinct_rows, raw(6, billing_amount=-0.0, batch_id=9)]
    )
    *fingerprints, duplicate_fingerprint = df.select(admission_fingerprint()).collect()
    assert (
        len(set(fingerprints)) == len(distinct_rows)
        and duplicate_fingerprint == fingerprints[-1]
    )


def test_arrival_sort_key_preserves_order_at_boundary_values(spark):
    timestamps = [
        datetime.min,
        datetime(2025, 1, 1),
        datetime(2025, 1, 1, microsecond=1),
        datetime.max,
    ]
    rows = [
        raw(row_no, received_at=timestamp)
        for timestamp in timestamps
        for row_no in (-(2**63), 0, 1, 2**63 - 1)
    ]
    sort_keys = [
        row[0]
        for row in create_df(spark, RAW, rows).select(arrival_sort_key()).collect()
    ]
    assert sort_keys == sorted(set(sort_keys))
