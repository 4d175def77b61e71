"""Detect and mask email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.batches import make_text_udf
from wardstar.llm.deobfuscation import OBFUSCATION_HINT, DeobfuscatedText

PII_TYPES = ("email", "ip", "card", "phone")

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )
)

# The patterns never retry a run of characters from a second start position, so matching is linear on any input.
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_NON_SPACE_RUN = re.compile(r"[^ ]+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match over code points [`start`, `end`). `disguised` is set if it is only found after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool = False


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then extend left over the local part without overlapping the previous address."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip(found: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 9 <= sum(map(str.isdigit, found)) <= 15


def _find_literal_spans(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def detect(text: str, may_be_obfuscated: bool = True) -> list[Span]:
    """Return the PII spans in the raw and deobfuscated text, sorted by kind and then by position."""
    spans = {span[:3]: span for span in _find_literal_spans(text)}
    if may_be_obfuscated and (deobfuscated := DeobfuscatedText(text)).text != text:
        for kind, start, end, _ in _find_literal_spans(deobfuscated.text):
            span_key = (kind, *deobfuscated.source_span(start, end))
            spans.setdefault(span_key, Span(*span_key, disguised=True))
    return sorted(
        spans.values(),
        key=lambda span: (PII_TYPES.index(span.kind), span.start, span.end),
    )


def _find_adjacent_cards(text: str) -> list[Span]:
    """Find card numbers separated from another number by only a space, where the combined match fails validation."""
    parts = (
        part
        for match in _CARD.finditer(text)
        for part in _NON_SPACE_RUN.finditer(text, *match.span())
    )
    return [Span("card", *part.span()) for part in parts if _is_card(part[0])]


def mask(text: str, may_be_obfuscated: bool = True) -> str:
    """Replace each PII span with a placeholder such as `<EMAIL>`. Overlapping spans share the first placeholder.

    Masking one number can expose an adjacent one, so this repeats until no matches remain.
    """
    while spans := detect(text, may_be_obfuscated) or _find_adjacent_cards(text):
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(
            spans, key=lambda span: (span.start, -span.end)
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        text = "".join([*parts, text[cursor:]])
    return text


def _with_obfuscation_hints(texts: pa.Array) -> Iterator[tuple[str, bool]]:
    """Flag possibly obfuscated texts in one vectorized regex pass, so that most texts can skip deobfuscation."""
    return zip(
        texts.to_pylist(),
        pc.match_substring_regex(texts, OBFUSCATION_HINT, ignore_case=True).to_pylist(),
    )


def _detect_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [detect(*text_and_hint) for text_and_hint in _with_obfuscation_hints(texts)],
        _SPANS_ARROW_TYPE,
    )


def _mask_batch(texts: pa.Array) -> pa.Array:
    """Mask a batch of texts, returning null for unchanged ones to avoid serializing them back to the JVM."""
    text_pairs = (
        (text, mask(text, hint)) for text, hint in _with_obfuscation_hints(texts)
    )
    return pa.array(
        [None if masked == original else masked for original, masked in text_pairs],
        pa.string(),
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def find_pii(documents_df: DataFrame) -> DataFrame:
    """Return `doc_id` and the PII `spans` (see `Span`) of every row, including duplicates. Null text has no spans.

    Each kind is matched left to right without overlap, and matches that fail validation are dropped: an IP
    address needs octets of at most 255, a card number 13 to 19 digits that pass the Luhn check, and a phone
    number a plus sign and 9 to 15 digits. Deobfuscation can only add spans. No shuffle is needed.
    """
    detect_udf = make_text_udf(documents_df.sparkSession, _detect_batch, _SPANS_TYPE)
    return documents_df.select("doc_id", detect_udf(_valid_utf8_text()).alias("spans"))


def mask_pii(documents_df: DataFrame) -> DataFrame:
    """Mask PII in the `text` column, leaving nulls and texts without PII unchanged.

    Masks everything `find_pii` reports, plus valid card numbers it drops because they adjoin another number.
    """
    mask_udf = make_text_udf(documents_df.sparkSession, _mask_batch, "string")
    return documents_df.withColumn(
        "text", F.coalesce(mask_udf(_valid_utf8_text()), "text")
    )
