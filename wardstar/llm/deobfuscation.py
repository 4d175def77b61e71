"""Deobfuscate identifiers in text while tracking character offsets back to the source."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

# A text edit: (start offset, end offset, replacement).
Edit = tuple[int, int, str]

# Maps Cyrillic and Greek homoglyphs to their Latin equivalents.
HOMOGLYPH_MAP = str.maketrans(
    "асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУ" "αικνορυΑΒΕΗΙΚΜΝΟΡΤΧΥΖ",
    "acdehijopqswxyABCEHIJKMOPSTXY" "aikvopuABEHIKMNOPTXYZ",
)
DOT_HOMOGLYPHS = "·。・∙⋅"

# The names of the digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS_BY_NAME = {
    name: str(value)
    for names in DIGIT_NAMES
    for value, name in enumerate(names.split())
}
ARTICLES = ("un", "uno")

_DIGIT_NAME_ALTERNATION = "|".join(sorted(DIGITS_BY_NAME, key=len, reverse=True))
_NON_LATIN_CHAR = "[^\x00-\x7f\xc0-ɏ]"
_OPEN, _CLOSE = r"[\[({<]", r"[\])}>]"

# RE2-compatible prefilter. Applied case-insensitively, it matches every text that a transducer would change.
OBFUSCATION_HINT = "|".join(
    [
        _NON_LATIN_CHAR,
        rf"(^|[^a-z])(un|uno)*({'|'.join(name for name in DIGITS_BY_NAME if name not in ARTICLES)})({_DIGIT_NAME_ALTERNATION})*([^a-z]|$)",
        rf"{_OPEN} *(at|dot|@|\.) *{_CLOSE}",
        r"[ _-]dot[ _-]|(?-i: AT )| @ ",
    ]
)

_SPELLED_DIGITS = re.compile(
    rf"(?<![^\W\d_])(?:{_DIGIT_NAME_ALTERNATION}){{1,19}}(?![^\W\d_])", re.IGNORECASE
)
_DIGIT_NAME = re.compile(_DIGIT_NAME_ALTERNATION, re.IGNORECASE)
_WITHIN_NUMBER = re.compile(r"[ ().,0-9-]*+(?:dot [ 0-9]*+)*+", re.IGNORECASE)
_PLUS_BEFORE = re.compile(r"\bplus +(?=[ ().0-9-]*$)", re.IGNORECASE)

_BRACKETED = re.compile(
    rf" {{0,3}}{_OPEN} *+(?:(at|@)|dot|\.) *+{_CLOSE} {{0,3}}", re.IGNORECASE
)
_BARE_DOT = re.compile(r"(?<=[a-z0-9])([ _-])dot\1(?=[a-z0-9])", re.IGNORECASE)
_LABEL = "[a-z0-9][a-z0-9.-]{0,62}"
_BARE_AT = re.compile(
    rf"(?<=[a-z0-9])(?:([ _-])at\1(?={_LABEL}[ _-]dot[ _-][a-z])| (?-i:AT|@) (?={_LABEL}(?:\.|[ _-]dot[ _-])[a-z]))",
    re.IGNORECASE,
)


@lru_cache(maxsize=1 << 16)
def _fold_to_ascii(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category == "Pd" or character == "\N{MINUS SIGN}":
        return "-"
    normalized = (
        "."
        if character in DOT_HOMOGLYPHS
        else unicodedata.normalize("NFKC", character).translate(HOMOGLYPH_MAP)
    )
    return normalized if normalized.isascii() else character


def homoglyphs(text: str) -> Iterator[Edit]:
    """Yield edits that replace homoglyphs with their ASCII equivalents and remove invisible characters."""
    for match in re.finditer(_NON_LATIN_CHAR, text):
        if (normalized := _fold_to_ascii(match[0])) != match[0]:
            yield *match.span(), normalized


def bracketed_signs(text: str) -> Iterator[Edit]:
    """Yield edits that replace bracketed forms such as `[at]`, `(dot)` and `{.}` with `@` or `.`."""
    return (
        (*match.span(), "@" if match[1] else ".") for match in _BRACKETED.finditer(text)
    )


def bare_at(text: str) -> Iterator[Edit]:
    """Yield edits that replace an unbracketed `at` or a space-padded `@` with `@`.

    In ordinary prose `at` often precedes a hostname, so it must be uppercase or followed by a spelled-out dot.
    """
    return ((*match.span(), "@") for match in _BARE_AT.finditer(text))


def bare_dot(text: str) -> Iterator[Edit]:
    return ((*match.span(), ".") for match in _BARE_DOT.finditer(text))


def _find_spelled_numbers(text: str) -> Iterator[list[re.Match]]:
    """Yield groups of spelled-out digits separated only by numerals and number separators."""
    digit_group = []
    for match in _SPELLED_DIGITS.finditer(text):
        if digit_group and not _WITHIN_NUMBER.fullmatch(
            text, digit_group[-1].end(), match.start()
        ):
            yield digit_group
            digit_group = []
        digit_group.append(match)
    yield digit_group


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits to numerals.

    A number needs at least two digit names that are not articles, since a single one is common in ordinary prose.
    """
    prev_end = 0
    for digit_group in _find_spelled_numbers(text):
        digit_matches = [
            match
            for word in digit_group
            for match in _DIGIT_NAME.finditer(text, *word.span())
        ]
        if sum(match[0].lower() not in ARTICLES for match in digit_matches) < 2:
            continue
        group_start = digit_matches[0].start()
        if plus_match := _PLUS_BEFORE.search(
            text, max(prev_end, group_start - 32), group_start
        ):
            yield *plus_match.span(), "+"
        prev_end = group_start
        for match in digit_matches:
            # Drop the separator between digit names: it only delimits the words and is not part of the number.
            start = (
                prev_end
                if text[prev_end : match.start()] in (" ", "-", ", ")
                else match.start()
            )
            yield start, match.end(), DIGITS_BY_NAME.get(match[0].lower(), match[0])
            prev_end = match.end()


TRANSDUCERS = (homoglyphs, bracketed_signs, spelled_digits, bare_at, bare_dot)


class DeobfuscatedText:
    """The `text` produced by applying all transducers, with a mapping from its offsets to source offsets."""

    def __init__(
        self,
        source: str,
        transducers: tuple[Callable[[str], Iterator[Edit]], ...] = TRANSDUCERS,
    ):
        self.text = source
        self._steps: list[list[tuple[int, int, int, int]]] = []
        for transducer in transducers:
            parts = []
            edits = []
            read_offset = 0
            write_offset = 0
            for start, end, replacement in transducer(self.text):
                parts += [self.text[read_offset:start], replacement]
                write_offset += start - read_offset
                edits.append(
                    (write_offset, write_offset + len(replacement), start, end)
                )
                read_offset = end
                write_offset = write_offset + len(replacement)
            self.text = "".join([*parts, self.text[read_offset:]])
            self._steps.insert(0, edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of `text` to the corresponding span in the source."""
        for edits in self._steps:
            start = self._origin(edits, start)[0]
            end = self._origin(edits, end - 1)[1]
        return start, end

    @staticmethod
    def _origin(
        edits: list[tuple[int, int, int, int]], position: int
    ) -> tuple[int, int]:
        next_index = bisect_right(edits, position, key=lambda edit: edit[0])
        _, new_end, old_start, old_end = (
            edits[next_index - 1] if next_index else (0, 0, 0, 0)
        )
        if position < new_end:
            return old_start, old_end
        return position - new_end + old_end, position - new_end + old_end + 1
