"""Column functions for detecting noise in person and hospital names and cleaning them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Noise patterns: titles removed during cleaning, any leading word that looks like a title,
# professional and generational suffixes, and a leading or trailing "and" in a hospital name.
KNOWN_TITLE = r"^(Mr\.|Mrs\.|Ms\.|Dr\.)\s+"
ANY_TITLE = r"^(\w+\.)\s"
SUFFIX = r"\b(Jr\.|Sr\.|II|III|IV|DDS|MD|PhD|DVM)\b"
DANGLING_AND = r"^and\s+|\s+and$"

# Java regex flags: case-insensitive, Unicode character classes, and line feed as the only line terminator.
REGEX_FLAGS = "(?iUd)"

# All Unicode whitespace characters.
WHITE_SPACE = "\t\n\v\f\r" + "".join(filter(str.isspace, map(chr, range(0x20, 0x3001))))

# Fast path: most names are already clean, and one match is much cheaper than running the replacements.
# A person name matches if its words are capitalised and too long to be a suffix. A hospital name matches
# if it is single-spaced, with no commas and no leading or trailing "and".
_CLEAN_PERSON_PATTERN = r"\A(?>[A-Z]\p{Ll}{3,})(?:[ -][A-Z]\p{Ll}{3,})*+\z"
_CLEAN_HOSPITAL_PATTERN = (
    r"(?U)\A(?!(?i:and) )(?>[^\s,]+)(?: [^\s,]+)*+\z(?<! (?i:and))"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. By default, Spark trims only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def title_case(text: Column | str) -> Column:
    """Convert text to title case, so that "o'brask-tuvin" becomes "O'Brask-Tuvin".

    `initcap` splits words only on spaces, so a temporary space is inserted after all other non-letters.
    """
    spaced = F.regexp_replace(text, r"[^ \p{L}]", "$0 ")
    return F.regexp_replace(F.initcap(spaced), r"([^ \p{L}]) ", "$1")


def drop_title_and_suffixes(name: Column | str) -> Column:
    """Remove one known leading title and every suffix preceded by whitespace.

    A trailing "Jr." is kept because there is no word boundary after its dot.
    """
    return F.regexp_replace(name, rf"{REGEX_FLAGS}{KNOWN_TITLE}|\s+{SUFFIX}", "")


def drop_commas(text: Column | str) -> Column:
    return F.replace(text, F.lit(","))


def drop_dangling_and(name: Column | str) -> Column:
    return F.regexp_replace(name, REGEX_FLAGS + DANGLING_AND, "")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def clean_person_name(column: str) -> Column:
    """Remove the title and suffixes from a patient or doctor name, then trim and title-case it."""
    name = F.col(column)
    return F.when(name.rlike(_CLEAN_PERSON_PATTERN), name).otherwise(
        title_case(strip(drop_title_and_suffixes(name)))
    )


def clean_hospital_name(column: str) -> Column:
    """Remove commas, a leading or trailing "and" and extra whitespace from a hospital name, preserving case."""
    name = F.col(column)
    return F.when(name.rlike(_CLEAN_HOSPITAL_PATTERN), name).otherwise(
        normalize_whitespace(drop_dangling_and(drop_commas(name)))
    )


def has_title(name: Column | str) -> Column:
    return F.contains(name, F.lit(".")) & F.rlike(name, F.lit(REGEX_FLAGS + ANY_TITLE))


def opening_titles(name: Column | str) -> Column:
    """Extract a name's leading abbreviation verbatim as a single-element array, or null if there is none."""
    return F.when(
        has_title(name), F.array(F.regexp_extract(name, REGEX_FLAGS + ANY_TITLE, 1))
    )


def suffixes(name: Column | str) -> Column:
    """Extract all suffixes verbatim from any position in a name."""
    return F.regexp_extract_all(name, F.lit(REGEX_FLAGS + SUFFIX), 1)


def has_dangling_and(name: Column | str) -> Column:
    return F.rlike(name, F.lit(REGEX_FLAGS + DANGLING_AND))


def hospital_match_key(name: Column | str) -> Column:
    """Build a key for matching hospital name variants from the lowercased words, excluding "and"."""
    words = F.array_remove(F.array_remove(F.split(F.lower(name), " "), "and"), "")
    return F.nullif(F.array_join(words, " "), F.lit(""))
