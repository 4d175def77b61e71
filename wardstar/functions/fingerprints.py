"""Compact hashes of wide rows, for shuffles and streaming state that only need to compare rows for equality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstar.schema import FIELD_NAMES, NUMERIC_FIELDS

FINGERPRINT = "fingerprint"


def text_fingerprint(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of a string. Collisions are negligible in practice."""
    return F.unhex(F.sha2(text, 256))


def row_hash(columns: Sequence[str]) -> Column:
    """Return a null-safe 64-bit hash of `columns`.

    Spark's hash skips nulls, so a null indicator for each column is hashed as well.
    """
    return F.expr(
        f"xxhash64({', '.join(f'`{name}`, `{name}` IS NULL' for name in columns)})"
    )


def admission_fingerprint() -> Column:
    """Return the `FINGERPRINT` column: the SHA-256 digest of a lossless serialization of the 15 fields.

    Values are length-prefixed, so distinct admissions never serialize identically. Unlike `row_hash`, for which a
    sender could craft a collision, this is safe for row equality checks. Adding zero normalizes -0.0 to 0.0.
    """
    string_exprs = [
        f"string({name} + 0)" if name in NUMERIC_FIELDS else name
        for name in FIELD_NAMES
    ]
    length_prefixed = ", ".join(
        f"string(coalesce(octet_length({expr}), -1)), {expr}" for expr in string_exprs
    )
    return text_fingerprint(F.expr(f"concat_ws(':', {length_prefixed})")).alias(
        FINGERPRINT
    )
