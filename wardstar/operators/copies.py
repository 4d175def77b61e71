"""Detect duplicate rows and identify the original in each duplicate group."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.fingerprints import row_hash
from wardstar.operators.joins import Lookup, find_hot_keys_from_counts, lookup_all
from wardstar.session import get_broadcast_threshold
from wardstar.sources.scratch import materialize

# Size of a Spark row with two longs: a Bloom filter word's index and its 64 bits.
_WORD_BYTES = 24


def _join_duplicate_groups(
    rows: DataFrame, columns: Sequence[str], how: str, *aggregates: Column
) -> DataFrame:
    """Join rows to their group's aggregates, for groups with more than one row. Large groups are salted."""
    groups = rows.groupBy(*columns).agg(F.count("*").alias("_copies"), *aggregates)
    duplicate_groups = materialize(groups.filter(F.col("_copies") > 1))
    group_lookup = Lookup(
        duplicate_groups.drop("_copies"), columns, how, nulls_match=True, salted=True
    )
    return lookup_all(
        rows,
        [group_lookup],
        find_hot_keys_from_counts(duplicate_groups, columns, "_copies"),
    )


def possible_copies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all rows that have a duplicate on `columns`, plus rare false positives from hash collisions.

    Prefiltering by hash reduces the data that an exact comparison has to shuffle.
    """
    return _join_duplicate_groups(
        rows.withColumn("_hash", row_hash(columns)), ["_hash"], "inner"
    ).drop("_hash")


def split_duplicate_candidates(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those known to be unique on `columns` and duplicate candidates.

    Only row hashes are shuffled. Each duplicate hash sets two bits in a Bloom filter sized to fit the session's
    broadcast threshold. Candidates include every duplicate plus false positives, which increase as the threshold
    shrinks. The input is read three times, so it must be deterministic.
    """
    num_words = get_broadcast_threshold(rows.sparkSession) // _WORD_BYTES
    if num_words < 1:
        return rows.filter(F.lit(False)), rows
    hashed = rows.withColumn("_hash", row_hash(columns))
    word_index = F.pmod(F.shiftright("_hash", 12), F.lit(num_words))
    bitmask = F.expr(
        "shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63))"
    )
    duplicate_hashes = hashed.groupBy("_hash").count().filter(F.col("count") > 1)
    bloom_filter = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_marks")
        )
    )
    joined = hashed.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    is_candidate = F.col("_marks").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return joined.filter(~is_candidate).select(*rows.columns), joined.filter(
        is_candidate
    ).select(*rows.columns)


def with_original_id(
    rows: DataFrame,
    columns: Sequence[str],
    id_column: str,
    output_column: str,
    copies_only: bool = False,
) -> DataFrame:
    """Add `output_column` with the smallest id in each duplicate's group, or null for original and unique rows.

    Duplicates are matched on `columns` using null-safe equality. Groups are partially aggregated before the
    shuffle and only those with duplicates are joined back, so a heavily duplicated row does not cause skew.
    """
    matched = _join_duplicate_groups(
        rows,
        columns,
        "inner" if copies_only else "left",
        F.min(id_column).alias(output_column),
    )
    annotated = matched.withColumn(output_column, F.nullif(output_column, id_column))
    return annotated.dropna(subset=output_column) if copies_only else annotated


def thin_copies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on `columns` within each Arrow batch of a few thousand rows.

    This needs no shuffle or state and provides the map-side combine that streaming deduplication lacks:
    even for a hot key, only one row per batch is sent downstream.
    """
    keys = list(columns)

    def deduplicate_batches(batches):
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(batch.num_rows)]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return rows.mapInArrow(deduplicate_batches, rows.schema)
