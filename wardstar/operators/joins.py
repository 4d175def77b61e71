"""Many-to-one joins with optional salting of hot keys. Spark chooses the join strategy by default.

Adaptive execution splits a skewed join only if both inputs come directly from a shuffle and no downstream
operator relies on its partitioning. Lookups against an aggregate, or followed by one, do not qualify.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.fingerprints import row_hash

# Hot keys are detected by sampling. The sample affects only partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 30
MAX_HOT_KEYS = 1_000


@dataclass(frozen=True)
class Lookup:
    """A join against a table that is unique on `keys`. The join keys must have the same names on both sides.

    Set `salted` when the table grows with the data and the lookups are skewed towards a few keys.
    """

    table: DataFrame
    keys: Sequence[str]
    how: str = "left"
    nulls_match: bool = False
    salted: bool = False


def join_on(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = True,
) -> DataFrame:
    """Join like `df.join(table, keys, how)`, but support null-safe keys and preserve the column order of `df`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {equality_op} `{right_key}`"
            for key, right_key in right_keys.items()
        )
    )
    return df.join(table.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that grows with the data uses the same strategy at any size.

    Spark estimates size from compressed files, so it could otherwise broadcast millions of narrow rows.
    """
    return table.hint("merge")


def prefilter_by_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `table` to null-safe matches in `keys_df`, plus rare false positives from hash collisions.

    This shrinks a large table before an exact comparison. Hashing lets Spark broadcast a large set of keys.
    """
    key_hash = row_hash(keys_df.columns)
    return table.join(
        keys_df.select(key_hash.alias("_wanted")).distinct(),
        key_hash == F.col("_wanted"),
        "semi",
    )


def lookup(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    salted: bool = False,
) -> DataFrame:
    """Join `df` to a table that is unique on `keys`. See `Lookup`."""
    return lookup_all(df, [Lookup(table, keys, how, nulls_match, salted)])


def lookup_all(
    df: DataFrame, lookups: Sequence[Lookup], hot_keys: Sequence[int] | None = None
) -> DataFrame:
    """Apply left, inner, semi or anti lookups in order. Salted keys must have the same types on both sides.

    Unless `hot_keys` is provided, hot keys for all salted lookups are detected in one pass over `df`.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(df, [spec.keys for spec in lookups if spec.salted])
    for spec in lookups:
        if spec.salted and hot_keys:
            df = _salted_join(df, spec, _key_hash(spec.keys).isin(*hot_keys))
        else:
            df = join_on(df, spec.table, spec.keys, spec.how, spec.nulls_match)
    return df


def _key_hash(columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(",".join(columns)), *columns)


def find_hot_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> list[int]:
    """Sample `df` and return hashes of the most frequent values of the given join keys.

    Any other value accounts for less than 1 / MAX_HOT_KEYS of the rows.
    """
    if not keys:
        return []
    sampled = df.sample(SAMPLE_FRACTION, seed=0).select(
        F.explode(F.array(*map(_key_hash, keys))).alias("key")
    )
    frequent_keys = (
        sampled.groupBy("key").count().filter(F.col("count") >= MIN_SAMPLED_ROWS)
    )
    return [
        row.key
        for row in frequent_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS * len(keys))
    ]


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str], count_column: str
) -> list[int]:
    """Like `find_hot_keys` for a single join key, but use precomputed row counts instead of sampling."""
    frequent_keys = key_counts.filter(
        F.col(count_column) >= MIN_SAMPLED_ROWS / SAMPLE_FRACTION
    ).orderBy(F.desc(count_column))
    return [key for (key,) in frequent_keys.select(_key_hash(keys)).take(MAX_HOT_KEYS)]


def _salted_join(df: DataFrame, spec: Lookup, is_hot: Column) -> DataFrame:
    """Join with salt to spread hot keys across tasks, replicating their lookup rows for every salt value.

    All other keys get a salt of zero, which adds negligible overhead to a compressed shuffle.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salting by input partition id also spreads exact duplicates and is deterministic across task retries.
    row_salt = F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    all_salts = F.explode(
        F.when(is_hot, F.sequence(F.lit(0), F.lit(num_salts - 1))).otherwise(
            F.array(F.lit(0))
        )
    )
    salted_df = df.withColumn("_salt", row_salt)
    replicated_table = spec.table.withColumn("_salt", all_salts)
    return join_on(
        salted_df, replicated_table, [*spec.keys, "_salt"], spec.how, spec.nulls_match
    ).drop("_salt")


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row without moving a whole group into one task, as a window would.

    Intended for input that is already aggregated, so that Spark can reuse its shuffle for both sides
    and choose the join strategy from runtime statistics.
    """
    return join_on(df, df.groupBy(*keys).agg(*aggregates), keys)
