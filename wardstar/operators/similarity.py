"""Fuzzy text matching that uses blocking to avoid pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def generate_one_edit_blocks(texts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Explode distinct (`text_id`, `text`) rows into one row per potentially shared blocking key (`family`).

    A blocking key is a pattern with one wildcard that matches zero or one character. All texts in a block are
    within edit distance 1, and any two texts at edit distance 1 share a block. Block size is bounded by the
    alphabet size. Texts share a block only if they also match on the `within` columns.

    Texts in a block produce the same deletion variant when the wildcard character is removed. Variants are first
    matched by hash to keep rows narrow in the large shuffle. Only those with a repeated hash are expanded
    into full blocking keys, so hash collisions cannot cause false matches.
    """
    length = F.length("text")
    # Deleting at the position after the last character leaves the text unchanged.
    all_positions = F.sequence(F.lit(1), length + 1)
    deletion_variant = F.overlay("text", F.lit(""), "cut", 1)
    candidates = (
        texts.withColumn("cut", F.explode(all_positions))
        .select("text_id", "cut", F.xxhash64(deletion_variant, *within).alias("hash"))
        .withColumn("texts", F.count("*").over(Window.partitionBy("hash")))
        .filter(F.col("texts") > 1)
    )
    wildcard_positions = F.when(F.col("cut") > length, all_positions).otherwise(
        F.array("cut")
    )
    return (
        candidates.join(texts, "text_id")
        .withColumn("gap", F.explode(wildcard_positions))
        .select(
            F.struct(deletion_variant.alias("remainder"), "gap", *within).alias(
                "family"
            ),
            *texts.columns,
        )
    )


def build_chain_edges(
    members: DataFrame,
    group_by: Sequence[str],
    node_column: str,
    near: str | None = None,
) -> DataFrame:
    """Build edges linking each group member to its predecessor. Groups must be bounded in size.

    If `near` is set, members are ordered by that numeric column and linked only if it differs by at most one.
    In both cases, the edges yield the same connected components as linking all qualifying pairs.
    """
    window = Window.partitionBy(*group_by).orderBy(
        *([near] if near else []), node_column
    )
    previous = F.lag(node_column).over(window)
    if near:
        previous = F.when(
            F.col(near).cast("long") - F.lag(near).over(window) <= 1, previous
        )
    return members.select(
        F.col(node_column).alias("src"), previous.alias("dst")
    ).dropna()
