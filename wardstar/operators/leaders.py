"""Running top-N leaderboards over a long history, without cross joining steps and names."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstar.operators.frames import union_all
from wardstar.operators.ordering import range_partition
from wardstar.sources.shipping import ship_library


def _top_n_per_group(
    scores: DataFrame, group_by: Sequence[str], limit: int
) -> DataFrame:
    """Collect each group's top entries into `board`. Rows with a null name preserve the group but add no entry."""
    rank = F.row_number().over(
        Window.partitionBy(*group_by).orderBy(F.isnull("name"), F.desc("score"), "name")
    )
    entry = F.when(F.isnotnull("name"), F.struct("name", "score"))
    top_scores = scores.withColumn("place", rank).filter(F.col("place") <= limit)
    return top_scores.groupBy(*group_by).agg(F.collect_list(entry).alias("board"))


def _merge_leaderboards(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_key, leaderboard = None, []
    for batch in batches:
        leaderboards = []
        for group_key, entries in zip(
            batch["_run"].to_pylist(), batch["board"].to_pylist()
        ):
            if group_key != current_key:
                current_key, leaderboard = group_key, []
            latest_by_name = {
                entry["name"]: entry for entry in (*leaderboard, *entries)
            }
            leaderboard = sorted(
                latest_by_name.values(),
                key=lambda entry: (-entry["score"], entry["name"]),
            )[:limit]
            leaderboards.append(leaderboard)
        column_index = batch.schema.get_field_index("board")
        yield batch.set_column(
            column_index, "board", pa.array(leaderboards, batch["board"].type)
        )


def _accumulate_leaderboards(
    leaderboards: DataFrame, group_key: Column, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Merge each row's leaderboard with those of all preceding rows with the same `group_key`."""
    partitioned = (
        leaderboards.withColumn("_run", group_key)
        .repartition("_run")
        .sortWithinPartitions("_run", *order_by)
    )
    return partitioned.mapInArrow(
        partial(_merge_leaderboards, limit), partitioned.schema
    ).drop("_run")


def running_top_n(scores: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the `place`, `name` and `score` of the top `limit` entries as of each step.

    A step is a distinct value of `order_by`. Each input row records the `score` a `name` has reached at a step;
    a null name marks a step with no changes. A name's score must never decrease, so each leaderboard depends
    only on the previous one and the step's own top entries. This allows a prefix scan, first over one row per
    partition and then within partitions. Ties are broken by name in ascending order.
    """
    ship_library(scores.sparkSession)
    steps = range_partition(_top_n_per_group(scores, order_by, limit), [], order_by)
    max_scores = (
        steps.select("_slice", F.inline("board"))
        .groupBy("_slice", "name")
        .agg(F.max("score").alias("score"))
    )
    partition_top_n = _top_n_per_group(
        union_all([max_scores, steps.select("_slice").distinct()]), ["_slice"], limit
    )
    shifted = partition_top_n.withColumn(
        "_slice", F.lead("_slice").over(Window.orderBy("_slice"))
    ).dropna(subset="_slice")
    carryover = _accumulate_leaderboards(shifted, F.lit(0), ["_slice"], limit)
    combined = union_all([steps.withColumn("_own", F.lit(True)), carryover])
    return (
        _accumulate_leaderboards(combined, F.col("_slice"), ["_own", *order_by], limit)
        .filter("_own")
        .select(*order_by, F.posexplode("board").alias("place", "entry"))
        .select(*order_by, (F.col("place") + 1).alias("place"), "entry.*")
    )
