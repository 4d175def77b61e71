"""Connected components and PageRank over edge lists with the columns `src` and `dst`."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.functions.amounts import zero_if_null
from wardstar.operators.frames import union_all
from wardstar.operators.joins import (
    Lookup,
    find_hot_keys,
    lookup_all,
    with_group_aggregates,
)
from wardstar.sources.scratch import materialize, temporary
from wardstar.sources.shipping import ship_library

# Approximate number of edges a task holds in memory. Each edge takes tens of bytes.
EDGE_BATCH_SIZE = 2_000_000

# Number of PageRank iterations to run as one query before checkpointing the result.
CHECKPOINT_INTERVAL = 6


def find_local_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the given edges and each node's component root within that subgraph."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    # Choose roots by a hash order that is consistent across tasks. Choosing the smallest id instead
    # could shrink a chain of ascending ids by only one node per iteration.
    order = np.argsort(nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    nodes = nodes[order]
    endpoints = np.argsort(order)[endpoints.reshape(2, -1)]
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def contract_edges(
    edges: Iterable[tuple[np.ndarray, np.ndarray]], at_once: int = EDGE_BATCH_SIZE
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply `find_local_roots` to a stream of edge arrays in batches of about `at_once` edges."""
    buffer, edge_count = [], 0
    for src, dst in edges:
        buffer.append((src, dst))
        edge_count += len(src)
        if edge_count >= at_once:
            yield find_local_roots(*map(np.concatenate, zip(*buffer)))
            buffer, edge_count = [], 0
    if edge_count:
        yield find_local_roots(*map(np.concatenate, zip(*buffer)))


def _find_roots(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = ((batch["src"].to_numpy(), batch["dst"].to_numpy()) for batch in batches)
    for nodes, roots in contract_edges(edges, at_once):
        yield pa.record_batch({"node": nodes, "root": roots})


def connected_components(
    edges: DataFrame, batch_size: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Label each `node` that has an edge with its `component`, identified by a representative node.

    Each iteration contracts the graph. Range partitioning colocates a node's neighbours while splitting hubs
    and heavily duplicated edges across tasks. Each task finds its local components, and nodes shared between
    tasks link those components into a much smaller graph for the next iteration. This repeats until no edges
    remain. The number of iterations is logarithmic in the node count, regardless of graph diameter.
    """
    ship_library(edges.sparkSession)
    with ExitStack() as stack:
        edges = stack.enter_context(temporary(edges.select("src", "dst")))
        labels = None
        while labels is None or not edges.isEmpty():
            undirected = edges.selectExpr(
                "stack(2, src, dst, dst, src) AS (src, dst)",
                "spark_partition_id() AS origin",
            )
            partitioned = undirected.repartitionByRange("src", "dst", "origin")
            local_roots = partitioned.mapInArrow(
                partial(_find_roots, batch_size), "node long, root long"
            )
            # A node has at most one root per edge batch it appears in.
            roots = stack.enter_context(
                temporary(
                    local_roots.groupBy("node").agg(
                        F.collect_set("root").alias("roots")
                    )
                )
            )
            new_labels = roots.select("node", F.array_min("roots").alias("component"))
            labels = (
                new_labels
                if labels is None
                else _relabel_components(labels, new_labels)
            )
            root_edges = roots.select(
                F.array_min("roots").alias("src"), F.explode("roots").alias("dst")
            )
            edges = root_edges.filter(F.col("src") != F.col("dst"))
        return materialize(labels)


def _relabel_components(labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Update the labels of merged components.

    Both join inputs come directly from a shuffle, so adaptive execution handles skew from a giant component.
    """
    joined = labels.join(new_labels.toDF("component", "merged"), "component", "left")
    return joined.select("node", F.coalesce("merged", "component").alias("component"))


def _run_page_rank_iterations(
    links: DataFrame, hot_keys: list[int], nodes: DataFrame
) -> DataFrame:
    """Run `CHECKPOINT_INTERVAL` iterations, returning each node's new `inflow` and its initial value as `before`."""
    inflow = nodes.select("node", "inflow")
    for _ in range(CHECKPOINT_INTERVAL):
        joined = lookup_all(
            links,
            [Lookup(inflow.withColumnRenamed("node", "src"), ["src"], salted=True)],
            hot_keys,
        )
        total_contribution = F.sum((1 + zero_if_null("inflow")) * F.col("share"))
        inflow = joined.groupBy(F.col("dst").alias("node")).agg(
            total_contribution.alias("inflow")
        )
    aggregates = (
        zero_if_null(F.max(name)).alias(name) for name in ("passed", "before", "inflow")
    )
    return (
        union_all([nodes.withColumnRenamed("inflow", "before"), inflow])
        .groupBy("node")
        .agg(*aggregates)
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Add a weighted PageRank `score` to `nodes`, keyed by `node`. Edges must have a `weight` column.

    Dangling nodes distribute their score uniformly. This only rescales the solution of
    x = 1 + damping * (incoming contributions), so that simpler system is iterated with one join per iteration
    and normalised at the end. Total rank mass is the slowest part to converge, so each checkpoint rescales the
    inflows to balance the mass entering and leaving the graph. Only the latest checkpoint is retained.
    """
    share = damping * F.col("weight") / F.col("outgoing")
    with_totals = with_group_aggregates(
        edges, ["src"], F.sum("weight").alias("outgoing")
    )
    with temporary(
        with_totals.select("src", "dst", share.alias("share"))
    ) as links, ExitStack() as stack:
        hot_keys = find_hot_keys(links, [["src"]])
        links_by_source = links.groupBy(F.col("src").alias("node"))
        state = links_by_source.agg(
            F.sum("share").alias("passed"), F.lit(0.0).alias("inflow")
        )
        previous_delta = math.inf
        while True:
            with stack.pop_all():
                checkpoint = stack.enter_context(
                    temporary(_run_page_rank_iterations(links, hot_keys, state))
                )
            delta, scale = checkpoint.agg(
                F.try_divide(
                    F.sum(F.abs(F.col("inflow") - F.col("before"))),
                    F.sum(1 + F.col("inflow")),
                ),
                F.try_divide(
                    F.sum("passed"), F.sum(F.col("inflow") * (1 - F.col("passed")))
                ),
            ).first()
            # Floating-point error in large sums can exceed the tolerance, so also stop if a small delta plateaus.
            if (
                scale is None
                or delta <= tolerance
                or previous_delta <= delta <= math.sqrt(tolerance)
            ):
                break
            previous_delta = delta
            state = checkpoint.select(
                "node", "passed", (F.col("inflow") * scale).alias("inflow")
            )
        scored = nodes.join(checkpoint.select("node", "inflow"), "node", "left")
        raw_scores = materialize(
            scored.withColumn("score", 1 + zero_if_null("inflow")).drop("inflow")
        )
    return raw_scores.withColumn(
        "score", F.col("score") / raw_scores.select(F.sum("score")).scalar()
    )
