"""Toxicity scoring with a small convolutional network, and document filtering with per-language thresholds."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstar.llm import text_cnn
from wardstar.llm.batches import slice_batches, make_text_udf, encode_utf8
from wardstar.llm.text_cnn import Features, TextCnn
from wardstar.operators.joins import lookup
from wardstar.sources.scratch import materialize

# Size limits for the training sample, which is the only data collected to the driver.
MAX_SAMPLE_DOCUMENTS = 12_000
MAX_SAMPLE_BYTES = 32 << 20

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 100

# Regularisation: the reduction in errors needed to move a language's threshold from the default to 0 or 1.
ERRORS_PER_MOVE = 10


def _doc_id_as_long() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per labelled `doc_id`. Conflicting labels resolve to toxic."""
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    return valid_labels.groupBy(_doc_id_as_long()).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_SAMPLE_DOCUMENTS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> TextCnn:
    """Train the network on the deduplicated, untruncated texts of the documents in `labels` (`doc_id`, `toxic`).

    Sampling is hash-based and capped at `max_documents` texts and `max_bytes` bytes, regardless of how many
    texts share an id. Texts over an eighth of `max_bytes` are excluded. If a class is missing, every text gets
    the same score; if the sample is empty, that score is below the default threshold.
    """
    sampled_labels = (
        _deduplicate_labels(labels)
        .join(documents, "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = (
        documents.select("doc_id", encode_utf8())
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )
    text_bytes = F.octet_length("text")
    sort_keys = [F.xxhash64("text"), "toxic"]
    sample = (
        texts.filter(text_bytes <= max_bytes // 8)
        .distinct()
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn(
            "bytes_so_far", F.sum(text_bytes + 1).over(Window.orderBy(*sort_keys))
        )
        .filter(F.col("bytes_so_far") <= max_bytes)
        .toArrow()
    )
    feature_batches = [
        Features.of(batch["text"]) for batch in slice_batches(sample.to_batches())
    ]
    features = Features.joined(
        feature_batches or [Features.of(pa.array([], pa.binary()))]
    )
    return text_cnn.train(features, np.asarray(sample["toxic"]))


def _score_texts(model: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.array(model.value.score(texts))


def toxicity_score(spark: SparkSession, model: TextCnn) -> Column:
    """Return the probability that `text`, scored in full, is toxic. The broadcast model has a fixed size of 34 MB."""
    return make_text_udf(
        spark, partial(_score_texts, spark.sparkContext.broadcast(model)), "double"
    )(encode_utf8())


def calibrate_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """For each labelled `lang`, return the `threshold` that minimises errors over all its labelled documents.

    Scores are first aggregated into a histogram, so a language of any size reduces to 100 buckets. Deviation
    from the default threshold is penalised to avoid overfitting on languages with few labels.
    """
    bucket = F.least(
        F.floor(F.col("score") * THRESHOLD_STEPS), F.lit(THRESHOLD_STEPS - 1)
    ).alias("step")
    labelled = lookup(
        scored.select(_doc_id_as_long(), "lang", bucket),
        _deduplicate_labels(labels),
        ["doc_id"],
        "inner",
        salted=True,
    )
    is_misclassified = (F.col("step") >= F.col("cut")) != (F.col("toxic") == 1)
    threshold = F.col("cut") / THRESHOLD_STEPS
    cost = F.col("errors") + 2 * ERRORS_PER_MOVE * F.abs(threshold - DEFAULT_THRESHOLD)
    return (
        labelled.groupBy("lang", "step", "toxic")
        .count()
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", "cut")
        .agg(F.sum(F.col("count") * is_misclassified.cast("long")).alias("errors"))
        .groupBy("lang")
        .agg(F.min_by(threshold, F.struct(cost, "cut")).alias("threshold"))
    )


def _score_and_flag(
    documents: DataFrame, labels: DataFrame, model: TextCnn, *extra_columns: Column
) -> DataFrame:
    score = toxicity_score(documents.sparkSession, model).alias("score")
    scored = materialize(documents.select("doc_id", "lang", score, *extra_columns))
    return (
        lookup(
            scored,
            materialize(calibrate_thresholds(scored, labels)),
            ["lang"],
            nulls_match=True,
        )
        .fillna(DEFAULT_THRESHOLD, "threshold")
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, model: TextCnn
) -> DataFrame:
    """Return one row per document: `doc_id`, `lang`, `score`, the language's `threshold` and a `rejected` flag.

    The score depends only on the text, and a null text is scored as empty. A score equal to the threshold is
    rejected. A null `lang` is treated as a separate language, and languages without labels use the default
    threshold. Duplicate rows are kept and classified.
    """
    return _score_and_flag(documents, labels, model)


def drop_toxic(documents: DataFrame, labels: DataFrame, model: TextCnn) -> DataFrame:
    """Return the documents that `classify_toxicity` does not reject, unchanged. No text is shuffled or scored twice."""
    classified = _score_and_flag(
        documents, labels, model, F.struct("*").alias("document")
    )
    return classified.filter(~F.col("rejected")).select("document.*")
