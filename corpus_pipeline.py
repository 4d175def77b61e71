"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and the directory containing `labels.parquet` and
`benchmark.parquet`. Null text is treated as empty but stays null. Other columns pass through unchanged
until packing, and empty input produces empty output. See the operators' docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.decontamination import drop_contaminated
from wardstar.llm.jobs import pack_for_training, read_table, read_training_labels
from wardstar.llm.pii import mask_pii
from wardstar.llm.simhash import drop_near_duplicates
from wardstar.llm.toxicity import drop_toxic, train_classifier
from wardstar.session import resolve_output_folder
from wardstar.sources.scratch import scratch_scope
from wardstar.sources.stored_rows import write_rows


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Without labels, nothing is dropped."""
    labels = read_training_labels(spark, sf_dir)
    return drop_toxic(docs, labels, train_classifier(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate group.

    Groups are connected components of SimHash fingerprints (three-word shingles) within Hamming distance 2.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust `n_chars` by the change in length. No documents are dropped."""
    if "n_chars" not in docs.columns:
        return mask_pii(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    masked_df = mask_pii(docs.withColumn("n_chars", F.col("n_chars") - text_length))
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into 4,096-token sequences."""
    return pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to `documents.parquet`, and return the packed pieces.

    Each stage is written as Parquet to a folder of its name under `output_dir`, by default a new one in the
    shared working folder, and the next stage reads it from there.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            docs = write_rows(stage(spark, docs, sf_dir), f"{output_root}/{name}").read(
                spark
            )
    return docs
