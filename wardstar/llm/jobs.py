"""Corpus jobs. Each runs one operator on a directory of tables and reports results per document or query.

The directory contains `documents.parquet`, plus `benchmark`, `labels` and `embeddings` for jobs that need them.
Texts and token ids are reported as digests, so that the results of two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstar.llm.decontamination import find_contamination
from wardstar.llm.packing import pack_documents
from wardstar.llm.pii import PII_TYPES, find_pii
from wardstar.llm.sharding import plan_shards, write_shards
from wardstar.llm.simhash import find_near_duplicate_groups
from wardstar.llm.substring_dedup import remove_repeated_passages
from wardstar.llm.token_store import read_token_store, write_token_store
from wardstar.llm.tokenization import Tokenization, get_tokenizer_path
from wardstar.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity, train_classifier
from wardstar.llm.vector_search import build_index, search_top_k
from wardstar.session import resolve_output_folder

TOKENIZER = "word_bpe_49k.json"

# End-of-document token ids for token stores and packed sequences.
STORE_END_ID = 1
PACKING_END_ID = 2

FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the holdout fold, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = 40, output_dir: str | None = None
) -> DataFrame:
    """Assign each document a shard and slot, and write the shards if `output_dir` is set.

    Shards are balanced by byte size, so adding one would shift every boundary and `grown_shard` is always null.
    """
    documents_df = read_table(spark, data_dir, "documents")
    manifest_df = plan_shards(documents_df, shards)
    if output_dir:
        write_shards(documents_df, manifest_df, output_dir)
    return manifest_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_store_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then read it back to report each document's offset and checksum."""
    store_dir = resolve_output_folder(spark, output_dir)
    tokenization = Tokenization(
        spark, get_tokenizer_path(TOKENIZER, tokenizer_dir), STORE_END_ID
    )
    write_token_store(read_table(spark, data_dir, "documents"), store_dir, tokenization)
    stored_df = read_token_store(spark, store_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents for toxicity. `predicted` uses the default threshold; `rejected` uses the per-language one."""
    documents_df = read_table(spark, data_dir, "documents")
    labels_df = read_training_labels(spark, data_dir)
    return classify_toxicity(
        documents_df, labels_df, train_classifier(documents_df, labels_df)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Search all embeddings for the top `k` neighbours of each one whose id is a multiple of `query_every`.

    Components are quantized to integers, so scores are exact. Vectors with a non-finite component are excluded.
    """

    def quantize(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(scale * component.cast("double"))
        )

    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    return search_top_k(
        build_index(vectors_df),
        vectors_df.filter(F.col("vec_id") % query_every == 0),
        k,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII `spans` in each document, with per-type counts and a digest of the unobfuscated ones."""

    def serialize_spans(column: str) -> Column:
        entries = F.transform(
            column,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span["kind"] == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    pii_df = find_pii(read_table(spark, data_dir, "documents"))
    return pii_df.withColumn(
        "plain", F.filter("spans", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        F.sha2(serialize_spans("plain"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words substring deduplication removes per document and a digest of the remaining words."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def pack_for_training(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its `token_ids` and their checksum."""
    tokenization = Tokenization(
        documents_df.sparkSession,
        get_tokenizer_path(TOKENIZER, tokenizer_dir),
        PACKING_END_ID,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_documents(documents_df, tokenization).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")
