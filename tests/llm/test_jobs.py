"""Tests for the jobs and the corpus pipeline, using the sample tables and synthetic cases."""

from __future__ import annotations

from hashlib import sha256
from pathlib import Path
from random import Random
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    token_ids,
)
from tests.support import assert_same_rows
from wardstar.llm import jobs, sql
from wardstar.llm.__main__ import main


def fetch_sql_rows(data_dir, statement):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).fetchall()


def write_table(folder, name, **columns):
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def checksum(ids):
    return crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.embedding_neighbours, sql.TOP_K_INNER_PRODUCTS),
        (jobs.repeated_passages, sql.WORDS_AFTER_SUBSTRING_DEDUP),
    ],
    ids=["neighbours", "passages"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_same_rows(job(spark, sample_dir), fetch_sql_rows(sample_dir, statement))


def test_excludes_vectors_with_null_or_non_finite_components(spark, tmp_path):
    vectors = [
        [0.5, -0.001],
        [1.0, 1.0],
        None,
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [-np.inf, 1.0],
    ]
    write_table(
        tmp_path,
        "embeddings",
        vec_id=range(0, 350, 50),
        embedding=pa.array(vectors, pa.list_(pa.float32())),
    )
    assert_same_rows(
        jobs.embedding_neighbours(spark, str(tmp_path)),
        [(0, 1, 50, 127 * 256), (50, 1, 0, 127 * 256)],
    )


def test_digests_are_computed_from_actual_outputs(spark, tmp_path):
    # The email address is synthetic.
    texts = ["Ask v@example.org or v[at]example.org", None]
    data_dir = str(tmp_path)
    write_table(tmp_path, "documents", doc_id=[7, 8], text=texts)
    write_table(tmp_path, "benchmark", item_id=[9, 10], text=["ask", "example org"])
    empty_digest = sha256().hexdigest()
    assert_same_rows(
        jobs.benchmark_contamination(spark, data_dir),
        [
            (7, 9, 5, 2, sha256(b"10,9").hexdigest(), True),
            (8, 0, 0, 0, empty_digest, False),
        ],
    )
    assert_same_rows(
        jobs.personal_data_spans(spark, data_dir),
        [
            (
                7,
                1,
                0,
                0,
                0,
                sha256(b"email:4:17").hexdigest(),
                "email:4:17,email:21:37",
            ),
            (8, 0, 0, 0, 0, empty_digest, ""),
        ],
    )
    ids = token_ids(texts[0], 1)
    assert_same_rows(
        jobs.token_store_export(spark, data_dir),
        [(7, 0, len(ids), checksum(ids)), (8, len(ids), 1, checksum([1]))],
    )
    assert_same_rows(
        jobs.packing_layout(spark, data_dir),
        [
            (7, 0, len(ids), checksum([*ids[:-1], 2]), len(ids), 0, 0),
            (8, 0, 1, checksum([2]), 1, 0, len(ids)),
        ],
    )
    assert_same_rows(
        jobs.balanced_shards(spark, data_dir, shards=2),
        [
            (7, 53, crc32(texts[0].encode()), "bytes", 0, 0, None, 0),
            (8, 16, 0, "bytes", 1, 0, None, 53),
        ],
    )
    assert (8, "0" * 16, 8) in jobs.simhash_groups(spark, data_dir).collect()


def test_predicts_toxicity_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = dict(fetch_sql_rows(sample_dir, "SELECT doc_id, toxic FROM labels"))
    held_out_ids = {doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 5 == 0}
    scores = jobs.toxicity_scores(spark, sample_dir).collect()
    eval_rows = [row for row in scores if row.doc_id in labels and row.held_out]
    assert {row.doc_id for row in eval_rows} == held_out_ids
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in eval_rows
                    if labels[row.doc_id] == label
                ]
            )
            >= (0.95, 0.6)[label]
        )

    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    write_table(
        tmp_path,
        "labels",
        doc_id=list(labels),
        toxic=[labels[doc_id] ^ (doc_id in held_out_ids) for doc_id in labels],
    )
    assert_same_rows(jobs.toxicity_scores(spark, str(tmp_path)), scores)


def write_toxicity_corpus(folder, texts):
    """Write the pipeline's input tables, labeling texts that contain the made-up insult "grubble" as toxic."""
    question = generate_text(Random(0), 25)
    doc_ids = pa.array(range(len(texts)), pa.int64())
    columns = {
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array(
            [len(text) if text else None for text in texts], pa.int64()
        ),
        **{
            name: pa.array([name] * len(texts), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    labels = pa.array([int("grubble" in (text or "")) for text in texts], pa.int32())
    write_table(folder, "documents", doc_id=doc_ids, **columns)
    write_table(folder, "labels", doc_id=doc_ids, toxic=labels)
    write_table(folder, "benchmark", item_id=[1], text=[question])


def test_each_pipeline_stage_removes_its_injected_cases(spark, tmp_path):
    rng = Random(5)
    clean_texts = [
        *(generate_text(rng, 60, 200) for _ in range(200)),
        generate_text(rng, 9_000, 200),
        *EDGE_CASE_TEXTS[:1],
        *EDGE_CASE_TEXTS[3:],
    ]
    cases_by_stage = {
        "toxicity": [
            f"{generate_text(rng, 30, 200)} grubble {generate_text(rng, 30, 200)}"
            for _ in range(40)
        ],
        "simhash_near_dedup": [
            clean_texts[0],
            f"{clean_texts[200]} more",
            *EDGE_CASE_TEXTS[1:3],
        ],
        "decontamination": [
            f"{generate_text(rng, 50, 200)} {generate_text(Random(0), 25)}"
        ],
        "pii": ["write to velmo [at] example.org"],
    }
    texts = [
        *clean_texts,
        *(text for cases in cases_by_stage.values() for text in cases),
    ]
    write_toxicity_corpus(tmp_path, texts)
    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    source_rows = pq.read_table(tmp_path / "documents.parquet").to_pylist()
    n_dropped = 0
    for stage, cases in cases_by_stage.items():
        if stage == "pii":
            source_rows[-1] |= {"text": "write to <EMAIL>", "n_chars": 16}
        else:
            n_dropped += len(cases)
        expected = (
            source_rows[: len(clean_texts)]
            + source_rows[len(clean_texts) + n_dropped :]
        )
        assert (
            pq.read_table(tmp_path / "out" / stage).sort_by("doc_id").to_pylist()
            == expected
        )
    packed_bytes = b"".join(piece.token_ids for piece in sorted(pieces))
    assert (
        packed_bytes
        == np.array(
            [token for row in expected for token in token_ids(row["text"], 2)], "<u4"
        ).tobytes()
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    write_toxicity_corpus(tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_exports_files_and_saves_report(spark, tmp_path):
    write_table(tmp_path, "documents", doc_id=[7, 8], text=["a b", None])
    main(
        [
            "balanced_shards",
            str(tmp_path),
            "--output",
            str(tmp_path / "shards"),
            "--save",
            str(tmp_path / "report"),
        ]
    )
    shards_df, report_df = (
        spark.read.parquet(str(tmp_path / name))["doc_id", "shard"]
        for name in ("shards", "report")
    )
    assert_same_rows(shards_df, report_df)
    assert report_df.count() == 2


def test_cli_counts_tokens_in_flat_files(spark, tmp_path):
    (tmp_path / "tokens").mkdir()
    (tmp_path / "tokens" / "ids.bin").write_bytes(bytes([5, 6, 9, 9, 7]))
    report_path = str(tmp_path / "report")
    main(
        [
            "count_tokens",
            str(tmp_path / "tokens"),
            "--end-id",
            "9",
            "--id-type",
            "uint8",
            "--save",
            report_path,
        ]
    )
    counts_df = spark.read.parquet(report_path).select(
        "ordinal", "n_tokens", "terminated"
    )
    assert_same_rows(counts_df, [(0, 3, True), (1, 1, True), (2, 1, False)])
