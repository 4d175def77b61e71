from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, get_query_plan
from wardstar.llm import text_cnn
from wardstar.llm.text_cnn import Features
from wardstar.llm.toxicity import (
    calibrate_thresholds,
    drop_toxic,
    classify_toxicity,
    train_classifier,
)
from wardstar.sources.tables import create_local_df

# Made-up insults used as synthetic test data.
INSULTS = ["grubble", "snarfwit", "blorpen", "blorpig", "blorpish"]


def generate_labelled_texts(seed, count):
    rng = Random(seed)
    for i in range(count):
        words = generate_text(rng, rng.randrange(5, 120), vocabulary=300).split()
        for _ in range(2 * (i % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        yield " ".join(words), int(i % 5 == 0)


def create_labels_df(spark, rows):
    return create_local_df(spark, list(rows), "doc_id long, toxic int")


def binary(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts(1, 600))
    label_rows = [*enumerate(labels), (None, 1), (3, None), (5, 0), (9_999, 1)]
    return train_classifier(
        documents(spark, enumerate(texts)), create_labels_df(spark, label_rows)
    )


def test_classifies_unseen_texts_and_inflections(model):
    texts, labels = zip(*generate_labelled_texts(2, 300), ("w1 w2 blorpest w3", 1))
    assert ((model.score(binary(texts)) >= 0.5) == labels).all()


def test_score_uses_full_text_and_is_independent_of_batch(model):
    clean_text = generate_text(Random(3), 50_000, vocabulary=300)
    texts = [clean_text, "GRUBBLE!", "", f"{clean_text} grubble", "w1", "snarfwit"]
    batch_scores = model.score(binary(texts))
    assert (batch_scores >= 0.5).tolist() == [False, True, False, True, False, True]
    assert batch_scores == pytest.approx(
        [model.score(binary([text]))[0] for text in texts], abs=1e-6
    )


def test_gradients_match_finite_differences():
    texts, labels = zip(*generate_labelled_texts(4, 40))
    features, labels = Features.of(binary(texts)), np.array(labels)
    trained = text_cnn.train(features, labels, min_steps=3)
    noise = np.random.default_rng(0).normal(0, 0.1, trained.embeddings.shape)
    noise[0] = 0
    model = text_cnn.TextCnn(
        trained.embeddings + noise,
        trained.filters.astype(float),
        trained.weights,
        trained.bias,
    )
    embedding_rows, gradient = text_cnn.compute_gradients(model, features, labels)

    def compute_loss():
        scores = model.score(binary(texts))
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    cases = [
        ("embeddings", (embedding_rows[9], 3), (9, 3)),
        ("filters", (1, 7, 2), (1, 7, 2)),
    ]
    cases += [("weights", 5, 5), ("bias", 0, 0)]
    for name, param_index, grad_index in cases:
        base_loss = compute_loss()
        getattr(model, name)[param_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            getattr(gradient, name)[grad_index], rel=1e-3, abs=1e-7
        )


def test_per_language_thresholds_change_only_with_sufficient_evidence(spark):
    cases = {
        "high": (0.705, 0.905, 40),
        None: (0.105, 0.305, 40),
        "plain": (0.1, 0.9, 40),
        "rare": (0.8, 0.95, 1),
    }
    rows = [
        (lang, case[toxic], toxic)
        for lang, case in cases.items()
        for toxic in (0, 1)
        for _ in range(case[2])
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    df = create_local_df(
        spark, rows_with_ids, "doc_id long, lang string, score double, toxic int"
    )
    thresholds_df = calibrate_thresholds(df.drop("toxic"), df.select("doc_id", "toxic"))
    assert_same_rows(
        thresholds_df, [("high", 0.71), (None, 0.3), ("plain", 0.5), ("rare", 0.5)]
    )


def test_calibration_salts_skewed_doc_id_and_counts_all_rows(spark, as_if_large):
    scored_df = spark.range(6_000).selectExpr(
        "int(least(id, 7)) AS doc_id", "'en' AS lang", "0.705D AS score"
    )
    thresholds_df = calibrate_thresholds(
        scored_df, create_labels_df(spark, [(6, 1), (7, 0)])
    )
    assert "_salt" in get_query_plan(thresholds_df)
    assert_same_rows(thresholds_df, [("en", 0.71)])


def test_classifies_edge_cases_and_preserves_non_toxic_rows(spark, model, as_if_large):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "you grubble"),
        (50, "you grubble"),
        (None, "snarfwit"),
        (None, "w1 w2"),
    ]
    docs_df = documents(spark, rows).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 0, "de")
    )
    labels_df = create_labels_df(spark, [(50, 1), (1, 0)])
    classified_rows = classify_toxicity(docs_df, labels_df, model).collect()
    assert len(classified_rows) == len(rows) and all(
        0 <= row.score <= 1 and row.threshold == 0.5 for row in classified_rows
    )
    non_toxic_rows = [
        row for row in docs_df.collect() if row.text not in ("you grubble", "snarfwit")
    ]
    assert_same_rows(drop_toxic(docs_df, labels_df, model), non_toxic_rows)


@pytest.mark.parametrize(
    "marks", [[], [(0, 0), (1, 0)]], ids=["no labels", "no toxic ones"]
)
def test_drops_no_rows_without_toxic_training_examples(spark, marks):
    labels_df = create_labels_df(spark, marks)
    for rows in ([], list(enumerate(EDGE_CASE_TEXTS))):
        docs_df = documents(spark, rows)
        assert drop_toxic(
            docs_df, labels_df, train_classifier(docs_df, labels_df)
        ).count() == len(rows)


def test_training_sample_respects_document_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(text_cnn, "train", lambda features, labels: len(labels))
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id:04d}") for doc_id in range(200)]
    )
    labels_df = create_labels_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(1_000)]
    )
    assert train_classifier(docs_df, labels_df, max_documents=50) == 50
    assert train_classifier(docs_df, labels_df, max_bytes=300) == 30
    assert (
        train_classifier(
            docs_df.withColumn("doc_id", F.lit(7)), labels_df, max_documents=50
        )
        == 50
    )
