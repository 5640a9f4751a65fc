"""Test the classifier chain on held-out documents. Synthetic marker words stand in for abusive terms."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from pulselake.llm import queries
from pulselake.llm.linear import SparseMatrix, fit_logistic, sigmoid
from pulselake.llm.toxicity import fit_chain, predict_out_of_fold, score_documents
from tests.llm.samples import documents, build_edge_case_rows, generate_text, stored

LABELS_SCHEMA = "doc_id bigint, insult int, toxic int"


def test_held_out_precision_and_recall(spark):
    """Check precision and recall on the held-out split.

    Many low-quality documents are labelled toxic but no longer contain abusive words, so recall
    is measured both overall and on high-quality documents only.
    """
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = queries.read_corpus_table(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").selectExpr(
        "*", "1 - quality AS spam"
    )
    chain = fit_chain(docs, labels.filter("doc_id % 4 > 0"), ["spam", "toxic"])
    held_out = (
        score_documents(docs, chain)
        .join(labels.filter("doc_id % 4 = 0"), "doc_id")
        .collect()
    )
    flagged_ids = {
        row.doc_id
        for row in held_out
        if row.probability.toxic > queries.TOXICITY_THRESHOLD
    }
    toxic_ids = {row.doc_id for row in held_out if row.toxic}
    high_quality_toxic_ids = {
        row.doc_id for row in held_out if row.toxic and row.quality
    }
    assert len(flagged_ids & toxic_ids) >= max(
        0.95 * len(flagged_ids), 0.9 * len(toxic_ids)
    )
    assert len(flagged_ids & high_quality_toxic_ids) >= 0.95 * len(
        high_quality_toxic_ids
    )


def test_query_learns_common_insults_from_few_labels(spark, sample_dir):
    predictions = {
        row.doc_id: row.toxic
        for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    texts = dict(stored(sample_dir, "documents", "doc_id", "text"))
    assert predictions.keys() == texts.keys()
    assert (
        np.mean(
            [
                predictions[doc_id]
                for doc_id in texts
                if re.search(r"\b(idiot|moron|scum)\b", texts[doc_id])
            ]
        )
        > 0.97
    )
    labels = stored(sample_dir, "labels", "doc_id", "toxic")
    assert (
        np.mean([predictions[doc_id] for doc_id, toxic in labels if not toxic]) < 0.01
    )


def test_downstream_classifier_uses_upstream_predictions(spark):
    """Check that the toxicity classifier relies on the insult classifier's predictions.

    Each marker is too rare in the few rows with a toxicity label to be used as a feature directly.
    """
    rng = random.Random(0)
    markers = [f"{letter}zzq" for letter in "abcdefghijklmnopqrst"]
    rows = [
        (n, f"{generate_text(n, 12)} {rng.choice(markers) if n % 3 == 0 else 'kind'}")
        for n in range(1500)
    ]
    labels = [
        (n, int(n % 3 == 0), int(n % 3 == 0) if n < 60 else None) for n in range(1200)
    ]
    docs = documents(spark, rows)
    chain = fit_chain(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), ["insult", "toxic"]
    )
    scores = score_documents(docs.filter("doc_id >= 1200"), chain).collect()
    assert not chain.coefficients[1][: len(chain.terms)].any()
    assert all((row.probability.toxic > 0.5) == (row.doc_id % 3 == 0) for row in scores)


def test_chain_is_invariant_to_duplicates_partitioning_and_early_count_flush(
    spark, monkeypatch
):
    rows = [
        (n, f"{generate_text(n, 12)} {'azzq' if n % 3 == 0 else 'kind'}")
        for n in range(300)
    ]
    label_rows = [
        (n, int(n % 3 == 0), int(n % 6 == 0) if n % 5 else None) for n in range(300)
    ]
    labels = spark.createDataFrame(label_rows, LABELS_SCHEMA)
    baseline_chain = fit_chain(documents(spark, rows), labels, ["insult", "toxic"])
    monkeypatch.setattr("pulselake.llm.toxicity.HELD_COUNTS", 20)
    variant_chain = fit_chain(
        documents(spark, rows + rows[:1] * 150).repartition(7),
        labels,
        ["insult", "toxic"],
    )
    assert (
        b"azzq" in baseline_chain.terms and variant_chain.terms == baseline_chain.terms
    )
    assert all(
        map(np.array_equal, variant_chain.coefficients, baseline_chain.coefficients)
    )


def test_out_of_fold_predictions_have_no_label_leakage():
    rng = np.random.default_rng(0)
    targets = (rng.random(200) < 0.3).astype(float)
    fold_ids = np.arange(200) % 4
    term_presence = SparseMatrix.of_sets([[int(target)] for target in targets], 2)
    dense_features = np.ones((200, 1))
    before = predict_out_of_fold(term_presence, dense_features, targets, fold_ids)
    after = predict_out_of_fold(
        term_presence,
        dense_features,
        np.where(fold_ids == 0, 1 - targets, targets),
        fold_ids,
    )
    assert ((before == after) == (fold_ids == 0)).all()


def test_logistic_regression_recovers_true_coefficients():
    dense_features = np.random.default_rng(0).normal(size=(500, 3))
    true_coefficients = np.array([2.0, -1.0, 0.0])
    features = SparseMatrix.of_sets([[]] * 500, 0).beside(dense_features)
    assert fit_logistic(
        features, sigmoid(dense_features @ true_coefficients), np.ones(500), 1e-6
    ) == pytest.approx(true_coefficients, abs=1e-3)


def test_edge_case_rows(spark):
    docs = documents(spark, build_edge_case_rows(), clashing=True)
    labels = [
        (1, 0, 1),
        (1, 0, 0),
        (2, None, 1),
        (5, 0, 0),
        (7, 0, None),
        (None, 1, 1),
        (99, 1, 1),
    ]
    chain = fit_chain(
        docs,
        spark.createDataFrame(labels, LABELS_SCHEMA).selectExpr("*", "1 AS text"),
        ["insult", "toxic"],
    )
    scores = score_documents(docs, chain).collect()
    assert len(scores) == len(build_edge_case_rows())
    for doc_id, (insult, toxic) in scores:
        assert insult == 0 and (toxic == 0 if doc_id in (2, 3, 4) else 0 < toxic < 1)


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_scores_are_zero_without_labels(spark, rows):
    docs = documents(spark, rows)
    scores = score_documents(
        docs,
        fit_chain(docs, spark.createDataFrame([], LABELS_SCHEMA), ["insult", "toxic"]),
    )
    assert scores.collect() == [(1, (0, 0))] * len(rows)
