import random
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from parcel_ledger.llm import quality_classifier
from parcel_ledger.llm.quality_classifier import (
    THRESHOLD_SCORE,
    fit_pairwise_weights,
    fit_ranker,
    quality_score,
    quality_scores,
    extract_text_features,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, read_table_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_pairwise_fit_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(11)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_preferred = rng.random(len(differences)) < 1 / (
        1 + np.exp(-differences @ true_weights)
    )
    fitted_weights = fit_pairwise_weights(
        np.where(first_preferred[:, None], differences, -differences), ridge=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.08)


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_dir, tmp_path):
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scores.values()
    )
    labels = read_table_rows(sample_dir, "labels")
    held_out = [label for label in labels if scores[label["doc_id"]].held_out]
    assert (
        np.mean(
            [
                scores[label["doc_id"]].predicted == label["quality"]
                for label in held_out
            ]
        )
        >= 0.97
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == scores


@pytest.fixture(scope="module")
def labelled(spark):
    """Return 200 documents and a labels DataFrame. Every fourth document is low quality, marked only by a spam word."""
    rng = random.Random(12)
    rows = [
        (doc_id, prose(rng, 15).replace(". ", ". " if doc_id % 4 else " jackpot. "))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(120)] + [
        (0, 0),
        (4, 1),
        (None, 1),
        (150, None),
        (999, 0),
    ]
    return rows, spark.createDataFrame(labels, LABEL_SCHEMA)


def test_ranker_learns_spam_word_from_capped_sample_and_scores_edge_cases(
    spark, labelled
):
    rows, labels_df = labelled
    edge_case_rows = [
        (None, text) for text in [*EDGE_CASE_TEXTS, prose(random.Random(13), 10_000)]
    ]
    docs_df = make_documents_df(
        spark, rows + rows[:2], clashing=["quality", "features", "bin"]
    )
    ranker = fit_ranker(docs_df, labels_df, max_per_label=25)
    scored_rows = (
        make_documents_df(spark, rows + edge_case_rows * 2)
        .select("doc_id", "text", quality_score(ranker).alias("score"))
        .collect()
    )
    unseen_rows = [row for row in scored_rows if (row.doc_id or 0) >= 120]
    assert (
        np.mean(
            [
                (row.score >= THRESHOLD_SCORE) == (row.doc_id % 4 > 0)
                for row in unseen_rows
            ]
        )
        >= 0.95
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert len({(row.text, row.score) for row in scored_rows}) == len(
        {row.text for row in scored_rows}
    )


def test_rejects_requested_fraction_of_full_corpus(spark, labelled):
    rows, labels_df = labelled
    docs_df = make_documents_df(spark, rows)
    ranker = fit_ranker(docs_df, labels_df, reject_share=0.6)
    rejected_count = docs_df.filter(quality_score(ranker) < THRESHOLD_SCORE).count()
    assert (
        rejected_count == round(200 * ranker.reject_share)
        and 110 <= rejected_count <= 120
    )


def test_weights_and_threshold_match_gradient_descent_over_all_pairs(
    spark, labelled, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "PAIRS_PER_DOCUMENT", 200)
    rows, _ = labelled
    features = extract_text_features(pa.array([text for _, text in rows]))
    is_positive = np.arange(200) % 4 > 0
    positives = features[is_positive]
    negatives = features[~is_positive]
    weights = np.zeros(features.shape[1])
    for _ in range(3000):
        misrank_probs = 1 / (
            1 + np.exp((positives @ weights)[:, None] - negatives @ weights)
        )
        weights += 5 * (
            (
                misrank_probs.sum(axis=1) @ positives
                - misrank_probs.sum(axis=0) @ negatives
            )
            / misrank_probs.size
            - 1e-3 * weights
        )

    labels_df = spark.createDataFrame(
        list(enumerate(is_positive.astype(int).tolist())), LABEL_SCHEMA
    )
    ranker = fit_ranker(make_documents_df(spark, rows), labels_df, reject_share=0.25)
    assert np.linalg.norm(ranker.weights - weights) < 0.03 * np.linalg.norm(weights)
    strengths = np.array(
        [row.strength for row in ranker.strengths.orderBy("doc_id").collect()]
    )
    assert strengths == pytest.approx(features @ ranker.weights)
    assert ranker.threshold == pytest.approx(np.sort(strengths)[49:51].mean())
    assert set(np.flatnonzero(strengths < ranker.threshold)) == set(
        np.argsort(features @ weights)[:50]
    )


def test_very_low_scores_stay_distinct_without_underflow(spark, labelled):
    rows, labels_df = labelled
    ranker = fit_ranker(make_documents_df(spark, rows), labels_df)
    low_score_ranker = ranker._replace(
        weights=-np.full_like(ranker.weights, 10), threshold=0.0
    )
    scores = [
        score
        for (score,) in make_documents_df(spark, rows)
        .select(quality_score(low_score_ranker))
        .collect()
    ]
    assert max(scores) < np.exp(-100) and len(set(scores)) == len(rows)


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1), (7, 0)]])
def test_rejects_nothing_without_preference_pairs(spark, labels):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    ranker = fit_ranker(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert docs_df.filter(quality_score(ranker) >= THRESHOLD_SCORE).count() == 2


def test_empty_input_returns_no_scores(spark, labelled):
    docs_df = make_documents_df(spark, [])
    assert (
        docs_df.select(quality_score(fit_ranker(docs_df, labelled[1]))).collect() == []
    )
