"""Train a document quality ranker on pairwise preferences and threshold it at a score quantile.

In the Bradley-Terry model, the probability that one document is preferred to another is the logistic
function of their strength difference. Strength is linear in the text features, so the weights minimise
a logistic loss on feature differences. They are fitted on a bounded sample of labelled documents,
while the quantiles are computed over all documents. Scoring requires no shuffle.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_ledger.llm.batches import split_batches_by_bytes, hash_words
from parcel_ledger.sources.folders import checkpoint_step

NUM_SHAPE_FEATURES = 7
WORD_BUCKETS = 256
NUM_FEATURES = NUM_SHAPE_FEATURES + 256 + WORD_BUCKETS

# Score assigned to a document whose strength equals the threshold.
THRESHOLD_SCORE = 0.3

# Bin width of the strength histogram on an asinh scale: absolute near zero, relative far from it. Strengths of
# magnitude up to a million need fewer than 15,000 bins, so no clipping is required.
STRENGTH_STEP = 0.002

PAIRS_PER_DOCUMENT = 4
MAX_NEWTON_STEPS = 25
# Pairs are processed in this many chunks to avoid holding a second full copy in memory.
NUM_PAIR_PARTITIONS = 8


class Ranker(NamedTuple):
    """A fitted model that rejects documents with strength below `threshold`, about `reject_share` of the corpus.

    `strengths` holds the doc_id and strength of every document in that corpus, so scoring needn't read it again.
    """

    weights: np.ndarray
    threshold: float
    reject_share: float
    strengths: DataFrame


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, without truncating it.

    The features are length and diversity statistics, and the square roots of byte and word-bucket frequencies.
    """
    hashes, offsets = hash_words(texts)
    buckets = (hashes % WORD_BUCKETS).astype(np.intp)
    trigram_hashes = (hashes[:-2] * np.uint64(31) + hashes[1:-1]) * np.uint64(
        31
    ) + hashes[2:]

    def distinct_ratio(values: np.ndarray) -> float:
        sorted_values = np.sort(values)
        return (1 + np.count_nonzero(sorted_values[1:] != sorted_values[:-1])) / max(
            len(values), 1
        )

    features = np.zeros((len(texts), NUM_FEATURES))
    shape_features, byte_freqs, word_freqs = np.split(
        features, [NUM_SHAPE_FEATURES, NUM_SHAPE_FEATURES + 256], axis=1
    )
    for row, (text, (start, stop)) in enumerate(
        zip(texts.cast(pa.large_binary()).to_pylist(), pairwise(offsets))
    ):
        if start == stop:
            continue
        words = hashes[start:stop]
        lines = [line for line in text.split(b"\n") if line]
        shape_features[row] = (
            math.log(len(words)) / 10,
            1 / math.sqrt(len(words)),
            math.log(len(text) / len(words)) / 2,
            distinct_ratio(words),
            distinct_ratio(trigram_hashes[start : max(start, stop - 2)]),
            1 - np.count_nonzero(words[1:] == words[:-1]) / len(words),
            len(set(lines)) / len(lines),
        )
        byte_freqs[row] = np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        ) / len(text)
        word_freqs[row] = np.bincount(
            buckets[start:stop], minlength=WORD_BUCKETS
        ) / len(words)
    features[:, NUM_SHAPE_FEATURES:] **= 0.5
    return features


def fit_pairwise_weights(differences: np.ndarray, ridge: float) -> np.ndarray:
    """Fit weights by Newton's method, minimising L2-regularised mean logistic loss on (preferred - other) features."""
    weights = np.zeros(differences.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        error_probs = (
            1 - np.tanh(differences @ weights.astype(differences.dtype) / 2)
        ) / 2
        gradient = ridge * weights - error_probs @ differences / len(differences)
        hessian = ridge * np.eye(len(weights))
        for rows in np.array_split(np.arange(len(differences)), NUM_PAIR_PARTITIONS):
            weighted = (
                differences[rows]
                * np.sqrt(error_probs[rows] * (1 - error_probs[rows]))[:, None]
            )
            hessian += weighted.T @ weighted / len(differences)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if step @ gradient < 1e-8:
            break
    return weights


def _bradley_terry_strength(weights: np.ndarray) -> Column:
    """Return the Bradley-Terry strength of the `text` column."""

    @F.arrow_udf("double")
    def strength(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_bytes([pa.record_batch({"text": texts})], "text")
        # Unlike a matrix product, a row-wise sum gives bit-identical results however the rows are batched.
        strengths = [
            (extract_text_features(batch["text"]) * weights).sum(axis=1)
            for batch in batches
        ]
        return pa.array(np.concatenate([[], *strengths]))

    return strength("text")


def fit_ranker(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_per_label: int = 3000,
    ridge: float = 1e-3,
) -> Ranker:
    """Fit a ranker that prefers documents with `quality` 1 in `labels` over those with 0, and select its threshold.

    Up to `max_per_label` documents per label are sampled by a hash of the id and drawn into
    preference pairs. The threshold is the `reject_share` quantile of the strengths of all of
    `docs`. By default it is the quantile that minimises classification error on those labels.

    Null labels and labels with no matching document are ignored. Duplicate rows count once, and
    conflicting labels for an id resolve to the lower one. If either class has no documents, there
    are no pairs to train on and the ranker rejects nothing. Only doc_id, text and quality are read.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("reject_share lies between 0 and 1")
    docs = docs.select("doc_id", "text")
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs, "doc_id", "left_semi")
    )
    label_counts = dict(valid_labels.groupBy("quality").count().collect())
    if len(label_counts) < 2:
        return Ranker(
            np.zeros(NUM_FEATURES),
            -1.0,
            0.0,
            docs.select("doc_id", F.lit(0.0).alias("strength")),
        )

    def featurise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            features = [
                row.tobytes()
                for row in extract_text_features(batch["text"]).astype(np.float32)
            ]
            yield batch.drop_columns("text").append_column(
                "features", pa.array(features)
            )

    # Downsample before the limit so that each partition doesn't send its own top `max_per_label` rows.
    negatives, positives = (
        valid_labels.filter(F.col("quality") == quality)
        .filter(
            F.xxhash64("doc_id")
            % max(1, label_counts[quality] // (2 * max_per_label + 100))
            == 0
        )
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_label)
        for quality in (0, 1)
    )
    sample = (
        docs.join(F.broadcast(negatives.unionByName(positives)), "doc_id")
        .select(F.col("doc_id").cast("long"), "quality", "text")
        .mapInArrow(featurise_batches, "doc_id long, quality int, features binary")
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(
        b"".join(sample["features"].to_pylist()), np.float32
    ).reshape(-1, NUM_FEATURES)
    is_positive = sample["quality"].to_numpy() == 1
    rng = np.random.default_rng(0)
    positive_indices, negative_indices = (
        rng.choice(np.flatnonzero(mask), PAIRS_PER_DOCUMENT * len(features))
        for mask in (is_positive, ~is_positive)
    )
    differences = features[positive_indices]
    for rows in np.array_split(np.arange(len(differences)), NUM_PAIR_PARTITIONS):
        differences[rows] -= features[negative_indices[rows]]
    weights = fit_pairwise_weights(differences, ridge)

    all_strengths = checkpoint_step(
        docs.select("doc_id", _bradley_terry_strength(weights).alias("strength"))
    )
    by_bin = all_strengths.groupBy(
        F.floor(F.asinh("strength") / STRENGTH_STEP).alias("bin")
    )
    histogram = (
        by_bin.agg(F.min("strength"), F.max("strength"), F.count("*"))
        .drop("bin")
        .collect()
    )
    lows, highs, counts = np.array(sorted(histogram)).T
    # Candidate thresholds lie midway between non-empty bins, so tied documents always fall on the same side.
    edges = np.concatenate(
        [
            lows[:1] - STRENGTH_STEP,
            (highs[:-1] + lows[1:]) / 2,
            highs[-1:] + STRENGTH_STEP,
        ]
    )
    cumulative_shares = np.append(0, np.cumsum(counts)) / counts.sum()

    # Reweight because each label is sampled at a different rate. Ties between thresholds go to the widest margin.
    strengths = features @ weights
    sample_weights = np.where(
        is_positive,
        label_counts[1] / is_positive.sum(),
        label_counts[0] / (~is_positive).sum(),
    )

    def threshold_loss(edge_index: int) -> tuple[float, float]:
        margins = np.where(is_positive, 1, -1) * (strengths - edges[edge_index])
        return sample_weights[margins < 0].sum(), sample_weights @ np.logaddexp(
            0, -margins
        )

    if reject_share is None:
        best_index = min(range(len(edges)), key=threshold_loss)
    else:
        best_index = np.searchsorted(cumulative_shares, reject_share, side="right") - 1
    return Ranker(
        weights,
        float(edges[best_index]),
        float(cumulative_shares[best_index]),
        all_strengths,
    )


def _strength_to_score(ranker: Ranker, strength: Column) -> Column:
    odds_at_threshold = THRESHOLD_SCORE / (1 - THRESHOLD_SCORE)
    return 1 / (1 + F.exp(ranker.threshold - strength) / odds_at_threshold)


def quality_score(ranker: Ranker) -> Column:
    """Score the `text` column from 0 to 1. Texts that the ranker accepts score at least `THRESHOLD_SCORE`.

    The score depends only on the text, so identical texts tie. Long texts are not truncated. Null,
    empty or blank texts have an all-zero feature vector and are scored like any other.
    """
    return _strength_to_score(ranker, _bradley_terry_strength(ranker.weights))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a ranker trained without the labels of a 20% holdout set."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0

    ranker = fit_ranker(docs, labels.filter(~held_out))
    score = _strength_to_score(ranker, F.col("strength"))
    scored = ranker.strengths.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= THRESHOLD_SCORE).cast("int")
    )
