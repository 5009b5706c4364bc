"""A document quality classifier trained with positive-unlabelled (PU) learning.

Trusted documents are the positives; unlabelled text is a mixture of positives and negatives. Given
the class prior, the loss on negatives is the loss on the mixture minus the prior-weighted loss on
positives. This unbiased estimate is clamped at zero to prevent overfitting (Kiryo, Niu, du Plessis
and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    posexplode,
    stddev_pop,
    when,
    xxhash64,
)

from seismolake.functions.vectors import to_list_array
from seismolake.llm.sampling import sample_distinct
from seismolake.llm.text_features import (
    NUM_SHAPE_FEATURES,
    NUM_WORD_FEATURES,
    text_features,
)
from seismolake.llm.words import split_batches
from seismolake.storage import materialize

# Each shape feature is soft-binned at these z-score thresholds.
_BIN_THRESHOLDS = np.array([-4, -2, -1, -0.3, 0.3, 1, 2, 4], np.float32)
_INPUT_DIM = NUM_SHAPE_FEATURES * len(_BIN_THRESHOLDS) + NUM_WORD_FEATURES + 1


@dataclass(frozen=True)
class QualitySettings:
    sample_rows: int = 10_000
    """Maximum size of each of the two training samples, trusted and unlabelled."""
    prior: float | None = None
    """Fraction of positives among the unlabelled documents. Estimated from the data if None."""
    passes: int = 200
    seed: int = 0


class _FeatureSample(NamedTuple):
    """Hashed ids and ``text_features`` for a sample of documents."""

    keys: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``text_features``."""

    centres: np.ndarray
    spreads: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        trusted_ids: DataFrame,
        settings: QualitySettings = QualitySettings(),
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityModel":
        """Train with the documents in ``trusted_ids`` as positives and all documents as unlabelled.

        Feature medians, feature scales and the class prior are computed over all of ``documents``;
        only the weights are fitted on a sample.

        Ids are used only for sampling. Rows with a null id are never sampled, and duplicate ids
        count once. With fewer than two trusted documents, training is skipped and all scores
        are 0.5.
        """
        texts = documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
        positive, unlabelled = _sample_features(
            texts, trusted_ids.select(col(id_col).alias("id")), settings
        )
        if len(positive.keys) < 2:
            return cls(
                np.zeros(NUM_SHAPE_FEATURES),
                np.ones(NUM_SHAPE_FEATURES),
                np.zeros(_INPUT_DIM),
                0.5,
            )

        medians, scales = _shape_statistics(texts)
        prior = settings.prior or estimate_prior(
            texts, positive, unlabelled, medians, scales, settings.passes // 2
        )
        inputs = (
            _build_design_matrix(sample.features, medians, scales)
            for sample in (positive, unlabelled)
        )
        return cls(
            medians, scales, minimise_risk(*inputs, prior, settings.passes), prior
        )

    def score(self, text: Column | str) -> Column:
        """Score full texts from 0 (low quality) to 1 (high). Null is scored as an empty string."""

        @arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                features = (
                    text_features(batch["text"])
                    for batch in split_batches([pa.table({"text": texts})])
                )
                inputs = (
                    _build_design_matrix(batch, self.centres, self.spreads)
                    for batch in features
                )
                margins = [_margins(batch, self.weights) for batch in inputs]
                yield pa.array(_sigmoid(np.concatenate([[], *margins])))

        return score_batches(text)


def _sample_features(
    texts: DataFrame, trusted_ids: DataFrame, settings: QualitySettings
) -> tuple[_FeatureSample, _FeatureSample]:
    """Return features for a sample of trusted documents and for a sample of all documents."""
    ids = texts.select("id").dropna()
    positive_ids = ids.join(trusted_ids, "id", "left_semi")
    positive = sample_distinct(positive_ids, settings.sample_rows, settings.seed)
    unlabelled = sample_distinct(ids, settings.sample_rows, settings.seed + 1)
    sampled_ids = positive.withColumn("good", lit(True)).union(
        unlabelled.withColumn("good", lit(False))
    )
    sample = texts.join(
        broadcast(materialize(sampled_ids)), "id"
    )  # at most 2 * sample_rows ids

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = pa.array([row.tobytes() for row in text_features(batch["text"])])
            yield batch.drop_columns("text").append_column("features", features)

    features_df = sample.select(
        xxhash64("id").alias("order"), "good", "text"
    ).mapInArrow(extract_features, "order long, good boolean, features binary")
    table = (
        features_df.groupBy("order", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
    )
    table = table.sort_by("order")
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32)
    features = features.reshape(-1, NUM_SHAPE_FEATURES + NUM_WORD_FEATURES)
    keys = table["order"].to_numpy()
    is_positive = table["good"].to_numpy()
    return _FeatureSample(keys[is_positive], features[is_positive]), _FeatureSample(
        keys[~is_positive], features[~is_positive]
    )


def _shape_statistics(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each shape feature's exact median and smoothed standard deviation over all texts."""

    def extract_shape_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            values = text_features(batch["text"])[:, :NUM_SHAPE_FEATURES].ravel()
            lengths = np.full(len(batch), NUM_SHAPE_FEATURES)
            columns = [
                to_list_array(values, lengths),
                to_list_array(values.view(np.int32), lengths),
            ]
            yield pa.record_batch(columns, ["shape", "bits"])

    schema = "shape array<float>, bits array<int>"
    features_df = materialize(
        texts.select("text").mapInArrow(extract_shape_features, schema)
    )
    stddevs = features_df.agg(
        *(stddev_pop(col("shape")[i]) for i in range(NUM_SHAPE_FEATURES))
    )
    medians = _exact_medians(
        features_df.select(posexplode("bits").alias("feature", "bits"))
    )
    return medians, np.array(stddevs.first(), np.float32) + np.float32(0.01)


def _exact_medians(values: DataFrame) -> np.ndarray:
    """Compute the exact median of each ``feature`` from its float32 bit patterns in ``bits``.

    Features are non-negative, so their bit patterns sort in numeric order. A histogram of the
    upper 16 bits locates the median buckets, and individual values are counted only within those.
    This bounds the data collected to the driver regardless of the number of texts.
    """

    def find_median_keys(key: Column) -> np.ndarray:
        """Return each feature's lower and upper median key."""
        histogram = (
            values.groupBy("feature", key.alias("key")).count().toArrow().sort_by("key")
        )
        features, keys, counts = (column.to_numpy() for column in histogram.columns)
        median_keys = []
        for feature in range(NUM_SHAPE_FEATURES):
            cum_counts = np.cumsum(counts[features == feature])
            ranks = [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2]
            median_keys.append(
                keys[features == feature][
                    np.searchsorted(cum_counts, ranks, side="right")
                ]
            )
        return np.array(median_keys, np.int32)

    bucket = col("bits").bitwiseAND(~0xFFFF)
    in_median_bucket = bucket.isin(np.unique(find_median_keys(bucket)).tolist())
    median_bits = find_median_keys(
        when(in_median_bucket, col("bits")).otherwise(bucket)
    )
    return median_bits.view(np.float32).mean(axis=1)


def _build_design_matrix(
    features: np.ndarray, medians: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    z_scores = (features[:, :NUM_SHAPE_FEATURES] - medians) / scales
    # Bins activate as a value moves away from the median, so a typical text has few nonzero inputs.
    bins = np.clip(2 * z_scores[:, :, None] / _BIN_THRESHOLDS - 1, 0, 1).reshape(
        len(features), -1
    )
    return np.hstack(
        [bins, features[:, NUM_SHAPE_FEATURES:], np.ones_like(features[:, :1])]
    )


def _margins(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    # Sum row by row so that a text's score does not depend on how the input is batched.
    return (inputs * weights.astype(float)).sum(axis=1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def minimise_risk(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, epochs: int
) -> np.ndarray:
    """Minimise the non-negative PU risk (sigmoid loss) with Adam. The last weight is the bias."""
    weights, first_moment, second_moment = np.zeros((3, positive.shape[1]), np.float32)
    weight_decay = np.full(len(weights), 0.3 / np.sqrt(len(positive)), np.float32)
    weight_decay[-1] = 0

    def evaluate(inputs: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score of the inputs and its gradient."""
        scores = _sigmoid(inputs @ weights)
        return scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs)

    for step in range(1, epochs + 1):
        (pos_mean, pos_grad), (unl_mean, unl_grad) = evaluate(positive), evaluate(
            unlabelled
        )
        # Weight both classes equally to avoid collapsing to all-positive when negatives are rare.
        grad = weight_decay * weights - pos_grad
        if unl_mean > prior * pos_mean:
            grad += (unl_grad - prior * pos_grad) / (1 - prior)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-3)
        )
        weights -= 0.2 * (1 - step / (epochs + 1)) * update
    return weights


def estimate_prior(
    texts: DataFrame,
    positive: _FeatureSample,
    unlabelled: _FeatureSample,
    medians: np.ndarray,
    scales: np.ndarray,
    epochs: int,
) -> float:
    """Estimate the fraction of positives in all texts from out-of-fold scores of two pilot models.

    Above a high enough threshold nearly all rows are positive, so the prior is the fraction of
    unlabelled rows above it divided by the fraction of positives above it. The threshold with the
    lowest upper confidence bound is used (Garg et al., "Mixture proportion estimation and PU
    learning", 2021).
    """
    pos_inputs, unl_inputs = (
        _build_design_matrix(sample.features, medians, scales)
        for sample in (positive, unlabelled)
    )
    fold_weights = np.array(
        [
            minimise_risk(pos_inputs[fold::2], unl_inputs[fold::2], 0.5, epochs)
            for fold in (1, 0)
        ]
    )
    thresholds = np.sort(
        np.concatenate(
            [_margins(pos_inputs[fold::2], fold_weights[fold]) for fold in (0, 1)]
        )
    )
    # Score sampled rows with the model trained on the other fold. Other rows are unseen by both.
    fold_by_key = {
        key: i % 2
        for sample in (positive, unlabelled)
        for i, key in enumerate(sample.keys.tolist())
    }

    def bucketize_margins(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            folds = [fold_by_key.get(key, key % 2) for key in batch["key"].to_pylist()]
            inputs = _build_design_matrix(text_features(batch["text"]), medians, scales)
            buckets = np.searchsorted(
                thresholds, _margins(inputs, fold_weights[folds]), side="right"
            )
            yield pa.record_batch({"reached": buckets})

    keyed = texts.select(xxhash64("id").alias("key"), "text")
    counts = (
        keyed.mapInArrow(bucketize_margins, "reached long")
        .groupBy("reached")
        .count()
        .toArrow()
    )
    histogram = np.bincount(
        counts["reached"].to_numpy(), counts["count"].to_numpy(), len(thresholds) + 1
    )
    pos_tail_prob = 1 - np.searchsorted(thresholds, thresholds) / len(thresholds)
    unl_tail_prob = 1 - np.cumsum(histogram)[:-1] / histogram.sum()
    sampling_error = 1 / np.sqrt(len(thresholds)) + 1 / np.sqrt(histogram.sum())
    best_index = np.argmin((unl_tail_prob + sampling_error) / pos_tail_prob)
    return float(
        np.clip(unl_tail_prob[best_index] / pos_tail_prob[best_index], 0.01, 0.99)
    )
