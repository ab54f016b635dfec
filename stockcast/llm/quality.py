"""A quality classifier: a linear SVM on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed unigrams and bigrams over words, punctuation runs and line breaks. Binary
features cannot capture repetition, so n-grams of token repeat distances are added. Each feature is scaled by its class
log-count ratio, using counts that Spark aggregates over all labelled texts. The hinge loss is then minimised on a
bounded sample by dual coordinate descent (Hsieh et al., 2008).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.arrays import (
    unflatten_lists,
    split_batches,
    flatten_lists,
    distinct_row_features,
    hash_ngrams,
    positions_in_list,
)
from stockcast.llm.columns import LETTERS_OR_DIGITS, hash_words
from stockcast.llm.frames import hash_sample, limit_arrow_batch_size
from stockcast.llm.supervision import PlattScaler, fit_platt_scaler, get_labelled_texts
from stockcast.sources.scratch import tidying_up

TOKEN = LETTERS_OR_DIGITS + r"|[^\s\p{L}\p{M}\p{N}]+|\n"
FOLDS = 4
MAX_REPEAT_DISTANCE = 3


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram weights (pre-multiplied by their log-count ratios), the bias and the margin calibration."""

    weights: np.ndarray
    bias: float
    calibration: PlattScaler


def _repeat_distances(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each token's distance to its previous occurrence in the text, or 0 if beyond ``MAX_REPEAT_DISTANCE``."""
    distances = np.zeros(len(tokens), np.int64)
    positions = positions_in_list(lengths)
    for lag in range(MAX_REPEAT_DISTANCE, 0, -1):
        distances[(tokens == np.roll(tokens, lag)) & (positions >= lag)] = lag
    return distances


def _extract_features(
    token_lists: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    tokens, lengths = flatten_lists(token_lists)
    ngrams = hash_ngrams(tokens, lengths, orders=(1, 2)), hash_ngrams(
        _repeat_distances(tokens, lengths), lengths, orders=(5,)
    )
    rows, hashes = map(np.concatenate, zip(*ngrams))
    return distinct_row_features(rows, hashes % np.uint64(n_features))


def log_count_ratios(counts: np.ndarray, smoothing: float = 5.0) -> np.ndarray:
    """Compute each feature's log-count ratio of label 1 to label 0, given one row of counts per label.

    ``smoothing`` is added to the minority class and scaled proportionally for the other, so rare features stay neutral.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + smoothing / totals.min()
    return np.log(frequencies[1] / frequencies[0])


def dual_coordinate_descent(
    examples: list[np.ndarray],
    labels: np.ndarray,
    feature_values: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus ``cost`` times the hinge loss.

    Each example is an array of indices into ``feature_values``. Each step solves for one example's dual variable,
    and training stops when no projected gradient exceeds ``tolerance``.
    """
    weights, bias = np.zeros(len(feature_values)), 0.0
    duals = [0.0] * len(examples)
    signs = (2.0 * labels - 1).tolist()
    rng = np.random.default_rng(0)
    all_indices = active_indices = range(len(examples))
    while True:
        max_violation, updated_indices = 0.0, []
        for i in rng.permutation(active_indices).tolist():
            features = examples[i]
            values = feature_values[examples[i]]
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            new_dual = min(max(duals[i] - gradient / (values @ values + 1), 0.0), cost)
            if new_dual != duals[i]:
                max_violation = max(max_violation, abs(gradient))
                delta = (new_dual - duals[i]) * signs[i]
                weights[features] += delta * values
                bias, duals[i] = bias + delta, new_dual
                updated_indices.append(i)
        if max_violation <= tolerance and active_indices is all_indices:
            return weights, bias
        # Shrinking: skip examples whose dual variable stays at a bound until the active set converges.
        active_indices = updated_indices if max_violation > tolerance else all_indices


def _count_features_by_class(texts: DataFrame, n_features: int) -> np.ndarray:
    """Compute each feature's document frequency per label. Each task emits at most one row per feature."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, n_features), np.int64)
        for batch in batches:
            for label in (0, 1):
                for tokens in split_batches(
                    [batch["tokens"].filter(batch["label"].to_numpy() == label)]
                ):
                    counts[label] += np.bincount(
                        _extract_features(tokens, n_features)[1], minlength=n_features
                    )
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {"feature": seen, "low": counts[0, seen], "high": counts[1, seen]}
        )

    tokenized = texts.select(hash_words("text", TOKEN).alias("tokens"), "label")
    partial_counts = tokenized.mapInArrow(
        count_partition, "feature long, low long, high long"
    )
    features, *totals = (
        partial_counts.groupBy("feature").sum("low", "high").toArrow().columns
    )
    counts = np.zeros((2, n_features))
    counts[:, features.to_numpy()] = [total.to_numpy() for total in totals]
    return counts


def _fit_without_fold(
    sample: pa.Table, counts: np.ndarray, cost: float, max_examples: int
) -> pa.Table:
    """Fit with one fold held out from both the ratios and the SVM, and return the model and that fold's margins."""
    sample_indices = np.lexsort(
        (sample["label"].to_numpy(), sample["draw"].to_numpy())
    )[:max_examples]
    examples = [sample["features"][i].values.to_numpy() for i in sample_indices]
    labels = sample["label"].to_numpy()[sample_indices]
    # Stratify by assigning each label's examples round-robin, so a rare label is spread evenly across folds.
    held_out = (
        np.argsort(np.argsort(labels, kind="stable")) % FOLDS
        == sample["fold"][0].as_py()
    )
    counts = counts.copy()
    for i in np.flatnonzero(held_out):
        counts[labels[i], examples[i]] -= 1
    ratios = log_count_ratios(counts)
    weights, bias = dual_coordinate_descent(
        [examples[i] for i in np.flatnonzero(~held_out)],
        labels[~held_out],
        ratios,
        cost,
    )
    weights *= ratios
    margins = np.array(
        [weights[examples[i]].sum() + bias for i in np.flatnonzero(held_out)]
    )
    return pa.table(
        {
            "weights": [weights],
            "bias": [bias],
            "margins": [margins],
            "labels": [labels[held_out]],
        }
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 2**18,
    cost: float = 1.0,
    max_examples: int = 10_000,
    sample_bytes: int = 64_000_000,
) -> QualityModel:
    """Train on the texts in ``docs`` that ``labels`` (``doc_id``, ``label``) marks as high (1) or low (0) quality.

    The log-count ratios use every distinct labelled text. The SVM trains on a sample of at most ``max_examples``,
    downsampled further to about ``sample_bytes`` if the texts are long. Each fold is fitted in its own task;
    the final model averages the fold models and is calibrated on the out-of-fold margins.

    With only one class, every text scores the smoothed class prior. With no labelled texts, every text scores 0.5.
    """

    @F.arrow_udf("array<int>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in split_batches(batches):
            rows, features = _extract_features(tokens, n_features)
            yield unflatten_lists(
                features.astype(np.int32), np.bincount(rows, minlength=len(tokens))
            )

    with tidying_up(docs.sparkSession):
        texts = get_labelled_texts(limit_arrow_batch_size(docs), labels)
        n_texts, n_bytes = texts.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        if not n_texts:
            return QualityModel(np.zeros(n_features), 0.0, PlattScaler(0.0, 0.0))
        counts = _count_features_by_class(texts, n_features)

        def fit_fold(sample: pa.Table) -> pa.Table:
            return _fit_without_fold(sample, counts, cost, max_examples)

        fold_results = (
            hash_sample(
                texts,
                ["text"],
                min(max_examples / n_texts, sample_bytes / max(n_bytes, 1)),
            )
            .select(
                F.xxhash64("text").alias("draw"),
                "label",
                featurize(hash_words("text", TOKEN)).alias("features"),
            )
            .dropDuplicates(["draw", "label"])
            .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))))
            .repartitionById(FOLDS, "fold")
            .groupBy("fold")
            .applyInArrow(
                fit_fold,
                "weights array<double>, bias double, margins array<double>, labels array<int>",
            )
            .toArrow()
        )
    weights, margins, true_labels = (
        flatten_lists(fold_results[name].combine_chunks())[0]
        for name in ("weights", "margins", "labels")
    )
    bias = float(fold_results["bias"].to_numpy().sum())
    return QualityModel(
        weights.reshape(-1, n_features).sum(axis=0) / FOLDS,
        bias / FOLDS,
        fit_platt_scaler(margins, true_labels),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a row's full ``text`` is high quality.

    A null or blank text has no features and is scored by the bias alone. No shuffle is needed.
    """
    weights = model.weights

    @F.arrow_udf("double")
    def sum_weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for tokens in split_batches(batches):
            rows, features = _extract_features(tokens, len(weights))
            yield pa.array(
                np.bincount(rows, weights[features], minlength=len(tokens)),
                pa.float64(),
            )

    margin = sum_weights(hash_words("text", TOKEN)) + model.bias
    return limit_arrow_batch_size(docs).withColumn(
        "score", model.calibration.column(margin)
    )
