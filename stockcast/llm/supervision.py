"""Shared helpers for the supervised text classifiers: label joins and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.columns import null_to_empty
from stockcast.sources.scratch import materialize

# Broadcast up to this many labels to avoid shuffling the texts. Larger label sets use a shuffle join.
BROADCAST_LABELS = 2_000_000


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``label`` for the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Texts are deduplicated within each label, keeping the smallest id, so that duplicates cannot dominate a class.
    Null ids and other label values are ignored. Conflicting labels resolve to 1, and a null text is treated as empty.
    """
    valid_labels = labels.select(
        "doc_id", F.col("label").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    content_hashes = docs.select(
        "doc_id", F.xxhash64(null_to_empty("text")).alias("content")
    )
    labelled_hashes = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(content_hashes, "doc_id")
    )
    deduplicated = labelled_hashes.groupBy("content", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    label_lookup = materialize(deduplicated.drop("content").distinct())
    if label_lookup.count() <= BROADCAST_LABELS:
        label_lookup = F.broadcast(label_lookup)
    return (
        docs.select("doc_id", null_to_empty("text").alias("text"))
        .join(label_lookup, "doc_id")
        .drop("doc_id")
    )


@dataclass(frozen=True)
class PlattScaler:
    """Platt scaling: the probability of label 1 as a logistic function of a margin."""

    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        """Convert an array of margins to probabilities."""
        return 0.5 + 0.5 * np.tanh((self.slope * margins + self.intercept) / 2)

    def column(self, margin: Column) -> Column:
        """Convert a column of margins to probabilities."""
        return 0.5 + 0.5 * F.tanh((self.slope * margin + self.intercept) / 2)


def fit_platt_scaler(
    margins: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None
) -> PlattScaler:
    """Fit a Platt scaler by Newton's method, using ``counts`` as sample weights.

    Platt's smoothed targets keep the slope finite when the classes are separable. The scaler falls back to the
    smoothed prior of label 1 if the margins are uninformative, or to 0.5 if there are no examples.
    """
    counts = np.ones(len(margins)) if counts is None else counts.astype(float)
    positives = counts[labels == 1].sum()
    negatives = counts[labels == 0].sum()
    prior = float(np.log((positives + 1) / (negatives + 1)))
    if not (positives and negatives) or np.ptp(margins) < 1e-12:
        return PlattScaler(0.0, prior)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design_matrix = np.column_stack([margins / margins.std(), np.ones(len(margins))])

    def loss(coefficients: np.ndarray) -> float:
        logits = design_matrix @ coefficients
        return counts @ (np.logaddexp(0, logits) - targets * logits)

    params = np.array([0.0, prior])
    improvement = np.inf
    while improvement > 1e-9:
        probabilities = PlattScaler(*params)(design_matrix[:, 0])
        hessian = (
            design_matrix.T * (counts * probabilities * (1 - probabilities))
        ) @ design_matrix + 1e-9 * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (counts * (probabilities - targets))
        )
        while (improvement := loss(params) - loss(params - step)) < 0:
            step /= 2
        params = params - step
    return (
        PlattScaler(float(params[0] / margins.std()), float(params[1]))
        if params[0] > 0
        else PlattScaler(0.0, prior)
    )
