"""Linear models fitted on Spark and applied as plain column expressions."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.session import cached
from stockcast.sources.scratch import materialize, tidying_up

log = logging.getLogger(__name__)

# The ridge penalty is 1 / n_examples, so it stabilizes small fits and has little effect on large ones. This lower
# bound keeps the problem well-posed when features are constant or collinear.
MIN_RIDGE = 1e-4
# Coefficients are rounded to this many decimals, since further digits depend on summation order.
COEFFICIENT_DECIMALS = 6
# A column is treated as constant if its variance is below this fraction of its mean square (floating-point noise).
MIN_VARIANCE = 1e-12

# A quantile fit has converged once an iteration reduces the loss by less than this fraction.
MIN_IMPROVEMENT = 1e-3
# Maximum number of iterations. A fit that has not converged by then is returned with a warning.
PASS_LIMIT = 100
# Lower bound on absolute residuals when reweighting, so that no single example dominates an iteration.
MIN_RESIDUAL = 0.05
RESIDUAL_DECIMALS = 2
# Examples per stored block. Kept small because Spark reads thousands of blocks at a time.
BLOCK_ROWS = 16
# Sized so that a batch of blocks fits in the CPU cache.
BLOCKS_PER_BATCH = 128


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float = 0.0
    coefficients: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the linear predictor as a column expression."""
        terms = [
            f"{self.intercept!r}D",
            *(f"{weight!r}D * `{name}`" for name, weight in self.coefficients.items()),
        ]
        return F.expr(" + ".join(terms))


def _ridge_penalty(n_examples: int) -> float:
    return max(1 / n_examples, MIN_RIDGE)


def _round_coefficients(
    features: Sequence[str], weights: Sequence[float]
) -> dict[str, float]:
    return {
        name: round(float(weight), COEFFICIENT_DECIMALS)
        for name, weight in zip(features, weights)
    }


def fit_glm(
    examples: DataFrame, features: Sequence[str], **settings: str | float
) -> LinearModel:
    """Fit a generalized linear model of the given family to the ``label`` column. Requires at least one example."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    with cached(assembler.transform(examples).drop(*features)) as assembled:
        reg_param = _ridge_penalty(assembled.count())
        model = GeneralizedLinearRegression(
            regParam=reg_param, maxIter=PASS_LIMIT, **settings
        ).fit(assembled)
        if model.summary.numIterations >= PASS_LIMIT:
            log.warning("the fit has not settled after %d passes", PASS_LIMIT)
    return LinearModel(
        round(model.intercept, COEFFICIENT_DECIMALS),
        _round_coefficients(features, model.coefficients),
    )


def _pack_examples(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Materialize each example's weight, features and label in binary blocks that a task can read as one matrix."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([column.to_numpy() for column in batch.columns])
            blocks = [
                rows[start : start + BLOCK_ROWS].tobytes()
                for start in range(0, len(rows), BLOCK_ROWS)
            ]
            yield pa.record_batch({"block": pa.array(blocks, pa.binary())})

    numeric_df = examples.select(
        *(F.col(name).cast("double") for name in ("weight", *features, "label"))
    )
    return materialize(numeric_df.mapInArrow(pack_batches, "block binary"))


def _compute_moments(
    blocks: DataFrame, features: Sequence[str], model: LinearModel, quantile: float
) -> np.ndarray:
    """Compute the weighted second-moment matrix of ``[1, *features, label]``. Each task emits one small partial sum.

    Examples are reweighted so that their squared residuals under ``model`` approximate the pinball loss.
    """
    n_cols = len(features) + 2
    residual_coefs = np.array(
        [
            -model.intercept,
            *(-model.coefficients.get(name, 0.0) for name in features),
            1.0,
        ]
    )

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_cols, n_cols))
        for batch in batches:
            packed = batch["block"].to_numpy(zero_copy_only=False)
            for start in range(0, len(packed), BLOCKS_PER_BATCH):
                rows = np.frombuffer(
                    bytearray().join(packed[start : start + BLOCKS_PER_BATCH])
                ).reshape(-1, n_cols)
                weights = rows[:, 0].copy()
                rows[:, 0] = 1.0
                residuals = rows @ residual_coefs
                weights *= np.where(residuals > 0, quantile, 1 - quantile) / np.maximum(
                    np.abs(residuals), MIN_RESIDUAL
                )
                sums += (rows.T * weights) @ rows
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    cells = (
        blocks.mapInArrow(accumulate_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    sums = np.array([total for _, total in sorted(cells)]).reshape(n_cols, n_cols)
    if not np.isfinite(sums).all():
        raise ValueError("features, labels and weights must be finite")
    return sums / sums[0, 0]


def _solve_least_squares(
    moments: np.ndarray, features: Sequence[str], reg_param: float
) -> dict[str, float]:
    """Solve for ridge coefficients from the output of ``_compute_moments``, matching a weighted Gaussian ``fit_glm``."""
    means = moments[0, 1:]
    second_moments = moments[1:, 1:]
    covariance = second_moments - np.outer(means, means)
    has_variance = np.diag(covariance) > MIN_VARIANCE * np.diag(second_moments)
    coefficients = np.zeros(len(features))
    if has_variance[-1]:
        std = np.sqrt(np.diag(covariance)[has_variance])
        correlation = covariance[np.ix_(has_variance, has_variance)] / np.outer(
            std, std
        )
        regularized = correlation[:-1, :-1] + reg_param / std[-1] * np.eye(len(std) - 1)
        coefficients[has_variance[:-1]] = (
            np.linalg.solve(regularized, correlation[:-1, -1]) * std[-1] / std[:-1]
        )
    return _round_coefficients(features, coefficients)


def _fit_intercept(
    examples: DataFrame, coefficients: Mapping[str, float], quantile: float
) -> tuple[LinearModel, float]:
    """Fit the intercept as the weighted ``quantile`` of the residuals, and return the model and its pinball loss.

    Both are computed from a histogram of the residuals, which stays small because they are on a log scale.
    """
    residual_col = F.col("label") - LinearModel(0.0, coefficients).score()
    scale = 10**RESIDUAL_DECIMALS
    # Avoid F.round: it converts each value to a decimal, which costs more than the rest of the scan.
    rounded = (
        F.signum(residual_col) * F.floor(F.abs(residual_col) * scale + 0.5) / scale
    )
    values, weights = np.array(
        sorted(examples.groupBy(rounded).sum("weight").collect())
    ).T
    intercept = float(
        values[np.searchsorted(np.cumsum(weights), quantile * weights.sum())]
    )
    residuals = values - intercept
    return LinearModel(intercept, coefficients), weights @ np.maximum(
        quantile * residuals, (quantile - 1) * residuals
    )


def fit_quantile(
    examples: DataFrame, features: Sequence[str], quantile: float
) -> LinearModel:
    """Fit a quantile regression to the log-scale ``label`` column, using ``weight`` as the sample weight.

    Coefficients are fitted by iteratively reweighted least squares (IRLS) on the pinball loss. After each
    iteration, the intercept is set to the weighted quantile of the residuals, because it converges slowly
    under IRLS alone. ``examples`` is scanned many times, so materialize it first.
    """
    n_examples = examples.count()
    if not n_examples:
        log.warning("there are no examples, so the quantile model predicts 0")
        return LinearModel()
    model, loss = _fit_intercept(examples, {}, quantile)
    with tidying_up(examples.sparkSession):
        blocks = _pack_examples(examples, features)
        for _ in range(PASS_LIMIT):
            coefficients = _solve_least_squares(
                _compute_moments(blocks, features, model, quantile),
                features,
                _ridge_penalty(n_examples),
            )
            prev_loss, (model, loss) = loss, _fit_intercept(
                examples, coefficients, quantile
            )
            if loss >= (1 - MIN_IMPROVEMENT) * prev_loss:
                return model
    log.warning("the quantile fit has not settled after %d passes", PASS_LIMIT)
    return model
