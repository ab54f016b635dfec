"""Tests that the trained models outperform their baselines on the holdout period without data leakage."""

import random
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockcast.learning import linear
from stockcast.learning.demand import build_demand_examples, learned_forecast
from stockcast.learning.segments import cluster_weekday_profiles
from stockcast.learning.stockout_risk import stockout_risk
from stockcast.learning.unconstrained import unconstrained_demand
from stockcast.operators.balance import daily_balances
from stockcast.operators.history import build_sales_series
from stockcast.queries import learned
from stockcast.queries.common import load_history_and_anchor, load_history, stock_counts
from stockcast.session import create_literal_df
from tests.made_up import ANCHOR
from tests.support import assert_same_rows, column, load_database, outage, run_statement

MODELS = [
    (learned.learned_demand_forecast, "predicted"),
    (learned.learned_oos_threshold, "learned_threshold"),
    (learned.learned_stockout_risk, "risk"),
    (learned.learned_weekday_segments, "segment_no"),
    (learned.learned_unconstrained_demand, "unconstrained_demand"),
]


def test_forecast_outperforms_weekday_median_baseline(spark, large_dir):
    result_df = learned.learned_demand_forecast(spark, large_dir)
    holdout_rows = run_statement(load_database(large_dir), "holdout_predictions")
    assert_same_rows(
        result_df.drop("predicted"),
        [
            (code, day, actual, baseline)
            for code, day, _, actual, baseline, _ in holdout_rows
        ],
    )
    pdf = result_df.toPandas()
    assert (pdf.predicted - pdf.actual).abs().sum() < (
        pdf.baseline - pdf.actual
    ).abs().sum()


def test_forecast_is_independent_of_holdout_sales_and_partitioning(spark, sample_dir):
    def predict(history_df):
        return learned_forecast(build_sales_series(history_df), anchor).select(
            "stock_code", "tbl_dt", "predicted"
        )

    history_df, anchor = load_history_and_anchor(spark, sample_dir)
    multiplier = F.when(F.col("tbl_dt") > anchor - timedelta(days=7), 50).otherwise(1)
    perturbed_df = history_df.withColumn(
        "daily_sales", F.col("daily_sales") * multiplier
    ).repartition(5)
    assert_same_rows(predict(perturbed_df), predict(history_df))


def test_training_set_contains_all_dated_rows_before_holdout(spark, awkward_dir):
    history_df, anchor = load_history_and_anchor(spark, awkward_dir)
    train_df = (
        build_demand_examples(build_sales_series(history_df), anchor)
        .where("NOT held_out")
        .dropna()
    )
    expected_df = history_df.where(F.col("tbl_dt") < anchor - timedelta(days=6))
    assert_same_rows(train_df.select("stock_code", "tbl_dt", "actual"), expected_df)


def test_quantile_fit_handles_small_input_and_warns_only_if_not_converged(
    spark, caplog
):
    train_df = spark.range(0, 9, numPartitions=1).selectExpr(
        "double(id) AS x", "id / 2 AS label", "1D AS weight"
    )
    assert linear.fit_quantile(train_df, ["x"], 0.5).coefficients["x"] == pytest.approx(
        0.5, abs=0.1
    )
    assert not caplog.text
    with mock.patch.object(linear, "PASS_LIMIT", 1):
        linear.fit_quantile(train_df, ["x"], 0.5)
    assert "quantile fit has not settled" in caplog.text


def test_quantile_iteration_matches_mllib_coefficients_without_vector_assembler(spark):
    features = ["x", "y", "twice_x", "zero"]
    train_df = spark.range(0, 300, numPartitions=3).selectExpr(
        "sin(id) AS x",
        "id % 7 AS y",
        "2 * x AS twice_x",
        "0D AS zero",
        "x - y / 3 + cos(id * id) AS label",
    )
    train_df = train_df.withColumn("weight", 1.0 + F.col("y"))
    residual = F.col("label") - linear._fit_intercept(train_df, {}, 0.9)[0].score()
    irls_weight = F.when(residual > 0, 0.9).otherwise(0.1) / F.greatest(
        F.abs(residual), F.lit(linear.MIN_RESIDUAL)
    )
    expected = linear.fit_glm(
        train_df.withColumn("weight", F.col("weight") * irls_weight),
        features,
        weightCol="weight",
    )
    with mock.patch.object(linear, "PASS_LIMIT", 1), outage(
        linear.VectorAssembler, "transform"
    ):
        assert (
            linear.fit_quantile(train_df, features, 0.9).coefficients
            == expected.coefficients
        )


def test_quantile_fit_has_zero_slope_for_constant_label(spark):
    train_df = spark.range(0, 3, numPartitions=5).selectExpr(
        "double(id) AS x", "0.7D AS label", "1D AS weight"
    )
    assert linear.fit_quantile(train_df, ["x"], 0.9) == linear.LinearModel(
        0.7, {"x": 0.0}
    )


def test_risk_model_is_fitted_on_smallest_sample(spark, small_dir):
    def fit_and_capture(*args, **kwargs):
        models.append(linear.fit_glm(*args, **kwargs))
        return models[-1]

    models = []
    with mock.patch("stockcast.learning.stockout_risk.fit_glm", fit_and_capture):
        learned.learned_stockout_risk(spark, small_dir)
    assert len(models) == 1 and all(models[0].coefficients.values())


def test_threshold_has_about_90_percent_coverage_and_lower_loss_than_rule(
    spark, sample_dir
):
    def compute_pinball_loss(threshold):
        shortfall = pdf.actual - threshold
        return np.maximum(0.9 * shortfall, -0.1 * shortfall).sum()

    pdf = learned.learned_oos_threshold(spark, sample_dir).toPandas()
    assert 0.8 <= (pdf.actual <= pdf.learned_threshold).mean() <= 0.97
    assert compute_pinball_loss(pdf.learned_threshold) < compute_pinball_loss(
        pdf.rule_threshold
    )


def test_stockout_risk_meets_minimum_auc(spark, sample_dir):
    pdf = learned.learned_stockout_risk(spark, sample_dir).toPandas()
    positive_scores, negative_scores = (
        pdf.risk[pdf.ran_out == label].to_numpy() for label in (True, False)
    )
    assert pdf.risk.between(0, 1).all()
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.75


def test_stockout_risk_does_not_leak_future_data(spark, sample_dir):
    def predict_risk(history_df, balances_df):
        return (
            stockout_risk(history_df, balances_df)
            .where(F.col("observation_date") <= cutoff)
            .drop("ran_out")
        )

    def perturb_after_cutoff(df, date_col, value_col):
        return df.withColumn(
            value_col, F.when(F.col(date_col) > cutoff, 0.5).otherwise(F.col(value_col))
        )

    history_df = load_history(spark, sample_dir)
    balances_df = daily_balances(stock_counts(spark, sample_dir))
    cutoff = balances_df.agg(F.max("observation_date")).first()[0] - timedelta(days=8)
    perturbed_history_df = perturb_after_cutoff(history_df, "tbl_dt", "daily_sales")
    perturbed_balances_df = perturb_after_cutoff(
        balances_df, "observation_date", "current_balance"
    )
    assert_same_rows(
        predict_risk(perturbed_history_df, perturbed_balances_df),
        predict_risk(history_df, balances_df),
    )


def test_segments_explain_most_weekday_variance(spark, sample_dir):
    def compute_sse(shares):
        return ((shares - shares.mean(axis=0)) ** 2).sum()

    pdf = learned.learned_weekday_segments(spark, sample_dir).toPandas()
    shares = np.stack(pdf.weekday_shares)
    assert shares.sum(axis=1) == pytest.approx(1)
    assert set(pdf.segment_no) == {0, 1, 2, 3}
    assert (
        sum(compute_sse(shares[pdf.segment_no == segment]) for segment in range(4))
        <= compute_sse(shares) / 2
    )


def test_segments_recover_synthetic_clusters_regardless_of_partitioning(spark):
    rng = random.Random(6)
    peak_days = {f"P{number}": rng.choice([0, 0, 0, 2, 4, 5]) for number in range(200)}
    rows = [
        (code, [(day == peak) + rng.random() / 20 for day in range(7)])
        for code, peak in peak_days.items()
    ]
    profiles_df = create_literal_df(
        spark, rows, "stock_code string, weekday_shares array<double>"
    )
    segments = column(cluster_weekday_profiles(profiles_df), "segment_no")
    assert (
        len({(peak_days[code], segments[code]) for code in peak_days})
        == len(set(segments.values()))
        == 4
    )
    assert (
        column(cluster_weekday_profiles(profiles_df.repartition(3)), "segment_no")
        == segments
    )


@pytest.mark.parametrize("days_until_refill", [10, 3])
def test_unconstrained_demand_recovers_sales_lost_to_stockouts(
    spark, days_until_refill
):
    rng = random.Random(7)
    calendar = [ANCHOR - timedelta(days=days_ago) for days_ago in reversed(range(112))]
    sales, counts, lost_sales = [], [], 0.0
    for number in range(40):
        code = f"P{number}"
        base_demand = rng.uniform(5, 200)
        oos_start = rng.randrange(60, 95)
        counts += [
            (code, calendar[30], 500.0),
            (code, calendar[oos_start], 0.0),
            (code, calendar[oos_start + 10], 500.0),
        ]
        for day in calendar:
            demand = (
                base_demand * (3 if day.weekday() == 4 else 1) * rng.uniform(0.7, 1.3)
            )
            if day in calendar[oos_start : oos_start + days_until_refill]:
                lost_sales += demand
            else:
                sales.append((code, day, demand))

    pdf = unconstrained_demand(
        create_literal_df(
            spark, sales, "stock_code string, tbl_dt date, daily_sales double"
        ),
        create_literal_df(
            spark,
            counts,
            "stock_code string, observation_date date, current_balance double",
        ),
        calendar,
    ).toPandas()
    assert pdf.is_out.sum() == 400
    assert (pdf.unconstrained_demand - pdf.observed_sales).sum() == pytest.approx(
        lost_sales, rel=0.1
    )
    assert (pdf.unconstrained_demand == pdf.observed_sales)[~pdf.is_out].all()


def test_unconstrained_demand_is_close_to_expected_sales_on_sample(spark, sample_dir):
    pdf = learned.learned_unconstrained_demand(spark, sample_dir).toPandas()
    totals_pdf = pdf.groupby("is_out")[
        ["observed_sales", "expected_sales", "unconstrained_demand"]
    ].sum()
    assert totals_pdf.observed_sales[True] < 0.6 * totals_pdf.expected_sales[True]
    assert list(totals_pdf.unconstrained_demand) == pytest.approx(
        list(totals_pdf.expected_sales), rel=0.15
    )


@pytest.mark.parametrize(("query", "estimate"), MODELS)
def test_estimates_are_finite_and_non_negative_on_edge_cases(
    spark, awkward_dir, query, estimate
):
    values = query(spark, awkward_dir).toPandas()[estimate]
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()


@pytest.mark.parametrize(("query", "estimate"), MODELS)
def test_empty_input(spark, empty_dir, query, estimate):
    assert query(spark, empty_dir).select(estimate).isEmpty()
