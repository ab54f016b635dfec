"""Test the distributed ranking, preceding-max and histogram operators against plain Python results."""

import random
import statistics
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from stockcast.operators import ordering
from stockcast.operators.histogram import histogram
from stockcast.operators.kpi import flag_oos, reorder_qty
from stockcast.session import preferring, create_literal_df
from tests.support import assert_same_rows, column


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would put these small inputs in one partition and hide boundary bugs."""
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def tied_values():
    rng = random.Random(3)
    return [
        (
            rng.choice(["big"] * 8 + ["small", None]),
            rng.choice([1, 1, 1, 4, 9, 20]),
            key,
        )
        for key in range(300)
    ]


def test_ranks_and_running_totals_continue_across_partitions(spark, tied_values):
    expected = []
    for group in {row[0] for row in tied_values}:
        group_rows = sorted(
            (row for row in tied_values if row[0] == group),
            key=lambda row: (-row[1], row[2]),
        )
        running_totals = list(accumulate(value for _, value, _ in group_rows))
        expected += [
            (*row, i + 1, len(group_rows), running_totals[i], running_totals[-1])
            for i, row in enumerate(group_rows)
        ]
    df = create_literal_df(spark, tied_values, "tier string, value int, key int")
    assert_same_rows(
        ordering.add_rank(df, [F.desc("value"), "key"], ["tier"], F.col("value")),
        expected,
    )


def test_quantiles_are_exact(spark):
    values = [random.Random(seed).random() for seed in range(102)]
    ranked_df = ordering.add_rank(
        create_literal_df(spark, zip(values), "value double"), ["value"]
    )
    quartiles = [
        ordering.interpolated_quantile("value", fraction)
        for fraction in (0.25, 0.5, 0.75)
    ]
    expected = (
        statistics.median_low(values),
        *statistics.quantiles(values, method="inclusive"),
    )
    assert_same_rows(
        ranked_df.agg(ordering.ranked_percentile("value", 50), *quartiles), [expected]
    )


def test_preceding_max_spans_partitions_and_ignores_nulls(spark):
    rng = random.Random(4)
    keys = rng.choices(["a", "hot", "z", None], weights=[1, 6, 1, 1], k=200)
    events = [
        (key, i, rng.choice([None, None, i + rng.randrange(30)]))
        for i, key in enumerate(keys)
    ]

    def preceding_max(key, index):
        return max(
            (
                value
                for row_key, _, value in events[:index]
                if row_key == key and value is not None
            ),
            default=None,
        )

    df = create_literal_df(spark, events, "key string, at int, value int")
    result_df = ordering.add_preceding_max(
        df, ["key"], ["at"], F.col("value"), "before"
    )
    assert_same_rows(
        result_df, [(key, i, value, preceding_max(key, i)) for key, i, value in events]
    )


def test_histogram_handles_bin_edges_empty_bins_and_constant_groups(spark):
    values = [("spread", value) for value in (0.0, 0.1, 0.3, 0.4, None)] + [
        ("constant", 2.0)
    ] * 3
    bins_df = histogram(
        create_literal_df(spark, values, "tier string, x double"), "x", "tier", 4
    )
    assert_same_rows(
        bins_df.select("tier", "bin_no", "bin_low", "n_products"),
        [
            *(
                ("spread", bin_no, bin_no / 10, count)
                for bin_no, count in enumerate([1, 1, 0, 2])
            ),
            *(
                ("constant", bin_no, 1.5 + bin_no / 4, count)
                for bin_no, count in enumerate([0, 0, 3, 0])
            ),
        ],
    )
