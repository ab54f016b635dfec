"""K-means clustering of products by their weekday revenue distribution.

MLlib's k-means samples its initial centroids per partition, so its results depend on input partitioning.
This implementation is deterministic: it starts from one segment and repeatedly splits the most dispersed
one until there are ``k`` (Linde, Buzo and Gray, 1980). The same rows always produce the same segments.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stockcast.functions.dates import DAYS_PER_WEEK
from stockcast.functions.numeric import round_float_noise
from stockcast.operators.history import drop_null_dates
from stockcast.sources.scratch import materialize

log = logging.getLogger(__name__)

MIN_ACTIVE_DAYS = 20
NUM_SEGMENTS = 4
# Iteration limit. Segments that have not converged by then are returned with a warning.
PASS_LIMIT = 100
# Clustering has converged once an iteration reduces the inertia by less than this fraction.
MIN_IMPROVEMENT = 0.01
# Centroid offset in each direction on a split. Kept small so that few profiles from other segments are reassigned.
SPLIT_PERTURBATION = 1e-6
# Aggregates are rounded to this many decimals, since further digits depend on summation order.
DECIMALS = 9

Centroid = Sequence[float]


def build_weekday_profiles(
    capped_history: DataFrame, min_days: int = MIN_ACTIVE_DAYS
) -> DataFrame:
    """Compute ``weekday_shares`` of capped revenue, Sunday first, for products active on at least ``min_days`` days."""

    def sum_weekday_revenue(dow: int) -> Column:
        return round_float_noise(
            F.sum(
                F.when(F.dayofweek("tbl_dt") == dow, F.col("capped_sales")).otherwise(
                    0.0
                )
            )
        )

    shares = F.transform("by_weekday", lambda revenue: revenue / F.col("revenue"))
    return (
        drop_null_dates(capped_history)
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("active_days"),
            round_float_noise(F.sum("capped_sales")).alias("revenue"),
            F.array(
                [sum_weekday_revenue(dow) for dow in range(1, DAYS_PER_WEEK + 1)]
            ).alias("by_weekday"),
        )
        .filter((F.col("active_days") >= min_days) & (F.col("revenue") > 0))
        .select("stock_code", "active_days", shares.alias("weekday_shares"))
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    def squared_distance_sql(centroid: Centroid) -> str:
        return " + ".join(
            f"pow(weekday_shares[{day}] - ({share!r}D), 2)"
            for day, share in enumerate(centroid)
        )

    distances = F.array(
        [F.expr(squared_distance_sql(centroid)) for centroid in centroids]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _update_centroids(profiles: DataFrame, centroids: Sequence[Centroid]) -> list[Row]:
    """Run one k-means iteration. Return each non-empty segment's ``centre`` and per-weekday inertia (``scatter``)."""

    def aggregate_by_weekday(sql_template: str) -> Column:
        terms = (
            sql_template.format(f"weekday_shares[{day}]")
            for day in range(DAYS_PER_WEEK)
        )
        return F.expr(f"array({', '.join(terms)})")

    segments = profiles.groupBy(_nearest_centroid(centroids).alias("segment_no")).agg(
        aggregate_by_weekday(f"round(avg({{}}), {DECIMALS})").alias("centre"),
        aggregate_by_weekday(f"round(var_pop({{}}), {DECIMALS}) * count(*)").alias(
            "scatter"
        ),
    )
    return sorted(segments.collect())


def _split_widest_segment(segments: Sequence[Row]) -> list[Centroid]:
    """Return the centroids after splitting the segment with the highest single-weekday inertia along that weekday."""
    *others, widest = sorted(segments, key=lambda segment: max(segment.scatter))
    split_axis = widest.scatter.index(max(widest.scatter))
    split_centroids = [
        [
            share + offset * (day == split_axis)
            for day, share in enumerate(widest.centre)
        ]
        for offset in (-SPLIT_PERTURBATION, SPLIT_PERTURBATION)
    ]
    return [*(segment.centre for segment in others), *split_centroids]


def _total_inertia(segments: Sequence[Row]) -> float:
    return sum(sum(segment.scatter) for segment in segments)


def cluster_weekday_profiles(profiles: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Assign each profile a ``segment_no`` from 0 to ``k - 1``. Each iteration scans once and collects up to ``k`` rows."""
    profiles = materialize(profiles)
    centroids = [[1 / DAYS_PER_WEEK] * DAYS_PER_WEEK]
    segments = _update_centroids(profiles, centroids)
    for _ in range(k + PASS_LIMIT):
        prev_inertia = _total_inertia(segments)
        has_k_segments = len(segments) == k
        if not prev_inertia:
            break
        centroids = (
            [segment.centre for segment in segments]
            if has_k_segments
            else _split_widest_segment(segments)
        )
        segments = _update_centroids(profiles, centroids)
        if (
            has_k_segments
            and len(segments) == k
            and _total_inertia(segments) > (1 - MIN_IMPROVEMENT) * prev_inertia
        ):
            break
    else:
        log.warning("the segments have not settled after %d passes", PASS_LIMIT)
    return profiles.withColumn("segment_no", _nearest_centroid(centroids))
