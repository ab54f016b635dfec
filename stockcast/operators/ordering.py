"""Distributed ranks, quantiles and lookbacks that avoid moving a whole table or key into a single partition.

Rows are split into evenly sized range partitions. Each partition is processed independently, then
adjusted using a summary of the preceding partitions, which has roughly one row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.numeric import rank_at_percentile
from stockcast.operators.keys import join_on_key
from stockcast.session import cached
from stockcast.sources.scratch import materialize


def _assign_range_partitions(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``range_no``. Boundaries are sampled, so materialize to keep them stable across reads and retries."""
    with cached(df):
        return materialize(
            df.repartitionByRange(*order).withColumn("range_no", F.spark_partition_id())
        )


def _join_range_summaries(
    partitioned_df: DataFrame, summaries: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Assign one task per range, which hash partitioning would not guarantee, and join each range's summary.

    The summaries are safe to broadcast: their size is bounded by the shuffle partition count, not the data volume.
    """
    n_tasks = max(
        len(partitioned_df.inputFiles()),
        partitioned_df.sparkSession.sparkContext.defaultParallelism,
    )
    return join_on_key(
        partitioned_df.repartitionById(n_tasks, "range_no"),
        F.broadcast(summaries),
        key,
        "inner",
    )


def add_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    group_cols: Sequence[str] = (),
    amount: Column | None = None,
) -> DataFrame:
    """Add the 1-based ``rank_no`` and the row count ``n_ranked`` per group. Intended for a few large groups.

    If ``amount`` is given, also add its ``running_total`` and ``grand_total``. ``order`` should end in a
    unique tiebreaker column, which also distributes tied values across tasks.
    """
    sum_exprs = {("rank_no", "n_ranked"): F.lit(1)}
    if amount is not None:
        sum_exprs["running_total", "grand_total"] = amount
    range_key = [*group_cols, "range_no"]
    partitioned_df = _assign_range_partitions(df, *group_cols, *order)

    # The first two windows run over aggregated data, with one row per range.
    group_window = Window.partitionBy(*group_cols)
    running_range_window = group_window.orderBy("range_no")
    running_row_window = (
        Window.partitionBy(range_key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    summary_exprs, running_exprs = [], {}
    for (running_col, total_col), expr in sum_exprs.items():
        summary_exprs.append(
            (F.sum(F.sum(expr)).over(running_range_window) - F.sum(expr)).alias(
                running_col
            )
        )
        summary_exprs.append(F.sum(F.sum(expr)).over(group_window).alias(total_col))
        running_exprs[running_col] = F.col(running_col) + F.sum(expr).over(
            running_row_window
        )
    summaries = partitioned_df.groupBy(range_key).agg(*summary_exprs)
    return (
        _join_range_summaries(partitioned_df, summaries, range_key)
        .withColumns(running_exprs)
        .drop("range_no")
    )


def _value_at_rank(value: str, rank: Column) -> Column:
    return F.max(F.when(F.col("rank_no") == rank, F.col(value)))


def ranked_percentile(value: str, percent: int) -> Column:
    """Return an aggregate expression for a discrete (non-interpolated) percentile over ``add_rank`` output."""
    return _value_at_rank(value, rank_at_percentile(F.col("n_ranked"), percent))


def interpolated_quantile(value: str, fraction: float) -> Column:
    """Return an aggregate expression for an exact, linearly interpolated quantile over ``add_rank`` output."""
    position = (F.col("n_ranked") - 1) * fraction + 1
    lower = _value_at_rank(value, F.floor(position))
    upper = _value_at_rank(value, F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def add_preceding_max(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the key's preceding rows, or null if there are none.

    If ``value`` is a struct that starts with the ordering columns, this acts as a lag or an as-of lookup.
    ``order`` must be unique within a key. Skewed keys are supported, as a key can span many ranges.
    """
    partitioned_df = _assign_range_partitions(df, *key, *order)
    preceding_rows = (
        Window.partitionBy("range_no", *key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only the last key of the preceding ranges can continue into a range. This window runs over one row per range.
    preceding_ranges = Window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_key_max = F.max(F.struct(F.struct(*key).alias("key"), value.alias("value")))
    summaries = partitioned_df.groupBy("range_no").agg(
        F.max(last_key_max).over(preceding_ranges).alias("carried")
    )
    carryover_max = F.when(
        F.col("carried.key") == F.struct(*key), F.col("carried.value")
    )
    return (
        _join_range_summaries(partitioned_df, summaries, ["range_no"])
        .withColumn(name, F.greatest(F.max(value).over(preceding_rows), carryover_max))
        .drop("range_no", "carried")
    )
