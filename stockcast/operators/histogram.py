"""Equal-width histograms, computed without collecting data to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.numeric import round_float_noise
from stockcast.sources.scratch import materialize

# A range narrower than CONSTANT_SPREAD is treated as constant and padded by CONSTANT_MARGIN on each side.
CONSTANT_SPREAD = 1e-9
CONSTANT_MARGIN = 0.5


def histogram(df: DataFrame, value_col: str, group_col: str, n_bins: int) -> DataFrame:
    """Count each group's non-null values in ``n_bins`` equal-width bins between its minimum and maximum.

    Empty bins are included. A value on an edge belongs to the upper bin, and the last bin is closed.
    """
    value = F.col(value_col)
    low = F.col("low")
    high = F.col("high")
    width = F.col("width")
    values = materialize(df.select(group_col, value_col)).filter(value.isNotNull())
    margin = F.when(high - low < CONSTANT_SPREAD, CONSTANT_MARGIN).otherwise(0.0)
    bin_specs = (
        values.groupBy(group_col)
        .agg(F.min(value).alias("low"), F.max(value).alias("high"))
        .withColumns({"low": low - margin, "high": high + margin})
        .select(group_col, "low", ((high - low) / n_bins).alias("width"))
    )
    bin_no = F.least(
        F.floor(round_float_noise((value - low) / width)), F.lit(n_bins - 1)
    ).cast("int")
    counts = (
        values.join(bin_specs, group_col)
        .groupBy(group_col, bin_no.alias("bin_no"))
        .count()
    )
    bin_low = low + F.col("bin_no") * width
    return (
        bin_specs.withColumn(
            "bin_no", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1)))
        )
        .join(counts, [group_col, "bin_no"], "left")
        .select(
            group_col,
            "bin_no",
            bin_low.alias("bin_low"),
            (bin_low + width).alias("bin_high"),
            F.coalesce("count", F.lit(0)).alias("n_products"),
        )
    )
