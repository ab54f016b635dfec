"""Join, upsert and deduplicate rows by key, using null-safe equality."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``key`` without duplicating the key columns."""
    aliases = {name: f"_right_{name}" for name in key}
    join_condition = reduce(
        operator.and_,
        (F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()),
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def upsert_by_key(
    target: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing rows with a matching key and appending the rest."""
    return join_on_key(target, updates, key, "left_anti").unionByName(updates)


def dedupe_on_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by the non-key columns, and count dropped duplicates in ``n_dropped``."""
    non_key_cols = [name for name in df.columns if name not in key]
    deduped = df.groupBy(*key).agg(
        F.min(F.struct(non_key_cols)).alias("kept"),
        (F.count("*") - 1).alias("n_dropped"),
    )
    return deduped.select(*key, "kept.*", "n_dropped").select(*df.columns, "n_dropped")


def count_dropped_duplicates(deduped: DataFrame) -> int:
    """Return the total number of rows removed by deduplication, from the ``n_dropped`` column."""
    return deduped.agg(F.sum("n_dropped")).first()[0] or 0
