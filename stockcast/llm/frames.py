"""DataFrame utilities shared by the corpus operators: salted joins for skewed keys, and result materialization."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.columns import document_key
from stockcast.session import preferring
from stockcast.sources.files import FileSystem
from stockcast.sources.scratch import delete_scratch, create_scratch_dir, tidying_up

Step = Callable[[DataFrame], DataFrame]

ARROW_BATCH_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the Arrow batches sent to Python at 8 MB, unless a size is already configured.

    Each batch is held several times in off-heap memory. The option stays set because evaluation is lazy.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_OPTION, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_OPTION, "8m")
    return df


def _materialize_step(path: str, step: Step, df: DataFrame) -> DataFrame:
    spark = limit_arrow_batch_size(df).sparkSession
    with preferring(spark, {SHUFFLE_CLEANUP_OPTION: "true"}), tidying_up(spark):
        result = step(df)
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to write its result to the shared scratch directory, so that it survives executor loss.

    The step's intermediate tables and shuffle files are cleaned up. Its first argument must be a DataFrame.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = f"{create_scratch_dir(df.sparkSession, 'result')}/rows"
        return _materialize_step(
            path, lambda input_df: step(input_df, *args, **kwargs), df
        )

    return wrapper


class CheckpointChain:
    """Applies steps to ``rows`` in sequence, checkpointing each result in the shared scratch directory.

    Each checkpoint is deleted as soon as the next is written, so any number of steps needs storage for only two.
    """

    def __init__(self, df: DataFrame):
        self.rows = df
        self._folder: str | None = None

    def advance(self, step: Step) -> DataFrame:
        """Replace ``rows`` with the checkpointed result of ``step``. If the step fails, ``rows`` is unchanged."""
        spark = self.rows.sparkSession
        checkpoint_dir = create_scratch_dir(spark, "result")
        self.rows = _materialize_step(f"{checkpoint_dir}/rows", step, self.rows)
        if self._folder:
            delete_scratch(spark, self._folder)
        self._folder = checkpoint_dir
        return self.rows


def load_or_compute(output_dir: str, step: Step, df: DataFrame) -> DataFrame:
    """Load the result of ``step`` from ``output_dir``, computing it only if no earlier run completed.

    Each attempt writes to its own subdirectory, so nothing is ever overwritten or deleted.
    """
    fs = FileSystem(df.sparkSession, output_dir)
    marker_path = f"{output_dir}/_finished"
    if completed_attempt := fs.read_text(marker_path):
        return df.sparkSession.read.parquet(f"{output_dir}/{completed_attempt}")
    attempt = f"attempt-{uuid.uuid4().hex}"
    result = _materialize_step(f"{output_dir}/{attempt}", step, df)
    fs.write_text(marker_path, attempt)
    return result


def files_checksum(*dfs: DataFrame) -> str:
    """Return a checksum of the source files' paths, sizes and modification times, without reading data columns."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("stamp")
    file_hashes = reduce(
        lambda acc, df: acc.union(df), (df.select(file_hash) for df in dfs)
    )
    return f"{(file_hashes.distinct().agg(F.bit_xor('stamp')).first()[0] or 0) % 2**64:016x}"


def _add_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), F.lit(get_shuffle_partitions(df)))
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table that has few rows per key.

    A salt hashed from ``salt_cols`` spreads each key across all partitions, and lookup rows are replicated only
    for the salts that occur with their key. ``df`` is read twice, so it should be materialized.
    """
    salted_df = _add_salt(df, salt_cols)
    replicated_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def with_group_size(
    df: DataFrame, group_keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Add ``group_size``, the number of rows with the same key. Skewed keys are salted as in ``salted_join``."""
    salted_df = _add_salt(df, salt_cols)
    group_size = F.sum(F.count("*")).over(Window.partitionBy(*group_keys))
    return salted_df.join(
        salted_df.groupBy(*group_keys, "salt").agg(group_size.alias("group_size")),
        [*group_keys, "salt"],
    ).drop("salt")


def hash_sample(df: DataFrame, hash_cols: Sequence[str], fraction: float) -> DataFrame:
    """Deterministically sample about ``fraction`` of the rows, regardless of partitioning."""
    return df.filter(
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *hash_cols), 11)
        < fraction * 2.0**53
    )


def pack_rows(docs: DataFrame, *extra_key_cols: str) -> DataFrame:
    """Deduplicate by document ``key``, nesting all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(
        document_key(*extra_key_cols), F.struct("*").alias("row")
    ).dropDuplicates(["key"])


def unpack_rows(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing its text and recomputing ``n_chars`` if that column exists."""
    row_schema = df.schema["row"].dataType
    columns = {name: F.col("row")[name] for name in row_schema.names} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(row_schema["n_chars"].dataType)
    return df.select("row", text.alias("text")).select(
        [column.alias(name) for name, column in columns.items()]
    )
