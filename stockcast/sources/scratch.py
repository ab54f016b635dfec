"""Scratch directories on storage shared by all executors.

This library never deletes anything outside these directories.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockcast.sources.files import FileSystem

SHARED_FOLDER_OPTION = "spark.checkpoint.dir"

_process_scratch_dirs: set[str] = set()
_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_this_block")


def _get_scratch_root(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_OPTION, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_OPTION} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    root_dir = _get_scratch_root(spark)
    fs = FileSystem(spark, root_dir)
    scratch_dir = fs.qualified(f"{root_dir}/stockcast-{label}-{uuid.uuid4().hex}")
    fs.make_folder(scratch_dir)
    fs.delete_on_exit(scratch_dir)
    _process_scratch_dirs.add(scratch_dir)
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is, or is under, a directory created by ``create_scratch_dir`` in this process."""
    qualified_path = FileSystem(spark, path).qualified(path)
    return any(
        f"{qualified_path}/".startswith(f"{scratch_dir}/")
        for scratch_dir in tuple(_process_scratch_dirs)
    )


def delete_scratch(spark: SparkSession, *paths: str) -> None:
    """Delete scratch files or directories. If any path is not a scratch path, raise without deleting anything."""
    non_scratch_paths = [path for path in paths if not is_scratch(spark, path)]
    if non_scratch_paths:
        raise PermissionError(
            f"not made by this run, so left in place: {', '.join(non_scratch_paths)}"
        )
    for path in paths:
        FileSystem(spark, path).delete(path)


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch directories this thread creates in the block, so long-running jobs do not accumulate them."""
    scratch_dirs: list[str] = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        delete_scratch(spark, *scratch_dirs)
        _process_scratch_dirs.difference_update(scratch_dirs)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss and supports column pruning and predicate pushdown.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
