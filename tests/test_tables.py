"""Test table storage, exactly-once merges and scratch directories."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from stockcast.session import cached, preferring, create_literal_df
from stockcast.sources import scratch
from stockcast.sources.files import FileSystem
from stockcast.sources.tables import Table, count_table_rows
from tests.support import Outage, assert_same_rows, outage

JANUARY = date(2024, 1, 5)
MARCH = date(2024, 3, 5)
NEXT_DAY = date(2024, 3, 6)


def make_amounts(spark, *rows):
    return create_literal_df(spark, rows, "day date, amount long")


def sum_by_day(df):
    return df.groupBy("day").agg(F.sum("amount").alias("amount"))


def list_data_files(directory):
    return set(Path(directory).rglob("part-*.parquet"))


def test_overwrite_replaces_rows_and_schema(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/t")
    assert table.overwrite(make_amounts(spark, (MARCH, 1), (None, 2))) == 2
    assert table.overwrite(create_literal_df(spark, [("text",)], "amount string")) == 1
    assert table.read().dtypes == [("amount", "string")]


def test_overwrite_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("only copy")
    make_amounts(spark, (MARCH, 1)).write.parquet(f"{tmp_path}/theirs")
    for directory in (tmp_path, tmp_path / "theirs"):
        with pytest.raises(FileExistsError):
            Table(spark, str(directory)).overwrite(make_amounts(spark))
    assert (tmp_path / "thesis.txt").exists() and list_data_files(tmp_path / "theirs")


def test_failed_initial_overwrite_creates_no_table_and_can_be_retried(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/t")
    with outage(Table, "set_note"), pytest.raises(Outage):
        table.overwrite(make_amounts(spark, (MARCH, 1), (MARCH, 2)))
    assert not table.exists()
    assert table.overwrite(make_amounts(spark, (MARCH, 3))) == 1


def test_failed_overwrite_preserves_last_committed_rows(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/t")
    table.overwrite(make_amounts(spark, (MARCH, 1)))
    with pytest.raises(SparkRuntimeException):
        table.overwrite(spark.range(100).filter("assert_true(id < 99) IS NULL"))
    with outage(Table, "set_note"), pytest.raises(Outage):
        table.overwrite(make_amounts(spark, (MARCH, 2)))
    assert_same_rows(table.read(), [(MARCH, 1)])


def test_snapshot_stays_readable_after_overwrite_derived_from_it(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/t")
    table.overwrite(make_amounts(spark, (MARCH, 1)))
    for amount in (1, 2, 4):
        snapshot_df = table.read()
        table.overwrite(snapshot_df.withColumn("amount", snapshot_df.amount * 2))
        assert (snapshot_df.first().amount, table.read().first().amount) == (
            amount,
            2 * amount,
        )


def test_empty_table_differs_from_missing_table(spark, tmp_path):
    empty_table = Table(spark, f"{tmp_path}/empty", ["day"])
    missing_table = Table(spark, f"{tmp_path}/absent")
    empty_table.overwrite(make_amounts(spark))
    assert count_table_rows([empty_table, missing_table]) == {
        "empty": 0,
        "absent": None,
    }
    with pytest.raises(FileNotFoundError):
        missing_table.read()


def test_append_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/t", ["day"])
    table.append(make_amounts(spark, (MARCH, 1)))
    initial_files = list_data_files(table.path)
    table.append(make_amounts(spark, (MARCH, 2)).withColumn("channel", F.lit("web")))
    with pytest.raises(ValueError, match="amount"):
        table.append(
            make_amounts(spark, (MARCH, 3)).withColumn("amount", F.lit("three"))
        )
    assert_same_rows(table.read(), [(MARCH, 1, None), (MARCH, 2, "web")])
    assert initial_files < list_data_files(table.path)


def test_rename_overwrites_existing_file(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    for name in ("old", "new"):
        fs.write_text(f"{tmp_path}/{name}", name)
    fs._rename_over(fs._path(f"{tmp_path}/new"), fs._path(f"{tmp_path}/old"))
    assert (fs.children(str(tmp_path)), fs.read_text(f"{tmp_path}/old")) == (
        ["old"],
        "new",
    )


def test_scratch_data_is_stored_under_checkpoint_dir(spark):
    (path,) = scratch.materialize(make_amounts(spark, (MARCH, 1))).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(mock_spark, "step")


def test_delete_scratch_rejects_non_scratch_paths(spark, tmp_path):
    scratch_dir = scratch.create_scratch_dir(spark, "test")
    for external_path in (str(tmp_path), f"{scratch_dir}/..", f"{scratch_dir}-sibling"):
        with pytest.raises(PermissionError):
            scratch.delete_scratch(spark, scratch_dir, external_path)
    assert tmp_path.exists() and Path(scratch_dir.removeprefix("file:")).exists()


def test_cleanup_removes_only_scratch_dirs_created_in_context(spark):
    outer_dir = scratch.create_scratch_dir(spark, "earlier")
    with scratch.tidying_up(spark):
        inner_dir = scratch.create_scratch_dir(spark, "inside")
    assert [
        Path(directory.removeprefix("file:")).exists()
        for directory in (outer_dir, inner_dir)
    ] == [True, False]


def test_preferred_options_respect_explicit_config_and_are_reverted(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with preferring(spark, {configured_key: "99", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert spark.conf.get(unset_key, None) is None


def test_cached_context_unpersists_only_its_own_cache(spark):
    df = make_amounts(spark, (MARCH, 1))
    with cached(df):
        with cached(df):
            pass
        assert df.is_cached
    assert not df.is_cached
