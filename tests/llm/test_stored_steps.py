"""Test that checkpoint chains delete superseded checkpoints and that the pipeline resumes from a failed stage."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from stockcast.llm.frames import CheckpointChain
from stockcast.sources.scratch import materialize
from tests.llm.corpus import documents, make_labels
from tests.support import assert_same_rows


def is_stored(df):
    return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())


def doubled(df):
    return df.selectExpr("2 * id AS id")


def test_checkpoint_chain_retains_only_input_and_latest_checkpoint(spark):
    input_df = materialize(spark.range(3))
    chain = CheckpointChain(input_df)
    results = [chain.advance(doubled) for _ in range(3)]
    assert list(map(is_stored, [input_df, *results])) == [True, False, False, True]
    with pytest.raises(SparkRuntimeException):
        chain.advance(lambda df: df.filter("assert_true(id < 16) IS NULL"))
    assert_same_rows(chain.advance(doubled), [(0,), (16,), (32,)])


def test_pipeline_resumes_from_failed_stage_and_restarts_when_input_changes(
    spark, tmp_path
):
    started_stages, failing_stages = [], {"b"}

    def make_append_stage(letter):
        def stage(spark, docs, sf_dir):
            started_stages.append(letter)
            suffix = (
                F.raise_error("made-up outage")
                if letter in failing_stages
                else F.lit(letter)
            )
            return docs.withColumn("text", F.concat("text", suffix))

        return letter, stage

    def resume():
        started_stages.clear()
        result = corpus_pipeline.run_resumable(spark, str(tmp_path), f"{tmp_path}/work")
        return "".join(started_stages), sorted(row.text for row in result.collect())

    documents(spark, [(1, "1")]).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels(spark, [(1, 0)]).write.parquet(f"{tmp_path}/labels.parquet")
    with mock.patch.object(
        corpus_pipeline, "STAGES", list(map(make_append_stage, "abc"))
    ):
        with pytest.raises(SparkRuntimeException):
            resume()
        failing_stages.clear()
        assert resume() == ("bc", ["1abc"])
        assert resume() == ("", ["1abc"])
        make_labels(spark, [(2, 1)]).write.mode("append").parquet(
            f"{tmp_path}/labels.parquet"
        )
        assert resume() == ("abc", ["1abc"])
        documents(spark, [(2, "2")]).write.mode("append").parquet(
            f"{tmp_path}/documents.parquet"
        )
        assert resume() == ("abc", ["1abc", "2abc"])
        assert_same_rows(
            corpus_pipeline.run(spark, str(tmp_path)).select("text"),
            [("1abc",), ("2abc",)],
        )
