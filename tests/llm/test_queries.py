"""Test the predefined corpus queries and the pipeline on sample data, edge-case rows and empty tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockcast.llm import queries
from stockcast.llm.frames import salted_join, with_group_size
from stockcast.session import create_literal_df
from stockcast.sources.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, fail_first_task_attempt

TABLES = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in TABLES.items():
        create_literal_df(spark, [], schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.best_matches, queries.BEST_MATCHES_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["best_matches", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
        )
    result = query(spark, sample_dir)
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


def test_training_labels_exclude_held_out_split(spark, sample_dir):
    labelled_ids = [
        row.doc_id for row in queries.read_table(spark, sample_dir, "labels").collect()
    ]
    train_ids = {
        row.doc_id
        for row in queries.training_labels(spark, sample_dir, "toxic").collect()
    }
    assert train_ids == {
        doc_id for doc_id in labelled_ids if zlib.crc32(str(doc_id).encode()) % 5
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.url_verdicts,
        queries.quality_scores,
        queries.best_matches,
        queries.token_round_trip,
        queries.license_findings,
        queries.near_duplicates,
        queries.toxicity_scores,
        queries.repeated_passages,
        corpus_pipeline.run,
    ],
)
def test_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_pipeline_stages_produce_correct_output_despite_task_failures(
    spark, sample_dir
):
    # The toxic text is synthetic and uses words that the sample's labels mark as toxic.
    toxic_text = f"you stupid idiot {make_random_text(10, 40)} moron"
    original = make_random_text(11, 3000)
    passage = make_random_text(12, 60)
    injected_rows = [
        (10, toxic_text),
        (11, original),
        (12, original.upper()),
        (13, f"{original} more"),
    ]
    prefix = make_random_text(14, 100)
    suffix = make_random_text(15, 100)
    injected_rows += [(14, f"{prefix} {passage}"), (15, f"{passage} {suffix}")]
    docs = with_conflicting_columns(
        documents(spark, injected_rows + make_edge_case_rows())
    )
    expected_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize(stage(spark, fail_first_task_attempt(docs), sample_dir))
        outputs[name] = docs.collect()

    def count_ids(stage_name):
        return Counter(row.doc_id for row in outputs[stage_name])

    def count_words(stage_name):
        return sum(
            len((row.text or "").encode().split()) for row in outputs[stage_name]
        )

    assert count_ids("toxicity") == Counter(
        row[0] for row in injected_rows[1:] + make_edge_case_rows()
    )
    assert count_ids("toxicity") - count_ids("simhash_near_dedup") == Counter(
        [12, 13, 2, 3, 4, 4]
    )
    assert {
        row.text for row in outputs["substring_dedup"] if row.doc_id in (11, 14, 15)
    } == {original, prefix, suffix}
    assert count_words("source_mixing") == pytest.approx(
        1.5 * count_words("substring_dedup"), abs=2
    )
    checksums = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in outputs["source_mixing"]
    ]
    assert_same_rows(
        [(row.doc_id, row.decoded_sha256) for row in outputs["bpe_encoding"]], checksums
    )
    for row in outputs["bpe_encoding"]:
        assert (
            row.ids_sha256
            == hashlib.sha256(",".join(map(str, row.ids)).encode()).hexdigest()
        )


def test_salted_joins_spread_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(9000).withColumn(
        "host", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    )
    group_size_df = with_group_size(skewed_df, ["host"], ["id"])
    for joined_df in (
        group_size_df,
        salted_join(skewed_df, skewed_df.groupBy("host").count(), ["host"], ["id"]),
    ):
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 9000 and max(partition_sizes) < 4000
    assert group_size_df.agg(F.max("group_size")).first()[0] == 8101
