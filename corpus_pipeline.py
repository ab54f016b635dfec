"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input schema, including extra columns. An empty input produces an empty output.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockcast.llm import bpe, queries, simhash, substrings, toxicity
from stockcast.llm.frames import CheckpointChain, files_checksum, load_or_compute

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Rows are scored on text only."""
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster. Duplicate rows share a cluster, as do null and blank texts."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of at least 35 words, and drop any documents left empty as a result."""
    return substrings.remove_repeats(docs, min_words=35)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Documents are repeated, kept, truncated or, if empty, dropped."""
    return queries.plan_default_mix(docs).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, BPE token ``ids``, token count and checksums for each row. Null text yields no tokens."""
    return bpe.round_trip(docs, queries.load_default_vocabulary()).select(
        "doc_id", *queries.token_digests(), "ids"
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to Parquet and released once the next stage's output has been written.
    """
    checkpoints = CheckpointChain(queries.read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        checkpoints.advance(partial(stage, spark, sf_dir=sf_dir))
    return checkpoints.rows


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but persist each stage's output in ``work_dir`` and skip stages completed by a previous run.

    Any change to an input file reruns all stages. Use a new ``work_dir`` after changing a stage or the tokenizer.
    Nothing in ``work_dir`` is ever deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    version = files_checksum(docs, queries.read_table(spark, sf_dir, "labels"))
    for name, stage in STAGES:
        docs = load_or_compute(
            f"{work_dir}/{version}/{name}", partial(stage, spark, sf_dir=sf_dir), docs
        )
    return docs


def main() -> None:
    """Run the pipeline from a shell or ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids as Parquet")
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result here, so that a run that broke off can resume",
    )
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    tokens = (
        run_resumable(spark, args.data_dir, args.work_dir)
        if args.work_dir
        else run(spark, args.data_dir)
    )
    tokens.write.parquet(args.output)


if __name__ == "__main__":
    main()
