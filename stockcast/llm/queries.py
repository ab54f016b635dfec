"""Predefined corpus queries: functions that take ``(spark, data_dir)`` and apply one operator to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import (
    bpe,
    licenses,
    mixing,
    nearest,
    quality,
    simhash,
    substrings,
    toxicity,
    url_filter,
)
from stockcast.llm.columns import split_words
from stockcast.llm.url_filter import ALLOW, BLOCK, Rule
from stockcast.sources.inputs import input_path

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"

# Brute-force DuckDB SQL reference implementations of two of the queries.
BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), tokens AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
        AS passage
    FROM tokens
), starts AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(input_path(data_dir, table))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` (read from ``label_col``), excluding the holdout set."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def plan_default_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 1.5x the corpus word count, weighted by ``SOURCE_WEIGHTS``, with at most two epochs per source."""
    return mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return bpe.Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests() -> list[Column]:
    """Return the token count and checksum columns used to audit the output of ``bpe.round_trip``."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    return plan_default_mix(read_table(spark, data_dir, "documents")).usage()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the trust and distrust propagated to its host."""
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, training_labels(spark, data_dir, "quality"))
    return _select_predictions(quality.score_quality(docs, model), QUALITY_THRESHOLD)


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbours of every 50th vector, with values quantized to steps of 1/256."""
    valid_embeddings = read_table(spark, data_dir, "embeddings").filter(
        nearest.is_valid_vector("embedding")
    )
    quantized = F.transform(
        "embedding", lambda value: F.floor(256 * value.cast("double"))
    )
    vectors = valid_embeddings.select("vec_id", quantized.alias("embedding"))
    return nearest.top_k(
        vectors.filter(F.col("vec_id") % 50 == 0), nearest.build_index(vectors), k=5
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, load_default_vocabulary(tokenizer_dir)).select(
        "doc_id", *token_digests()
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the paragraphs that declare them."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.fit_license_model(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, and whether the toxicity filter rejects it."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, TOXICITY_THRESHOLD)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages, with a checksum of the remaining words."""
    repeats = substrings.find_repeats(read_table(spark, data_dir, "documents"))
    checksum = F.sha2(F.concat_ws(" ", split_words("text")), 256)
    return repeats.select(
        "doc_id", "n_words", "n_removed", checksum.alias("kept_sha256")
    )
