"""Detect license notices with a trained paragraph classifier, and confirm them against templates.

A multinomial logistic regression on word unigrams and bigrams assigns each paragraph a license family or the unknown
class. The families are trained on augmented copies of their templates, and the unknown class on paragraphs sampled
from the corpus. A finding is confirmed if the paragraph contains most bigrams of one of its family's templates.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.llm import license_templates
from stockcast.llm.arrays import (
    unflatten_lists,
    split_batches,
    find_sorted,
    flatten_lists,
    distinct_row_features,
    list_lengths,
    hash_ngrams,
    parent_indices,
    positions_in_list,
)
from stockcast.llm.columns import LETTERS_OR_DIGITS, null_to_empty, hash_words
from stockcast.llm.frames import hash_sample, limit_arrow_batch_size
from stockcast.llm.supervision import PlattScaler, fit_platt_scaler

UNKNOWN = "unknown"
# A blank line, or a line break after the end of a sentence. Other line breaks are treated as line wrapping.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[^\S\n]*\n)\s*"
EXAMPLES_PER_FAMILY = 120
MAX_EXAMPLE_LENGTH = 5000
PARAGRAPHS_PER_SLICE = 10_000


def _split_paragraphs(text: Column | str) -> Column:
    return F.split(null_to_empty(text), PARAGRAPH_BREAK)


def _tokenize_paragraph(paragraph: Column) -> Column:
    return hash_words(F.lower(paragraph), LETTERS_OR_DIGITS)


def _tokenize_texts(spark: SparkSession, texts: Sequence[str]) -> pa.Array:
    """Tokenize a small list of texts with the same tokenizer as the corpus."""
    texts_df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return (
        texts_df.select(_tokenize_paragraph(F.col("text")))
        .toArrow()[0]
        .combine_chunks()
    )


@dataclass(frozen=True)
class TemplateIndex:
    """The sorted n-gram vocabulary that defines the classifier's features, and each template's bigrams."""

    vocabulary: np.ndarray
    family_of: np.ndarray
    bigrams: list[np.ndarray]

    def features(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the paragraph and feature indices of the nonzero entries in the binary feature matrix."""
        rows, hashes = hash_ngrams(*flatten_lists(paragraphs), orders=(1, 2))
        features = find_sorted(self.vocabulary, hashes)
        in_vocabulary = features < len(self.vocabulary)
        return distinct_row_features(rows[in_vocabulary], features[in_vocabulary])

    def similarities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the fraction of each template's bigrams that each paragraph contains."""
        present = np.zeros((len(paragraphs), len(self.vocabulary)), bool)
        present[self.features(paragraphs)] = True
        return np.column_stack(
            [present[:, bigrams].mean(axis=1) for bigrams in self.bigrams]
        )


@dataclass(frozen=True)
class LicenseModel:
    """A license classifier with calibration of its notice-versus-unknown odds. The last class is unknown."""

    families: list[str]
    templates: TemplateIndex
    weights: np.ndarray
    intercepts: np.ndarray
    calibration: PlattScaler

    def classify(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each paragraph's uncalibrated log odds of being a notice, and its family probabilities if it is."""
        rows, features = self.templates.features(paragraphs)
        weight_sums = [
            np.bincount(rows, weights[features], minlength=len(paragraphs))
            for weights in self.weights
        ]
        logits = np.column_stack(weight_sums) + self.intercepts
        notice_logits = np.logaddexp.reduce(logits[:, :-1], axis=1)
        return notice_logits - logits[:, -1], np.exp(
            logits[:, :-1] - notice_logits[:, None]
        )

    def findings(self, documents: pa.Array) -> pa.ListArray:
        """Return each document's paragraphs for which some family is more probable than the unknown class."""
        paragraphs = documents.flatten()
        paragraph_counts = list_lengths(documents)
        log_odds, family_probs = self.classify(paragraphs)
        notice_probs = self.calibration(log_odds)
        top_probs = notice_probs * family_probs.max(axis=1)
        detected = np.flatnonzero(top_probs > 1 - notice_probs)
        family_indices = family_probs[detected].argmax(axis=1)
        similarities = self.templates.similarities(paragraphs.take(detected))
        columns = {
            "paragraph": positions_in_list(paragraph_counts)[detected].astype(np.int32),
            "family": pa.array(self.families).take(family_indices),
            "probability": top_probs[detected],
            "similarity": (
                similarities * (self.templates.family_of == family_indices[:, None])
            ).max(axis=1),
        }
        finding_counts = np.bincount(
            parent_indices(paragraph_counts)[detected], minlength=len(paragraph_counts)
        )
        return unflatten_lists(
            pa.record_batch(columns).to_struct_array(), finding_counts
        )


def _index_templates(
    spark: SparkSession,
    labeled_templates: Sequence[tuple[str, str]],
    families: list[str],
) -> TemplateIndex:
    extra_texts = [
        *license_templates.NOTICE_PREFIXES,
        *license_templates.NOTICE_SUFFIXES,
        *license_templates.HARD_NEGATIVES,
    ]
    tokens = _tokenize_texts(
        spark, [*(text for _, text in labeled_templates), *extra_texts]
    )
    if list_lengths(tokens[: len(labeled_templates)]).min() < 2:
        raise ValueError("a template needs at least two words")
    vocabulary = np.unique(hash_ngrams(*flatten_lists(tokens), orders=(1, 2))[1])
    rows, hashes = hash_ngrams(*flatten_lists(tokens), orders=(2,))
    bigrams = [
        np.unique(find_sorted(vocabulary, hashes[rows == row]))
        for row in range(len(labeled_templates))
    ]
    return TemplateIndex(
        vocabulary,
        np.array([families.index(family) for family, _ in labeled_templates]),
        bigrams,
    )


def _sample_negative_paragraphs(
    docs: DataFrame, template_index: TemplateIndex, limit: int
) -> list[str]:
    """Sample paragraphs from the corpus, excluding those that resemble a template and so may be notices."""
    sample = hash_sample(docs.select("text"), ["text"], limit / max(docs.count(), 1))
    paragraphs = sample.select(
        F.explode(_split_paragraphs("text")).alias("text")
    ).filter(F.length("text") <= MAX_EXAMPLE_LENGTH)
    texts = [
        row.text
        for row in paragraphs.distinct()
        .orderBy(F.xxhash64("text"))
        .limit(limit)
        .collect()
    ]
    max_similarities = template_index.similarities(
        _tokenize_texts(docs.sparkSession, texts)
    ).max(axis=1)
    return [
        text for text, similarity in zip(texts, max_similarities) if similarity <= 0.5
    ]


def _build_training_examples(
    labeled_templates: Sequence[tuple[str, str]],
    families: list[str],
    negatives: list[str],
) -> list[tuple[int, str]]:
    """Build shuffled (label, text) examples from augmented templates and hard negatives, plus plain negatives."""
    rng = random.Random(0)

    def augment(template: str) -> str:
        tokens = template.split()
        if template.startswith("under "):
            tokens = [
                rng.choice(license_templates.NOTICE_PREFIXES),
                template,
                rng.choice(license_templates.NOTICE_SUFFIXES),
            ]
        elif len(tokens) > 10:
            tokens = [token for token in tokens if rng.random() > 0.1]
        return " ".join(
            [rng.choice(negatives) if negatives and rng.random() < 0.3 else "", *tokens]
        )

    texts_by_family = [
        [
            text
            for template_family, text in labeled_templates
            if template_family == family
        ]
        for family in families
    ]
    augmented = [
        (label, augment(texts[i % len(texts)]))
        for label, texts in enumerate(
            [*texts_by_family, license_templates.HARD_NEGATIVES]
        )
        for i in range(max(EXAMPLES_PER_FAMILY, 5 * len(texts)))
    ]
    examples = augmented + [
        (len(families), text) for text in [*negatives, *[""] * EXAMPLES_PER_FAMILY]
    ]
    return rng.sample(examples, len(examples))


def fit_license_model(
    docs: DataFrame,
    labeled_templates: Sequence[tuple[str, str]] | None = None,
    max_paragraphs: int = 2000,
) -> LicenseModel:
    """Train on the (family, template text) pairs in ``labeled_templates``, which default to common open licenses.

    Up to ``max_paragraphs`` paragraphs of ``docs``, none over ``MAX_EXAMPLE_LENGTH`` characters, are sampled for the
    unknown class; an empty DataFrame leaves only the built-in hard negatives. 20% of all examples are held out of
    training to calibrate that class.
    """
    spark, labeled_templates = (
        docs.sparkSession,
        labeled_templates or license_templates.templates(),
    )
    families = sorted({family for family, _ in labeled_templates})
    template_index = _index_templates(spark, labeled_templates, families)
    labels, texts = zip(
        *_build_training_examples(
            labeled_templates,
            families,
            _sample_negative_paragraphs(docs, template_index, max_paragraphs),
        )
    )
    tokens = _tokenize_texts(spark, texts)
    n_holdout = len(texts) // 5

    rows, features = template_index.features(tokens[n_holdout:])
    features_by_example = np.split(
        features, np.searchsorted(rows, np.arange(1, len(texts) - n_holdout))
    )
    vectors = [
        SparseVector(len(template_index.vocabulary), indices, np.ones(len(indices)))
        for indices in features_by_example
    ]
    train_df = spark.createDataFrame(
        list(zip(labels[n_holdout:], vectors)), ["label", "features"]
    ).coalesce(1)
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, tol=1e-4
    ).fit(train_df)
    coefficients = (
        lr_model.coefficientMatrix.toArray(),
        lr_model.interceptVector.toArray(),
    )

    log_odds, _ = LicenseModel(
        families, template_index, *coefficients, PlattScaler(1.0, 0.0)
    ).classify(tokens[:n_holdout])
    calibration = fit_platt_scaler(
        log_odds, np.array(labels[:n_holdout]) < len(families)
    )
    return LicenseModel(families, template_index, *coefficients, calibration)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.8
) -> DataFrame:
    """Scan all paragraphs and return ``doc_id``, ``license``, ``licenses`` and ``findings`` for each row of ``docs``.

    ``findings`` holds each candidate notice's ``paragraph`` index, ``family``, ``probability``, ``similarity`` to
    the closest template, and whether that ``confirmed`` it. ``licenses`` lists the confirmed families in text order.
    ``license`` is the most probable of them, or "unknown" if there is none, as for null or empty text. Ties go to the
    name that sorts last. Duplicate rows are scanned separately, other columns are ignored, and no shuffle is needed.
    """

    @F.arrow_udf(
        "array<struct<paragraph:int,family:string,probability:double,similarity:double>>"
    )
    def detect_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(model.findings, split_batches(batches, PARAGRAPHS_PER_SLICE))

    findings = F.transform(
        detect_notices(F.transform(_split_paragraphs("text"), _tokenize_paragraph)),
        lambda finding: finding.withField(
            "confirmed", finding["similarity"] >= min_similarity
        ),
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    top_finding = F.array_max(
        F.transform(
            confirmed,
            lambda finding: F.struct(
                finding["probability"], finding["family"].alias("family")
            ),
        )
    )
    findings_df = limit_arrow_batch_size(docs).select(
        "doc_id", findings.alias("findings")
    )
    return findings_df.select(
        "doc_id",
        F.coalesce(top_finding["family"], F.lit(UNKNOWN)).alias("license"),
        F.array_distinct(confirmed["family"]).alias("licenses"),
        "findings",
    )
