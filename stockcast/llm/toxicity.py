"""Toxicity scoring by the likelihood ratio of two Kneser-Ney bigram models, trained on toxic and ordinary text.

Toxic text is scarce, so two separately smoothed models would differ mostly by sampling noise. These two share
their backoff counts instead:

- Each distinct bigram adds one to its last word's continuation count, split between the classes in proportion
  to their counts of the bigram. This makes the lower-order distribution independent of class size.
- A unigram or bigram keeps class-specific counts only if its frequency differs significantly between classes. Other
  bigrams leave their mass to the backoff, and other unigrams use the pooled continuation counts of both classes.

A bigram is counted once per text and a word up to four times, which limits the influence of repetitive texts.
A long text gets the score of its most toxic passage, since a short abusive span would average out over the full text.

The models are estimated as a table that grows with the corpus. A small table is collected and shipped to the
tasks, while a large one is joined to the texts. Both give the same scores.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.series import evaluate_once
from stockcast.llm.arrays import (
    split_batches,
    find_sorted,
    flatten_lists,
    parent_indices,
    positions_in_list,
    splitmix64,
    list_offsets,
)
from stockcast.llm.columns import split_words
from stockcast.llm.frames import limit_arrow_batch_size, salted_join, stored_result
from stockcast.llm.supervision import PlattScaler, fit_platt_scaler, get_labelled_texts
from stockcast.sources.scratch import materialize, create_scratch_dir, tidying_up

log = logging.getLogger(__name__)

CLASSES = ("ordinary", "toxic")
# Split long words into five-character tokens so that inflected forms of a stem share counts in any language.
TOKEN = r"[\p{L}\p{M}\p{N}]{1,5}"
COUNTS_PER_TEXT = 4
# An n-gram key (``expression``) is ``history << 32 | word``, both 32-bit hashes. Histories up to ``TEXT_START`` are reserved.
NO_HISTORY, TEXT_START = 0, COUNTS_PER_TEXT
WORD_MASK = 0xFFFFFFFF
PASSAGE_WORDS = 200
# Pseudo-count of neutral words added when normalising a passage, which shrinks the ratios of short texts towards 0.
PRIOR_WORDS = 100
# Weight of the pooled model in each class's model. Most words in a toxic text are ordinary, so harmless wording
# must not offset abuse. Pooling also ensures that no word has zero probability in ordinary text.
POOLING_WEIGHTS = np.array([0.1, 0.9])
# Log ratios are summed in fixed point at this resolution, so sums are exact and independent of the rest of the batch.
RESOLUTION = 2.0**-30
# Models with up to this many n-grams (at most 40 bytes each) are collected and shipped to the tasks.
MAX_IN_MEMORY = 1_000_000


@dataclass(frozen=True)
class ClassModels:
    """Two interpolated bigram models held in memory, with one column per class in every table.

    ``vocabulary`` and ``bigrams`` are sorted, and the tables they index end with a default row for unknown keys.
    """

    vocabulary: np.ndarray
    lower_order: np.ndarray
    backoff: np.ndarray
    bigrams: np.ndarray
    discounted: np.ndarray
    blend: np.ndarray

    def probabilities(self, histories: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the per-class probability of each token given its history.

        Out-of-vocabulary words are treated as a single token, since both classes split its probability the same way.
        """
        discounted_probs = self.discounted[
            find_sorted(self.bigrams, histories << 32 | tokens)
        ]
        backoff_probs = (
            self.backoff[find_sorted(self.vocabulary, histories)]
            * self.lower_order[find_sorted(self.vocabulary, tokens)]
        )
        return (discounted_probs + backoff_probs) @ self.blend

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum per-word log-likelihood ratio (toxic vs. ordinary) over its passages.

        As in training, repeated bigrams within a text are counted only once.
        """
        tokens, lengths = flatten_lists(texts)
        histories = np.roll(tokens, 1)
        text_indices = parent_indices(lengths)
        histories[list_offsets(lengths)[lengths > 0]] = TEXT_START
        first_indices = np.sort(
            np.unique(
                splitmix64(histories << 32 | tokens).view(np.int64) ^ text_indices,
                return_index=True,
            )[1]
        )
        ordinary, toxic = self.probabilities(
            histories[first_indices], tokens[first_indices]
        ).T
        return _max_passage_ratios(
            np.log(toxic / ordinary),
            np.bincount(text_indices[first_indices], minlength=len(lengths)),
        )

    def with_ratios(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as a ``row`` struct with its log-likelihood ``ratio``, without a shuffle."""

        @F.arrow_udf("double")
        def log_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                pa.array(self.log_ratios(texts)) for texts in split_batches(batches)
            )

        return limit_arrow_batch_size(docs).select(
            F.struct("*").alias("row"), log_ratio(token_ids("text")).alias("ratio")
        )


@dataclass(frozen=True)
class StoredModels:
    """Both bigram models as a persisted table of any size, with one array element per class.

    ``entries`` maps each n-gram (``expression``) to its probability (``chance``): lower-order for unigrams,
    discounted for bigrams. Unigrams also have a ``backoff`` weight, used when they are the history. ``unseen`` is
    the lower-order probability of all out-of-vocabulary words.
    """

    entries: DataFrame
    unseen: np.ndarray
    blend: np.ndarray

    def load(self) -> ClassModels:
        """Collect the table to the driver. The caller must check that it fits in memory."""
        entries = self.entries.toArrow().sort_by("expression")
        ngrams = entries["expression"].to_numpy()
        is_unigram = ngrams >> 32 == NO_HISTORY

        def build_table(
            name: str, mask: np.ndarray, default_row: np.ndarray
        ) -> np.ndarray:
            return np.vstack(
                [
                    flatten_lists(entries[name].filter(mask).combine_chunks())[
                        0
                    ].reshape(-1, 2),
                    default_row,
                ]
            )

        return ClassModels(
            vocabulary=ngrams[is_unigram],
            lower_order=build_table("chance", is_unigram, self.unseen),
            backoff=build_table("backoff", is_unigram, np.ones(2)),
            bigrams=ngrams[~is_unigram],
            discounted=build_table("chance", ~is_unigram, np.zeros(2)),
            blend=self.blend,
        )

    def with_ratios(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as a ``row`` struct with its log-likelihood ``ratio``.

        Uses salted joins to handle skew from frequent words.
        """
        indexed_docs = materialize(
            docs.select(
                F.struct("*").alias("row"),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        return (
            indexed_docs.join(_score_texts(indexed_docs, self), "row_no", "left")
            .drop("row_no")
            .fillna(0.0, "ratio")
        )


def _max_passage_ratios(ratios: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return each text's maximum normalised sum over a sliding window of ``PASSAGE_WORDS`` ratios (all, if fewer)."""
    prefix_sums = np.append(0, np.cumsum(np.rint(ratios / RESOLUTION).astype(np.int64)))
    widths = np.minimum(lengths, PASSAGE_WORDS)
    n_passages = lengths - widths + 1
    starts = np.repeat(list_offsets(lengths), n_passages) + positions_in_list(
        n_passages
    )
    sums = prefix_sums[starts + np.repeat(widths, n_passages)] - prefix_sums[starts]
    return (
        np.maximum.reduceat(sums, list_offsets(n_passages))
        * RESOLUTION
        / (widths + PRIOR_WORDS)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and the calibration of their length-normalised log-likelihood ratio."""

    classes: ClassModels | StoredModels
    calibration: PlattScaler


def token_ids(text: Column | str) -> Column:
    """Tokenise the lower-cased text and return a 32-bit hash of each token."""
    return F.transform(
        split_words(F.lower(text), TOKEN),
        lambda word: F.xxhash64(word).bitwiseAND(WORD_MASK),
    )


def _bigram_history() -> Column:
    return F.shiftrightunsigned("expression", 32)


def _last_word() -> Column:
    return F.col("expression").bitwiseAND(WORD_MASK)


def _is_unigram() -> Column:
    return _bigram_history() == NO_HISTORY


def _bigrams(tokens: Column) -> Column:
    def encode_bigram(token: Column, index: Column) -> Column:
        return F.shiftleft(
            F.coalesce(F.get(tokens, index - 1), F.lit(TEXT_START)), 32
        ).bitwiseOR(token)

    return F.transform(tokens, encode_bigram)


@stored_result
def count_expressions(texts: DataFrame) -> DataFrame:
    """Count each unigram and bigram (``expression``) in the ``ordinary`` and ``toxic`` texts, capped per text."""

    def extract_ngrams(tokens: Column) -> Column:
        def encode_bucketed_unigram(token: Column, index: Column) -> Column:
            return F.shiftleft((index % COUNTS_PER_TEXT).cast("long"), 32).bitwiseOR(
                token
            )

        return F.array_union(
            F.transform(tokens, encode_bucketed_unigram), _bigrams(tokens)
        )

    ngrams = texts.select(
        "label",
        F.explode(evaluate_once(token_ids("text"), extract_ngrams)).alias("expression"),
    )
    ngram_key = (
        F.when(_bigram_history() < TEXT_START, _last_word())
        .otherwise(F.col("expression"))
        .alias("expression")
    )
    return ngrams.groupBy(ngram_key).agg(
        F.sum(1 - F.col("label")).alias("ordinary"), F.sum("label").alias("toxic")
    )


def _log_likelihood_ratio(
    class_count: Column, other_count: Column, odds: float
) -> Column:
    """Return the log-likelihood ratio against the null hypothesis that the class's odds are at most ``odds``."""

    def term(count: Column, prob: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / ((class_count + other_count) * prob))
        ).otherwise(0.0)

    return F.when(
        class_count > odds * other_count,
        term(class_count, odds / (1 + odds)) + term(other_count, 1 / (1 + odds)),
    ).otherwise(0.0)


def _select_discriminative_ngrams(
    counts: DataFrame, toxic_odds: float, n_texts: int, min_ratio: float
) -> DataFrame:
    """Select the n-grams that are more than ``min_ratio`` times as frequent in one class as in the other.

    As in a minimum description length criterion, the log-likelihood ratio must exceed ``log(n_texts)`` per word.
    """
    ordinary, toxic = map(F.col, CLASSES)
    llr = _log_likelihood_ratio(
        toxic, ordinary, min_ratio * toxic_odds
    ) + _log_likelihood_ratio(ordinary, toxic, min_ratio / toxic_odds)
    return counts.filter(
        llr > F.when(_is_unigram(), 1).otherwise(2) * math.log(n_texts)
    )


def _pooled_count() -> Column:
    return F.col("ordinary") + F.col("toxic")


def _class_share(name: str) -> Column:
    return F.try_divide(name, _pooled_count())


def _build_vocabulary(
    selected_ngrams: DataFrame, bigram_counts: DataFrame
) -> DataFrame:
    """Return each ``word`` of the selected n-grams with its continuation counts.

    ``is_own`` marks the words that keep class-specific counts.
    """
    last_words = selected_ngrams.select(
        _last_word().alias("word"), _is_unigram().alias("is_own")
    )
    words = last_words.union(
        selected_ngrams.filter(~_is_unigram()).select(_bigram_history(), F.lit(False))
    )
    continuation_counts = bigram_counts.groupBy(_last_word().alias("word")).agg(
        *(F.sum(_class_share(name)).alias(name) for name in CLASSES)
    )
    return (
        words.groupBy("word")
        .agg(F.max("is_own").alias("is_own"))
        .join(continuation_counts, "word", "left")
        .fillna(0, CLASSES)
    )


def _estimate_lower_order(
    vocabulary: DataFrame, totals: np.ndarray, discount: float
) -> tuple[DataFrame, np.ndarray]:
    """Estimate each word's discounted continuation probabilities (``chance``) and the out-of-vocabulary mass.

    Words without class-specific counts are pooled into one shared word class.
    """
    is_class_specific = F.col("is_own") & (_pooled_count() > 0)
    stat_cols = [
        F.when(is_class_specific, stat_fn(name))
        for stat_fn in (F.col, _class_share)
        for name in CLASSES
    ]
    sums = vocabulary.agg(
        *map(F.sum, [*stat_cols, F.when(~is_class_specific, _pooled_count())])
    ).first()
    specific_counts, specific_shares, shared_in_vocab = np.split(
        np.array([value or 0.0 for value in sums]), [2, 4]
    )
    # Add one pseudo-count for unseen words.
    shared_counts = np.maximum(totals - specific_counts, 0) + totals / totals.sum()
    class_totals = (specific_counts + shared_counts).tolist()
    discount_mass = (
        discount * (specific_shares + shared_counts / shared_counts.sum())
    ).tolist()

    def smooth(
        count: Column | float, pooled: Column | float, index: int
    ) -> Column | float:
        return (
            count
            - discount * count / pooled
            + discount_mass[index] * pooled / sum(class_totals)
        ) / class_totals[index]

    prob_per_continuation = [
        float(smooth(count, shared_counts.sum(), i) / shared_counts.sum())
        for i, count in enumerate(shared_counts)
    ]
    probs = [
        F.when(is_class_specific, smooth(F.col(name), _pooled_count(), i)).otherwise(
            _pooled_count() * prob_per_continuation[i]
        )
        for i, name in enumerate(CLASSES)
    ]
    return (
        vocabulary.select("word", F.array(*probs).alias("chance")),
        (shared_counts.sum() - shared_in_vocab) * prob_per_continuation,
    )


def _discount_bigrams(
    selected_ngrams: DataFrame, bigram_counts: DataFrame, discount: float
) -> DataFrame:
    """Compute each selected bigram's probability (``chance``): its discounted count over its history's total count."""
    history_totals = bigram_counts.groupBy(_bigram_history().alias("history")).agg(
        F.array(*map(F.sum, CLASSES)).alias("followers")
    )
    probs = [
        F.greatest(F.col(name) - discount, F.lit(0.0))
        / F.greatest(F.col("followers")[i], F.lit(1))
        for i, name in enumerate(CLASSES)
    ]
    bigrams = salted_join(
        selected_ngrams.filter(~_is_unigram()).withColumn("history", _bigram_history()),
        history_totals,
        ["history"],
        ["expression"],
    )
    return bigrams.select("expression", F.array(*probs).alias("chance"))


def _element_or_default(array_col: str, index: int, default: float) -> Column:
    return F.coalesce(F.col(array_col)[index], F.lit(float(default)))


def _build_model_entries(lower_order: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Union unigrams and bigrams into one table. A history's backoff weight is 1 minus its total bigram probability."""
    bigram_mass = bigrams.groupBy(_bigram_history().alias("word"))
    bigram_mass = bigram_mass.agg(
        F.array(*(F.sum(F.col("chance")[i]) for i in (0, 1))).alias("spent")
    )
    backoff = F.array(*(1 - _element_or_default("spent", i, 0) for i in (0, 1))).alias(
        "backoff"
    )
    unigrams = lower_order.join(bigram_mass, "word", "left").select(
        F.col("word").alias("expression"), "chance", backoff
    )
    return unigrams.unionByName(bigrams, allowMissingColumns=True)


def estimate_class_models(
    counts: DataFrame,
    path: str,
    discount: float = 0.75,
    min_ratio: float = 2.0,
    max_in_memory: int = MAX_IN_MEMORY,
) -> ClassModels | StoredModels:
    """Estimate both models from the output of ``count_expressions`` and write them to the new directory ``path``.

    Models with at most ``max_in_memory`` entries are loaded into memory, which does not affect scores.
    If either class has no words, the two models are identical.
    """
    bigram_counts = counts.filter(~_is_unigram())
    n_texts, n_ordinary, n_toxic, *continuation_totals = bigram_counts.agg(
        F.sum(F.when(_bigram_history() == TEXT_START, _pooled_count())),
        *map(F.sum, CLASSES),
        *(F.sum(_class_share(name)) for name in CLASSES),
    ).first()
    if not (n_ordinary and n_toxic):
        log.warning("a class has no labelled words, so the texts cannot be told apart")
        empty_keys = np.empty(0, np.int64)
        return ClassModels(
            empty_keys,
            np.ones((1, 2)),
            np.ones((1, 2)),
            empty_keys,
            np.zeros((1, 2)),
            np.eye(2),
        )

    selected_ngrams = materialize(
        _select_discriminative_ngrams(counts, n_toxic / n_ordinary, n_texts, min_ratio)
    )
    lower_order, unseen = _estimate_lower_order(
        materialize(_build_vocabulary(selected_ngrams, bigram_counts)),
        np.array(continuation_totals),
        discount,
    )
    entries = _build_model_entries(
        lower_order,
        materialize(_discount_bigrams(selected_ngrams, bigram_counts, discount)),
    )
    entries.write.parquet(path)
    class_shares = np.array([[n_ordinary], [n_toxic]]) / (n_ordinary + n_toxic)
    blend = np.diag(1 - POOLING_WEIGHTS) + POOLING_WEIGHTS * class_shares
    models = StoredModels(
        counts.sparkSession.read.schema(entries.schema).parquet(path), unseen, blend
    )
    return models.load() if models.entries.count() <= max_in_memory else models


@stored_result
def _score_bigrams(bigrams: DataFrame, models: StoredModels) -> DataFrame:
    """Compute the log-likelihood ``ratio`` (toxic vs. ordinary) of each distinct ``expression`` in ``bigrams``."""
    bigram_probs = models.entries.filter(~_is_unigram()).selectExpr(
        "expression", "chance AS own"
    )
    backoff_weights = models.entries.filter(_is_unigram()).selectExpr(
        "expression AS history", "backoff"
    )
    unigram_probs = models.entries.filter(_is_unigram()).selectExpr(
        "expression AS word", "chance"
    )
    joined = bigrams.join(bigram_probs, "expression", "left").withColumns(
        {"history": _bigram_history(), "word": _last_word()}
    )
    joined = salted_join(
        materialize(joined), backoff_weights, ["history"], ["word"], "left"
    )
    joined = salted_join(
        materialize(joined), unigram_probs, ["word"], ["history"], "left"
    )
    raw_ordinary, raw_toxic = (
        _element_or_default("own", i, 0)
        + _element_or_default("backoff", i, 1)
        * _element_or_default("chance", i, unseen)
        for i, unseen in enumerate(models.unseen)
    )
    ordinary, toxic = (
        raw_ordinary * ordinary_weight + raw_toxic * toxic_weight
        for ordinary_weight, toxic_weight in models.blend.T.tolist()
    )
    return joined.select("expression", F.log(toxic / ordinary).alias("ratio"))


@stored_result
def _score_texts(indexed_docs: DataFrame, models: StoredModels) -> DataFrame:
    """Compute the maximum passage ``ratio`` for each ``row_no`` whose text has at least one token."""

    @F.arrow_udf("double")
    def max_passage_ratio(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(_max_passage_ratios(*flatten_lists(ratios)))
            for ratios in split_batches(batches)
        )

    distinct_bigrams = F.array_distinct(evaluate_once(token_ids("row.text"), _bigrams))
    doc_bigrams = materialize(
        indexed_docs.select(
            "row_no", F.posexplode(distinct_bigrams).alias("at", "expression")
        )
    )
    scored = salted_join(
        doc_bigrams,
        _score_bigrams(doc_bigrams.select("expression").distinct(), models),
        ["expression"],
        ["row_no"],
    )
    doc_ratios = scored.groupBy("row_no").agg(
        F.sort_array(F.collect_list(F.struct("at", "ratio"))).alias("in_order")
    )
    return doc_ratios.select(
        "row_no", max_passage_ratio("in_order.ratio").alias("ratio")
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, **options) -> ToxicityModel:
    """Fit a model on all ``docs`` that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or ordinary (0).

    ``options`` are passed to ``estimate_class_models``. The calibration is fitted on a histogram of the ratios of
    all labelled texts. One empty ordinary text is always added, so nothing is classified as toxic without labels.
    """
    path = f"{create_scratch_dir(docs.sparkSession, 'model')}/entries"
    with tidying_up(docs.sparkSession):
        texts = get_labelled_texts(docs, labels)
        class_models = estimate_class_models(count_expressions(texts), path, **options)
        ratios = class_models.with_ratios(texts).select(
            F.round("ratio", 3).alias("ratio"), "row.label"
        )
        histogram = sorted(ratios.groupBy("ratio", "label").count().collect())
    return ToxicityModel(
        class_models, fit_platt_scaler(*np.array([(0.0, 0, 1), *histogram]).T)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a row's full ``text`` is toxic.

    Text that is null or has no tokens is equally likely under both models. Duplicate rows are each scored.
    In-memory models need no shuffle.
    """
    score = model.calibration.column(F.col("ratio"))
    return model.classes.with_ratios(docs.drop("score")).select(
        "row.*", score.alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return (
        model.classes.with_ratios(docs)
        .filter(model.calibration.column(F.col("ratio")) < threshold)
        .select("row.*")
    )
