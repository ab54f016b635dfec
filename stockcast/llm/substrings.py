"""Exact substring deduplication: remove long repeated passages using seed-and-extend matching.

Winnowing selects a short seed in every window of ``min_words`` words, based only on the window's contents, so identical
windows select the same seed. Occurrences are grouped by seed, each match is extended word by word in both directions,
and matches of at least ``min_words`` are merged into maximal repeats. Most text has no shared seed and costs only about
one hash per twelve words.

Hot seeds (those with very many occurrences) skip pairwise extension. Each occurrence is expanded into all the windows
that selected it, and Spark counts those windows. This finds the same repeats without loading all of a hot seed's
occurrences into one task.
"""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.arrays import (
    VALUES_PER_SLICE,
    unflatten_lists,
    split_batches,
    list_lengths,
    parent_indices,
    positions_in_list,
    hash_token_windows,
    slice_by_size,
    list_offsets,
)
from stockcast.llm.columns import WORD_WITH_WHITESPACE, document_key, null_to_empty
from stockcast.llm.frames import (
    salted_join,
    stored_result,
    unpack_rows,
    with_group_size,
)
from stockcast.sources.scratch import materialize

MIN_WORDS = 35
MAX_PARTNERS = 256
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def _as_int32(**fields: np.ndarray) -> dict[str, np.ndarray]:
    return {name: values.astype(np.int32) for name, values in fields.items()}


def select_anchors(texts: list[bytes], min_words: int, seed_words: int) -> pa.ListArray:
    """Select each text's anchors by winnowing. Each window selects its minimum seed hash, the rightmost on ties.

    An anchor holds the ``seed`` hash, its word position ``at``, and the word range ``start`` to ``end`` covered by
    the windows that selected it.
    """
    tokens = [
        np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    lengths = np.array([len(text_tokens) for text_tokens in tokens])
    seeds = hash_token_windows(np.concatenate(tokens), seed_words)
    ranks = (seeds | LOW_32_BITS_MASK) - np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while step := min(width, min_words - seed_words + 1 - width):
        ranks = np.minimum(ranks[:-step], ranks[step:])
        width = width + step

    n_windows = np.maximum(lengths - min_words + 1, 0)
    text_idx = parent_indices(n_windows)
    window_start = positions_in_list(n_windows)
    text_start = list_offsets(lengths)[text_idx]
    seed_idx = (
        LOW_32_BITS_MASK - (ranks[text_start + window_start] & LOW_32_BITS_MASK)
    ).astype(np.int64)
    first = np.flatnonzero(np.diff(seed_idx, prepend=-1))
    last = np.flatnonzero(np.diff(seed_idx, append=-1))
    positions = _as_int32(
        start=window_start[first],
        at=seed_idx[first] - text_start[first],
        end=window_start[last] + min_words,
    )
    anchors = pa.record_batch(
        {"seed": seeds[seed_idx[first]].view(np.int64), **positions}
    ).to_struct_array()
    return unflatten_lists(anchors, np.bincount(text_idx[first], minlength=len(texts)))


@stored_result
def _find_shared_anchors(
    texts: DataFrame, min_words: int, seed_words: int, max_partners: int
) -> DataFrame:
    """Return each document's ``anchors`` whose seed occurs more than once in the corpus, in text order."""

    @F.arrow_udf("array<struct<seed:long,start:int,at:int,end:int>>")
    def extract_anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            select_anchors(batch.to_pylist(), min_words, seed_words)
            for batch in split_batches(batches)
        )

    anchors = materialize(texts.select("key", F.inline(extract_anchors("data"))))
    shared_anchors = with_group_size(anchors, ["seed"], ["key"]).filter(
        "group_size > 1"
    )
    anchor = F.struct(
        "start",
        "at",
        "end",
        "seed",
        (F.col("group_size") > max_partners + 1).alias("crowded"),
    )
    return shared_anchors.groupBy("key").agg(
        F.sort_array(F.collect_set(anchor)).alias("anchors")
    )


@stored_result
def _extract_occurrences(
    texts: DataFrame, shared_anchors: DataFrame, min_words: int
) -> DataFrame:
    """Return one row per shared anchor with its ``context``: the words from ``start`` to ``end``, joined by spaces."""

    @F.arrow_udf("array<binary>")
    def extract_contexts(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        def slice_words(text: bytes, starts: list[int], ends: list[int]) -> list[bytes]:
            tokens = text.split()
            return [b" ".join(tokens[start:end]) for start, end in zip(starts, ends)]

        for columns in batches:
            for chunk in slice_by_size(
                min_words * list_lengths(columns[1]), VALUES_PER_SLICE
            ):
                yield pa.array(
                    map(
                        slice_words, *(column[chunk].to_pylist() for column in columns)
                    ),
                    pa.list_(pa.binary()),
                )

    contexts = extract_contexts("data", "anchors.start", "anchors.end").alias("context")
    occurrences = texts.join(shared_anchors, "key").select(
        "key", F.inline(F.arrays_zip("anchors", contexts))
    )
    return occurrences.select("key", "anchors.*", "context")


def _rebatch_by_seed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by seed so that all occurrences of a seed are in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        seeds = rows["seed"].to_numpy()
        split_idx = int(np.searchsorted(seeds, seeds[-1]))
        buffered = [rows[split_idx:]]
        if split_idx:
            yield rows[:split_idx]
    yield from buffered


def _flanking_tokens(
    tokens: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, direction: int
) -> np.ndarray:
    """Return the tokens on one side of each seed, nearest first, padded with a sentinel unique to each row."""
    steps = np.arange(lengths.max() + 1)
    flanks = tokens.take(offsets[:, None] + direction * steps, mode="clip")
    return np.where(
        steps < lengths[:, None],
        flanks,
        -1 - np.arange(len(lengths), dtype=np.int32)[:, None],
    )


def extend_matches(
    rows: pa.RecordBatch, min_words: int, seed_words: int
) -> pa.RecordBatch:
    """Extend seed matches and return, per occurrence, the span covered by its matches of at least ``min_words``.

    Every match contains the seed, so their union is one contiguous span. Pairs whose contexts are both already fully
    covered are skipped, so exact duplicates cost one comparison each.
    """
    seeds, start, seed_pos = (rows[name].to_numpy() for name in ("seed", "start", "at"))
    contexts = pc.split_pattern(rows["context"], " ")
    tokens = contexts.flatten().dictionary_encode().indices.to_numpy()
    lengths = list_lengths(contexts)
    offsets = list_offsets(lengths) + seed_pos - start
    n_left = seed_pos - start
    # The right flank starts with the seed itself, so a seed hash collision cannot produce a match.
    flanks = _flanking_tokens(tokens, offsets - 1, n_left, -1), _flanking_tokens(
        tokens, offsets, lengths - n_left, 1
    )

    extents = np.zeros((2, len(rows)), np.int64)
    n_following = np.searchsorted(seeds, seeds, side="right") - np.arange(len(rows)) - 1
    for distance in range(1, n_following.max() + 1):
        has_uncovered = extents.sum(axis=0) < lengths
        indices = np.flatnonzero(n_following >= distance)
        indices = indices[has_uncovered[indices] | has_uncovered[indices + distance]]
        match_lengths = np.array(
            [
                (flank[indices] == flank[indices + distance]).argmin(axis=1)
                for flank in flanks
            ]
        )
        is_repeat = (match_lengths.sum(axis=0) >= min_words) & (
            match_lengths[1] >= seed_words
        )
        for matched_indices in (indices[is_repeat], indices[is_repeat] + distance):
            extents[:, matched_indices] = np.maximum(
                extents[:, matched_indices], match_lengths[:, is_repeat]
            )
    spans = pa.record_batch(
        {
            "key": rows["key"],
            **_as_int32(start=seed_pos - extents[0], end=seed_pos + extents[1]),
        }
    )
    return spans.filter(extents.any(axis=0))


def _extend_seed_spans(
    occurrences: DataFrame, min_words: int, seed_words: int
) -> DataFrame:
    def extend_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            extend_matches(rows, min_words, seed_words)
            for rows in _rebatch_by_seed(batches)
        )

    by_seed = occurrences.select("seed", "key", "start", "at", "context").repartition(
        "seed"
    )
    return by_seed.sortWithinPartitions("seed").mapInArrow(
        extend_partition, occurrences.select("key", "start", "end").schema
    )


@stored_result
def _find_hot_seed_spans(occurrences: DataFrame, min_words: int) -> DataFrame:
    """Find repeated spans around hot seeds. Duplicate contexts match in full and are exploded into windows only once.

    Passages are treated as equal if both their seed hash and their content hash match.
    """
    hashed = occurrences.withColumn("wording", F.xxhash64("context"))
    first_occurrence = F.min(F.struct("key", "start", "context")).alias("first")
    contexts = materialize(
        hashed.groupBy("seed", "wording").agg(
            F.count("*").alias("n_copies"), first_occurrence
        )
    )
    duplicates = salted_join(
        hashed, contexts.filter("n_copies > 1"), ["seed", "wording"], ["key"]
    )
    windows = materialize(
        contexts.withColumn(
            "tokens", F.split(F.col("first.context").cast("string"), " ")
        )
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.size("tokens") - min_words))
        )
        .withColumn(
            "window", F.xxhash64(F.slice("tokens", F.col("shift") + 1, min_words))
        )
        .select(
            "seed",
            "window",
            "first.key",
            (F.col("first.start") + F.col("shift")).alias("start"),
        )
    )
    repeated_windows = with_group_size(windows, ["seed", "window"], ["key"]).filter(
        "group_size > 1"
    )
    return duplicates.select("key", "start", "end").union(
        repeated_windows.select("key", "start", F.col("start") + min_words)
    )


@stored_result
def _find_repeated_spans(
    docs: DataFrame, min_words: int, max_partners: int
) -> DataFrame:
    """Return the repeated word ``spans``, which may overlap, for each document ``key`` that has any."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    # Longer seeds match by chance less often, but leave fewer candidates per window and so produce more anchors.
    seed_words = (min_words + 2) // 3
    texts = docs.select(
        document_key(), null_to_empty("text").cast("binary").alias("data")
    )
    occurrences = _extract_occurrences(
        texts,
        _find_shared_anchors(texts, min_words, seed_words, max_partners),
        min_words,
    )
    hot_seed_spans = _find_hot_seed_spans(occurrences.filter("crowded"), min_words)
    spans = _extend_seed_spans(
        occurrences.filter("NOT crowded"), min_words, seed_words
    ).union(hot_seed_spans)
    return spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


def _remove_spans(
    text: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    """Merge overlapping or adjacent spans and remove them, preserving the whitespace after each remaining word."""
    if not starts:
        return text, len((text or b"").split()), 0, []
    repeats: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts, ends)):
        if repeats and start <= repeats[-1][1]:
            repeats[-1] = repeats[-1][0], max(end, repeats[-1][1])
        else:
            repeats.append((start, end))
    tokens = re.findall(WORD_WITH_WHITESPACE.encode(), text)
    bounds = [0, *(bound for repeat in repeats for bound in repeat), len(tokens)]
    remaining_text = b"".join(
        b"".join(tokens[start:end]) for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining_text.rstrip(),
        len(tokens),
        sum(end - start for start, end in repeats),
        repeats,
    )


def _with_span_removals(
    docs: DataFrame, min_words: int, max_partners: int
) -> DataFrame:
    """Return each input ``row`` with a ``cut`` struct holding its remaining text, word counts and removed spans."""
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    result_type = pa.struct(
        {
            "text": pa.binary(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "repeats": pa.list_(span_type),
        }
    )

    @F.arrow_udf(
        "text binary, n_words long, n_removed long, repeats array<struct<start:int,end:int>>"
    )
    def apply_removals(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return (
            pa.array(
                map(_remove_spans, *(column.to_pylist() for column in columns)),
                result_type,
            )
            for columns in batches
        )

    rows = docs.select(document_key(), F.struct("*").alias("row"))
    joined = rows.join(
        _find_repeated_spans(docs, min_words, max_partners), "key", "left"
    )
    return joined.select(
        "row",
        apply_removals(
            F.col("row.text").cast("binary"), "spans.start", "spans.end"
        ).alias("cut"),
    )


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, max_partners: int = MAX_PARTNERS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and the remaining ``text`` for each row of ``docs``.

    A word is removed if it is part of a run of ``min_words`` words that also occurs elsewhere, in the same document
    or another. Every occurrence is removed, including the first. ``repeats`` lists the maximal removed spans as
    zero-based, end-exclusive word offsets. ``max_partners`` sets the hot seed threshold and does not affect the result.

    Null texts and texts without repeats are returned unchanged. Duplicate rows count as repeats of each other, ids
    may be null or non-unique, and other columns are ignored.
    """
    removals = _with_span_removals(
        docs.select("doc_id", "text"), min_words, max_partners
    )
    remaining_text = F.col("cut.text").cast("string").alias("text")
    return removals.select(
        "row.doc_id", "cut.n_words", "cut.n_removed", "cut.repeats", remaining_text
    )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, max_partners: int = MAX_PARTNERS
) -> DataFrame:
    """Remove the passages identified by ``find_repeats`` from ``docs``, dropping documents that lose every word."""
    removals = _with_span_removals(docs, min_words, max_partners)
    # A DataFrame filter on ``cut`` would make Spark evaluate the UDF twice.
    retained = F.filter(
        F.array("cut"), lambda x: (x["n_removed"] < x["n_words"]) | (x["n_words"] == 0)
    )
    return unpack_rows(
        removals.select("row", F.explode(retained).alias("cut")),
        F.col("cut.text").cast("string"),
    )
