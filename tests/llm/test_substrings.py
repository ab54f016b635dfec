"""Test that seed-and-extend deduplication removes the same words as a brute-force sliding-window count."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from stockcast.llm.substrings import find_repeats, remove_repeats
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_substring_dedupe(rows, width):
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text, *_ in rows
    ]
    counts = Counter(
        words[i : i + width]
        for _, words in tokenized
        for i in range(len(words) - width + 1)
    )
    for doc_id, words in tokenized:
        starts = [
            i for i in range(len(words) - width + 1) if counts[words[i : i + width]] > 1
        ]
        removed = {i for start in starts for i in range(start, start + width)}
        yield doc_id, len(words), len(removed), sorted(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


def assert_matches_reference(actual_df, rows, width):
    actual = []
    for row in actual_df.collect():
        assert all(
            prev_span.end < next_span.start
            for prev_span, next_span in pairwise(row.repeats)
        )
        removed = [i for start, end in row.repeats for i in range(start, end)]
        actual.append(
            (
                row.doc_id,
                row.n_words,
                row.n_removed,
                removed,
                (row.text or "").encode().split(),
            )
        )
    assert_same_rows(actual, list(brute_force_substring_dedupe(rows, width)))


@pytest.mark.parametrize("max_partners", [10_000, 120, 0])
def test_matches_reference_when_all_seeds_are_shared(spark, max_partners):
    """With a two-word vocabulary, few matches reach the minimum length, and many occurrences have only one that does."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    rows = [
        (doc_id, make_random_text(doc_id, doc_id * 3, vocabulary=2))
        for doc_id in range(80)
    ]
    assert_matches_reference(
        find_repeats(documents(session, rows), 17, max_partners), rows, 17
    )


@pytest.mark.parametrize("max_partners", [256, 3])
def test_matches_reference_on_injected_duplicates_and_edge_case_rows(
    spark, max_partners
):
    rng = random.Random(4)
    passage = make_random_text(0, 200).split()
    rows = [
        *make_edge_case_rows(),
        (10, "la " * 35),
        (11, "li " * 36),
        (12, f"{make_random_text(12, 40)} between {make_random_text(12, 40)}"),
    ]
    for length in (34, 35, 36):
        rows += [
            (length, f"{side} {make_random_text(length, length)} {side}")
            for side in ("left", "right")
        ]
    for doc_id in range(100, 130):
        start = rng.randrange(150)
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            passage[start : start + rng.randrange(30, 50)]
        )
        rows.append(
            (
                doc_id,
                f"{make_random_text(doc_id, rng.randrange(50))} {excerpt} {make_random_text(doc_id + 100, rng.randrange(50))}",
            )
        )
    assert_matches_reference(
        find_repeats(
            with_conflicting_columns(documents(spark, rows)), max_partners=max_partners
        ),
        rows,
        35,
    )


def test_removal_preserves_schema_and_whitespace_and_drops_emptied_documents(spark):
    shared_text = make_random_text(1, 40)
    rows = [
        (1, f"Title\n\nintro {shared_text} one\ttwo"),
        (2, shared_text),
        (3, "  untouched \n"),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [
        (1, "Title\n\nintro one\ttwo", 20),
        (3, "  untouched \n", 13),
        (4, None, None),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "n_chars"), expected)
