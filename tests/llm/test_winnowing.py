"""Test that winnowing fingerprints match the reference algorithm and satisfy its detection guarantee."""

import pytest
import xxhash
from pyspark.sql import functions as F

from stockcast.llm.winnowing import (
    GRAM_SIZE,
    WINDOW_SIZE,
    fingerprint_documents,
    jaccard_similarity,
    select_minimizers,
    winnow,
)
from stockcast.session import create_literal_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def compute_reference_fingerprints(text, gram_size, window_size):
    """Compute rolling n-gram hashes and return the rightmost minimum of each window with its position."""
    tokens = [xxhash.xxh64_intdigest(word, 42) for word in text.encode().split()]
    tokens += [0] * (gram_size - len(tokens))
    rolling_hash, hashes = 0, []
    for i, token in enumerate(tokens):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token
            ^ (rotate_left(tokens[i - gram_size], gram_size) if i >= gram_size else 0)
        )
        hashes.append((rolling_hash + 2**63) % 2**64 - 2**63)
    hashes = hashes[gram_size - 1 :]
    windows = [
        range(start, min(start + window_size, len(hashes)))
        for start in range(max(len(hashes) - window_size + 1, 1))
    ]
    return [
        (hashes[i], i)
        for i in sorted(
            {min(positions, key=lambda i: (hashes[i], -i)) for positions in windows}
        )
    ]


@pytest.mark.parametrize(
    ("gram", "window"), [(GRAM_SIZE, WINDOW_SIZE), (1, 1), (2, 5), (7, 3)]
)
def test_fingerprints_match_reference(spark, gram, window):
    texts = [
        make_random_text(n, n, vocab_size)
        for n in [*range(1, 16), 300]
        for vocab_size in (1, 2, 500)
    ]
    for row in fingerprint_documents(
        documents(spark, enumerate(texts)), gram, window
    ).collect():
        assert list(map(tuple, row.fingerprint)) == compute_reference_fingerprints(
            row.text, gram, window
        )


def test_minimizers_match_winnowing_paper_example(spark):
    hashes = [
        value << 31
        for value in (77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98)
    ]
    minimizers = spark.range(1).select(select_minimizers(F.lit(hashes), 4)).first()[0]
    assert [(value >> 31, pos) for value, pos in minimizers] == [
        (17, 3),
        (17, 6),
        (8, 8),
        (39, 11),
        (17, 15),
    ]


def test_detects_overlap_at_guarantee_threshold_but_not_below_gram_size(spark):
    def make_pair(seed, n_shared):
        return n_shared, *(
            f"{side}{seed} {side} {make_random_text(seed, n_shared)} {side}"
            for side in ("left", "right")
        )

    pairs = [
        make_pair(seed, n_shared)
        for seed in range(60)
        for n_shared in (GRAM_SIZE - 1, GRAM_SIZE + WINDOW_SIZE - 1)
    ]
    df = create_literal_df(spark, pairs, "n_shared int, one string, other string")
    for n_shared, similarity in df.select(
        "n_shared", jaccard_similarity(winnow("one"), winnow(F.upper("other")))
    ).collect():
        assert (similarity > 0) == (n_shared > GRAM_SIZE)


def test_fingerprints_edge_case_rows(spark):
    df = fingerprint_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    rows = df.select(
        "doc_id",
        F.size("fingerprint"),
        jaccard_similarity(df.fingerprint, df.fingerprint),
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        (n_minimizers == 0) == (doc_id in (1, 2, 3)) and similarity == 1
        for doc_id, n_minimizers, similarity in rows
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()
