"""Small synthetic corpora for the tests."""

import random

from stockcast.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "salt",
    "size",
    "spans",
    "cut",
    "label",
    "fingerprint",
    "component",
    "a.b",
]


def make_random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, None, (*source, "web")[0], text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return create_literal_df(spark, records, DOCUMENT_SCHEMA).coalesce(2)


def make_labels(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, label int").coalesce(1)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and a duplicate ID."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\x0b\x0c\r", "web"),
        (None, make_random_text(1, 50), "books"),
        (None, make_random_text(2, 50), None),
        *[(4, make_random_text(3, 60), "books")] * 3,
        (4, make_random_text(4, 60), "web"),
        (5, make_random_text(5, 60_000), "web"),
        (6, "x" * 100_000, "books"),
        (7, "Straße ÉCOLE\xa0no-break \x00 \x1c 漢字かな 🙂 İ", "Ünï"),
        (-8, "two words", "web"),
    ]
