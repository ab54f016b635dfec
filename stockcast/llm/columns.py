"""Column expressions shared by several corpus operators."""

import json
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Spark's regular expressions, whitespace is the space and the control characters from tab to carriage return.
WORD = r"\S+"
WORD_WITH_WHITESPACE = r"\S+\s*"
LETTERS_OR_DIGITS = r"[\p{L}\p{M}\p{N}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str, pattern: str = WORD) -> Column:
    """Split text into words, preserving their order. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def hash_words(text: Column | str, pattern: str = WORD) -> Column:
    """Return a 64-bit hash of each word in the text."""
    return F.transform(split_words(text, pattern), lambda word: F.xxhash64(word))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(*extra_cols: str) -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or reused. Only duplicate rows share a key."""
    return F.struct("doc_id", F.xxhash64("text", *extra_cols).alias("content")).alias(
        "key"
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values that a double cannot represent."""
    return F.call_function("div", dividend, F.lit(divisor))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, passing it to Spark as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
