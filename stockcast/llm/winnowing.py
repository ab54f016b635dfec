"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark built-in functions.

Every n-gram of ``gram_size`` tokens is hashed, and the minimum of every ``window_size`` consecutive hashes (the
minimizer) is kept with its position. Two texts that share ``gram_size + window_size - 1`` consecutive tokens are
guaranteed to share a minimizer. Everything is computed per row, so fingerprinting needs no shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.series import evaluate_once
from stockcast.llm.columns import hash_words

GRAM_SIZE = 5
WINDOW_SIZE = 8
# Matches up to 24 characters of a word, or a single character from the East Asian scripts written without spaces.
TOKEN = r"[^\s\x{2E80}-\x{9FFF}]{1,24}|\S"
MAX_POSITION = 2**31 - 1


def _combine_shifted(
    left: Column,
    right: Column,
    offset: int,
    combine: Callable[[Column, Column], Column],
) -> Column:
    """Combine each ``left[i]`` with ``right[i + offset]``, which is null if out of bounds."""
    return F.zip_with(left, F.slice(right, offset + 1, F.size(right)), combine)


def _drop_partial_windows(values: Column, width: int) -> Column:
    """Drop incomplete trailing windows. An array shorter than ``width`` keeps its first partial window."""
    return evaluate_once(
        values,
        lambda windows: F.slice(
            windows, 1, F.greatest(F.size(windows) - width + 1, F.lit(1))
        ),
    )


def _make_hash_combiner(bits: int) -> Callable[[Column, Column], Column]:
    """Return a function that rotates a hash left by ``bits``, one per following token, and XORs in their hash."""

    def combine(head: Column, tail: Column) -> Column:
        rotated = F.shiftleft(head, bits).bitwiseOR(
            F.shiftrightunsigned(head, 64 - bits)
        )
        return rotated.bitwiseXOR(F.coalesce(tail, F.lit(0)))

    return combine


def rolling_hashes(tokens: Column, gram_size: int) -> Column:
    """Compute the cyclic polynomial hash of every ``gram_size`` consecutive token hashes.

    Spark has no array scan function, so each pass doubles the number of tokens covered. The result is the same
    as rolling the hash one token at a time.
    """

    def hash_windows(hashes: Column, width: int) -> Column:
        if width == 1:
            return hashes
        if width % 2:
            return _combine_shifted(
                hash_windows(hashes, width - 1),
                hashes,
                width - 1,
                _make_hash_combiner(1),
            )
        return evaluate_once(
            hash_windows(hashes, width // 2),
            lambda half: _combine_shifted(
                half, half, width // 2, _make_hash_combiner(width // 2)
            ),
        )

    return _drop_partial_windows(
        evaluate_once(tokens, lambda hashes: hash_windows(hashes, gram_size)), gram_size
    )


def _sliding_minimum(values: Column, width: int) -> Column:
    if width == 1:
        return values
    half_minima = _sliding_minimum(values, (width + 1) // 2)
    return evaluate_once(
        half_minima,
        lambda half: _combine_shifted(
            half, half, width // 2, lambda left, right: F.least(left, right)
        ),
    )


def select_minimizers(hashes: Column, window_size: int) -> Column:
    """Select each window's rightmost minimum hash, as a deduplicated array of (``hash``, ``position``) in text order.

    Hashes are ranked by their top 33 bits. The remaining bits hold the inverted position as a tie-breaker.
    """

    def find_minimizers(values: Column) -> Column:
        ranks = F.transform(
            values, lambda value, position: value.bitwiseOR(MAX_POSITION) - position
        )
        min_ranks = F.array_distinct(
            _drop_partial_windows(_sliding_minimum(ranks, window_size), window_size)
        )
        positions = F.transform(
            min_ranks,
            lambda rank: (MAX_POSITION - rank.bitwiseAND(MAX_POSITION)).cast("int"),
        )
        return F.transform(
            positions,
            lambda position: F.struct(
                values[position].alias("hash"), position.alias("position")
            ),
        )

    return evaluate_once(hashes, find_minimizers)


def winnow(
    text: Column | str, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> Column:
    """Compute the text's fingerprint, with zero-based token positions. Case and whitespace type are ignored.

    Null or blank text has an empty fingerprint. Text too short to fill a window has exactly one minimizer.
    """
    if not (1 <= gram_size <= 64 and window_size >= 1):
        raise ValueError("gram must lie between 1 and 64, and window must be positive")
    return select_minimizers(
        rolling_hashes(hash_words(F.lower(text), TOKEN), gram_size), window_size
    )


def fingerprint_documents(
    docs: DataFrame, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Duplicate rows are kept."""
    return docs.withColumn("fingerprint", winnow("text", gram_size, window_size))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hash"], right["hash"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hash"], right["hash"]))
        ),
        F.lit(1.0),
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``hash:position`` pairs, with hashes in hexadecimal."""
    pairs = F.transform(
        fingerprint,
        lambda minimizer: F.concat_ws(
            ":", F.hex(minimizer["hash"]), minimizer["position"]
        ),
    )
    return F.concat_ws(" ", pairs)
