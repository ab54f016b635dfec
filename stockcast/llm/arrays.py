"""NumPy and Arrow steps for the code that runs inside tasks.

A batch of lists is handled as one flat array of values beside the lists' lengths.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VALUES_PER_SLICE = 500_000


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes add up to less than ``limit`` plus the size of the run's last row."""
    run = (np.cumsum(sizes) - sizes) // limit
    cuts = [*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def split_batches(
    batches: Iterable[pa.Array], limit: int = VALUES_PER_SLICE
) -> Iterator[pa.Array]:
    """Cut batches of lists or texts into slices of about ``limit`` values or bytes. No row is cut."""
    for batch in batches:
        sizes = (
            pc.list_value_length(batch)
            if pa.types.is_nested(batch.type)
            else pc.binary_length(batch)
        )
        yield from (
            batch[part] for part in slice_by_size(sizes.fill_null(0).to_numpy(), limit)
        )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and each list's length. A null list is empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), list_lengths(lists)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Each list's length; 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def unflatten_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The inverse of ``flat``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each flat value, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_offsets(lengths: np.ndarray) -> np.ndarray:
    """For each list, where its values begin in the flat array."""
    return np.cumsum(lengths) - lengths


def positions_in_list(lengths: np.ndarray) -> np.ndarray:
    """For each flat value, its position within its list."""
    return np.arange(lengths.sum()) - np.repeat(list_offsets(lengths), lengths)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting beats ``np.unique``'s hashing when most values are distinct."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def find_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each key's position in a sorted table, or ``len(table)`` if it is absent."""
    if not len(table):
        return np.zeros(len(keys), np.int64)
    at = np.searchsorted(table, keys)
    return np.where(table.take(at, mode="clip") == keys, at, len(table))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map 64-bit integers one to one onto well-mixed unsigned ones, by the SplitMix64 finaliser."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_token_windows(tokens: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive 64-bit token hashes."""
    count = max(len(tokens) - n + 1, 0)
    hashes = np.full(count, n, np.uint64)
    for offset in range(n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += tokens[offset : offset + count].view(np.uint64)
    return splitmix64(hashes)


def hash_ngrams(
    tokens: np.ndarray, lengths: np.ndarray, orders: Iterable[int]
) -> tuple[np.ndarray, np.ndarray]:
    """The list number and the hash of every n-gram that lies within one list."""
    owner = parent_indices(lengths)
    rows, hashes = [], []
    for n in orders:
        runs = hash_token_windows(tokens, n)
        inside = owner[: len(runs)] == owner[n - 1 :]
        rows.append(owner[: len(runs)][inside])
        hashes.append(runs[inside])
    return np.concatenate(rows), np.concatenate(hashes)


def distinct_row_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a row and a feature number below 2**32, in row order."""
    pairs = sorted_distinct(rows << 32 | features.astype(np.int64))
    return pairs >> 32, pairs & 0xFFFFFFFF
