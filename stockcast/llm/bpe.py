"""Byte-level BPE encoding and decoding using a pair occurrence index.

Each task pre-tokenizes its partition into pieces, a few megabytes at a time, and stores the distinct pieces in one
linked list of symbols. An index maps each mergeable pair to all its positions. The active merge with the lowest rank
is applied at all its positions at once, and only the pairs adjacent to a merge are reindexed.
"""

import heapq
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.arrays import (
    VALUES_PER_SLICE,
    unflatten_lists,
    split_batches,
    find_sorted,
    flatten_lists,
    list_lengths,
    parent_indices,
    sorted_distinct,
    list_offsets,
)
from stockcast.llm.columns import null_to_empty
from stockcast.llm.frames import limit_arrow_batch_size

BYTES_PER_INDEX = 10_000_000
SEPARATOR = -1

# The byte-level pre-tokenizer regex, with placeholders for the letter and number character classes.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
# Code points that the regex module counts as letters or numbers, but that are too new for the tokenizers library.
NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
NEWER_CHARACTERS = (
    "["
    + re.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_CODE_POINTS)
    + "]"
)
# Whether a byte can be the last byte of a UTF-8 whitespace character.
IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible bytes keep their code point; the rest are numbered from U+0100."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 32]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. ``pairs`` holds sorted ``left << 32 | right`` keys, and ``ranks`` their merge ranks."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged_by_rank: np.ndarray
    special_ids: dict[str, int]
    token_bytes: pa.Array

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE file in the tokenizers library's JSON format. Other tokenizer types are rejected."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        _validate_tokenizer_spec(spec)
        ids = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        rank_by_pair = {
            ids[left] << 32 | ids[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        special_ids = {
            token["content"]: token["id"] for token in spec.get("added_tokens") or []
        }
        bytes_by_id = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in ids.items()
            if token not in special_ids
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            byte_ids=np.array(
                [ids[character] for character in sorted(alphabet, key=alphabet.get)],
                np.int32,
            ),
            pairs=np.array(sorted(rank_by_pair), np.int64),
            ranks=np.array(
                [rank_by_pair[pair] for pair in sorted(rank_by_pair)], np.int32
            ),
            merged_by_rank=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            special_ids=special_ids,
            token_bytes=pa.array(
                [
                    bytes_by_id.get(token_id, b"")
                    for token_id in range(max(bytes_by_id) + 1)
                ],
                pa.binary(),
            ),
        )


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_tokens = [
        token
        for token in spec.get("added_tokens") or []
        if " " in token["content"]
        or any(map(token.get, ("single_word", "lstrip", "rstrip")))
    ]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    has_unsupported_options = (
        spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, unsupported_options))
    )
    if (
        tokenizer_type != ("BPE", "ByteLevel", True)
        or has_unsupported_options
        or unsupported_tokens
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )


class PairIndex:
    """A doubly linked list of symbols, with separators between pieces and an index of pair positions by merge rank."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, lengths: np.ndarray):
        self.vocabulary = vocabulary
        self.symbols = np.insert(
            vocabulary.byte_ids[data], np.append(0, np.cumsum(lengths)), SEPARATOR
        )
        self.after = np.arange(1, len(self.symbols) + 1, dtype=np.int32)
        self.before = self.after - 2
        # The rank of the pair that currently starts at each position. Index entries with a different rank are stale.
        self.rank_at = np.full(len(self.symbols), -1, np.int32)
        self.absorbed = np.zeros(len(self.symbols), bool)
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, len(self.symbols), VALUES_PER_SLICE):
            self._index(
                start
                + np.flatnonzero(
                    self.symbols[start : start + VALUES_PER_SLICE] != SEPARATOR
                ).astype(np.int32)
            )

    def merge_all(self) -> pa.ListArray:
        """Apply merges in ascending rank order until none remain, and return each piece's token ids."""
        while self.active_ranks:
            rank = heapq.heappop(self.active_ranks)
            positions = np.concatenate(self.occurrences.pop(rank))
            positions = positions[self.rank_at[positions] == rank]
            if len(positions):
                self._merge(np.sort(positions), self.vocabulary.merged_by_rank[rank])
        symbols = self.symbols[~self.absorbed]
        return unflatten_lists(
            symbols[symbols != SEPARATOR],
            np.diff(np.flatnonzero(symbols == SEPARATOR)) - 1,
        )

    def _merge(self, positions: np.ndarray, token_id: int) -> None:
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        if overlaps.any():
            # Pairs overlap in a run of identical symbols, so merge every other one, starting from the left.
            indices = np.arange(len(positions))
            positions = positions[
                (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2
                == 0
            ]
        right = self.after[positions]
        self.symbols[positions] = token_id
        self.absorbed[right] = True
        self.rank_at[right] = -1
        self.after[positions] = self.after[right]
        self.before[self.after[positions]] = positions
        self._index(
            sorted_distinct(np.concatenate([self.before[positions], positions]))
        )

    def _index(self, positions: np.ndarray) -> None:
        self.rank_at[positions] = -1
        pair_indices = find_sorted(
            self.vocabulary.pairs,
            self.symbols[positions].astype(np.int64) << 32
            | self.symbols[self.after[positions]],
        )
        mergeable = pair_indices < len(self.vocabulary.pairs)
        ranks = self.vocabulary.ranks[pair_indices[mergeable]]
        order = np.argsort(ranks)
        positions = positions[mergeable][order]
        ranks = ranks[order]
        self.rank_at[positions] = ranks
        starts = np.flatnonzero(ranks != np.append(-1, ranks[:-1])).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self.occurrences:
                heapq.heappush(self.active_ranks, rank)
            self.occurrences.setdefault(rank, []).append(positions[start:stop])


def _to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte length of each text."""
    joined = pc.binary_join(
        unflatten_lists(texts.cast(pa.binary()), np.array([len(texts)])), b""
    )[0]
    return np.frombuffer(joined.as_buffer(), np.uint8), pc.binary_length(
        texts
    ).to_numpy().astype(np.int64)


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive lists in groups of the given sizes."""
    offsets = np.append(0, np.cumsum(list_lengths(lists)))
    return unflatten_lists(
        lists.flatten(), np.diff(offsets[np.append(0, np.cumsum(group_sizes))])
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that follows a word. Return the chunks and the chunk count per text.

    No piece crosses a chunk boundary, so the pre-tokenizer regex only needs to run once per distinct chunk.
    """
    data, lengths = _to_utf8_bytes(texts)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 32) & ~IS_WHITESPACE_END_BYTE[data[:-1]]
    is_boundary[list_offsets(lengths)] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.diff(
        np.searchsorted(offsets, np.append(0, np.cumsum(lengths)))
    )


def _pretokenize(
    chunks: list[str], special_tokens: list[str]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split chunks into pieces (special tokens and BPE pre-tokens). Return them and the piece count per chunk."""
    all_text = "".join(chunks)
    class_template = (
        r"[\p{%s}--" + NEWER_CHARACTERS + "]"
        if re.search(NEWER_CHARACTERS, all_text)
        else r"\p{%s}"
    )
    split = regex.compile(
        PRETOKENIZE_PATTERN.format(L=class_template % "L", N=class_template % "N"),
        regex.V1,
    ).findall
    present_special = sorted(
        (token for token in special_tokens if token in all_text), key=len, reverse=True
    )
    split_on_special = re.compile(
        f"({'|'.join(map(re.escape, present_special))})"
    ).split

    def split_preserving_special(chunk: str) -> list[str]:
        return [
            piece
            for i, part in enumerate(split_on_special(chunk))
            for piece in ([part] if i % 2 else split(part))
        ]

    chunk_pieces = list(
        map(split_preserving_special if present_special else split, chunks)
    )
    pieces = pa.array(chain.from_iterable(chunk_pieces), pa.string())
    return pieces.dictionary_encode(), np.fromiter(
        map(len, chunk_pieces), np.int64, len(chunk_pieces)
    )


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Encode a batch of non-null texts into token ids."""
    chunks, chunks_per_text = _split_into_chunks(texts)
    special_ids = vocabulary.special_ids
    pieces, pieces_per_chunk = _pretokenize(
        chunks.dictionary.to_numpy(zero_copy_only=False).tolist(), list(special_ids)
    )
    merged = PairIndex(vocabulary, *_to_utf8_bytes(pieces.dictionary)).merge_all()
    special_id_lists = pa.array(
        [[token_id] for token_id in special_ids.values()], merged.type
    )
    piece_ids = pc.coalesce(
        special_id_lists.take(
            pc.index_in(pieces.dictionary, pa.array(list(special_ids), pa.string()))
        ),
        merged,
    )
    chunk_ids = _concat_lists(piece_ids.take(pieces.indices), pieces_per_chunk)
    return _concat_lists(chunk_ids.take(chunks.indices), chunks_per_text)


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode a batch of token id lists. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
    flat_ids, lengths = flatten_lists(ids)
    is_known = (flat_ids >= 0) & (flat_ids < len(vocabulary.token_bytes))
    if not is_known.all():
        flat_ids = flat_ids[is_known].astype(np.int32)
        lengths = np.bincount(parent_indices(lengths)[is_known], minlength=len(ids))
    joined = pc.binary_join(
        unflatten_lists(vocabulary.token_bytes.take(flat_ids), lengths), b""
    )
    return pa.array(
        [data.decode(errors="replace") for data in joined.to_pylist()], pa.string()
    )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``ids`` column with the token ids of each row's full ``text``.

    Null text is treated as empty and yields no tokens. Special tokens in the text are recognised, but none are added.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            encode_texts(texts, vocabulary)
            for texts in split_batches(batches, BYTES_PER_INDEX)
        )

    return limit_arrow_batch_size(docs).withColumn(
        "ids", encode_udf(F.make_valid_utf8(null_to_empty("text")))
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of each row's ``ids``. Null decodes to an empty string."""

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (decode_ids(ids, vocabulary) for ids in split_batches(batches))

    return limit_arrow_batch_size(df).withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single pass, using one Python worker instead of two."""

    @F.arrow_udf("ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoded = (
            encode_texts(texts, vocabulary)
            for texts in split_batches(batches, BYTES_PER_INDEX)
        )
        for ids in split_batches(encoded):
            yield pa.StructArray.from_arrays(
                [ids, decode_ids(ids, vocabulary)], ["ids", "decoded"]
            )

    result = round_trip_udf(F.make_valid_utf8(null_to_empty("text")))
    return limit_arrow_batch_size(docs).withColumns(
        {"ids": result["ids"], "decoded": result["decoded"]}
    )
