"""Test that BPE encoding and decoding match the tokenizers library exactly."""

import hashlib
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stockcast.llm import bpe, queries
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|",
    "'s",
    "'ll",
    "  ",
    "aa",
    *"' \n\t\xa0\x85\x1caà0!",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


def encode_with_reference(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_encoding_matches_reference_and_round_trips(vocabulary, tokenizer, texts):
    ids = bpe.encode_texts(pa.array(texts), vocabulary)
    assert ids.to_pylist() == encode_with_reference(tokenizer, texts)
    assert bpe.decode_ids(ids, vocabulary).to_pylist() == texts


def test_unicode_character_classes_match_reference(vocabulary, tokenizer):
    characters = [
        chr(codepoint)
        for codepoint in [
            *range(0xD800),
            *range(0xE000, 0x10000),
            *range(0x10000, 0x40000, 7),
        ]
    ]
    texts = [
        "".join(f"{character}'s" for character in characters[start::50])
        for start in range(50)
    ]
    assert bpe.encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == encode_with_reference(tokenizer, texts)


def test_repeated_symbols_merge_left_to_right(vocabulary, tokenizer):
    texts = [
        symbol * n for symbol in ("a", "-", "0", " ", "\n", "ab") for n in range(70)
    ]
    assert bpe.encode_texts(
        pa.array(texts), vocabulary
    ).to_pylist() == encode_with_reference(tokenizer, texts)


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(vocabulary, tokenizer):
    ids = [tokenizer.encode("🙂").ids[:1] + [64], [64, 10**6, 65], []]
    expected = [
        tokenizer.decode(token_ids, skip_special_tokens=False) for token_ids in ids
    ]
    assert bpe.decode_ids(
        pa.array([*ids, None, [None, 64]]), vocabulary
    ).to_pylist() == [*expected, "", "a"]


def test_round_trips_edge_case_rows(spark, vocabulary, tokenizer):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows())).selectExpr(
        "*", "'stale' AS ids"
    )
    rows = bpe.round_trip(docs, vocabulary).collect()
    assert [row.ids for row in rows] == encode_with_reference(
        tokenizer, [row.text for row in rows]
    )
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]
    assert_same_rows(bpe.decode(bpe.encode(docs, vocabulary), vocabulary), rows)


def test_sample_checksums_match_reference(spark, small_dir, tokenizer):
    def build_expected_row(doc_id, text):
        (ids,) = encode_with_reference(tokenizer, [text])
        payloads = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in payloads),
        )

    docs = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.token_round_trip(spark, small_dir),
        [build_expected_row(*doc) for doc in docs],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
