"""Near-duplicate detection with SimHash (Charikar, 2002), linking documents by fingerprint Hamming distance.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs only one entry.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.arrays import VALUES_PER_SLICE, split_batches
from stockcast.llm.columns import document_key, null_to_empty
from stockcast.llm.components import connected_components
from stockcast.llm.covering import hamming_links
from stockcast.llm.frames import pack_rows, salted_join, stored_result
from stockcast.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    # On bytes, lower() and split() only handle ASCII, which is intentional here.
    tokens = text.lower().split()
    shingles = zip(
        *(tokens[offset:] for offset in range(min(shingle_words, len(tokens))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), VALUES_PER_SLICE):
        bits = np.unpackbits(hashes[start : start + VALUES_PER_SLICE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint: the bits set in over half of the word shingles' XXH64 hashes, repeats included.

    ASCII letters are lowercased. A text with too few words forms one shingle, and a null or blank text hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            yield pa.array(
                [
                    _compute_fingerprint(data, shingle_words)
                    for data in texts.to_pylist()
                ],
                pa.int64(),
            )

    return compute_fingerprints(null_to_empty(text).cast("binary"))


@stored_result
def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    return docs.select(
        document_key(), simhash("text", shingle_words).alias("fingerprint")
    )


@stored_result
def _cluster_fingerprints(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``component`` and ``first`` document (null ids sort last)."""
    first_doc = F.min(F.struct(F.col("key.doc_id").isNull(), "key")).alias("first")
    distinct = materialize(fingerprinted.groupBy("fingerprint").agg(first_doc))
    components = connected_components(
        hamming_links(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    joined = distinct.join(components, "fingerprint", "left")
    return joined.withColumn("component", F.coalesce("component", "fingerprint"))


def _select_representatives(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("component").agg(F.min("first")["key"].alias("key"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Fingerprints that differ in at most ``max_distance`` bits are linked. ``component_id`` is the smallest id in the
    connected component, and is null only if all its ids are null. Null and blank texts count as duplicates of each
    other, duplicate input rows each produce an output row, and other columns are ignored.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    clustered = _cluster_fingerprints(fingerprinted, max_distance)
    component_ids = _select_representatives(clustered).select(
        "component", F.col("key.doc_id").alias("component_id")
    )
    lookup = salted_join(clustered, component_ids, ["component"], ["fingerprint"])
    return salted_join(fingerprinted, lookup, ["fingerprint"], ["key"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with its columns unchanged.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by a hash of the text.
    """
    representatives = _select_representatives(
        _cluster_fingerprints(_fingerprint_documents(docs, shingle_words), max_distance)
    )
    return pack_rows(docs).join(representatives, "key").select("row.*")
