"""Link 64-bit fingerprints within a small Hamming distance using anchor-point covering (Afrati et al., 2012).

The anchors are the codewords of the Hamming code of length 31, whose covering radius is 1: every 31-bit word has
exactly one anchor within one bit, its nearest anchor. A fingerprint that probes every anchor within 1 + t bits
therefore finds all fingerprints within t bits at their nearest anchors.

A code over all 64 bits would need hundreds of thousands of probes per fingerprint, or have too few anchors to be
selective, so each half is covered separately. Fingerprints within 4 bits differ by at most 2 in the low half
or at most 1 in the high half, which takes about 172 probes among 2**26 anchors per half and has no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.llm.arrays import (
    VALUES_PER_SLICE,
    flatten_lists,
    list_lengths,
    parent_indices,
    positions_in_list,
    slice_by_size,
    list_offsets,
)
from stockcast.llm.columns import nested_literal
from stockcast.llm.components import find_local_roots
from stockcast.llm.frames import get_shuffle_partitions, stored_result, with_group_size
from stockcast.sources.scratch import materialize

CODE_LENGTH = 31
COVERING_RADIUS = 1


def flips_by_syndrome(max_flips: int) -> list[list[int]]:
    """For each syndrome, list the XOR masks of at most ``max_flips`` bits that map its words to an anchor."""
    masks: list[list[int]] = [[] for _ in range(CODE_LENGTH + 1)]
    for n_flips in range(max_flips + 1):
        for positions in combinations(range(1, CODE_LENGTH + 1), n_flips):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << (pos - 1) for pos in positions)
            )
    return masks


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of the word's set bits, which is 0 for an anchor."""
    parity_masks = [
        sum(1 << (pos - 1) for pos in range(1, CODE_LENGTH + 1) if pos >> bit & 1)
        for bit in range(5)
    ]
    return sum(
        F.bit_count(word.bitwiseAND(mask)) % 2 * 2**bit
        for bit, mask in enumerate(parity_masks)
    )


def _extract_half_word(fingerprint: Column, half: Column) -> Column:
    """Extract the covered bits of one fingerprint half, prefixed with its index to keep the two anchor sets disjoint."""
    bits = F.when(half == 0, fingerprint).otherwise(F.shiftright(fingerprint, 32))
    return bits.bitwiseAND(2**CODE_LENGTH - 1) + half * 2**CODE_LENGTH


def _half_index(word: Column) -> Column:
    return F.shiftright(word, CODE_LENGTH)


def _bucket_fingerprints(fingerprints: DataFrame, bucket_size: int) -> DataFrame:
    """Group fingerprints into buckets by half word, salting oversized groups across ``n_lanes`` buckets."""
    fingerprint = F.col("fingerprint")
    word = F.col("word")
    halves = fingerprints.withColumn(
        "word",
        F.explode(
            F.array(*(_extract_half_word(fingerprint, F.lit(half)) for half in (0, 1)))
        ),
    )
    correction_mask = nested_literal(
        flips_by_syndrome(COVERING_RADIUS), "array<array<long>>"
    )[_syndrome(word)][0]
    return (
        with_group_size(halves, ["word"], ["fingerprint"])
        .withColumn("n_lanes", F.ceil(F.col("group_size") / bucket_size))
        .groupBy(
            "word", "n_lanes", F.pmod(F.xxhash64(fingerprint), "n_lanes").alias("lane")
        )
        .agg(F.sort_array(F.collect_list(fingerprint)).alias("members"))
        .withColumn("anchor", word.bitwiseXOR(correction_mask))
    )


def _find_candidate_pairs(buckets: DataFrame, thresholds: list[int]) -> DataFrame:
    """Return the unique bucket pairs (``residents``, ``visitors``) whose words are within their half's threshold.

    Hot anchors are salted by ``lane`` to spread them across tasks. The word with fewer salt values is the probe side,
    so that a hot word's buckets never all land on the single task of an unsalted anchor.
    """
    word = F.col("word")
    flip_masks = nested_literal(
        [flips_by_syndrome(COVERING_RADIUS + t) for t in thresholds],
        "array<array<array<long>>>",
    )
    hot_anchors = materialize(
        buckets.filter("n_lanes > 1")
        .groupBy("anchor")
        .agg(F.max("n_lanes").alias("open_lanes"))
    )
    probe_side = (
        buckets.repartition(get_shuffle_partitions(buckets))
        .withColumn("flip", F.explode(flip_masks[_half_index(word)][_syndrome(word)]))
        .select(
            word.bitwiseXOR(F.col("flip")).alias("anchor"),
            "n_lanes",
            F.col("members").alias("visitors"),
        )
        .join(hot_anchors, "anchor", "left")
        .fillna(1, "open_lanes")
        .filter("n_lanes <= open_lanes")
        .select(
            "anchor",
            F.explode(F.sequence(F.lit(0), F.col("open_lanes") - 1)).alias("lane"),
            "n_lanes",
            "visitors",
        )
    )
    build_side = buckets.select(
        "anchor",
        "lane",
        F.col("n_lanes").alias("home_lanes"),
        F.col("members").alias("residents"),
    )
    build_min = F.col("residents")[0]
    probe_min = F.col("visitors")[0]
    half = _half_index(F.col("anchor"))
    within_threshold = (
        F.bit_count(
            _extract_half_word(build_min, half).bitwiseXOR(
                _extract_half_word(probe_min, half)
            )
        )
        <= F.lit(thresholds)[half]
    )
    tie_breaker = (probe_min < build_min) | (
        (probe_min == build_min) & (F.size("residents") > 1)
    )
    is_canonical_pair = F.when(
        F.col("n_lanes") == F.col("home_lanes"), tie_breaker
    ).otherwise(F.expr("n_lanes < home_lanes"))
    joined = probe_side.join(build_side.hint("shuffle_hash"), ["anchor", "lane"])
    return joined.filter(within_threshold & is_canonical_pair).select(
        "residents", "visitors"
    )


def _find_spanning_edges(
    candidates: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Compare the fingerprints of candidate bucket pairs on all 64 bits, and return a minimal edge set connecting the matches."""
    (build_values, build_sizes), (probe_values, probe_sizes) = flatten_lists(
        candidates["residents"]
    ), flatten_lists(candidates["visitors"])
    pair_indices = parent_indices(build_sizes)
    left = np.repeat(build_values, probe_sizes[pair_indices])
    right = probe_values[
        np.repeat(list_offsets(probe_sizes)[pair_indices], probe_sizes[pair_indices])
        + positions_in_list(probe_sizes[pair_indices])
    ]
    is_match = (np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance) & (
        left != right
    )
    roots = find_local_roots(left[is_match], right[is_match]).select(["node", "root"])
    return roots.filter(roots["node"].to_numpy() != roots["root"].to_numpy())


@stored_result
def hamming_links(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = 512
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized, with a distinct ``fingerprint`` per row. Each comparison step holds about
    ``bucket_size`` squared pairs, and pairs are never shuffled. The probe count grows steeply from a distance of 6.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                list_lengths(batch["residents"]) * list_lengths(batch["visitors"]),
                VALUES_PER_SLICE,
            ):
                yield _find_spanning_edges(batch[row_slice], max_distance)

    buckets = materialize(
        _bucket_fingerprints(fingerprints.select("fingerprint"), bucket_size)
    )
    thresholds = [max_distance // 2, (max_distance - 1) // 2]
    return _find_candidate_pairs(buckets, thresholds).mapInArrow(
        verify_candidates, "node long, root long"
    )
