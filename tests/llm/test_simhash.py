"""Test SimHash fingerprints, covering-code search and connected components against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from stockcast.llm import queries
from stockcast.llm.components import connected_components
from stockcast.llm.covering import flips_by_syndrome, hamming_links
from stockcast.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from stockcast.session import create_literal_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def find_close_pairs(values, max_distance):
    return [
        pair
        for pair in combinations(values, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(edges):
    components = {}
    for edge in edges:
        merged = frozenset(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return components


def test_covering_code_is_perfect():
    assert [len(patterns) for patterns in flips_by_syndrome(1)] == [1] * 32


@pytest.mark.parametrize(
    ("max_distance", "bundle_size"), [(4, 512), (4, 2), (3, 3), (0, 512)]
)
def test_covering_search_components_match_brute_force(spark, max_distance, bundle_size):
    rng = random.Random(max_distance + bundle_size)

    def flip_random_bits(value, positions, n_bits):
        return to_signed_int64(
            value ^ sum(1 << pos for pos in rng.sample(positions, n_bits))
        )

    values = set()
    for n_bits in [1, 2, 3, 4, 5] * 100:
        center, positions = rng.getrandbits(64), rng.choice(
            [range(64), range(64), range(32), range(32, 64)]
        )
        values |= {to_signed_int64(center), flip_random_bits(center, positions, n_bits)}
    cluster_center = rng.getrandbits(64)
    values |= {
        flip_random_bits(cluster_center, [0, 1, 2, *range(31, 64)], rng.randrange(3, 7))
        for _ in range(200)
    }
    fingerprints_df = create_literal_df(
        spark, [(value,) for value in values], "fingerprint long"
    ).coalesce(1)
    edges = hamming_links(fingerprints_df, max_distance, bundle_size).collect()
    assert find_connected_components(edges) == find_connected_components(
        find_close_pairs(values, max_distance)
    )


def test_connected_components_merge_across_tasks(spark):
    rng = random.Random(3)
    path = [(node, node + 1) for node in range(60)]
    star = [(-1, -node) for node in range(2, 60)]
    edges = [*path, *star, *(tuple(rng.sample(range(100, 200), 2)) for _ in range(40))]
    assignments = connected_components(
        create_literal_df(spark, edges, "a long, b long"), links_per_task=40
    ).collect()
    assert find_connected_components(assignments) == find_connected_components(edges)
    assert len(assignments) == len(find_connected_components(edges))
    assert len({component for _, component in assignments}) == len(
        set(find_connected_components(edges).values())
    )


def test_grouping_and_deduplication_match_brute_force(spark):
    rows = make_edge_case_rows()
    for seed in range(10, 20):
        words = make_random_text(seed, 600).split()
        for edit in range(4):
            words[edit * 100] = "Edited"
            rows.append(
                (
                    1000 - 10 * seed - edit,
                    ("\n", " ")[edit % 2].join(words).upper(),
                    "web",
                )
            )
    fingerprints = [fingerprint(text) for _, text, _ in rows]
    components = find_connected_components(find_close_pairs(set(fingerprints), 4))
    groups = [components.get(value, frozenset([value])) for value in fingerprints]
    min_id_by_group = {
        group: min(
            (
                row[0]
                for row, value in zip(rows, fingerprints)
                if value in group and row[0] is not None
            ),
            default=None,
        )
        for group in groups
    }
    assert len(components) > 10

    docs = with_conflicting_columns(documents(spark, rows))
    expected = [
        (row[0], value, min_id_by_group[group])
        for row, value, group in zip(rows, fingerprints, groups)
    ]
    assert_same_rows(find_near_duplicate_groups(docs), expected)
    deduplicated_rows = drop_near_duplicates(docs).collect()
    assert_same_rows(
        [(row.doc_id,) for row in deduplicated_rows],
        [(doc_id,) for doc_id in min_id_by_group.values()],
    )
    assert set(deduplicated_rows) <= set(docs.collect())


def test_sample_near_duplicate_groups_match_brute_force(spark, small_dir):
    fingerprints = {
        row.doc_id: fingerprint(row.text)
        for row in queries.read_table(spark, small_dir, "documents").collect()
    }
    groups = find_connected_components(
        pair
        for pair in combinations(fingerprints, 2)
        if find_close_pairs(map(fingerprints.get, pair), 4)
    )
    expected = [
        (
            doc_id,
            f"{fingerprints[doc_id] % 2**64:016x}",
            min(groups.get(doc_id, [doc_id])),
        )
        for doc_id in fingerprints
    ]
    assert groups
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)
