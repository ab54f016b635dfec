"""Test that the k-NN index matches brute-force search exactly and uses its bounds to prune segments."""

import math
from dataclasses import replace
from unittest import mock

import numpy as np

from stockcast.llm import nearest
from stockcast.session import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows


def make_vectors(spark, rows, element_type="long"):
    return create_literal_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def brute_force_knn(queries, rows, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        neighbors = sorted(scores, key=lambda candidate: (-candidate[0], candidate[1]))[
            :k
        ]
        expected += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        ]
    return expected


def test_top_k_handles_ties_varying_norms_and_skew(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, (600, 4)) * rng.integers(1, 4, (600, 1))
    points[::3], points[14] = [5, 5, -5, 5], 0
    rows = list(enumerate(points.tolist()))
    index = nearest.build_index(make_vectors(spark, rows), n_pivots=6, segment_rows=32)
    assert (
        max(
            row["count"]
            for row in index.entries.groupBy("pivot", "segment").count().collect()
        )
        == 32
    )
    assert_same_rows(
        nearest.top_k(make_vectors(spark, rows[::7]), index, 5),
        brute_force_knn(rows[::7], rows, 5),
    )


def test_prunes_most_segments_for_clustered_vectors(spark):
    rng = np.random.default_rng(2)
    points = np.eye(8)[rng.integers(0, 8, 800)] + rng.normal(0, 0.02, (800, 8))
    rows = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    index = nearest.build_index(
        make_vectors(spark, rows, "double"), n_pivots=32, segment_rows=50
    )
    probe_counts = []
    original_search = nearest._searched

    def search_spy(probes, *args):
        probe_counts.append(probes.count())
        return original_search(probes, *args)

    with mock.patch.object(nearest, "_searched", search_spy):
        neighbors_df = nearest.top_k(
            make_vectors(spark, rows[::20], "double"), index, 3
        )
    assert_same_rows(neighbors_df, brute_force_knn(rows[::20], rows, 3))
    assert sum(probe_counts) < len(rows[::20]) * index.segments.count() / 3


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, -1.0, 4.0]),
        (3, [-1.0, -1.0, 4.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = with_conflicting_columns(
        make_vectors(spark, valid_rows + invalid_rows, "double")
    )
    assert_same_rows(
        nearest.top_k(df, nearest.build_index(df), 5),
        brute_force_knn(valid_rows[:3], valid_rows, 5),
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 0]), (4, [])]
    neighbors_df = nearest.top_k(
        make_vectors(spark, rows),
        nearest.build_index(make_vectors(spark, rows), segment_rows=2),
        2,
    )
    assert_same_rows(neighbors_df, brute_force_knn(rows, rows, 2))


def test_finds_neighbors_when_nearest_pivot_has_no_vectors(spark):
    rows = [(1, [4, 0]), (2, [0, 4]), (3, [3, 2])]
    query = (9, [1, 1])
    index = nearest.build_index(make_vectors(spark, rows), n_pivots=3)
    space = replace(index.space, pivots=np.vstack([index.space.pivots, [1, 1, 0]]))
    neighbors_df = nearest.top_k(
        make_vectors(spark, [query]), replace(index, space=space), 2
    )
    assert_same_rows(neighbors_df, brute_force_knn([query], rows, 2))
