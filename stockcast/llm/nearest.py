"""Exact top-k inner product search with a pivot-distance index (iDistance; Jagadish et al., 2005).

An extra coordinate lifts all vectors to the same norm, which reduces maximum inner product search to nearest neighbor
search. Each vector is keyed by its nearest pivot and its distance to it. By the triangle inequality, a vector within
r of a query has a pivot distance within r of the query's. A search therefore expands one annulus at a time around
the query's pivot distance, and stops when r reaches the distance of its current k-th best candidate.

Each pivot's sorted vectors are split into segments of bounded size. Every query first searches its closest (home)
segment to get a search radius. Then, in blocks with other queries, it probes only the segments within that radius.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from stockcast.llm.arrays import (
    split_batches,
    flatten_lists,
    parent_indices,
    positions_in_list,
)
from stockcast.llm.columns import integer_divide
from stockcast.llm.frames import hash_sample, salted_join, stored_result
from stockcast.operators.ordering import add_rank
from stockcast.sources.scratch import materialize

MAX_PIVOTS = 1024
KMEANS_ITERATIONS = 5
ANNULI_PER_SEGMENT = 16
COMPONENTS_PER_SEGMENT = 2**18
QUERIES_PER_BLOCK = 1024
# Search radii are padded by this fraction of the vector norms, so that rounding error never prunes a tie.
TOLERANCE = 1e-6


def is_valid_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and has only finite components."""
    return F.forall(
        vector,
        lambda value: F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False)),
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dim`` components."""
    values, lengths = flatten_lists(vectors)
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim)
    matrix = np.zeros((len(lengths), max(dim, lengths.max())), values.dtype)
    matrix[parent_indices(lengths), positions_in_list(lengths)] = values
    return matrix[:, :dim]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _lift_to_sphere(vectors: np.ndarray, squared_norm: float) -> np.ndarray:
    """Append a coordinate that raises each vector's squared norm to ``squared_norm``."""
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(squared_norm - _squared_norms(vectors), 0))]
    )


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None]
            + _squared_norms(pivots)
            - 2 * vectors @ pivots.T,
            0,
        )
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in the input dtype. Integers use a faster float64 path when it is exact."""
    if (
        queries.dtype.kind == "i"
        and _squared_norms(queries).max() * _squared_norms(vectors).max() < 2.0**104
    ):
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


def _fit_centroids(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations. Pivot quality affects pruning but not the search results."""
    pivots = sample[:n_pivots].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = _pairwise_distances(sample, pivots).argmin(axis=1)
        for pivot in np.unique(assignments):
            pivots[pivot] = sample[assignments == pivot].mean(axis=0)
    return pivots


@dataclass(frozen=True)
class PivotSpace:
    """The lifted pivots, and the squared norm (``square``) shared by all lifted vectors."""

    pivots: np.ndarray
    square: float

    def rows(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to matrix rows with the index's dimensionality."""
        return _to_matrix(vectors, self.pivots.shape[1] - 1)

    def radii(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the maximum distance from each query at which a lifted vector can still reach the given score."""
        scale = _squared_norms(queries) + self.square
        return np.sqrt(np.maximum(scale - 2.0 * scores, 0)) + TOLERANCE * np.sqrt(scale)


@dataclass(frozen=True)
class PivotIndex:
    """A materialized index that can be reused across searches.

    ``entries`` holds every vector with its ``pivot``, ``segment`` and ``distance``. ``segments`` holds each segment's
    minimum (``inner``) and maximum (``outer``) pivot distance.
    """

    space: PivotSpace
    entries: DataFrame
    segments: DataFrame
    segment_rows: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_integer = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    vector = F.col("embedding").cast("array<long>" if is_integer else "array<double>")
    typed_df = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    return typed_df.filter(F.col("vec_id").isNotNull() & is_valid_vector("vector"))


@stored_result
def _assign_segments(
    vectors: DataFrame, space: PivotSpace, segment_rows: int
) -> DataFrame:
    @F.arrow_udf("pivot int, distance double")
    def find_nearest_pivot(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches):
            distances = _pairwise_distances(
                _lift_to_sphere(space.rows(batch), space.square), space.pivots
            )
            key = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
            yield pa.StructArray.from_arrays(key, ["pivot", "distance"])

    keyed_df = vectors.withColumn("key", find_nearest_pivot("vector")).select(
        "key.*", "vec_id", "vector"
    )
    ranked_df = add_rank(keyed_df, ["distance", "vec_id"], ["pivot"])
    return ranked_df.select(
        *keyed_df.columns,
        integer_divide(F.col("rank_no") - 1, segment_rows).alias("segment"),
    )


def build_index(
    vectors: DataFrame,
    n_pivots: int | None = None,
    sample_size: int = 8192,
    segment_rows: int | None = None,
) -> PivotIndex:
    """Index every row of ``vectors`` (``vec_id``, ``embedding``). Only the pivots are fitted on a sample.

    The sample has at most ``sample_size`` vectors. By default ``n_pivots`` grows with the square root of the row count.
    Rows with a null id, a null vector, or null or non-finite components are dropped. Shorter vectors are
    zero-padded, duplicate rows are indexed separately, and other columns are ignored.
    """
    valid_df = materialize(_filter_valid_vectors(vectors))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    stats = valid_df.agg(
        F.count("*"), F.max(F.size("vector")), F.max(squared_norm)
    ).first()
    n_rows, dim, max_squared_norm = (stat or 0 for stat in stats)
    sample = hash_sample(valid_df, ["vec_id", "vector"], sample_size / max(n_rows, 1))
    sample = (
        sample.select("vector")
        .distinct()
        .orderBy(F.xxhash64("vector"))
        .limit(sample_size)
        .toArrow()
    )
    points = (
        _to_matrix(sample["vector"].combine_chunks(), dim)
        if len(sample)
        else np.zeros((1, dim))
    )
    n_pivots = n_pivots or min(1 + math.isqrt(n_rows) // 8, MAX_PIVOTS)
    space = PivotSpace(
        _fit_centroids(_lift_to_sphere(points, max_squared_norm), n_pivots),
        max_squared_norm,
    )

    segment_rows = segment_rows or math.ceil(COMPONENTS_PER_SEGMENT / max(dim, 64))
    entries = _assign_segments(valid_df, space, segment_rows)
    distance_bounds = F.min("distance").alias("inner"), F.max("distance").alias("outer")
    return PivotIndex(
        space,
        entries,
        materialize(entries.groupBy("pivot", "segment").agg(*distance_bounds)),
        segment_rows,
    )


def _top_k_per_query(
    query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``k`` candidates with their zero-based ranks."""
    order = np.lexsort((ids, -scores, query))
    ranks = positions_in_list(np.bincount(query))
    top_indices = order[ranks < k]
    return query[top_indices], ids[top_indices], scores[top_indices], ranks[ranks < k]


def search_segment(
    space: PivotSpace,
    probes: pa.StructArray,
    entries: pa.StructArray,
    k: int,
    annulus_rows: int,
    exclude_self: bool,
) -> pa.RecordBatch:
    """Search one segment's distance-sorted ``entries``, returning each query's top matches and updated radius."""
    queries = space.rows(probes.field("vector"))
    vectors = space.rows(entries.field("vector"))
    query_ids = probes.field("query").field("query_id").to_numpy()
    ids = entries.field("vec_id").to_numpy()
    query_distances = probes.field("centre").to_numpy()[:, None]
    entry_distances = entries.field("distance").to_numpy()
    radii = probes.field("radius").to_numpy().copy()
    sentinel_score = np.iinfo(np.int64).min if vectors.dtype.kind == "i" else -np.inf

    starts = np.arange(0, len(entries), annulus_rows)
    lower_bounds = np.maximum(
        entry_distances[starts] - query_distances,
        query_distances - np.maximum.reduceat(entry_distances, starts),
    )
    best = np.empty(0, np.int64), ids[:0], np.empty(0, vectors.dtype)
    for annuli in np.argsort(lower_bounds, axis=1).T:
        is_active = lower_bounds[np.arange(len(queries)), annuli] <= radii
        if not is_active.any():
            break
        candidates = [best]
        for annulus in np.unique(annuli[is_active]):
            query_indices = np.flatnonzero(is_active & (annuli == annulus))
            annulus_slice = slice(starts[annulus], starts[annulus] + annulus_rows)
            scores = _inner_products(queries[query_indices], vectors[annulus_slice])
            if exclude_self:
                scores[query_ids[query_indices, None] == ids[annulus_slice]] = (
                    sentinel_score
                )
            kth = max(scores.shape[1] - k, 0)
            rows, columns = np.nonzero(
                (scores >= np.partition(scores, kth)[:, [kth]])
                & (scores > sentinel_score)
            )
            candidates.append(
                (
                    query_indices[rows],
                    ids[annulus_slice][columns],
                    scores[rows, columns],
                )
            )
        *best, ranks = _top_k_per_query(*map(np.concatenate, zip(*candidates)), k)
        filled_queries = best[0][ranks == k - 1]
        radii[filled_queries] = np.minimum(
            radii[filled_queries],
            space.radii(queries[filled_queries], best[2][ranks == k - 1]),
        )
    query, vec_id, score = best
    return pa.record_batch(
        {
            "query": probes.field("query").take(query),
            "vec_id": vec_id,
            "score": score,
            "radius": radii[query],
        }
    )


def _searched(
    probes: DataFrame, index: PivotIndex, n_blocks: int, k: int, exclude_self: bool
) -> DataFrame:
    """Join each segment to the query blocks that probe it, and run ``search_segment`` on each pair."""
    space = index.space
    annulus_rows = math.ceil(index.segment_rows / ANNULI_PER_SEGMENT)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, entries in zip(batch["block"], batch["members"]):
                yield search_segment(
                    space, block.values, entries.values, k, annulus_rows, exclude_self
                )

    join_keys = ["pivot", "segment"]
    query_blocks = probes.groupBy(
        *join_keys, F.pmod(F.xxhash64("query"), F.lit(n_blocks))
    ).agg(
        F.collect_list(F.struct("query", "vector", "centre", "radius")).alias("block")
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("distance", "vec_id", "vector"))
    )
    joined_df = (
        index.entries.groupBy(join_keys)
        .agg(sorted_entries.alias("members"))
        .hint("merge")
        .join(query_blocks, join_keys)
    )
    score_type = index.entries.schema["vector"].dataType.elementType.simpleString()
    output_schema = f"query struct<query_id:long,content:long>, vec_id long, score {score_type}, radius double"
    return joined_df.select("block", "members").mapInArrow(
        search_batches, output_schema
    )


@stored_result
def top_k(
    queries: DataFrame, index: PivotIndex, k: int, exclude_self: bool = True
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` largest inner products.

    Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all. With ``exclude_self``,
    rows with the query's id are skipped. Queries are validated like indexed rows, then deduplicated.
    Integer vectors give exact scores within the 64-bit range.
    """
    space = index.space
    valid_df = _filter_valid_vectors(queries)
    if k < 1 or valid_df.dtypes[1] not in index.entries.dtypes:
        raise ValueError(
            "k must be positive, and queries and index must both hold integers or both fractions"
        )

    @F.arrow_udf("array<double>")
    def compute_pivot_distances(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(
                list(
                    _pairwise_distances(
                        _lift_to_sphere(space.rows(batch), 0), space.pivots
                    )
                )
            )
            for batch in split_batches(batches)
        )

    query_key = F.struct(
        F.col("vec_id").alias("query_id"), F.xxhash64("vector").alias("content")
    ).alias("query")
    keyed_queries = materialize(
        valid_df.distinct().select(
            query_key, "vector", compute_pivot_distances("vector").alias("centres")
        )
    )
    n_blocks = 1 + keyed_queries.count() // QUERIES_PER_BLOCK
    exploded_distances = F.posexplode("centres").alias("pivot", "centre")
    lower_bound = F.greatest(
        F.col("inner") - F.col("centre"), F.col("centre") - F.col("outer")
    )

    pivot_distances = keyed_queries.withColumn("least", F.array_min("centres")).select(
        "query", "least", exploded_distances
    )
    home_segments = salted_join(
        pivot_distances.filter("centre = least"), index.segments, ["pivot"], ["query"]
    ).groupBy("query")
    home_segments = home_segments.agg(
        F.min(F.struct(lower_bound.alias("gap"), "pivot", "segment", "centre")).alias(
            "home"
        )
    )
    # A query whose nearest pivot has no vectors gets no home segment, and continues with an infinite radius.
    keyed_queries = materialize(keyed_queries.join(home_segments, "query", "left"))
    initial_probes = keyed_queries.select(
        "query", "vector", "home.*", F.lit(math.inf).alias("radius")
    )
    initial_matches = materialize(
        _searched(initial_probes, index, n_blocks, k, exclude_self)
    )

    radii = initial_matches.groupBy("query").agg(F.min("radius").alias("radius"))
    queries_with_radius = materialize(
        keyed_queries.join(radii, "query", "left").fillna(math.inf, "radius")
    )
    queries_with_radius = queries_with_radius.select(
        "query", "vector", "home", "radius", exploded_distances
    )
    probes = salted_join(
        queries_with_radius, index.segments, ["pivot"], ["query"]
    ).filter(lower_bound <= F.col("radius"))
    probes = probes.filter("NOT (pivot <=> home.pivot AND segment <=> home.segment)")
    remaining_matches = _searched(probes, index, n_blocks, k, exclude_self)
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = initial_matches.union(remaining_matches).withColumn("rank", rank)
    return ranked_df.filter(F.col("rank") <= k).select(
        "query.query_id", "rank", "vec_id", "score"
    )
