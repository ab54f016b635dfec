"""Connected components by iterative graph contraction (based on Łącki, Mirrokni and Włodarczyk, 2018).

Each task computes the components of its local edges. Every node then picks the root with the lowest priority value
across tasks, nodes with the same root are contracted into one, and the process repeats on the smaller graph. Edges
are never grouped by node, so high-degree nodes do not cause skew.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.llm.arrays import splitmix64
from stockcast.llm.frames import salted_join, stored_result
from stockcast.sources.scratch import materialize


def find_local_roots(
    left: np.ndarray, right: np.ndarray, seed: int = 0
) -> pa.RecordBatch:
    """Map each ``node`` in the edges to its component's ``root``, the node with the lowest pseudorandom ``priority``."""
    nodes = np.concatenate([left, right])
    priorities, first_indices, edges = np.unique(
        splitmix64(nodes ^ seed).view(np.int64), return_index=True, return_inverse=True
    )
    nodes = nodes[first_indices]
    edges = edges.reshape(2, len(left))
    parent = np.arange(len(first_indices))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch(
        {"node": nodes, "root": nodes[parent], "priority": priorities[parent]}
    )


def _buffer_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= n_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_roots_by_partition(
    edges: DataFrame, links_per_task: int, seed: int
) -> DataFrame:
    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches, links_per_task):
            yield find_local_roots(table[0].to_numpy(), table[1].to_numpy(), seed)

    repartitioned = edges.repartition(max(math.ceil(edges.count() / links_per_task), 1))
    return repartitioned.mapInArrow(find_roots, "node long, root long, priority long")


@stored_result
def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Return the ``component`` of every ``node`` in ``edges``, which must have two non-null 64-bit integer columns.

    A component's id is an arbitrary one of its nodes. No task holds much more than ``links_per_task`` edges at a time,
    and each iteration leaves at most three quarters of the nodes on average.
    """
    contractions: list[DataFrame] = []
    while True:
        roots = materialize(
            _find_roots_by_partition(
                materialize(edges), links_per_task, seed=len(contractions)
            )
        )
        has_multiple_roots = (F.min("root") != F.max("root")).alias("disputed")
        assignments = materialize(
            roots.groupBy("node").agg(
                F.min_by("root", "priority").alias("component"), has_multiple_roots
            )
        )
        contractions.append(assignments.drop("disputed"))
        if assignments.filter("disputed").isEmpty():
            break
        component_roots = materialize(
            salted_join(roots, contractions[-1], ["node"], ["root"])
            .select("component", "root")
            .distinct()
        )
        relabelled = salted_join(
            component_roots,
            contractions[-1].toDF("root", "other"),
            ["root"],
            ["component"],
        )
        endpoints = F.least("component", "other").alias("low"), F.greatest(
            "component", "other"
        ).alias("high")
        edges = relabelled.filter("component != other").select(*endpoints).distinct()

    components = contractions.pop()
    for contraction in reversed(contractions):
        joined = salted_join(
            contraction,
            components.toDF("component", "later"),
            ["component"],
            ["node"],
            "left",
        )
        components = materialize(
            joined.select("node", F.coalesce("later", "component").alias("component"))
        )
    return components
