"""Connected components of a similarity graph, computed per partition and then merged across partitions."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from tillhouse.llm.batches import map_partitions
from tillhouse.llm.words import mix64
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

EDGES_PER_TASK = 500_000


def label_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given (``id``, ``other``) edges, return each vertex ``id`` with its component's representative as ``label``.

    Edges are distributed evenly over partitions of bounded size, and each partition builds a spanning forest.
    A vertex in several trees connects their roots, which form the contracted graph for the next level.
    Roots are chosen with a new seed at each level, so even a long chain shrinks by a constant fraction.
    """
    roots_by_level = []
    for level in count():
        edges = materialize(edges, "links")
        num_partitions = -(-edges.count() // links_per_task)
        forest = materialize(
            _build_spanning_forest(edges.repartition(max(num_partitions, 1)), level),
            "trees",
        )
        if num_partitions <= 1:
            break
        roots_by_level.append(
            materialize(
                forest.groupBy("id").agg(min_by("label", "rank").alias("other")),
                "roots",
            )
        )
        root_edges = lookup_join(forest, roots_by_level[-1], ["id"]).filter(
            "label != other"
        )
        edges = root_edges.select(col("label").alias("id"), "other").distinct()

    labels = forest.drop("rank")
    for roots in reversed(roots_by_level):
        labels = lookup_join(
            roots, labels.withColumnRenamed("id", "other"), ["other"], "left"
        )
        labels = materialize(
            labels.select("id", coalesce("label", "other").alias("label")), "labels"
        )
    return labels


def spanning_stars(
    src_ids: np.ndarray, dst_ids: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vertices and their roots. A root has the lowest seeded rank in its component."""
    endpoints = np.concatenate([src_ids, dst_ids])
    _, first_indices, inverse = np.unique(
        _seeded_ranks(endpoints, seed), return_index=True, return_inverse=True
    )
    roots = np.arange(len(first_indices))
    edges = inverse.reshape(2, -1)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return endpoints[first_indices], endpoints[first_indices[roots]]


def _build_spanning_forest(edges: DataFrame, seed: int) -> DataFrame:
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        if batches := list(batches):
            local_edges = pa.concat_batches(batches)
            ids, roots = spanning_stars(
                local_edges["id"].to_numpy(), local_edges["other"].to_numpy(), seed
            )
            yield {"id": ids, "label": roots, "rank": _seeded_ranks(roots, seed)}

    return map_partitions(edges, label_partition, "id long, label long, rank long")


def _seeded_ranks(ids: np.ndarray, seed: int) -> np.ndarray:
    return mix64(mix64(ids.view(np.uint64)) + np.uint64(seed)).view(np.int64)
