"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each non-isolated node in a (``node``, ``neighbour``) edge list.

    Each iteration maps every node to the lowest-hashing node among itself and its neighbours, then contracts
    the graph to the edges between those representatives. This removes a constant fraction of the nodes on
    average, so even a long chain converges in O(log n) iterations, each cheaper than the last.
    """
    edges = materialize(_to_undirected(edges), "edges")
    contractions = []
    for seed in count():
        if edges.isEmpty():
            break
        contractions.append(
            materialize(_select_representatives(edges, seed), "representatives")
        )
        edges = materialize(_contract_edges(edges, contractions[-1]), "edges")

    # Propagate labels from the final, smallest graph back to the original.
    components = edges.select("node", col("neighbour").alias("component")).limit(0)
    for contraction in reversed(contractions):
        representative_labels = components.withColumnRenamed("node", "representative")
        components = lookup_join(
            contraction, representative_labels, ["representative"], "left"
        ).select("node", coalesce("component", "representative").alias("component"))
    return components


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = ("node", "neighbour")
    non_loops = edges.filter(col("node") != col("neighbour"))
    return non_loops.select(
        least(*endpoints).alias("node"), greatest(*endpoints).alias("neighbour")
    ).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    hashed = [
        struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("id"))
        for name in edges.columns
    ]
    candidates = edges.select(
        explode(array("node", "neighbour")).alias("node"),
        least(*hashed).alias("lowest"),
    )
    return candidates.groupBy("node").agg(F.min("lowest")["id"].alias("representative"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    # Each pass maps one endpoint to its representative and swaps the endpoints.
    for _ in range(2):
        edges = lookup_join(edges, representatives, ["node"]).select(
            col("neighbour").alias("node"), col("representative").alias("neighbour")
        )
    return _to_undirected(edges)
