"""Find connected components of near-duplicates using LSH banding and exact Jaccard verification.

Connected components need only a few of the edges, so all-pairs comparison within a bucket is avoided:

1. Items with identical shingle sets are deduplicated, regardless of how many there are.
2. Each item is compared with one leader from its buckets, the item most likely to be the group's original.
   This connects nearly every group of near-duplicates with one comparison per member.
3. A bucket whose members now share a component is resolved. In other buckets, the members outside the largest
   component are compared with all other members, in tiles of bounded size, so that no edge is missed.

Pairs are screened by sketch first, and texts are compared only if the estimate is near or above the threshold.
A tile receives each sketch or text once, and returns no more edges than it has members.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    balanced_ranges,
    sizes_to_offsets,
    map_groups,
    raw_bytes,
    find_run_offsets,
    segment_sums,
    expand_ranges,
)
from tillhouse.llm.components import label_components, spanning_stars
from tillhouse.llm.words import shingle_sets
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

SKETCH_DTYPE = np.dtype("<u2")
# Approximate number of members per block. Each tile compares two blocks.
BLOCK_SIZE = 256
# A pair is discarded only if its estimate is more than this many standard errors below the threshold.
ESTIMATE_MARGIN = 5.5

_TILE_KEY = ["bucket", "low", "high"]
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Sketches collide if all ``rows`` values match in any of the ``bands`` bands."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, max_miss_rate: float, max_values: int
    ) -> "Banding":
        """Return the most selective banding within ``max_values`` that meets ``max_miss_rate`` at ``similarity``."""
        if similarity >= 1:
            return cls(1, max_values)
        log_miss_rate = math.log(max_miss_rate)
        candidates = (
            cls(math.ceil(log_miss_rate / math.log1p(-(similarity**rows))), rows)
            for rows in count(1)
        )
        feasible = list(
            takewhile(lambda banding: banding.values <= max_values, candidates)
        )
        if not feasible:
            raise ValueError(
                f"{max_values} values are too few for a similarity of {similarity}."
            )
        return feasible[-1]

    @property
    def values(self) -> int:
        """The number of values in a sketch."""
        return self.bands * self.rows

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity collides in no band (a false negative)."""
        return (1 - similarity**self.rows) ** self.bands

    def buckets(self, sketch_col: str) -> Column:
        """Return an array column with the sketch's bucket key for each band."""
        width = self.rows * SKETCH_DTYPE.itemsize
        keys = (
            f"xxhash64({band}, substring({sketch_col}, {band * width + 1}, {width}))"
            for band in range(self.bands)
        )
        return expr(f"array({', '.join(keys)})")


@dataclass(frozen=True)
class SimilarityLinker:
    """Links texts whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ``estimate`` approximates Jaccard similarities from two sketch matrices and their two arrays of set sizes.
    """

    banding: Banding
    estimate: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]
    shingle_words: int
    percent: int
    block_members: int = BLOCK_SIZE

    def components(
        self, items: DataFrame, load_texts: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Replace each item's sketch and digest with ``component``, the smallest ``id`` in its connected component.

        ``items`` is a materialized table with ``id``, a positive ``n_shingles``, and the shingle set's ``digest``
        and ``sketch``. ``load_texts`` returns one row of ``id`` and ``text`` for each of the distinct ids it is given.
        """
        unique_sets = materialize(
            items.groupBy("digest", "n_shingles", "sketch").agg(
                F.min("id").alias("id")
            ),
            "sets",
        )
        members = materialize(self._bucket_members(unique_sets), "members")
        collision_counts = members.groupBy("id").agg(F.sum("size").alias("crowd"))
        candidates = materialize(
            unique_sets.drop("digest").join(collision_counts, "id"), "candidates"
        )
        texts = materialize(load_texts(candidates.select("id")), "texts")

        def find_edges(tiles: DataFrame) -> DataFrame:
            screened = self._screen(
                lookup_join(tiles, candidates.drop("crowd"), ["id"])
            )
            return self._verify(lookup_join(screened, texts, ["id"]))

        labels = label_components(
            find_edges(self._leader_tiles(members, candidates.select("id", "crowd")))
        )
        labels = label_components(
            find_edges(self._open_tiles(members, labels)).union(labels)
        )
        min_ids = labels.groupBy("label").agg(F.min("id").alias("component"))
        components = unique_sets.select("id", "digest").join(
            lookup_join(labels, min_ids, ["label"]), "id", "left"
        )
        components = components.select(
            "digest", coalesce("component", "id").alias("component")
        )
        return lookup_join(items.drop("sketch"), components, ["digest"]).drop("digest")

    def _bucket_members(self, unique_sets: DataFrame) -> DataFrame:
        banded = unique_sets.select(
            "id", posexplode(self.banding.buckets("sketch")).alias("band", "bucket")
        )
        shared_buckets = (
            banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
        )
        # Shared buckets are few and evenly distributed, so use a shuffle hash join to avoid sorting all the bands.
        return lookup_join(banded, shared_buckets.hint("shuffle_hash"), ["bucket"])

    @staticmethod
    def _leader_tiles(members: DataFrame, collision_counts: DataFrame) -> DataFrame:
        """Pair each item with its most frequent leader in a tile. A bucket's leader is its member with the most collisions."""
        rank_key = struct("crowd", "id")
        leaders = (
            members.join(collision_counts, "id")
            .groupBy("bucket")
            .agg(F.max(rank_key).alias("leader"))
        )
        candidate_pairs = lookup_join(members, leaders, ["bucket"]).filter(
            "id != leader.id"
        )
        pairs = candidate_pairs.groupBy("id").agg(
            mode("leader.id", deterministic=True).alias("leader")
        )
        tiles = pairs.select(
            col("id").alias("bucket"), explode(array("id", "leader")).alias("id")
        )
        return tiles.selectExpr(
            "bucket", "0L low", "0L high", "0L block", "0 band", "id", "id label"
        )

    def _open_tiles(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Pair each block outside a bucket's largest component with itself and all later blocks. That component comes last."""
        labelled = members.join(labels, "id", "left").withColumn(
            "label", coalesce("label", "id")
        )
        component_sizes = labelled.groupBy("bucket", "label").count().groupBy("bucket")
        bucket_stats = component_sizes.agg(
            F.max(struct("count", "label")).alias("inside"),
            F.count("*").alias("components"),
        )
        unresolved = lookup_join(
            labelled, bucket_stats.filter("components > 1"), ["bucket"]
        )

        outer_blocks = ceil((col("size") - col("inside.count")) / self.block_members)
        inner_blocks = ceil(col("inside.count") / self.block_members)
        in_largest = col("label") == col("inside.label")
        id_hash = xxhash64("id")
        block = when(in_largest, outer_blocks + pmod(id_hash, inner_blocks)).otherwise(
            pmod(id_hash, outer_blocks)
        )
        paired_block = explode(
            sequence(
                lit(0),
                when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks)
                - 1,
            )
        )
        unresolved = unresolved.select(
            "bucket",
            block.alias("block"),
            paired_block.alias("facing"),
            "band",
            "id",
            "label",
        )
        tile_cols = {
            "low": least("block", "facing"),
            "high": greatest("block", "facing"),
        }
        return unresolved.withColumns(tile_cols).drop("facing")

    def _screen(self, tiles: DataFrame) -> DataFrame:
        """Return the members of pairs that pass sketch screening, each with its later ``partners`` in the tile."""
        threshold = self.percent / 100
        min_estimate = threshold - ESTIMATE_MARGIN * math.sqrt(
            threshold * (1 - threshold) / self.banding.values
        )

        def screen_batch(batch: pa.RecordBatch, tile_offsets: np.ndarray) -> dict:
            ids, labels, bands, sizes = (
                batch[name].to_numpy() for name in ("id", "label", "band", "n_shingles")
            )
            sketches = (
                raw_bytes(batch["sketch"])[0]
                .view(SKETCH_DTYPE)
                .reshape(batch.num_rows, -1)
            )
            starts, counts = _comparison_ranges(batch, tile_offsets)
            left_chunks, right_chunks = [], []
            for start, stop in balanced_ranges(counts, _PAIR_BATCH_SIZE):
                left = np.repeat(np.arange(start, stop), counts[start:stop])
                right = expand_ranges(starts[start:stop], counts[start:stop])
                smaller = np.minimum(sizes[left], sizes[right])
                larger = np.maximum(sizes[left], sizes[right])
                is_candidate = (labels[left] != labels[right]) & (
                    100 * smaller >= self.percent * larger
                )
                left = left[is_candidate]
                right = right[is_candidate]
                is_similar = (
                    self.estimate(
                        sketches[left], sketches[right], sizes[left], sizes[right]
                    )
                    >= min_estimate
                )
                left, right = left[is_similar], right[is_similar]
                # Deduplicate pairs that collide in several bands by keeping only the first band.
                matches = (sketches[left] == sketches[right]).reshape(
                    -1, self.banding.bands, self.banding.rows
                )
                is_first_band = matches.all(axis=2).argmax(axis=1) >= bands[left]
                left_chunks.append(left[is_first_band])
                right_chunks.append(right[is_first_band])
            left = np.concatenate(left_chunks)
            right = np.concatenate(right_chunks)
            paired_rows = np.union1d(left, right)
            partners = pa.ListArray.from_arrays(
                np.append(np.searchsorted(left, paired_rows), len(left)), ids[right]
            )
            return {
                name: batch[name].take(paired_rows) for name in (*_TILE_KEY, "id")
            } | {"partners": partners}

        schema = "bucket long, low long, high long, id long, partners array<long>"
        return map_groups(tiles, _TILE_KEY, ["block"], screen_batch, schema)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Check the exact Jaccard similarity of candidate pairs and return a spanning forest of the verified edges."""

        def verify_batch(batch: pa.RecordBatch, _: np.ndarray) -> dict:
            ids, rows, codes = np.unique(
                batch["id"].to_numpy(), return_index=True, return_inverse=True
            )
            sets = shingle_sets(batch["text"].take(rows), self.shingle_words)
            sizes = np.array(list(map(len, sets)))
            counts = batch["partners"].value_lengths().to_numpy()
            offsets = sizes_to_offsets(counts)
            right = np.searchsorted(ids, batch["partners"].flatten().to_numpy())
            intersection_sizes = np.empty(len(right), np.int64)
            for row in np.flatnonzero(counts):
                shingles, span = sets[codes[row]], slice(offsets[row], offsets[row + 1])
                partner_shingles = np.concatenate(
                    [sets[partner] for partner in right[span]]
                )
                found = (
                    shingles[
                        np.minimum(
                            np.searchsorted(shingles, partner_shingles),
                            len(shingles) - 1,
                        )
                    ]
                    == partner_shingles
                )
                intersection_sizes[span] = segment_sums(
                    found, sizes_to_offsets(sizes[right[span]])
                )
            left = np.repeat(codes, counts)
            is_match = 100 * intersection_sizes >= self.percent * (
                sizes[left] + sizes[right] - intersection_sizes
            )
            nodes, roots = spanning_stars(ids[left[is_match]], ids[right[is_match]])
            return {"id": nodes[nodes != roots], "other": roots[nodes != roots]}

        return map_groups(
            candidates, _TILE_KEY, [], verify_batch, "id long, other long"
        )


def _comparison_ranges(
    tiles: pa.RecordBatch, tile_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each row's comparison range: its tile's later rows, or its tile's later block."""
    bucket, low, high, block = (
        tiles[name].to_numpy() for name in (*_TILE_KEY, "block")
    )
    block_offsets = find_run_offsets(bucket, low, high, block)
    starts = np.where(
        low == high,
        np.arange(1, tiles.num_rows + 1),
        np.repeat(block_offsets[1:], np.diff(block_offsets)),
    )
    return starts, np.repeat(tile_offsets[1:], np.diff(tile_offsets)) - starts
