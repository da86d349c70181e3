"""Bin-pack documents into training sequences, splitting only those longer than one sequence."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.llm.batches import (
    binary_slices,
    sizes_to_offsets,
    map_groups,
    map_texts,
    expand_ranges,
)
from tillhouse.llm.bin_completion import complete_bins
from tillhouse.llm.tables import stores_result, select_texts
from tillhouse.llm.tokens import load_encoder
from tillhouse.scratch import materialize

SEQUENCE_TOKENS = 2048
CHUNKS_PER_POOL = 4096
SEARCH_STEPS_PER_CHUNK = 100


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row, append ``eos_token_id``, and split into chunks of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids`` as
    little-endian 32-bit integers. A null or empty text yields one chunk containing only ``eos_token_id``.
    Each row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    """

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, bounds = load_encoder(tokenizer_file).ids(batch["text"])
        doc_lengths = np.diff(bounds) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
        chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        chunk_lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": chunk_lengths,
            "ids": binary_slices(
                np.insert(token_ids, bounds[1:], eos_token_id),
                sizes_to_offsets(chunk_lengths),
            ),
        }

    return map_texts(
        select_texts(docs),
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


@stores_result
def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    pool_pieces: int = CHUNKS_PER_POOL,
    steps_per_piece: int = SEARCH_STEPS_PER_CHUNK,
) -> DataFrame:
    """Assign each chunk (``length`` from 1 to ``capacity``) a ``sequence_id`` and a contiguous ``offset``.

    A full chunk forms its own sequence and skips the shuffle. The rest are hash-partitioned into pools of
    about ``pool_pieces`` chunks, so each pool matches the corpus's length distribution regardless of sources
    or duplicates. Each pool is packed in one task by bin completion, with a search budget of ``steps_per_piece``.
    The result is never worse than best fit on that pool, and every chunk is assigned regardless of the budget.

    Other columns are passed through, but existing assignments are overwritten. Duplicate rows are separate
    chunks, and chunks of equal length are interchangeable. Empty input returns an empty result.
    """
    unassigned = pieces.drop("sequence_id", "offset")
    indexed = unassigned.select(
        monotonically_increasing_id().alias("number"),
        "length",
        struct("*").alias("piece"),
    )
    indexed = materialize(indexed, "pieces")
    partial_chunks = indexed.filter(col("length") < capacity)
    n_pools = max(1, -(-partial_chunks.count() // pool_pieces))

    def pack_pools(batch: pa.RecordBatch, bounds: np.ndarray) -> dict:
        chunk_ids = batch["number"].to_numpy()
        lengths = batch["length"].to_numpy().tolist()
        sequence_ids, offsets = np.empty((2, batch.num_rows), np.int64)
        for start, stop in zip(bounds, bounds[1:]):
            rows_by_length = defaultdict(list)
            for row in range(start, stop):
                rows_by_length[lengths[row]].append(row)
            for packed_lengths in complete_bins(
                lengths[start:stop], capacity, steps_per_piece * pool_pieces
            ):
                rows = [rows_by_length[length].pop() for length in packed_lengths]
                sequence_ids[rows], offsets[rows] = (
                    chunk_ids[rows[0]],
                    sizes_to_offsets(packed_lengths)[:-1],
                )
        return {"piece": batch["piece"], "sequence_id": sequence_ids, "offset": offsets}

    pooled = partial_chunks.withColumn("pool", pmod(xxhash64("number"), lit(n_pools)))
    schema = f"piece struct<{indexed.schema['piece'].dataType.toDDL()}>, sequence_id long, offset long"
    full_chunks = indexed.filter(col("length") >= capacity).select(
        "piece", "number", lit(0).cast("long")
    )
    packed_chunks = map_groups(pooled, ["pool"], ["number"], pack_pools, schema).union(
        full_chunks
    )
    return packed_chunks.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
            ).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
