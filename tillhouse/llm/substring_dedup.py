"""Substring deduplication: remove passages that already appear in an earlier document.

Candidate paragraph pairs are found with MinHash LSH and verified by exact Jaccard similarity. Each connected
component of paragraphs is kept only in its first document. Exact substring matching then catches what
paragraph matching misses: passages embedded in a longer paragraph or spanning several short ones.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    struct,
)
from xxhash import xxh3_128_digest

from tillhouse.llm.batches import binary_slices, sizes_to_offsets, map_texts
from tillhouse.llm.linking import BLOCK_SIZE, SKETCH_DTYPE, Banding, SimilarityLinker
from tillhouse.llm.tables import (
    materialize_keys,
    split_by_id_validity,
    stores_result,
    select_texts,
)
from tillhouse.llm.words import (
    Words,
    build_coverage_mask,
    hash_ranges,
    mix64,
    hash_windows,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

MIN_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# Probability of missing a paragraph pair exactly at the threshold. Identical paragraphs are never missed.
FALSE_NEGATIVE_RATE = 1e-4
MAX_HASHES = 128

_SPANS_TYPE = "array<struct<start: int, stop: int>>"


@stores_result
def repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_members: int = BLOCK_SIZE,
) -> DataFrame:
    """Find passages to remove, returning ``doc_id``, the word range ``[start, stop)``, ``kind`` and ``first_doc_id``.

    A ``paragraph`` is a line of at least ``min_words`` words whose connected component first appears in a
    document with a smaller id. A ``run`` is a span of at least that many words found verbatim in such a document.
    Passages may overlap. Matching ignores ASCII case and whitespace between words. Duplicates within a single
    document are kept. Rows whose id is null or maps to multiple distinct texts are skipped.
    """
    texts, _ = split_by_id_validity(select_texts(docs))
    banding = Banding.tuned(percent / 100, FALSE_NEGATIVE_RATE, MAX_HASHES)
    linker = SimilarityLinker(
        banding, _estimate_jaccard, shingle_words, percent, block_members
    )
    paragraphs = _repeated_paragraphs(texts, min_words, linker)
    substrings = _find_duplicate_substrings(texts, min_words)
    return paragraphs.withColumn("kind", lit("paragraph")).unionByName(
        substrings.withColumn("kind", lit("run"))
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove ``passages``, returning ``doc_id``, ``text``, ``n_removed_words`` and ``removed_spans`` for each row.

    Spans are code point ranges in the original text. Texts with nothing to remove are unchanged, and null
    texts become empty strings. Duplicate rows get the same result. Other columns are ignored. Empty input
    returns an empty result.
    """

    def remove_from_batch(batch: pa.RecordBatch) -> dict:
        results = map(_cut, batch["text"].to_pylist(), batch["ranges"].to_pylist())
        return dict(
            zip(("text", "n_removed_words", "removed_spans"), map(list, zip(*results)))
        )

    texts = select_texts(docs)
    affected_ids = materialize_keys(passages.select("doc_id").distinct())
    affected_texts = texts.join(affected_ids, "doc_id", "left_semi").join(
        _collect_ranges_by_document(passages), "doc_id"
    )
    deduplicated = map_texts(
        affected_texts,
        remove_from_batch,
        f"doc_id long, text string, n_removed_words long, removed_spans {_SPANS_TYPE}",
    )
    return deduplicated.union(
        texts.join(affected_ids, "doc_id", "left_anti").select(
            "*", lit(0), array().cast(_SPANS_TYPE)
        )
    )


def minhash(sets: list[np.ndarray], n_hashes: int) -> np.ndarray:
    """Compute one row of 16-bit MinHash values per set. Each set must be non-empty and contain well-mixed hashes."""
    signatures = np.empty((len(sets), n_hashes), SKETCH_DTYPE)
    if sets:
        elements = np.concatenate(sets).astype(np.uint32)
        starts = sizes_to_offsets(list(map(len, sets)))[:-1]
        seeds = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64))
            .view(np.uint32)
            .reshape(n_hashes, 2)
        )
        for column, (multiplier, offset) in enumerate(seeds):
            signatures[:, column] = np.minimum.reduceat(
                elements * (multiplier | 1) + offset, starts
            )
    return signatures


def _estimate_jaccard(
    left: np.ndarray, right: np.ndarray, *_: np.ndarray
) -> np.ndarray:
    return (left == right).sum(axis=1, dtype=np.int32) / left.shape[1]


@stores_result
def _repeated_paragraphs(
    texts: DataFrame, min_words: int, linker: SimilarityLinker
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        words = Words.of(lines.flatten())
        paragraph_indices = np.flatnonzero(words.counts >= min_words)
        doc_indices = lines.value_parent_indices().to_numpy()[paragraph_indices]
        line_offsets = lines.offsets.to_numpy()[doc_indices]
        shingle_sets = words.shingle_sets(
            linker.shingle_words,
            words.bounds[paragraph_indices],
            words.bounds[paragraph_indices + 1],
        )
        signatures = minhash(shingle_sets, linker.banding.values)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "line": paragraph_indices - line_offsets,
            "start": words.bounds[paragraph_indices] - words.bounds[line_offsets],
            "stop": words.bounds[paragraph_indices + 1] - words.bounds[line_offsets],
            "n_shingles": list(map(len, shingle_sets)),
            "digest": list(map(xxh3_128_digest, shingle_sets)),
            "sketch": binary_slices(
                signatures.ravel(),
                np.arange(len(shingle_sets) + 1) * linker.banding.values,
            ),
        }

    def fetch_texts(ids: DataFrame) -> DataFrame:
        paragraph_keys = materialize_keys(
            sketches.join(ids, "id", "left_semi").select("doc_id", "line", "id")
        )
        parent_docs = texts.join(
            materialize_keys(paragraph_keys.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
        lines = parent_docs.select(
            "doc_id", posexplode(split("text", "\n")).alias("line", "text")
        )
        return (
            lines.join(paragraph_keys, ["doc_id", "line"])
            .select("id", "text")
            .distinct()
        )

    schema = "doc_id long, line int, start int, stop int, n_shingles long, digest binary, sketch binary"
    sketches = materialize(
        map_texts(texts, sketch_batch, schema).withColumn(
            "id", monotonically_increasing_id()
        ),
        "sketches",
    )
    components = materialize(
        linker.components(sketches, fetch_texts).select(
            "doc_id", "start", "stop", "component"
        ),
        "linked",
    )
    return (
        _filter_shared_keys(components, ["component"])
        .filter("doc_id > first_doc_id")
        .drop("component")
    )


def _find_duplicate_substrings(texts: DataFrame, min_words: int) -> DataFrame:
    """Find spans of at least ``min_words`` words that appear verbatim in an earlier document.

    If a shared anchor's entire context appears in an earlier document, that context is a duplicate span.
    Individual windows are compared only when an anchor's context differs between documents.
    """

    def extract_windows(batch: pa.RecordBatch) -> dict:
        words = Words.of(pc.ascii_lower(batch["text"]))
        offsets = words.bounds[batch["ranges"].value_parent_indices().to_numpy()]
        range_starts, range_stops = (
            endpoints.to_numpy() + offsets
            for endpoints in batch["ranges"].flatten().flatten()
        )
        starts = np.flatnonzero(
            build_coverage_mask(
                range_starts, range_stops - min_words + 1, len(words.codes)
            )
        )
        return _to_document_ranges(batch, words, starts, starts + min_words) | {
            "hash": hash_ranges(words.hashes, starts, starts + min_words),
            "check": hash_ranges(
                mix64(words.hashes), starts, starts + min_words
            ).astype(np.int32),
        }

    anchors = _shared_anchors(texts, min_words)
    contexts = materialize(
        anchors.groupBy("hash", "context").agg(F.min("doc_id").alias("first_doc_id")),
        "contexts",
    )
    context_varies = (F.min("first_doc_id") < F.max("first_doc_id")).alias("varies")
    contexts = lookup_join(
        contexts, contexts.groupBy("hash").agg(context_varies), ["hash"]
    )
    anchors = materialize(
        lookup_join(anchors, contexts, ["hash", "context"]).drop("hash", "context"),
        "anchors",
    )

    candidate_ranges = materialize(
        _collect_ranges_by_document(anchors.filter("doc_id = first_doc_id AND varies")),
        "doubtful",
    )
    candidate_docs = (
        texts.join(
            materialize_keys(candidate_ranges.select("doc_id")), "doc_id", "left_semi"
        )
        .distinct()
        .join(candidate_ranges, "doc_id")
    )
    windows = materialize(
        map_texts(
            candidate_docs,
            extract_windows,
            "doc_id long, start int, hash long, check int",
        ),
        "windows",
    )
    windows = _filter_shared_keys(windows, ["hash", "check"]).withColumn(
        "stop", col("start") + min_words
    )
    substrings = anchors.drop("varies").unionByName(windows.drop("hash", "check"))
    return _merge_overlapping_passages(
        substrings.filter("doc_id > first_doc_id"), min_words
    )


@stores_result
def _shared_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """Find anchors shared by multiple documents. ``context`` hashes the span of all windows containing the anchor.

    An anchor is a span of about half a window whose minimum-hash shingle is at either end (a closed syncmer,
    Edgar 2021). Selection depends only on the anchor's own words and every window contains an anchor, so
    documents that share a window also share an anchor, even though only one position in twelve starts one.
    """
    seed_words = min(3, min_words)
    anchor_width = (min_words + seed_words + 1) // 2

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        words = Words.of(pc.ascii_lower(batch["text"]))
        starts = words.window_starts(anchor_width)
        seed_hashes = hash_windows(words.hashes, seed_words)
        last_offset = anchor_width - seed_words
        starts = starts[
            np.minimum(seed_hashes[starts], seed_hashes[starts + last_offset])
            == _sliding_window_min(seed_hashes, last_offset + 1)[starts]
        ]
        starts = starts[words.counts[words.owners[starts]] >= min_words]
        doc_indices = words.owners[starts]
        context_starts = np.maximum(
            starts + anchor_width - min_words, words.bounds[doc_indices]
        )
        context_stops = np.minimum(starts + min_words, words.bounds[doc_indices + 1])
        anchor_hashes, context_hashes = hash_ranges(
            words.hashes,
            np.array([starts, context_starts]),
            np.array([starts + anchor_width, context_stops]),
        )
        return _to_document_ranges(batch, words, context_starts, context_stops) | {
            "hash": anchor_hashes,
            "context": context_hashes,
        }

    schema = "doc_id long, start int, stop int, hash long, context long"
    anchors = materialize(map_texts(texts, extract_anchors, schema), "anchors")
    return _filter_shared_keys(anchors, ["hash"]).drop("first_doc_id")


def _merge_overlapping_passages(passages: DataFrame, min_words: int) -> DataFrame:
    """Merge overlapping passages that have the same ``doc_id`` and ``first_doc_id``.

    Passages starting in the same bucket of ``min_words`` words always overlap, so a plain aggregation merges them first.
    """
    pair_keys = ["doc_id", "first_doc_id"]
    span_aggs = [F.min("start").alias("start"), F.max("stop").alias("stop")]
    window = Window.partitionBy(*pair_keys).orderBy("start")
    return (
        passages.groupBy(*pair_keys, floor(col("start") / min_words))
        .agg(*span_aggs)
        .withColumn(
            "opens",
            col("start")
            > F.max("stop").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("number", count_if("opens").over(window))
        .groupBy(*pair_keys, "number")
        .agg(*span_aggs)
        .drop("number")
    )


def _filter_shared_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding the smallest document id as ``first_doc_id``."""
    doc_id_bounds = df.groupBy(*keys).agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last")
    )
    # Shared keys are few and evenly distributed, so use a shuffle hash join to avoid sorting all rows.
    return lookup_join(
        df,
        doc_id_bounds.filter("first_doc_id < last").drop("last").hint("shuffle_hash"),
        keys,
    )


def _collect_ranges_by_document(passages: DataFrame) -> DataFrame:
    return passages.groupBy("doc_id").agg(
        collect_set(struct("start", "stop")).alias("ranges")
    )


def _to_document_ranges(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, stops: np.ndarray
) -> dict:
    """Convert batch-relative word ranges to document-relative ranges."""
    doc_indices = words.owners[starts]
    offsets = words.bounds[doc_indices]
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": starts - offsets,
        "stop": stops - offsets,
    }


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _cut(text: str, ranges: list[dict]) -> tuple[str, int, list[tuple[int, int]]]:
    """Remove word ranges from a text. Each interior gap keeps the whitespace from one side, preferring a line break."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_spans = _find_true_runs(
        (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    )
    removed_mask = build_coverage_mask(
        *np.array(
            [(word_range["start"], word_range["stop"]) for word_range in ranges]
        ).T,
        len(word_spans),
    )
    merged_ranges = _find_true_runs(removed_mask)
    removed_spans = [
        (word_spans[start][0], word_spans[stop - 1][1]) for start, stop in merged_ranges
    ]
    parts, position = [], 0
    for (start, stop), (char_start, char_stop) in zip(merged_ranges, removed_spans):
        prev_word_stop = word_spans[start - 1][1] if start else 0
        next_word_start = word_spans[stop][0] if stop < len(word_spans) else len(text)
        separator = max(
            text[prev_word_stop:char_start],
            text[char_stop:next_word_start],
            key=lambda whitespace: "\n" in whitespace,
        )
        parts += [
            text[position:prev_word_stop],
            separator if start and stop < len(word_spans) else "",
        ]
        position = next_word_start
    return "".join(parts) + text[position:], int(removed_mask.sum()), removed_spans


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, stop)`` row for each run of consecutive true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
