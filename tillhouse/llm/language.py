"""Language identification using prediction by partial matching (PPM; Cleary and Witten 1984, escape method C).

Each language has a tree of byte contexts, counted by Spark and then frozen. A text is assigned the language
whose tree encodes it in the fewest bits. An n-gram is a byte and its preceding context, packed into an integer
with the last byte least significant, so a shift gives its context and a mask gives a shorter n-gram.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    sequence,
    xxhash64,
)

from tillhouse.llm.batches import (
    sizes_to_offsets,
    split_batches_by_bytes,
    map_partitions,
    map_texts,
    raw_bytes,
    segment_sums,
)
from tillhouse.llm.tables import (
    materialize_keys,
    stores_result,
    select_texts,
    sanitize_text,
    workspace,
)
from tillhouse.scratch import materialize

UNDETERMINED = "und"
ORDER = 4
MAX_NODES = 2_000_000
MIN_SCORE = 0.5

_SPACE = ord(" ")
_BATCH_BYTES = 2 << 20
# Scoring uses about 30 bytes per n-gram, so very long texts are processed in slices of this size.
_NGRAMS_PER_SLICE = 2 * _BATCH_BYTES
# A task flushes its buffered counts once they exceed this many entries.
_MAX_PENDING_COUNTS = 1_000_000
# ASCII digits, punctuation and whitespace carry no language signal, so they all map to a space.
_BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class _Level:
    """Tree nodes at one depth. ``excluded`` is the total count of a context's symbols in the next shorter context."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    branches: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """Frozen PPM context statistics for one language."""

    def __init__(self, depths: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        self.levels: list[_Level] = []
        for depth in range(depths.max() + 1):
            indices = np.flatnonzero(depths == depth)
            indices = indices[np.argsort(ngrams[indices])]
            contexts, starts, branches = np.unique(
                ngrams[indices] >> 8, return_index=True, return_counts=True
            )
            if depth:
                prev_level = self.levels[-1]
                suffix_counts = prev_level.counts[
                    np.searchsorted(
                        prev_level.grams, _last_bytes(ngrams[indices], depth)
                    )
                ]
            else:
                suffix_counts = np.ones(len(indices), np.int64)
            totals = np.add.reduceat(counts[indices], starts)
            excluded = np.add.reduceat(suffix_counts, starts)
            self.levels.append(
                _Level(
                    ngrams[indices],
                    counts[indices],
                    contexts,
                    totals,
                    branches,
                    excluded,
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits to encode each n-gram's last byte with PPM exclusion, including escapes from longer contexts."""
        probs = np.ones(len(ngrams))
        excluded = np.zeros(len(ngrams))
        remaining = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[remaining], depth + 1)
            context_idx, has_context = _search_sorted(level.contexts, suffixes >> 8)
            ngram_idx, has_byte = _search_sorted(level.grams, suffixes)
            weights = np.where(
                has_byte, level.counts[ngram_idx], level.branches[context_idx]
            )[has_context]
            rows = remaining[has_context]
            context_idx = context_idx[has_context]
            probs[rows] *= weights / (
                level.totals[context_idx] - excluded[rows] + level.branches[context_idx]
            )
            excluded[rows] = level.excluded[context_idx]
            remaining = remaining[~has_byte]
        probs[remaining] /= 256 - excluded[remaining]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(
        self, texts: pa.Array, slice_size: int = _NGRAMS_PER_SLICE
    ) -> np.ndarray:
        """Return code lengths in bits, with one row per language and one column per text."""
        lengths = np.zeros((len(self.trees), len(texts)))
        for ngrams, offsets in _iter_ngram_slices(texts, self.order, slice_size):
            encoded = pa.array(ngrams).dictionary_encode()
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            sort_order = np.argsort(distinct)
            bits = np.empty(len(distinct))
            for language_lengths, tree in zip(lengths, self.trees.values()):
                bits[sort_order] = tree.code_lengths(distinct[sort_order])
                language_lengths += segment_sums(bits[codes], offsets)
        return lengths


def train_language_model(
    labelled_docs: DataFrame, order: int = ORDER, max_nodes: int = MAX_NODES
) -> LanguageModel:
    """Train a model by counting contexts of up to ``order`` bytes in the full ``text`` of rows with a non-null ``lang``.

    ``max_nodes`` limits the size of the collected and broadcast model and is split equally among languages.
    A tree that exceeds its budget has its rarest nodes pruned, and scoring backs off to shorter contexts.
    """
    if not 0 <= order <= 6:
        raise ValueError(
            "A gram must fit a 64-bit integer, so the order is from 0 to 6."
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pending, num_pending = defaultdict(list), 0
        for language, ngrams in _ngrams_by_language(batches, order):
            pending[language].append(counts := pc.value_counts(ngrams))
            num_pending += len(counts)
            if num_pending > _MAX_PENDING_COUNTS:
                yield from _merge_counts(pending)
                pending, num_pending = defaultdict(list), 0
        yield from _merge_counts(pending)

    texts = labelled_docs.select(col("lang").cast("string"), sanitize_text()).filter(
        "lang IS NOT NULL"
    )
    max_order_counts = map_partitions(
        texts, count_ngrams, "lang string, gram long, n long"
    )
    max_order_counts = max_order_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n")
    )
    nodes = (
        max_order_counts.withColumn("depth", explode(sequence(lit(0), lit(order))))
        .groupBy(
            "lang",
            "depth",
            expr("gram & (shiftleft(1L, 8 * depth + 8) - 1)").alias("gram"),
        )
        .agg(F.sum("n").alias("n"))
    )
    with workspace(labelled_docs.sparkSession):
        table = _prune_by_frequency(materialize(nodes, "contexts"), max_nodes).toArrow()
    trees = {}
    for language in sorted(table["lang"].unique().to_pylist()):
        language_nodes = table.filter(pc.equal(table["lang"], language))
        trees[language] = ContextTree(
            *(language_nodes[column].to_numpy() for column in ("depth", "gram", "n"))
        )
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``lang_pred``, with its posterior as ``score`` and code length as ``code_bits``.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the model has
    no languages. Ties go to the first language by name. Rows are processed independently, so null and
    duplicate ids pass through. Other columns are ignored, and empty input gives empty output.
    """
    return _predict_languages(docs, model).drop("text_hash")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, preserving all columns."""
    rejected = materialize_keys(_rejected_rows(docs, model, min_score))
    join_condition = [
        docs["doc_id"].eqNullSafe(rejected["doc_id"]),
        xxhash64(docs["text"]) == rejected["text_hash"],
    ]
    return docs.join(rejected, join_condition, "left_anti")


@stores_result
def _rejected_rows(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    is_rejected = (col("lang_pred") == UNDETERMINED) | (col("score") < min_score)
    return (
        _predict_languages(docs, model)
        .filter(is_rejected)
        .select("doc_id", "text_hash")
        .distinct()
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> dict:
        trees = broadcast_model.value.trees
        bits = (
            broadcast_model.value.code_lengths(batch["text"])
            if trees
            else np.zeros((1, batch.num_rows))
        )
        is_identifiable = pc.match_substring_regex(batch["text"], r"\p{L}").to_numpy(
            zero_copy_only=False
        ) & bool(trees)
        min_bits = bits.min(axis=0)
        return {
            "lang_pred": np.array([*trees, UNDETERMINED], object)[
                np.where(is_identifiable, bits.argmin(axis=0), -1)
            ],
            "score": is_identifiable / np.exp2(min_bits - bits).sum(axis=0),
            "code_bits": np.ma.array(min_bits, mask=~is_identifiable),
        }

    schema = (
        "doc_id long, text_hash long, lang_pred string, score double, code_bits double"
    )
    return map_texts(
        select_texts(docs, xxhash64("text").alias("text_hash")),
        predict_batch,
        schema,
        max_bytes=_BATCH_BYTES,
    )


def _prune_by_frequency(nodes: DataFrame, max_nodes: int) -> DataFrame:
    """Prune the rarest nodes. An n-gram is never more frequent than its suffixes, so the result is still a tree."""
    binned_nodes = nodes.withColumn("grade", floor(4 * log2("n")))
    histogram = materialize(binned_nodes.groupBy("lang", "grade").count(), "grades")
    nodes_per_language = max_nodes // max(
        histogram.select("lang").distinct().count(), 1
    )
    cumulative_nodes = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("grade"))
    )
    retained_bins = histogram.withColumn("size", cumulative_nodes).filter(
        col("size") <= nodes_per_language
    )
    return binned_nodes.join(retained_bins, ["lang", "grade"], "left_semi").drop(
        "grade"
    )


def _merge_counts(pending: dict[str, list[pa.StructArray]]) -> Iterator[dict]:
    for language, counts in pending.items():
        table = pa.Table.from_struct_array(pa.concat_arrays(counts))
        merged = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        ngrams = merged["values"].to_numpy()
        sums = merged["counts_sum"].to_numpy()
        yield {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": sums}


def _ngrams_by_language(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        for language in batch["lang"].unique():
            for chunk in split_batches_by_bytes(
                [batch.filter(pc.equal(batch["lang"], language))],
                max_bytes=_BATCH_BYTES,
            ):
                for ngrams, _ in _iter_ngram_slices(
                    chunk["text"], order, _NGRAMS_PER_SLICE
                ):
                    yield language.as_py(), ngrams


def _iter_ngram_slices(
    texts: pa.Array, order: int, slice_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield slices of n-grams, one per byte of lowercased, normalized text, with the text offsets in each slice.

    Each text is left-padded with spaces, and contexts extend across slice boundaries.
    """
    data, offsets = raw_bytes(pc.utf8_lower(texts))
    data = _BYTE_NORMALIZATION_TABLE[data]
    is_letter = data != _SPACE
    follows_letter = np.append(False, is_letter)
    follows_letter[offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    data = data[keep_mask]
    offsets = sizes_to_offsets(segment_sums(keep_mask, offsets))

    padded = np.concatenate([np.zeros(8, np.uint8), data])
    windows = np.ndarray(len(data), ">i8", padded, offset=1, strides=(1,))
    spaces = int.from_bytes(b" " * (order + 1))
    for start in range(0, len(data), slice_size):
        ngrams = _last_bytes(windows[start : start + slice_size], order + 1)
        for prefix_len in range(1, order + 1):
            pad_idx = (
                offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1 - start
            )
            pad_idx = pad_idx[(pad_idx >= 0) & (pad_idx < len(ngrams))]
            ngrams[pad_idx] = _last_bytes(ngrams[pad_idx], prefix_len) | (
                spaces >> 8 * prefix_len << 8 * prefix_len
            )
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == queries
