"""Quality filters with quantile-based thresholds fitted per language and source."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillhouse.llm.batches import map_texts, segment_sums
from tillhouse.llm.quantiles import merge_sketches, estimate_quantiles, build_sketches
from tillhouse.llm.tables import stores_result, select_texts
from tillhouse.llm.words import Words, build_coverage_mask, mix64, hash_windows
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

GROUP_KEYS = ["lang", "source"]
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Weight, in documents, of the language-level prior that each group's quartiles are shrunk toward.
PRIOR_DOCUMENTS = 30
# Distance from a quartile to its threshold, in interquartile ranges (Tukey's fence for extreme outliers).
IQR_MULTIPLIER = 3.0
# Word count at which a signal's sampling noise equals its variation between documents.
NOISY_WORDS = 60


@dataclass(frozen=True)
class Signal:
    """A quality signal: a ratio of text metrics and the directions in which outliers are flagged.

    ``resolution`` is the smallest meaningful difference. It acts as a floor on the interquartile range
    when nearly all documents have the same value, such as a symbol ratio of zero.
    """

    ratio: str
    resolution: float
    too_low: bool = False
    too_high: bool = True


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.3, too_low=True),
    "symbols": Signal("n_symbols / n_words", 0.02),
    "letters": Signal("n_letters / word_chars", 0.05, too_low=True, too_high=False),
    "capitals": Signal("n_capitals / word_chars", 0.05),
    "duplicate_lines": Signal("n_dup_lines / n_lines", 0.12),
    "repeated_words": Signal("n_repeat_words / n_words", 0.07),
}

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_letters": r"[\p{L}\p{M}]",
    "n_capitals": r"\p{Lu}",
}


@stores_result
def judge_quality(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    fence: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Compute text metrics, fit thresholds on the whole corpus and apply them. See :func:`apply_thresholds`.

    A null or empty text has no words and fails the base rules. A null language or source forms its own
    group. Every row is included, even if its id is null or duplicated. Other columns are ignored. Empty
    input returns an empty result.
    """
    metrics = materialize(compute_text_metrics(docs), "measured")
    return apply_thresholds(
        metrics,
        fit_thresholds(sketch_signals(metrics, signals), signals, fence),
        signals,
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the counts used by the quality signals for each row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words
    covered by an 8-gram that occurs more than once in the text.
    """

    def compute_batch_metrics(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
        char_counts = {"word_chars": word_lengths}
        for name, pattern in _CHARACTER_CLASSES.items():
            stripped_words = pc.replace_substring_regex(
                words.vocabulary, f"{pattern}+", ""
            )
            char_counts[name] = word_lengths - pc.utf8_length(stripped_words).to_numpy()
        texts = batch["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        lines_by_doc = [
            [line for line in text.split(b"\n") if line.strip()] for text in texts
        ]
        return {
            name: segment_sums(counts[words.codes], words.bounds)
            for name, counts in char_counts.items()
        } | {
            "n_words": words.counts,
            "n_lines": list(map(len, lines_by_doc)),
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
            "n_repeat_words": _count_repeated_words(words),
        }

    schema = ", ".join(
        [
            "doc_id long, lang string, source string",
            *(f"{name} long" for name in _COUNT_COLUMNS),
        ]
    )
    return map_texts(
        select_texts(docs, *(col(name).cast("string") for name in GROUP_KEYS)),
        compute_batch_metrics,
        schema,
    )


def sketch_signals(
    metrics: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Build a quantile sketch per language, source and signal, skipping texts with no words."""
    signal_values = metrics.select(
        *GROUP_KEYS, explode(_signal_value_map(signals)).alias("signal", "value")
    )
    return build_sketches(signal_values, [*GROUP_KEYS, "signal"], "value")


def fit_thresholds(
    sketches: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    fence: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Fit quartiles ``q1`` and ``q3`` and the allowed margin beyond them (``reach``) per language, source and signal.

    ``sketches`` may span multiple corpora or days; they are merged before fitting.
    """
    quartiles = {"q1": 0.25, "q3": 0.75}
    group_keys = [*GROUP_KEYS, "signal"]
    language_keys = ["lang", "signal"]
    sketches = materialize(merge_sketches(sketches, group_keys), "sketches")
    language_quartiles = estimate_quantiles(
        merge_sketches(sketches, language_keys), language_keys, quartiles
    )
    priors = language_quartiles.select(
        *language_keys, struct(*quartiles).alias("prior")
    )
    group_quartiles = lookup_join(
        estimate_quantiles(sketches, group_keys, quartiles), priors, language_keys
    )
    weight = col("n") / (col("n") + PRIOR_DOCUMENTS)
    smoothed = group_quartiles.select(
        *group_keys,
        *(
            (weight * col(q) + (1 - weight) * col("prior")[q]).alias(q)
            for q in quartiles
        ),
    )
    resolution = _to_map_column(
        {name: lit(signal.resolution) for name, signal in signals.items()}
    )[col("signal")]
    return smoothed.withColumn(
        "reach", fence * greatest(col("q3") - col("q1"), resolution)
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Add ``base_failed``, ``outlying`` (the names of outlier signals) and ``kept`` to ``metrics``.

    The base rules reject texts with fewer than 20 words or more than 30% repeated words. Other texts are kept
    unless a signal falls outside its group's thresholds, which widen for short texts. Values exactly on a
    threshold pass, as do groups without thresholds.
    """
    entries = collect_list(struct("signal", struct("q1", "q3", "reach")))
    limits = materialize(
        thresholds.groupBy(*GROUP_KEYS).agg(map_from_entries(entries).alias("limits")),
        "thresholds",
    )
    margin_scale = sqrt(1 + try_divide(lit(NOISY_WORDS), "n_words"))
    outlier_exprs = []
    for name, signal in signals.items():
        value = _signal_value(signal)
        limit = col("limits")[name]
        is_low = value < limit["q1"] - limit["reach"] * margin_scale
        is_high = value > limit["q3"] + limit["reach"] * margin_scale
        outlier_exprs.append(
            when((is_low & signal.too_low) | (is_high & signal.too_high), name)
        )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    flag_columns = {
        "base_failed": base_failed,
        "outlying": array_compact(array(*outlier_exprs)),
    }
    flagged = (
        lookup_join(metrics, limits, GROUP_KEYS, "left")
        .withColumns(flag_columns)
        .drop("limits")
    )
    return flagged.withColumn("kept", ~col("base_failed") & (size("outlying") == 0))


def _signal_value(signal: Signal) -> Column:
    return when(col("n_words") > 0, expr(signal.ratio))


def _signal_value_map(signals: Mapping[str, Signal]) -> Column:
    return _to_map_column(
        {name: _signal_value(signal) for name, signal in signals.items()}
    )


def _to_map_column(columns: Mapping[str, Column]) -> Column:
    return map_from_arrays(lit(list(columns)), array(*columns.values()))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    keys = hash_windows(words.hashes, REPEAT_WINDOW)[starts] + mix64(
        words.owners[starts].astype(np.uint64)
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicate_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return segment_sums(
        build_coverage_mask(
            duplicate_starts, duplicate_starts + REPEAT_WINDOW, len(words.codes)
        ),
        words.bounds,
    )
