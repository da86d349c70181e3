"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

Training has two stages. First, Spark finds the word stems strongly associated with toxic documents and
adds them to the grammar's insult lexicon, regardless of language. Then a logistic regression is fitted
to predict a document's label from its total clause weight.
"""

import math
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat,
    exp,
    explode,
    expr,
    least,
    lit,
    log,
    log1p,
    sqrt,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.abuse_grammar import SEED_WORDS, Symbol, clause_grammar
from tillhouse.llm.batches import map_texts
from tillhouse.llm.tables import materialize_keys, select_texts, workspace
from tillhouse.llm.words import Words, hash_windows
from tillhouse.scratch import materialize

TRAINING_DOCUMENTS = 12_000
MAX_STEMS = 50_000
STEM_LENGTHS = range(3, 9)
# Suffix marking a whole-word stem. Other stems are prefixes and must be followed by at least one letter.
WORD_END = "$"
# Stem selection thresholds: toxic document count, and odds of toxicity relative to the baseline over all words.
MIN_STEM_DOCUMENTS = 3
MIN_ODDS_RATIO = 25.0
# The odds ratio at which a learned stem gets the same weight as a seed insult.
FULL_ODDS_RATIO = 300.0
# Prior for the intercept, log(1 + weight) and log(1 + weight per hundred words), and its regularization strength.
PRIOR_COEFFICIENTS = (-4.0, 2.5, 2.5)
PRIOR_STRENGTH = 0.5
# A quotation spans clauses only if it closes within this many tokens. Otherwise its opening quote counts as unmatched.
MAX_QUOTATION_TOKENS = 80

_SYMBOLS = {
    word: symbol for symbol, words in SEED_WORDS.items() for word in words.split()
}
_SYMBOLS |= {".": Symbol.END, ",": Symbol.PAUSE, '"': Symbol.QUOTE}
# Regex replacements that split a non-whitespace run into words, clause terminators, commas and quotation marks.
_TOKEN_RULES = (
    ("\N{RIGHT SINGLE QUOTATION MARK}", "'"),
    ("[.!?;\0]+", " . "),
    ('["“”„«»]', ' " '),
    (",+", " , "),
    (r"""[^\p{L}\p{M}'.,"]+""", " "),
    (r"(^| )'+|'+( |$)", " "),
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult stem weights and logistic regression coefficients. The default model uses only seed words."""

    stems: dict[str, float] = field(default_factory=dict)
    curve: tuple[float, ...] = PRIOR_COEFFICIENTS


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Train on the full text of up to ``max_documents`` labelled documents, sampled by id hash.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Null labels are dropped, and duplicates resolve to the
    maximum. Returns the untrained model if there are no labels.
    """
    doc_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    with workspace(docs.sparkSession):
        matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = materialize_keys(
            matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
        )
        examples = materialize(
            select_texts(docs).join(sampled_labels, "doc_id").distinct(), "examples"
        )
        model = ToxicityModel(_learn_stems(examples))
        train_df = (
            score_clauses(examples, model)
            .join(sampled_labels, "doc_id")
            .select("toxic", *_build_features())
        )
        rows = np.array(sorted(train_df.collect()), float).reshape(
            -1, len(PRIOR_COEFFICIENTS) + 1
        )
    return replace(model, curve=_fit_coefficients(rows[:, 1:], rows[:, 0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the output of :func:`score_clauses` plus a ``score`` from 0 to 1 that depends only on the text.

    Null or empty text has no clauses and gets the lowest score. Rows are processed independently: null and
    duplicate ids pass through unchanged, other columns are ignored, and empty input produces empty output.
    """
    logit = sum(
        coefficient * feature
        for coefficient, feature in zip(model.curve, _build_features())
    )
    return score_clauses(docs, model).withColumn("score", 1 / (1 + exp(-logit)))


def score_clauses(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score the distinct matched clauses of each document.

    Returns ``doc_id``, ``n_tokens``, the clause count, the total clause weight and the highest-weighted clause.
    """
    broadcast_stems = docs.sparkSession.sparkContext.broadcast(model.stems)

    def score_batch(batch: pa.RecordBatch) -> dict:
        tokens = _tokenize(batch["text"])
        symbols, weights = (
            values[tokens.codes]
            for values in _classify_tokens(tokens.vocabulary, broadcast_stems.value)
        )
        clause_offsets = np.union1d(
            np.flatnonzero(symbols == Symbol.END) + 1, tokens.bounds
        )
        # The grammar only accepts clauses that contain a candidate head word.
        candidates = np.unique(
            np.searchsorted(clause_offsets, np.flatnonzero(weights), "right") - 1
        )
        counts, total_weights, max_weights = np.zeros((3, batch.num_rows))
        worst_codes = {}
        seen = set()
        grammar = clause_grammar()
        starts = clause_offsets[candidates]
        stops = clause_offsets[candidates + 1]
        for start, stop, quoted in zip(
            starts.tolist(),
            stops.tolist(),
            _is_quoted(tokens, symbols, starts).tolist(),
        ):
            row, clause = tokens.owners[start], tokens.codes[start:stop]
            if (row, quoted, clause.tobytes()) in seen:
                continue
            seen.add((row, quoted, clause.tobytes()))
            clause_symbols = [Symbol.QUOTE] * quoted + symbols[start:stop].tolist()
            weight = grammar.weigh(
                clause_symbols, [0.0] * quoted + weights[start:stop].tolist()
            )
            counts[row] += 1
            total_weights[row] += weight
            if weight > max_weights[row]:
                max_weights[row], worst_codes[row] = weight, clause
        worst_texts = {
            row: " ".join(tokens.vocabulary.take(codes).to_pylist())
            for row, codes in worst_codes.items()
        }
        worst_clauses = list(map(worst_texts.get, range(batch.num_rows)))
        return {
            "n_tokens": tokens.counts,
            "n_clauses": counts,
            "clause_weight": total_weights,
            "worst_clause": worst_clauses,
        }

    schema = "doc_id long, n_tokens long, n_clauses long, clause_weight double, worst_clause string"
    return map_texts(select_texts(docs), score_batch, schema)


def _is_quoted(tokens: Words, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions inside a quotation that opens before them and closes in the same text."""
    quote_positions = np.append(np.flatnonzero(symbols == Symbol.QUOTE), len(symbols))
    rows = tokens.owners[positions]
    first = np.searchsorted(quote_positions, tokens.bounds[rows])
    closing = np.searchsorted(quote_positions, positions)
    limit = np.minimum(
        tokens.bounds[rows + 1], quote_positions[closing - 1] + MAX_QUOTATION_TOKENS
    )
    return ((closing - first) % 2 == 1) & (quote_positions[closing] < limit)


def _tokenize(texts: pa.Array) -> Words:
    """Tokenize into lowercase words, commas, quotation marks and "." for each clause terminator or line break."""
    raw_words = Words.of(pc.replace_substring(texts, "\n", " \0 "))
    normalized = pc.utf8_lower(raw_words.vocabulary)
    for pattern, replacement in _TOKEN_RULES:
        normalized = pc.replace_substring_regex(normalized, pattern, replacement)
    return raw_words.respelled(normalized)


def _classify_tokens(
    vocabulary: pa.Array, stems: dict[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's symbol and head weight: its maximum stem weight, or 1 for a seed insult or threat."""

    def look_up(keys: pa.Array, mapping: dict) -> np.ndarray:
        indices = (
            pc.index_in(keys, pa.array(mapping, keys.type)).fill_null(-1).to_numpy()
        )
        return np.array([*mapping.values(), 0])[indices]

    symbols = look_up(vocabulary, _SYMBOLS)
    truncated = pc.utf8_slice_codeunits(vocabulary, 0, -1)
    candidate_stems = [
        pc.utf8_slice_codeunits(truncated, 0, length) for length in STEM_LENGTHS
    ]
    candidate_stems.append(
        pc.binary_join_element_wise(vocabulary.cast(pa.string()), WORD_END, "")
    )
    stem_weights = np.max(
        [look_up(stem, stems) for stem in candidate_stems], axis=0
    ) * (symbols == Symbol.WORD)
    is_seed_head = (symbols == Symbol.INSULT) | (symbols == Symbol.THREAT)
    return (
        np.where(stem_weights > 0, Symbol.INSULT, symbols),
        stem_weights + is_seed_head,
    )


def _learn_stems(examples: DataFrame) -> dict[str, float]:
    """Learn weights for the stems significantly associated with toxicity, correcting for multiple comparisons.

    Occurrences are deduplicated by trigram (a word and its two neighbours), so duplicate documents and
    lines add no evidence.
    """

    def extract_occurrences(batch: pa.RecordBatch) -> dict:
        tokens = _tokenize(
            pc.binary_join_element_wise(". ", batch["text"].cast(pa.string()), " .", "")
        )
        positions = tokens.window_starts(3) + 1
        rows = tokens.owners[positions]
        return {
            "word": tokens.vocabulary.take(tokens.codes[positions]),
            "use": hash_windows(tokens.hashes, 3)[positions - 1].astype(np.int32),
            "doc_id": batch["doc_id"].take(rows),
            "toxic": batch["toxic"].take(rows),
        }

    occurrences = map_texts(
        examples, extract_occurrences, "word string, use int, doc_id long, toxic int"
    )
    occurrences = occurrences.filter(F.length("word") >= STEM_LENGTHS[0])
    occurrences = occurrences.groupBy("word", "use", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    # A 64-bit bitmap of hashed toxic document ids is enough to distinguish a few documents from one or two.
    doc_bitmap = expr(
        "bit_or(shiftleft(bigint(toxic), int(pmod(xxhash64(doc_id), 64))))"
    ).alias("seen_in")
    word_stats = occurrences.groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.count("*").alias("n"), doc_bitmap
    )
    word_stats = materialize(word_stats, "words")
    toxic_count, total_count, vocab_size = word_stats.agg(
        F.sum("bad"), F.sum("n"), F.count("*")
    ).first()
    if not toxic_count or toxic_count == total_count:
        return {}

    prefixes = (
        when(F.length("word") > length, substring("word", 1, length))
        for length in STEM_LENGTHS
    )
    candidate_stems = array_compact(array(*prefixes, concat("word", lit(WORD_END))))
    stems = word_stats.withColumn("stem", explode(candidate_stems)).groupBy("stem")
    stems = stems.agg(
        F.sum("bad").alias("bad"),
        F.sum("n").alias("n"),
        bit_or("seen_in").alias("seen_in"),
    )
    base_rate = toxic_count / total_count
    non_toxic_count = col("n") - col("bad")
    odds_ratio = (
        (col("bad") + base_rate)
        / (non_toxic_count + 1 - base_rate)
        * ((1 - base_rate) / base_rate)
    )
    log_likelihood_ratio = sum(
        coalesce(count * log(count / (col("n") * rate)), lit(0.0))
        for count, rate in ((col("bad"), base_rate), (non_toxic_count, 1 - base_rate))
    )
    significant = stems.filter(
        (bit_count("seen_in") >= MIN_STEM_DOCUMENTS)
        & (odds_ratio >= MIN_ODDS_RATIO)
        & (log_likelihood_ratio >= math.log(vocab_size * len(STEM_LENGTHS)))
    )
    weight = least(sqrt(odds_ratio / FULL_ODDS_RATIO), lit(1.0))
    return dict(
        significant.orderBy(log_likelihood_ratio.desc(), "stem")
        .limit(MAX_STEMS)
        .select("stem", weight)
        .collect()
    )


def _build_features() -> list[Column]:
    weight = col("clause_weight")
    return [lit(1.0), log1p(weight), log1p(100 * weight / (col("n_tokens") + 100))]


def _fit_coefficients(
    features: np.ndarray, labels: np.ndarray, num_iterations: int = 500
) -> tuple[float, ...]:
    """Fit a logistic regression regularized towards the prior, so no minimum number of labels is required."""
    prior = np.array(PRIOR_COEFFICIENTS)
    # Using a fixed bound on the Hessian makes every update an ascent step.
    inverse_hessian = np.linalg.inv(
        features.T @ features / 4 + PRIOR_STRENGTH * np.eye(len(prior))
    )
    coefs = prior
    for _ in range(num_iterations):
        probabilities = (1 + np.tanh(features @ coefs / 2)) / 2
        coefs = coefs + inverse_hessian @ (
            features.T @ (labels - probabilities) - PRIOR_STRENGTH * (coefs - prior)
        )
        coefs[1:] = np.maximum(coefs[1:], 0)
    return tuple(coefs.tolist())
