"""Tests for prediction by partial matching (PPM) language ID, using a reference coder and held-out documents."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from tillhouse.llm.queries import document_languages

# Training texts for two synthetic languages.
TRAINING = {
    "aa": [random_text(1, 300, "abcdé"), "x", ""],
    "bb": [random_text(2, 300, "cdefg"), "Ge, 12 fed!"],
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (0, text, language) for language, texts in TRAINING.items() for text in texts
    ]
    return with_conflicting_columns(
        corpus(spark, [*rows, (1, "unlabelled zzz", None), (2, None, "aa")])
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, order=3)


def contexts(text: str, order: int):
    data = (
        b" " * order
        + re.sub(rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()).lstrip()
    )
    return [
        (data[index - order : index], data[index]) for index in range(order, len(data))
    ]


def reference_code_length(text: str, training_texts: list[str], order: int) -> float:
    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for example in training_texts for pair in contexts(example, order)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in contexts(text, order):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("slice_grams", [1, 7, 10_000])
def test_code_lengths_match_reference(model, slice_grams):
    texts = [
        random_text(3, 40, "abcdé"),
        "",
        "g",
        "  Fed, FED; zz 語",
        random_text(4, 40, "abcdefgh"),
        "...",
    ]
    expected = [
        [reference_code_length(text, examples, 3) for text in texts]
        for examples in TRAINING.values()
    ]
    assert model.code_lengths(pa.array(texts), slice_grams) == pytest.approx(
        np.array(expected)
    )


def test_pruned_model_respects_max_nodes_and_stays_normalized(labelled):
    pruned = train_language_model(labelled, order=3, max_nodes=300)
    assert (
        50
        < sum(
            len(level.grams) for tree in pruned.trees.values() for level in tree.levels
        )
        <= 300
    )
    for context in (b"cdc", b" ab", b"zzz"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert [
            np.exp2(-tree.code_lengths(ngrams)).sum() for tree in pruned.trees.values()
        ] == pytest.approx([1, 1])


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(5, 500_000, "cdefg")),
        (3, "one"),
    ]
    predictions = identify_language(
        with_conflicting_columns(corpus(spark, rows)), model
    ).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ] == [(0, 0), (1, 0), (2, 0), (5, 0)]
    assert all(0.5 <= row.score <= 1 for row in predictions if row.lang_pred != "und")
    assert predictions[-2].lang_pred == "bb"


def test_ties_resolve_alphabetically_and_fail_score_filter(spark):
    docs = corpus(
        spark,
        [
            (doc_id, "same text", language)
            for doc_id, language in enumerate(["cc", "aa", "bb"])
        ],
    )
    model = train_language_model(docs)
    assert set(
        collect_tuples(identify_language(docs, model), "lang_pred", "score")
    ) == {("aa", 1 / 3)}
    assert filter_by_language_score(docs, model).isEmpty()


def test_filters_rows_with_duplicate_ids_independently(spark, model):
    docs = with_conflicting_columns(
        corpus(spark, [(1, "abc"), (1, "123"), (None, "fed"), (None, None), (1, "abc")])
    )
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_tuples(filtered_df, "doc_id", "text") == [
        (1, "abc"),
        (1, "abc"),
        (None, "fed"),
    ]


def test_handles_empty_training_set(spark):
    model = train_language_model(corpus(spark, []))
    assert collect_tuples(identify_language(corpus(spark, [(1, "words")]), model)) == [
        (1, "und", 0.0, None)
    ]
    assert identify_language(corpus(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, corpus_dir, sample_rows):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows if row["lang"]}
    held_out = [
        row
        for row in collect_dicts(document_languages(spark, corpus_dir))
        if row["held_out"]
    ]
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in held_out
        if row["doc_id"] in labels
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) >= 0.99
