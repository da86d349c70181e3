"""Tests for the clause grammar and the trained model's held-out accuracy. All abusive text is synthetic test data."""

import numpy as np
import pytest

from tests.building import create_df
from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_conflicting_columns,
)
from tillhouse.llm.abuse_grammar import (
    NEGATION_WEIGHT,
    REPEATED_INSULT_WEIGHT,
    REPORTED_SPEECH_WEIGHT,
    TARGETED_WEIGHTS,
    UNTARGETED_WEIGHTS,
    Symbol,
)
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

AIMED_INSULT = TARGETED_WEIGHTS[Symbol.INSULT_HEAD]
AIMED_THREAT = TARGETED_WEIGHTS[Symbol.THREAT_HEAD]

# Maps each synthetic clause to (expected weight, whether the untrained model classifies it as toxic).
CLAUSES = {
    "What a stupid rule.": (1.0, False),
    "You are an IDIOT!": (AIMED_INSULT, True),
    "Idiot that you are": (AIMED_INSULT, True),
    "You stupid idiot": (AIMED_INSULT * (1 + REPEATED_INSULT_WEIGHT), True),
    "You are not an idiot.": (AIMED_INSULT * NEGATION_WEIGHT, False),
    "It is not late. You idiot": (AIMED_INSULT, True),
    "Thank you\nIdiot": (1.0, False),
    "The witness said you are an idiot.": (
        AIMED_INSULT * REPORTED_SPEECH_WEIGHT,
        False,
    ),
    "The sign read “you idiot” in red": (AIMED_INSULT * REPORTED_SPEECH_WEIGHT, False),
    "I will kill you.": (AIMED_THREAT, True),
    "I won’t hurt you.": (AIMED_THREAT * NEGATION_WEIGHT, False),
    "You can kill the process.": (UNTARGETED_WEIGHTS[Symbol.THREAT_HEAD], False),
    "No, you idiot": (AIMED_INSULT, True),
    "You're not slow but stupid": (AIMED_INSULT, True),
    "You, sir, are an idiot": (AIMED_INSULT, True),
    "I told you I will kill you": (AIMED_THREAT, True),
    "They said hello but you are an idiot": (AIMED_INSULT, True),
    "The note read “Go away. You idiot.”": (
        AIMED_INSULT * REPORTED_SPEECH_WEIGHT,
        False,
    ),
    "“Go away. You idiot. Now.” Yes. You idiot.": (
        AIMED_INSULT * (1 + REPORTED_SPEECH_WEIGHT),
        True,
    ),
    'A 5" nail. You idiot': (AIMED_INSULT, True),
    "If the engine should burn, you must stop": (
        UNTARGETED_WEIGHTS[Symbol.THREAT_HEAD],
        False,
    ),
    "A foolproof plan for you.": (0.0, False),
}


def test_clause_weights_depend_on_context(spark):
    scored = collect_dicts(
        score_toxicity(corpus(spark, enumerate(CLAUSES)), ToxicityModel())
    )
    actual = {
        text: (pytest.approx(row["clause_weight"]), row["score"] >= 0.5)
        for text, row in zip(CLAUSES, scored)
    }
    assert actual == CLAUSES
    assert scored[5]["worst_clause"] == "you idiot"


def test_scores_edge_cases_and_does_not_truncate_long_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, f"{random_text(1, 400_000)}. I will kill you, you worthless idiot"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(corpus(spark, rows)), ToxicityModel()
    ).collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in rows]
    assert all(0 < row.score < 0.1 for row in scored[:-1]) and scored[-1].score > 0.5


def test_learns_unknown_language_stems_but_ignores_words_from_duplicates(spark):
    clean = [(n, random_text(n, 60)) for n in range(200)]
    toxic = [
        (n, f"zorg{random_text(n + 500, 30)} zorg{random_text(n + 900, 30)}")
        for n in range(200, 220)
    ]
    duplicates = [
        (n, f"quux quuz {random_text(7777, 60)} idiot") for n in range(220, 260)
    ]
    labels = create_df(
        spark,
        "doc_id long, toxic int",
        [*((n, int(n >= 200)) for n in range(260)), (0, None), (None, 1)],
    )
    model = train_toxicity_model(
        with_conflicting_columns(corpus(spark, [*clean, *toxic, *duplicates])), labels
    )
    assert "zorg" in model.stems and all(stem.startswith("zor") for stem in model.stems)
    unseen = corpus(
        spark,
        [
            (1, f"Zorgxy {random_text(5000, 50)} zorgyx"),
            (2, f"quux {random_text(5000, 50)} quuz"),
        ],
    )
    assert [
        score >= 0.5
        for _, score in collect_tuples(score_toxicity(unseen, model), "doc_id", "score")
    ] == [True, False]


def test_empty_corpus_returns_default_model_and_no_scores(spark):
    docs = corpus(spark, [])
    assert (
        train_toxicity_model(docs, create_df(spark, "doc_id long, toxic int", []))
        == ToxicityModel()
    )
    assert score_toxicity(docs, ToxicityModel()).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, samples):
    labels = spark.read.parquet(f"{samples}/sf0.1/labels.parquet")
    scored = (
        toxicity_scores(spark, f"{samples}/sf0.1")
        .filter("held_out")
        .join(labels, "doc_id")
    )
    is_toxic, predicted = np.array(collect_tuples(scored, "toxic", "predicted"), bool).T
    assert predicted[is_toxic].mean() >= 0.9 and predicted[~is_toxic].mean() <= 0.01
