"""Tests for quality filtering: text counts, quantile sketch accuracy and per-group thresholds."""

import numpy as np
import pytest

from tests.building import create_df
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import corpus, random_text, with_conflicting_columns
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.quantiles import (
    RELATIVE_ERROR,
    merge_sketches,
    estimate_quantiles,
    build_sketches,
)
from tillhouse.llm.queries import quality_filter_results
from tillhouse.sql_text import load_sql


@pytest.fixture(scope="module")
def verdicts(spark, corpus_dir):
    return quality_filter_results(spark, corpus_dir).toArrow()


def test_counts_match_sql(verdicts, corpus_database):
    expected = corpus_database.sql(load_sql("text_counts")).to_arrow_table()
    assert_same_rows(verdicts.drop_columns(["kept", "outlying"]), expected)


def test_keeps_high_quality_and_rejects_low_quality_documents(
    verdicts, corpus_database
):
    corpus_database.register("verdicts", verdicts)
    query = "SELECT quality, avg(kept::INT) FROM verdicts JOIN labels USING (doc_id) WHERE NOT base_failed GROUP BY 1"
    pass_rates = dict(corpus_database.sql(query).fetchall())
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
    assert not corpus_database.sql(
        "FROM verdicts WHERE base_failed AND kept"
    ).fetchall()


def test_merged_sketch_quantiles_are_within_relative_error(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3000), np.zeros(500))
    df = create_df(
        spark,
        "day int, kind string, value double",
        [(n % 7, "a", v) for n, v in enumerate([*values, None])],
    )
    quantiles = {"low": 0.05, "middle": 0.5, "high": 0.99}
    merged = merge_sketches(build_sketches(df, ["day", "kind"], "value"), ["kind"])
    ((_, count, *estimates),) = collect_tuples(
        estimate_quantiles(merged, ["kind"], quantiles)
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert count == 3500 and estimates == pytest.approx(exact, rel=RELATIVE_ERROR)


def test_outlier_thresholds_are_computed_per_group(spark):
    def make_markup_text(seed: int) -> str:
        return random_text(seed, 200).replace("a", "*")

    def make_long_word_text(seed: int) -> str:
        return " ".join(word * 4 for word in random_text(seed, 200).split())

    rows = [(n, random_text(n, 200), "aa", "news") for n in range(600)]
    rows += [(n, make_markup_text(n), "aa", None) for n in range(600, 750)]
    rows += [(n, make_long_word_text(n), None, "news") for n in range(750, 900)]
    outliers = [
        (-1, make_markup_text(600), "aa", "news"),
        (-2, make_long_word_text(750), "aa", "news"),
        (-3, make_markup_text(600), "aa", "new site"),
    ]
    edge_cases = [
        (-4, None, None, None),
        (None, random_text(1, 200), "aa", "news"),
        rows[0],
    ]
    result_df = judge_quality(
        with_conflicting_columns(corpus(spark, [*rows, *outliers, *edge_cases]))
    )
    assert result_df.count() == 906
    rejected = collect_tuples(result_df.filter("NOT kept"), "doc_id", "outlying")
    assert rejected == [
        (-4, ()),
        (-3, ("symbols",)),
        (-2, ("word_length",)),
        (-1, ("symbols",)),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert judge_quality(corpus(spark, [])).collect() == []
