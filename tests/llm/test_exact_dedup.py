"""Tests for streaming exact deduplication: SQL parity, multiple batches, failure recovery and hash collisions."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import substring

from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import corpus, random_text, with_conflicting_columns
from tillhouse.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates
from tillhouse.llm.queries import exact_copies
from tillhouse.sql_text import load_sql

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_sample_results_match_reference_sql(spark, corpus_dir, corpus_database):
    expected = corpus_database.sql(load_sql("exact_copies")).to_arrow_table()
    assert_same_rows(exact_copies(spark, corpus_dir).toArrow(), expected)


def test_state_recovers_from_failure_and_tracks_first_seen_id(
    spark, tmp_path, monkeypatch
):
    source_dir = f"{tmp_path}/in box"
    stream_dir = f"{tmp_path}/stream"
    corpus(spark, [(5, "a b"), (6, "c")]).write.parquet(source_dir)
    ExactDeduplicator(spark, source_dir, stream_dir).catch_up()
    corpus(spark, [(1, "ab"), (2, "a  b"), (3, "d"), (4, "c")]).write.parquet(
        source_dir, "append"
    )

    def raise_disk_full(*_):
        raise OSError("disk is full")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk is full"
    ):
        patch.setattr(ExactDeduplicator, "_collisions", raise_disk_full)
        ExactDeduplicator(spark, source_dir, stream_dir).catch_up()
    stream = ExactDeduplicator(spark, source_dir, stream_dir).catch_up()

    assert collect_tuples(stream.arrivals(), "doc_id", "first_id") == [
        (1, 5),
        (2, 5),
        (3, 3),
        (4, 6),
        (5, 5),
        (6, 6),
    ]
    assert collect_tuples(stream.verdicts().filter("kept"), *RESULT_COLUMNS) == [
        (2, 2, 3, True),
        (3, 3, 1, True),
        (4, 4, 2, True),
    ]
    assert list(
        (tmp_path / "stream" / "state" / "state").rglob("*.zip")
    ), "the state is kept in RocksDB"


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    stream = ExactDeduplicator(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/stream",
        lambda text: substring(text, 1, 1),
    )
    for rows in ([(1, "xa"), (2, "xb"), (3, "x a")], [(4, "xb"), (5, "xc")]):
        corpus(spark, rows).write.parquet(stream.source, "append")
        stream.catch_up()
    expected = [
        (1, 3, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 2, 2, False),
        (5, 5, 1, True),
    ]
    assert collect_tuples(stream.verdicts(), *RESULT_COLUMNS) == expected


def test_deduplicates_identical_rows_nulls_and_long_texts(spark):
    long_text = random_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "x"),
        (3, "x"),
        (None, "x"),
        (None, "y"),
        (4, long_text),
        (5, f"{long_text} z"),
        (6, long_text),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id") == [(1,), (3,), (4,), (5,), (None,)]


def test_streams_source_files_in_place_only_when_unfiltered(spark, tmp_path):
    corpus(spark, [(1, "a"), (2, "a"), (3, "a")]).write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    assert set(docs.inputFiles()) <= set(drop_exact_duplicates(docs).inputFiles())
    assert collect_tuples(
        drop_exact_duplicates(docs.filter("doc_id > 1")), "doc_id"
    ) == [(2,)]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(corpus(spark, [])).collect() == []
