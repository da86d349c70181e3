"""End-to-end tests for the corpus pipeline, checking each stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.comparing import collect_dicts
from tests.llm.corpus import (
    reference_components,
    corpus,
    build_shingles,
    with_conflicting_columns,
    split_on_whitespace,
)
from tillhouse.scratch import materialize


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir, sample_rows):
    sample_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = with_conflicting_columns(sample_df.union(sample_df.filter("doc_id < 5")))
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus_dir), name)
        stage_outputs.append(collect_dicts(docs))
    lang_filtered, exact_deduped, near_deduped, mixed, chunks = stage_outputs

    ids_with_letters = {
        row["doc_id"] for row in sample_rows if any(map(str.isalpha, row["text"] or ""))
    }
    labelled_ids = {row["doc_id"] for row in sample_rows if row["lang"]}
    assert labelled_ids <= {row["doc_id"] for row in lang_filtered} <= ids_with_letters

    dedup_keys = [
        ["".join(split_on_whitespace(row["text"])) for row in rows]
        for rows in (lang_filtered, exact_deduped)
    ]
    assert sorted(dedup_keys[1]) == sorted(set(dedup_keys[0]))

    canonical_ids = set(
        reference_components(
            {row["doc_id"]: build_shingles(row["text"]) for row in exact_deduped}
        ).values()
    )
    assert sorted(row["doc_id"] for row in near_deduped) == sorted(canonical_ids)

    words_before, words_after = (
        sum(len(split_on_whitespace(row["text"])) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.005)
    assert all(row["n_chars"] == len(row["text"]) for row in mixed)

    assert Counter(row["doc_id"] for row in chunks if row["piece"] == 0) == Counter(
        row["doc_id"] for row in mixed
    )


def test_returns_empty_output_when_all_documents_are_filtered_out(spark, tmp_path):
    corpus(spark, [(1, None, None, None), (None, "123")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
