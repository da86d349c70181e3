"""Tests for substring deduplication against a brute-force comparison of all paragraphs and word windows."""

from tests.comparing import collect_dicts, collect_tuples
from tests.llm.corpus import (
    reference_components,
    corpus,
    replace_random_words,
    lowercase_words,
    random_text,
    build_shingles,
    with_conflicting_columns,
    split_on_whitespace,
)
from tillhouse.llm.queries import deduplicated_texts
from tillhouse.llm.substring_dedup import remove_passages, repeated_passages


def reference_substring_dedup(
    texts: dict[int, str | None], min_words: int = 50
) -> dict[int, list[str]]:
    paragraph_shingles = {}
    for doc_id, text in texts.items():
        start = 0
        for line in (text or "").split("\n"):
            if (word_count := len(split_on_whitespace(line))) >= min_words:
                paragraph_shingles[doc_id, start, start + word_count] = build_shingles(
                    line
                )
            start += word_count
    removed_positions = {doc_id: set() for doc_id in texts}
    for (doc_id, start, stop), (first_doc_id, *_) in reference_components(
        paragraph_shingles
    ).items():
        if doc_id > first_doc_id:
            removed_positions[doc_id].update(range(start, stop))

    first_doc_by_window, remaining_words = {}, {}
    for doc_id in sorted(texts):
        words, removed = lowercase_words(texts[doc_id]), removed_positions[doc_id]
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + min_words]), doc_id
                )
                < doc_id
            ):
                removed.update(range(start, start + min_words))
        remaining_words[doc_id] = [
            word
            for i, word in enumerate(split_on_whitespace(texts[doc_id]))
            if i not in removed
        ]
    return remaining_words


def assert_cleaned(rows: list[dict], texts: dict[int, str | None]) -> None:
    assert {
        row["doc_id"]: split_on_whitespace(row["text"]) for row in rows
    } == reference_substring_dedup(texts)
    for row in rows:
        original = texts[row["doc_id"]] or ""
        removed = [
            word
            for span in row["removed_spans"]
            for word in split_on_whitespace(original[span["start"] : span["stop"]])
        ]
        assert (
            row["n_removed_words"]
            == len(removed)
            == len(split_on_whitespace(original))
            - len(split_on_whitespace(row["text"]))
        )
        assert removed or row["text"] == original


def test_sample_matches_brute_force(spark, corpus_dir, sample_rows):
    texts = {row["doc_id"]: row["text"] for row in sample_rows}
    assert_cleaned(collect_dicts(deduplicated_texts(spark, corpus_dir)), texts)


def test_removes_exact_and_near_duplicate_passages_unless_too_short(
    spark, many_partitions
):
    duplicate = random_text(1, 50)
    too_short = random_text(2, 49)
    paragraph = random_text(3, 90)
    texts = [
        f"{random_text(100 + n, n)} {duplicate} é{random_text(200 + n, 60)}"
        for n in range(30)
    ]
    texts += [
        f"{random_text(300 + n, 30)} {too_short} {random_text(400 + n, 30)}"
        for n in range(10)
    ]
    texts += [
        f"{random_text(500 + n, 8)}\n{replace_random_words(paragraph, n, 1 + n % 3)}\n{random_text(600 + n, 8)}"
        for n in range(60)
    ]
    texts += [
        duplicate.upper().replace(" ", "\n"),
        f"{random_text(4, 60)}\n{random_text(4, 60)}",
    ]
    texts += [
        f"{random_text(1000 + n, 70)} {random_text(700 + n // 2, 50)} {random_text(2000 + n, 3)}"
        for n in range(200)
    ]
    docs = corpus(spark, enumerate(texts))
    passages = repeated_passages(docs, block_members=5)
    rows = collect_dicts(remove_passages(docs, passages).orderBy("doc_id"))
    assert_cleaned(rows, dict(enumerate(texts)))
    assert [row["n_removed_words"] for row in rows[:40]] == [0, *[50] * 29, *[0] * 10]
    assert [row["n_removed_words"] for row in rows[100:]] == [50, 0, *[0, 50] * 100]
    assert set(collect_tuples(passages, "kind")) == {("paragraph",), ("run",)}


def test_handles_duplicate_rows_and_null_or_conflicting_ids(spark):
    passage = random_text(1, 60)
    text = f"Title\n{passage}\nThe end"
    rows = [
        (1, passage),
        (1, passage),
        (2, text),
        (2, text),
        (3, text),
        (3, "other"),
        (4, None),
        (None, text),
    ]
    docs = with_conflicting_columns(corpus(spark, rows))
    cleaned = collect_tuples(
        remove_passages(docs, repeated_passages(docs)), "doc_id", "text"
    )
    assert cleaned == [
        *rows[:2],
        *[(2, "Title\nThe end")] * 2,
        *rows[4:6],
        (4, ""),
        (None, text),
    ]


def test_empty_corpus_returns_no_rows(spark):
    docs = corpus(spark, [])
    assert remove_passages(docs, repeated_passages(docs)).collect() == []
