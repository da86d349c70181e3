"""Near-duplicate detection using SetSketch LSH banding, joint estimation and exact verification."""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from xxhash import xxh3_128_digest

from tillhouse.llm.batches import map_texts
from tillhouse.llm.linking import BLOCK_SIZE, Banding, SimilarityLinker
from tillhouse.llm.set_sketch import joint_estimate, merge_sketches, build_set_sketch
from tillhouse.llm.tables import (
    materialize_keys,
    find_duplicate_ids,
    split_by_id_validity,
    stores_result,
    select_texts,
)
from tillhouse.llm.words import shingle_sets
from tillhouse.scratch import materialize

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 75
# Probability of missing a pair exactly at the threshold. It drops steeply above that, to 1e-9 at 80% similarity.
FALSE_NEGATIVE_RATE = 1e-6
MAX_REGISTERS = 300
# Larger shingle sets are sketched in chunks, and the sketches are then merged.
_SHINGLES_PER_CHUNK = 1 << 16


@stores_result
def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
    block_members: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Two documents are linked if the Jaccard similarity of their ASCII-lowercased word shingles is at least
    ``percent``. Each connected component is identified by its smallest id, and that document is kept.

    A text shorter than one shingle counts as a single shingle. Null or blank texts have no shingles. They are
    never linked and always kept, as are rows whose id is null or maps to multiple distinct texts. Duplicate rows
    count as one document and get the same result. Other columns are ignored. Empty input returns an empty result.
    """
    banding = Banding.tuned(percent / 100, FALSE_NEGATIVE_RATE, MAX_REGISTERS)

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        doc_shingles = shingle_sets(batch["text"], shingle_words)
        sketches = []
        for shingles in doc_shingles:
            chunks = (
                shingles[start : start + _SHINGLES_PER_CHUNK]
                for start in range(0, len(shingles) or 1, _SHINGLES_PER_CHUNK)
            )
            sketches.append(
                reduce(
                    merge_sketches,
                    (build_set_sketch(chunk, banding.values) for chunk in chunks),
                ).tobytes()
            )
        digests = list(map(xxh3_128_digest, doc_shingles))
        return {
            "id": batch["doc_id"],
            "n_shingles": list(map(len, doc_shingles)),
            "digest": digests,
            "sketch": sketches,
        }

    def fetch_texts(ids: DataFrame) -> DataFrame:
        return (
            valid_id_docs.toDF("id", "text")
            .join(materialize_keys(ids), "id", "left_semi")
            .distinct()
        )

    valid_id_docs, invalid_id_docs = split_by_id_validity(select_texts(docs))
    base_schema = "id long, n_shingles long"
    doc_sketches = materialize(
        map_texts(
            valid_id_docs, sketch_batch, f"{base_schema}, digest binary, sketch binary"
        ),
        "sketches",
    )
    linker = SimilarityLinker(
        banding, joint_estimate, shingle_words, percent, block_members
    )
    components = linker.components(doc_sketches.filter("n_shingles > 0"), fetch_texts)
    singletons = map_texts(invalid_id_docs, sketch_batch, base_schema).union(
        doc_sketches.filter("n_shingles = 0").select("id", "n_shingles")
    )
    result = components.unionByName(singletons.withColumn("component", col("id")))
    return result.selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_JACCARD_PERCENT,
) -> DataFrame:
    """Keep one row per connected component of near-duplicates, preserving all columns."""
    dropped_ids = (
        near_duplicates(docs, shingle_words, percent)
        .filter("NOT kept")
        .select("doc_id")
    )
    retained_docs = docs.join(materialize_keys(dropped_ids), "doc_id", "left_anti")
    duplicate_ids = find_duplicate_ids(docs)
    deduplicated = retained_docs.join(
        duplicate_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return (
        retained_docs.join(duplicate_ids, "doc_id", "left_anti")
        .union(deduplicated)
        .to(docs.schema)
    )
