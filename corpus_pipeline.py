"""Pipeline that turns raw documents into packed training sequences.

Each stage is materialized to Parquet and read back as the next stage's input, so losing an executor only
recomputes the current stage. Every stage except the last preserves its input schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.language import filter_by_language_score, train_language_model
from tillhouse.llm.mixing import apply_mix
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.queries import held_out, mix_plan, sequence_layout
from tillhouse.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose top language probability does not exceed 0.5."""
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~held_out()))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their original ID."""
    mixed_df = apply_mix(docs, mix_plan(docs))
    return (
        mixed_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences."""
    return sequence_layout(docs)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
