"""Named queries that apply each corpus operator, with its production parameters, to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from tillhouse.llm.exact_dedup import find_exact_duplicates_in_files
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.language import identify_language, train_language_model
from tillhouse.llm.mixing import mix_sources, repeating_weights
from tillhouse.llm.near_dedup import near_duplicates
from tillhouse.llm.packing import SEQUENCE_TOKENS, tokenize_and_chunk, pack_pieces
from tillhouse.llm.quality import judge_quality
from tillhouse.llm.substring_dedup import remove_passages, repeated_passages
from tillhouse.llm.tokens import count_tokens, tokenizer_path
from tillhouse.llm.toxicity import score_toxicity, train_toxicity_model

TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE_MULTIPLIER = 1.5
MAX_REPEATS = 2


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def quality_filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language/source thresholds."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return judge_quality(_table(spark, data_dir)).select(
        "doc_id", *count_columns, "base_failed", "kept", "outlying"
    )


def packed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return sequence_layout(_table(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates_in_files(spark, f"{data_dir}/documents.parquet")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its near-duplicate cluster, based on shingle similarity."""
    return near_duplicates(_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out labels."""
    docs = _table(spark, data_dir)
    model = train_toxicity_model(
        docs, _table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = score_toxicity(docs, model)
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "worst_clause"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the data mix."""
    plan = mix_plan(_table(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = _table(spark, data_dir)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and report what was removed from each document."""
    docs = _table(spark, data_dir)
    return remove_passages(docs, repeated_passages(docs)).withColumn(
        "has_repeats", col("n_removed_words") > 0
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the sequence length."""
    counts = count_tokens(_table(spark, data_dir), tokenizer_path(TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def held_out() -> Column:
    """Return a predicate for the deterministic 20% of documents held out from model training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan the production data mix: 1.5 times the corpus word count, using each document at most twice."""
    return mix_sources(
        docs, repeating_weights(docs, SOURCE_WEIGHTS), MIX_SIZE_MULTIPLIER, MAX_REPEATS
    )


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Pack documents with the production settings, replacing each chunk's token ids with a checksum."""
    chunks = tokenize_and_chunk(docs, tokenizer_path(TOKENIZER))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
