"""Mix sources to target weights using Webster/Sainte-Lague apportionment of equal-sized blocks of words.

The mix is a whole number of blocks, apportioned first among sources by target and then among each source's
shards by size. Each shard arranges its documents in a ring, in seeded order, and samples its quota of
consecutive blocks from a seeded offset. Every word of a source is therefore equally likely to be sampled,
no word repeats until its whole shard has been used, and at most two documents per shard are split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    nullif,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.tables import materialize_keys, stores_result, select_texts
from tillhouse.llm.words import WORD
from tillhouse.operators.joins import lookup_join
from tillhouse.scratch import materialize

BLOCK_WORDS = 1024
# The block size is reduced until the smallest target spans this many blocks, which keeps its rounding error small.
BLOCKS_PER_TARGET = 200
# Target documents per shard, up to MAX_SHARDS per source. Sharding limits skew from a dominant source.
SHARD_DOCUMENTS = 256
MAX_SHARDS = 65_536


@stores_result
def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: int = 2,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan for ``volume`` times the corpus word count, split by the ``weight`` of each ``source``.

    Targets are capped at ``max_repeats`` times the source size; the excess is redistributed by weight.
    Returns each row's ``doc_id``, ``source``, ``shard``, word count as ``size``, ``source_size``, ``target``,
    sampled word count as ``taken``, and sampled word ranges as ``spans``, one for each time the row is used.

    A null source is treated like any other, and sources without a positive weight are not sampled. A null or
    empty text has size 0 and no spans. Rows with null or duplicate ids are included. Apportionment ties go
    to the first source or shard. Other columns are ignored, and empty input gives empty output. The plan is
    deterministic for the same rows and seed.
    """
    texts = select_texts(docs, "source")
    word_count = regexp_count("text", lit(WORD)).cast("long")
    doc_sizes = materialize(
        texts.select(
            "doc_id", "source", word_count.alias("size"), _row_hash().alias("row_hash")
        ),
        "sizes",
    )
    num_shards = least(ceil(count("*") / SHARD_DOCUMENTS), lit(MAX_SHARDS))
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), num_shards.alias("shards")
    )
    sources = lookup_join(
        sources, weights.select("source", "weight"), ["source"], "left"
    )
    sources = materialize(
        _with_blocks(_with_targets(sources, volume, max_repeats), block_words),
        "sources",
    )

    seeded_hash = xxhash64(lit(seed), "doc_id", "row_hash")
    # Collapse identical rows into one with a count, so that duplicates cannot skew a shard.
    deduped = doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("copies"))
    sharded = lookup_join(
        deduped, sources.select("source", "shards"), ["source"]
    ).withColumn("shard", pmod(seeded_hash, "shards"))
    sharded = materialize(
        sharded.withColumn("words", expr("size * copies")).drop("shards"), "dealt"
    )
    shard_sizes = lookup_join(
        sharded.groupBy("source", "shard").agg(F.sum("words").alias("ring")),
        sources,
        ["source"],
    )
    quotas = apportion(shard_sizes, "ring", "blocks", within=["source"], ties=["shard"])
    blocks_in_shard = greatest(expr("ring div block"), lit(1))
    quotas = quotas.withColumns(
        {
            "first": pmod(xxhash64(lit(seed), "source", "shard"), blocks_in_shard)
            * col("block"),
            "length": least(expr("seats * block"), max_repeats * col("ring")),
        }
    )

    shard_window = Window.partitionBy("source", "shard").orderBy(
        seeded_hash, "doc_id", "row_hash"
    )
    cumulative_words = F.sum("words").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    doc_offsets = sharded.withColumn("place", cumulative_words - col("words"))
    expanded = _repeated(
        lookup_join(doc_offsets, materialize(quotas, "quotas"), ["source", "shard"]),
        "copies",
        "copy",
    )
    plan = expanded.withColumn(
        "spans", _sampled_spans(expr("place + copy * size"), max_repeats)
    )
    sampled_words = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "shard",
        "spans",
        "row_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, with one row per span in the plan and the original ids and columns of ``docs``.

    A span that covers a whole document leaves its text unchanged. Otherwise the text is sliced to the span's words.
    """
    spans = plan.select("doc_id", "row_hash", "size", inline("spans"))
    span_counts = spans.groupBy(*spans.columns).agg(count("*").alias("uses"))
    duplicate_keys = materialize_keys(
        plan.groupBy("doc_id", "row_hash").count().filter("count > 1").drop("count")
    )
    keys = ["doc_id", "row_hash"]
    keyed_docs = docs.select(
        col("doc_id").cast("long"),
        _row_hash().alias("row_hash"),
        struct("*").alias("row"),
    )
    deduped = lookup_join(keyed_docs, duplicate_keys, keys, "left_semi").dropDuplicates(
        keys
    )
    sampled = lookup_join(
        lookup_join(keyed_docs, duplicate_keys, keys, "left_anti").union(deduped),
        materialize_keys(span_counts),
        keys,
    )

    spaced_words = regexp_extract_all("row.text", lit(rf"{WORD}[\x20\x09-\x0D]*"), 0)
    excerpt = array_join(
        F.slice(spaced_words, expr("int(start + 1)"), expr("int(stop - start)")), ""
    )
    text = when(expr("stop - start = size"), col("row.text")).otherwise(excerpt)
    return _repeated(
        sampled.withColumn("row", col("row").withField("text", text)), "uses", "use"
    ).select("row.*")


def repeating_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern`` over the sources in code point order, with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", lit(list(pattern))[source_idx % len(pattern)])
    )


def apportion(
    df: DataFrame,
    weight_col: str,
    total_col: str,
    within: Sequence[str],
    ties: Sequence[str],
) -> DataFrame:
    """Add ``seats`` by allocating each group's ``total_col`` seats to the highest quotients weight / 1, 3, 5 and so on.

    Rounding shifts each row by at most half a seat, so a row's allocation lies between its proportional shares
    of the total minus and plus half the group's row count. Only the quotients between those bounds are ranked:
    a few per row, regardless of the total.
    """
    group_window = Window.partitionBy(*within)
    share = coalesce(
        try_divide(weight_col, F.sum(weight_col).over(group_window)), lit(0.0)
    )
    margin = count("*").over(group_window) / 2
    with_bounds = df.withColumns(
        {
            "sure": greatest(floor(share * (col(total_col) - margin)) - 1, lit(0)),
            "most": ceil(share * (col(total_col) + margin)) + 1,
        }
    )
    candidates = with_bounds.withColumn(
        "open", col(total_col) - F.sum("sure").over(group_window)
    )
    candidates = candidates.withColumn(
        "seat", explode(sequence(col("sure") + 1, "most"))
    )
    quotient = col(weight_col) / (2 * col("seat") - 1)
    rank = row_number().over(
        group_window.orderBy(quotient.desc(), *map(asc_nulls_last, ties))
    )
    allocations = candidates.withColumn("won", (rank <= col("open")) & (quotient > 0))
    return allocations.groupBy(*df.columns).agg(
        (F.max("sure") + count_if("won")).alias("seats")
    )


def _with_targets(sources: DataFrame, volume: float, max_repeats: int) -> DataFrame:
    """Add ``target`` by water-filling: sources saturate in order of limit / weight, and the excess is redistributed."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    limit = when(weight > 0, max_repeats * col("source_size")).otherwise(0)
    global_window = Window.partitionBy()
    ordered_window = global_window.orderBy(try_divide(limit, weight), "source")
    allocated = coalesce(
        F.sum(limit).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    remaining_weight = F.sum(weight).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    remaining_weight -= coalesce(
        F.sum(weight).over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    levels = sources.withColumn(
        "level",
        try_divide(
            volume * F.sum("source_size").over(global_window) - allocated,
            remaining_weight,
        ),
    )
    return levels.withColumn(
        "target", least(limit, weight * F.max("level").over(global_window))
    ).drop("level", "weight")


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    global_window = Window.partitionBy()
    min_target = F.min(nullif("target", lit(0.0))).over(global_window)
    block_size = greatest(
        least(floor(min_target / BLOCKS_PER_TARGET), lit(block_words)), lit(1)
    )
    total_blocks = F.round(F.sum("target").over(global_window) / col("block")).cast(
        "long"
    )
    allocations = apportion(
        sources.withColumn("block", block_size).withColumn("house", total_blocks),
        "target",
        "house",
        [],
        ["source"],
    )
    return allocations.withColumnRenamed("seats", "blocks").drop("house")


def _sampled_spans(doc_offset: Column, max_repeats: int) -> Column:
    """Return the sampled word ranges of the document at ``doc_offset``, at most one per pass over its shard."""
    spans = []
    for pass_idx in range(max_repeats + 1):
        relative_start = col("first") - doc_offset - pass_idx * col("ring")
        start = greatest(relative_start, lit(0))
        stop = least(relative_start + col("length"), "size")
        spans.append(struct(start.alias("start"), stop.alias("stop")))
    return F.filter(array(*spans), lambda span: span["start"] < span["stop"])


def _repeated(
    df: DataFrame, count_col: str, index_col: str, chunk_size: int = 65_536
) -> DataFrame:
    """Repeat each row ``count_col`` times, numbered from 0 in ``index_col``. Exploding in two stages limits array size."""
    last_idx = col(count_col) - 1
    chunks = df.withColumn(
        index_col, explode(sequence(lit(0), last_idx, lit(chunk_size)))
    )
    return chunks.withColumn(
        index_col,
        explode(sequence(index_col, least(col(index_col) + chunk_size - 1, last_idx))),
    )


def _row_hash() -> Column:
    """Hash the source and text to distinguish rows that share an id."""
    return xxhash64(
        isnull("source"), "source", make_valid_utf8(coalesce("text", lit("")))
    )
