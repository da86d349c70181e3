"""DataFrame steps that the corpus operators share. None of them runs Python on the executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tillhouse.scratch import materialize, scratch_folder, scratch_scope
from tillhouse.session import changed_settings

# A set of numeric keys is broadcast up to this many rows, some 50 MB, and shuffled beyond.
MAX_BROADCAST_KEYS = 1_000_000

_JOB_SETTINGS = {
    # Every step ends in a stored table, so its shuffle files need not wait for a garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A batch is held outside the heap, both by the executor and by its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def sanitize_text(column: str = "text") -> Column:
    """The text of a row, empty if null. Bytes that are not UTF-8 become replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_texts(docs: DataFrame, *others: Column | str) -> DataFrame:
    """``doc_id`` and ``text`` without the caller's other columns, whose names so cannot clash."""
    return docs.select(col("doc_id").cast("long"), sanitize_text(), *others)


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Numeric keys, stored and counted, to pick texts by. Up to the bound, no text is shuffled for that."""
    keys = materialize(keys, "keys")
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def find_duplicate_ids(docs: DataFrame) -> DataFrame:
    """The key set of the ``doc_id`` values that stand in several rows."""
    return materialize_keys(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )


def split_by_id_validity(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``doc_id`` names one text, and the rest: null ids and ids of several different texts."""
    versions = (
        texts.join(find_duplicate_ids(texts), "doc_id", "left_semi")
        .select("doc_id", xxhash64("text"))
        .distinct()
    )
    ambiguous = find_duplicate_ids(versions)
    identified = texts.filter("doc_id IS NOT NULL").join(
        ambiguous, "doc_id", "left_anti"
    )
    return identified, texts.filter("doc_id IS NULL").union(
        texts.join(ambiguous, "doc_id", "left_semi")
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """A block whose intermediate tables and shuffles do not outlast it."""
    with scratch_scope(spark), changed_settings(spark, _JOB_SETTINGS):
        yield


def stores_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run an operator at once in a :func:`workspace`, and keep only its result in scratch space."""

    @wraps(operator)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        folder = f"{scratch_folder(spark, operator.__name__)}/result"
        with workspace(spark):
            result = operator(rows, *arguments, **options)
            result.write.parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run
