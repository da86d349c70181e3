"""Tests for managed Parquet tables, scratch space and the database connector."""

import shutil
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit

from tests.building import documents, create_df, order
from tests.comparing import collect_dicts, collect_tuples
from tillhouse.quality.queries import table_sizes
from tillhouse.quality.tables import compute_table_sizes
from tillhouse.schemas import INT, ORDERS, STRING, schema
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.sources.buckets import BUCKETS_SETTING
from tillhouse.sources.shop import ShopData
from tillhouse.sources.tables import TableLayout, Partitioning, Table

COLUMNS = schema(key=STRING, value=INT)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), TableLayout("things", COLUMNS, key=("key",)))


@pytest.fixture
def divided(spark, tmp_path):
    """Return a table bucketed by ``key`` and partitioned by ``value div 10``."""
    partitioning = Partitioning("tens", lambda: expr("value div 10"))
    return Table(
        spark,
        f"{tmp_path}/it's here",
        TableLayout("things", COLUMNS, ("key",), (), partitioning, bucket_by=("key",)),
    )


def get_data_files(table: Table) -> set[Path]:
    return {Path(unquote(urlparse(file).path)) for file in table.read().inputFiles()}


@pytest.fixture
def rows(spark):
    return lambda **values: create_df(spark, COLUMNS, values.items())


def test_create_initializes_empty_table_with_schema_and_preserves_existing_data(
    table, rows
):
    table.create()
    assert (table.read().dtypes, table.read().count()) == (
        [("key", "string"), ("value", "int")],
        0,
    )
    table.append(rows(a=1), "first")
    table.create()
    assert collect_tuples(table.read()) == [("a", 1)]


def test_append_upsert_and_replace(table, rows):
    table.append(rows(a=1, b=1), "one")
    table.upsert(rows(b=2, c=2), "two")
    table.upsert(rows(c=3), "three")
    table.append(rows(d=4), "four")
    assert collect_tuples(table.read()) == [("a", 1), ("b", 2), ("c", 3), ("d", 4)]
    assert collect_tuples(table.read(before="three")) == [("a", 1), ("b", 2), ("c", 2)]
    assert collect_tuples(table.written_after("one")) == [("b", 2), ("c", 3), ("d", 4)]
    table.replace(table.read().filter(col("value") > 2), "five")
    assert collect_tuples(table.read()) == [("c", 3), ("d", 4)]
    assert len(table.superseded_folders()) == 4


def test_append_is_idempotent_per_run(table, rows):
    table.append(rows(a=1), "run")
    table.append(rows(a=1), "run")
    assert collect_tuples(table.read()) == [("a", 1)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, rows):
    table.append(rows(a=1), "good")
    failing_df = spark.range(4).select(
        lit("b").alias("key"), (1 / (col("id") - 3)).alias("value")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "retried")
    assert collect_tuples(table.read()) == [("a", 1)]
    table.replace(rows(b=2), "retried")
    assert collect_tuples(table.read()) == [("b", 2)]


def test_reads_have_snapshot_isolation(table, rows):
    table.append(rows(a=1), "one")
    snapshot_df = table.read()
    table.replace(rows(b=2), "two")
    assert collect_tuples(snapshot_df) == [("a", 1)]


def test_upsert_rewrites_only_affected_partitions(divided, rows):
    divided.append(rows(a=1, b=2, c=11, d=21), "one")
    unaffected_files = {
        file for file in get_data_files(divided) if file.parent.name == "tens=1"
    }
    divided.upsert(rows(a=3, d=31), "two", outdated=rows(d=21))
    assert collect_tuples(divided.read()) == [("a", 3), ("b", 2), ("c", 11), ("d", 31)]
    assert {
        file for file in get_data_files(divided) if ".one." in str(file)
    } == unaffected_files
    assert (
        collect_tuples(divided.written_by("two"))
        == collect_tuples(divided.written_after("one"))
        == [("a", 3), ("d", 31)]
    )


def test_compaction_rewrites_only_partitions_with_files_to_merge(
    divided, rows, settings
):
    with settings({BUCKETS_SETTING: "1"}):
        divided.append(rows(a=1, z=11), "a")
    for value, key in enumerate("bcd", start=2):
        divided.append(rows(**{key: value}), key)
    for run_name in ("compact", "again"):
        divided.compact(run_name)
    assert sorted(
        (file.parent.name, file.parts[-3].split(".")[2])
        for file in get_data_files(divided)
    ) == [
        ("tens=0", "compact"),
        ("tens=1", "a"),
    ]
    assert ("d", 4) in collect_tuples(divided.read_latest_folders())
    divided.upsert(rows(a=5), "change")
    assert collect_tuples(divided.read()) == [
        ("a", 5),
        ("b", 2),
        ("c", 3),
        ("d", 4),
        ("z", 11),
    ]
    assert collect_tuples(divided.written_after("d")) == [("a", 5)]


def test_compacted_files_are_close_to_target_size(spark, table):
    table.append(
        spark.range(0, 40_000, numPartitions=40).selectExpr(
            "md5(string(id)) AS key", "id AS value"
        ),
        "many",
    )
    table.compact("compact", file_bytes=400_000)
    file_sizes = [file.stat().st_size for file in get_data_files(table)]
    assert (
        3 <= len(file_sizes) <= 8
        and max(file_sizes) < 440_000
        and table.read().count() == 40_000
    )


def test_cleanup_deletes_only_folders_created_by_this_process(
    spark, tmp_path, divided, rows
):
    divided.append(rows(a=1, b=11), "one")
    for value in (2, 3):
        divided.upsert(rows(a=value), f"change-{value}")
    shutil.copytree(divided.path, tmp_path / "copy" / "things")
    table_copy = Table(spark, f"{tmp_path}/copy", divided.layout)
    assert (
        table_copy.clear_superseded() == table_copy.superseded_folders()
        and len(table_copy.superseded_folders()) == 2
    )

    assert (
        divided.clear_superseded(grace_writes=1) == []
        and len(divided.superseded_folders()) == 1
    )
    assert divided.clear_superseded() == divided.superseded_folders() == []
    assert set(Path(divided.path).rglob("*.parquet")) == get_data_files(divided)
    assert collect_tuples(divided.read()) == [("a", 3), ("b", 11)]


def test_concurrent_write_during_compaction_is_preserved(table, rows):
    table.append(rows(a=1), "one")
    table.append(rows(b=1), "two")

    def upsert_during_compaction(compacted_df):
        table.upsert(rows(a=2, c=2), "three")
        return compacted_df

    table.compact("slow", upsert_during_compaction)
    assert collect_tuples(table.read()) == [("a", 2), ("b", 1), ("c", 2)]


@pytest.mark.parametrize("listed_keys", [0, 1000])
def test_read_matching_returns_current_rows_for_batch_keys(
    divided, rows, monkeypatch, listed_keys
):
    monkeypatch.setattr("tillhouse.sources.buckets.MAX_LISTED_KEYS", listed_keys)
    divided.append(rows(a=1, b=11, c=1), "one")
    divided.upsert(rows(a=2, c=2), "two")
    assert collect_tuples(divided.read_matching(rows(a=0, b=0, z=0))) == [
        ("a", 2),
        ("b", 11),
    ]


def test_replace_allows_schema_change(spark, tmp_path, table, rows):
    table.append(rows(a=1), "old")
    recreated_table = Table(
        spark, str(tmp_path), TableLayout("things", schema(value=STRING))
    )
    recreated_table.replace(create_df(spark, "value string", [("text",)]), "new")
    assert collect_tuples(recreated_table.read()) == [("text",)]


def test_rejects_path_traversal_in_run_name(table, rows):
    with pytest.raises(ValueError, match="run name"):
        table.append(rows(a=1), "../elsewhere")


def test_size_counts_only_live_data_files(table, rows):
    table.append(rows(a=1), "old")
    table.replace(rows(b=2, c=3), "new")
    (stats,) = collect_dicts(compute_table_sizes([table]))
    assert stats["row_count"] == 2
    assert stats["size_bytes"] == sum(
        path.stat().st_size for path in Path(table.path).glob("*.new.*/*.parquet")
    )


def test_sorted_copies_preserve_row_counts(spark, data_dir, database):
    table_stats = collect_dicts(table_sizes(spark, data_dir))
    assert len(table_stats) == 5
    for stats in table_stats:
        assert stats["row_count"] == len(database.table(stats["table_name"]))
        assert stats["readable_size"] == f"{stats['size_bytes'] / 1024:.2f} KiB"


@pytest.mark.parametrize("query", [table_sizes])
def test_stored_marts_and_copies_are_sorted_by_key_across_files(
    spark, data_dir, written_tables, query
):
    query(spark, data_dir)
    populated_tables = [table for table in written_tables.values() if table.runs()]
    assert populated_tables
    for table in populated_tables:
        sort_key = (table.layout.key or table.layout.schema.names)[0]
        for folder in {file.parent for file in get_data_files(table)}:
            files = sorted(folder.glob("*.parquet"))
            keys = [
                value
                for file in files
                for value in pq.ParquetFile(file).read()[sort_key].to_pylist()
            ]
            assert len(keys) > 1 and keys == sorted(keys), table.layout.name


def test_scratch_scope_deletes_only_its_own_files(spark, rows):
    unscoped_df = materialize(rows(a=1))
    with scratch_scope(spark):
        scoped_files = [
            Path(urlparse(file).path) for file in materialize(rows(b=2)).inputFiles()
        ]
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert collect_tuples(unscoped_df) == [("a", 1)]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_collections_are_read_without_undeclared_fields(spark, tmp_path, file_format):
    orders_df = documents(spark, ORDERS, [order(1), order(2, "u2", [])])
    orders_df.withColumn("_id", lit("abc")).write.save(
        f"{tmp_path}/shop_orders.{file_format}", file_format
    )
    assert collect_tuples(
        ShopData(spark, str(tmp_path), file_format).orders
    ) == collect_tuples(orders_df)
