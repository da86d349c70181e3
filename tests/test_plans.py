"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, regexp_extract

from tillhouse.analytics import queries as analytics
from tillhouse.clock import LOAD_TIME
from tillhouse.documents import queries as documents
from tillhouse.documents.extraction import recent
from tillhouse.marts import definitions
from tillhouse.marts import queries as marts
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.skew import find_hot_keys
from tillhouse.operators.windows import row_number, slice_hot_keys, apply_sliced_window
from tillhouse.quality import queries as quality
from tillhouse.schemas import EVENTS
from tillhouse.scratch import materialize
from tillhouse.sources.buckets import BUCKETS_SETTING
from tillhouse.sources.shop import ShopData
from tillhouse.warehouse.dimensions import get_current_versions
from tillhouse.warehouse.queries import create_scratch_warehouse
from tillhouse.warehouse.staging import build_staged_events, build_staged_users

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys, settings):
    def get_physical_plan(df: DataFrame) -> str:
        capsys.readouterr()
        with settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


@pytest.mark.parametrize(
    "query",
    [
        documents.decode_order_documents,
        documents.validation_report,
        marts.daily_sales,
        marts.category_performance,
        marts.user_behavior,
        marts.top_products,
        marts.active_users_weekly,
        quality.check_constraints,
        analytics.sales_segment_cube,
        analytics.order_attribution,
        analytics.products_bought_together,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(
    spark, data_dir, settings, plan_of, query
):
    with settings(NO_BROADCASTS):
        plan = plan_of(query(spark, data_dir))
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan)


def test_lookback_filter_is_pushed_down(spark, data_dir, plan_of):
    plan = plan_of(recent(ShopData(spark, data_dir).events, EVENTS, LOAD_TIME))
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp", plan)


def test_marts_prune_fact_table_partitions_and_columns(spark, data_dir, plan_of):
    star = create_scratch_warehouse(
        ShopData(spark, data_dir), "dim_date", "fact_events"
    ).star()
    plan = plan_of(
        definitions.daily_users(star.fact_events, star.dim_date, date(2025, 12, 1))
    )
    (scan,) = (line for line in plan.splitlines() if "/fact_events/" in line)
    assert re.search(r"PartitionFilters: \[.*date_block#\d+L >= ", scan)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(date_sk", scan)
    assert "ReadSchema: struct<date_sk:bigint,user_sk:bigint>" in scan


def test_top_products_applies_limit_per_partition(spark, data_dir, plan_of):
    assert "TakeOrderedAndProject(limit=20" in plan_of(
        marts.top_products(spark, data_dir)
    )


def test_events_are_partially_deduplicated_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(build_staged_events(ShopData(spark, data_dir).events))
    assert plan.count("Exchange") == 1
    assert re.search("Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_json_body_is_parsed_once(spark, data_dir, plan_of):
    assert (
        plan_of(documents.decode_user_documents(spark, data_dir)).count("from_json(")
        == 1
    )


def test_small_batch_lookup_prunes_buckets(spark, data_dir, settings, plan_of):
    shop = ShopData(spark, data_dir)
    with settings({BUCKETS_SETTING: "16"}):
        fact_table = create_scratch_warehouse(shop, "fact_events").fact_events
    matched_df = fact_table.read_matching(shop.fact_events.limit(1))
    # Spark prunes buckets either way, but the plan only reports it for a bucketed scan (one task per bucket).
    with settings({"spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"}):
        plan = plan_of(matched_df.select("*"))
    assert "SelectedBucketsCount: 1 out of 16" in plan and re.search(
        r"PushedFilters: \[.*\(key_hash,", plan
    )
    assert "Exchange" not in plan

    # Deliberately corrupt the files of all other buckets so that reading any of them would fail.
    ((selected_bucket,),) = matched_df.select(
        regexp_extract(input_file_name(), r"_\d+\.c000", 0)
    ).collect()
    for file in Path(urlparse(fact_table.path).path).rglob("*.parquet"):
        if selected_bucket not in file.name:
            file.write_bytes(b"x" * file.stat().st_size)
    assert matched_df.count() == 1


def test_large_batch_lookup_does_not_shuffle_bucketed_table(
    spark, samples, settings, plan_of
):
    shop = ShopData(spark, samples / "sf0.01")
    with settings(NO_BROADCASTS | {BUCKETS_SETTING: "3"}):
        batch_df = shop.fact_events.where("event_sk % 2 = 0")
        matched_df = create_scratch_warehouse(
            shop, "fact_events"
        ).fact_events.read_matching(batch_df)
        above_scan, below_scan = plan_of(matched_df).split("Bucketed: true")
        assert (
            "SortMergeJoin" in above_scan
            and "Exchange" not in above_scan
            and "Exchange" in below_scan
        )
        assert matched_df.count() == batch_df.count() > 1000


def test_current_users_need_single_scan_after_many_loads(spark, data_dir, plan_of):
    shop = ShopData(spark, data_dir)
    warehouse = create_scratch_warehouse(shop, "dim_users")
    staged_df = materialize(build_staged_users(shop.users))
    for load_index in range(20):
        warehouse.version_users(staged_df, LOAD_TIME.date(), f"load-{load_index}")
    current_df = get_current_versions(warehouse.dim_users.read())
    assert not re.search("Join|Exchange", plan_of(current_df))
    assert all(
        ".load-19." in file
        for (file,) in current_df.select(input_file_name()).distinct().collect()
    )
    written_counts = [
        warehouse.dim_users.written_by(f"load-{load_index}").count()
        for load_index in (1, 19)
    ]
    assert (
        written_counts == [2 * staged_df.count()] * 2
        and current_df.count() == staged_df.count()
    )


def test_user_mart_skips_facts_of_expired_user_versions(spark, data_dir, plan_of):
    scans = [
        line
        for line in plan_of(marts.user_behavior(spark, data_dir)).splitlines()
        if "/dds_fact_" in line
    ]
    assert len(scans) == 2 and all(
        re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(user_sk", scan)
        for scan in scans
    )


def test_constraint_checks_scan_each_fact_table_three_times(spark, data_dir, plan_of):
    plan = plan_of(quality.check_constraints(spark, data_dir))
    assert plan.count("/dds_fact_sales") == plan.count("/dds_fact_events") == 3


def test_category_overlap_pairs_sketches_instead_of_sales_rows(
    spark, data_dir, settings, plan_of
):
    with settings(NO_BROADCASTS):
        plan = plan_of(analytics.approx_category_buyer_overlap(spark, data_dir))
    (explode_node,) = (
        line for line in plan.splitlines() if "Generate explode(sequence" in line
    )
    assert "buyers_b" in explode_node and not re.search(
        "Python|Pandas|Cartesian|Broadcast", plan
    )


def test_lookup_join_between_aggregations_uses_aqe_skew_join(skewed, settings, plan_of):
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(NO_BROADCASTS | small_partition_conf):
        totals_df = (
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.sum("id"), F.max("count"))
        )
        assert len(totals_df.collect()) == 60_001
    assert "skew=true" in plan_of(totals_df)


def test_find_hot_keys_matches_only_skewed_key(skewed):
    assert [
        row.key
        for row in skewed.where(find_hot_keys(skewed, ["key"]))
        .select("key")
        .distinct()
        .collect()
    ] == [0]


def test_sliced_window_falls_back_to_plain_window_without_hot_keys(skewed, plan_of):
    unskewed = slice_hot_keys(skewed.where("key > 0"), ["key"], ["id"])
    plan = plan_of(apply_sliced_window(unskewed, ["key"], ["id"], place=row_number()))
    assert plan.count("Exchange") == 1 and "Join" not in plan
