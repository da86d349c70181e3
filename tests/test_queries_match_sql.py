"""Compare every query that has a plain SQL equivalent against that reference SQL on dirty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_same_rows, connect_duckdb
from tillhouse.documents import queries as documents
from tillhouse.marts import queries as marts
from tillhouse.sql_text import load_sql
from tillhouse.streaming import queries as streaming
from tillhouse.warehouse import queries as warehouse

STREAM_STATEMENTS = {
    streaming.stream_dedup_events: "unique_events",
    streaming.stream_dedup_on_time_events: "on_time_events",
    streaming.stream_upsert_orders: "orders_with_line_totals",
    streaming.stream_user_history: "user_history",
    streaming.stream_late_dimensions: "event_readiness",
    streaming.stream_top_products: "top_products",
    streaming.stream_event_windows: "traffic_windows",
    streaming.stream_sessions: "visits",
    streaming.stream_checkout_orders: "checkout_orders",
}
# Queries that assign surrogate keys, mapped to (SQL statement, key column, table whose key sequence they continue).
KEYED_STATEMENTS = {
    warehouse.load_dim_date: ("extended_calendar", "date_sk", "dds_dim_date"),
    warehouse.load_dim_users: ("users_versioned_every_run", "user_sk", "dds_dim_users"),
    warehouse.load_dim_users_on_change: (
        "users_versioned_on_change",
        "user_sk",
        "dds_dim_users",
    ),
    warehouse.load_dim_products: ("merged_products", "product_sk", "dds_dim_products"),
    warehouse.load_fact_sales: ("appended_sales", "sale_sk", "dds_fact_sales"),
    warehouse.load_fact_events: ("appended_events", "event_sk", "dds_fact_events"),
}


def name_of(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since scheduling overhead dominates on small tables."""

    def run_query(query):
        options = {"batches": 3} if query in STREAM_STATEMENTS else {}
        return query(spark, data_dir, **options).toArrow()

    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", KEYED_STATEMENTS, ids=name_of)
def test_load_step_matches_sql_and_continues_surrogate_key_sequence(
    results, database, query
):
    statement, key_column, table_name = KEYED_STATEMENTS[query]
    result = results[query].result()
    result_without_keys = result.drop_columns(
        [column for column in result.column_names if column.endswith("_sk")]
    )
    assert_same_rows(
        result_without_keys, database.sql(load_sql(statement)).to_arrow_table()
    )

    surrogate_keys = result[key_column].to_pylist()
    existing_rows = dict(database.sql(f"SELECT #1, #2 FROM {table_name}").fetchall())
    assert len(set(surrogate_keys)) == len(surrogate_keys)
    assert min(set(surrogate_keys) - set(existing_rows)) > max(existing_rows)
    if table_name.startswith("dds_dim_"):
        assert (
            existing_rows.items()
            <= dict(zip(surrogate_keys, result[1].to_pylist(), strict=True)).items()
        )
    else:
        assert not set(surrogate_keys) & set(existing_rows)


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (marts.daily_sales, "sale_date", True),
        (marts.category_performance, "total_revenue", True),
        (marts.daily_active_users, "date", True),
        (marts.top_products, "rank", False),
    ],
)
def test_mart_output_is_sorted(spark, data_dir, query, column, descending):
    values = [row[column] for row in query(spark, data_dir).collect()]
    assert values == sorted(values, reverse=descending)
