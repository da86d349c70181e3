"""Tests that evaluate the models on holdout data."""

import shutil
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.building import NOON, documents, create_df, line, order, order_id, product_id
from tests.comparing import connect_duckdb, collect_tuples
from tillhouse.models import customers, demand, outliers, queries
from tillhouse.models.learning import fit_ridge
from tillhouse.models.recommendations import recommend
from tillhouse.schemas import ORDERS
from tillhouse.sources.shop import ShopData
from tillhouse.sql_text import load_sql
from tillhouse.warehouse.staging import build_staged_order_items, staged_orders

DECEMBER = date(2025, 12, 1)


@pytest.fixture(scope="module")
def folder(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="module")
def sales(folder) -> pd.DataFrame:
    sales_sql = """FROM dds_fact_sales JOIN dds_dim_date USING (date_sk) JOIN dds_dim_users USING (user_sk)
        JOIN dds_dim_products USING (product_sk)"""
    return connect_duckdb(folder).sql(sales_sql).df()


def filter_december_sales(sales: pd.DataFrame) -> pd.DataFrame:
    return sales[sales.date.between("2025-12-01", "2025-12-31")]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_customer_segments_converge_to_compact_clusters(spark, folder):
    behavior = (
        connect_duckdb(folder)
        .sql(load_sql("user_lifetime_behavior"))
        .df()
        .set_index("user_id")
    )
    segments = (
        queries.customer_segments(spark, folder).toPandas().set_index("user_id").segment
    )
    assert sorted(segments.index) == sorted(behavior.index)
    features = np.log1p(
        behavior.loc[segments.index, list(customers.SEGMENT_FEATURES)].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(segments).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), segments].sum()
        <= 0.3 * (features**2).to_numpy().sum()
    )


def test_repeat_purchase_model_meets_auc_threshold(spark, folder, sales):
    result = queries.repeat_purchase_model(spark, folder).toPandas()
    assert sorted(result.user_id) == sorted(
        set(sales[sales.date < "2025-12-01"].user_id)
    )
    assert (
        result.bought == result.user_id.isin(filter_december_sales(sales).user_id)
    ).all()
    assert result.probability.between(0, 1).all()
    assert area_under_curve(result.probability, result.bought) >= 0.72


def test_predicted_spend_approximates_actual_ranking_and_total(spark, folder, sales):
    result = queries.customer_value_model(spark, folder).toPandas().set_index("user_id")
    actual_spend = (
        filter_december_sales(sales)
        .groupby("user_id")
        .amount.sum()
        .reindex(result.index, fill_value=0)
    )
    assert result.actual_spend.to_numpy() == pytest.approx(actual_spend.to_numpy())
    assert (
        np.isfinite(result.predicted_spend).all()
        and (result.predicted_spend >= 0).all()
    )
    assert result.predicted_spend.rank().corr(actual_spend.rank()) >= 0.4
    assert 0.5 <= result.predicted_spend.sum() / actual_spend.sum() <= 2


def test_spend_predictions_have_no_leakage_from_target_month(spark, data_dir):
    shop = ShopData(spark, data_dir)
    activity_df = customers.build_daily_activity(
        shop.fact_sales, shop.fact_events, shop.dim_date, shop.dim_users
    )
    with_holdout, without_holdout = (
        dict(
            collect_tuples(
                customers.predict_spend(df, DECEMBER), "user_id", "predicted_spend"
            )
        )
        for df in (activity_df, activity_df.where(col("date") < DECEMBER))
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_ridge_regression_converges_smoothly_as_training_set_grows(spark):
    def fit_and_predict(num_rows: int) -> float:
        train_df = spark.range(num_rows).selectExpr("double(id % 5 + 1) AS x")
        prediction_col = fit_ridge(train_df, [col("x")], 3 * col("x"), lit(1.0))
        return create_df(spark, "x double", [(2.0,)]).select(prediction_col).first()[0]

    predictions = [fit_and_predict(num_rows) for num_rows in (0, 1, 2, 3, 4, 5, 5000)]
    assert predictions[0] == 0 and predictions[-1] == pytest.approx(6, abs=0.01)
    assert np.abs(np.diff(predictions[2:])).max() < 1


def test_forecast_gradually_learns_trend_and_weekend_seasonality():
    def daily_units(day: int) -> float:
        return (1000 + 5 * day) * (1.5 if day % 7 < 2 else 1)

    actual_units = np.array(list(map(daily_units, range(14))))
    forecasts = (
        demand.forecast_total_demand(
            {day: daily_units(day) for day in range(-n, 0)}, 14
        )
        for n in range(14, 120)
    )
    errors = [np.abs(forecast / actual_units - 1).mean() for forecast in forecasts]
    assert (
        errors[0] < 0.12 and errors[-1] < 0.03 and np.abs(np.diff(errors)).max() < 0.02
    )
    assert demand.forecast_total_demand({}, 2) == [
        0,
        0,
    ] and demand.forecast_total_demand({-1: 5}, 2) == pytest.approx([5, 5])


def test_conversion_is_predicted_from_the_first_event(spark, folder):
    result = queries.session_conversion_model(spark, folder).toPandas()
    holdout_sessions = (
        connect_duckdb(folder)
        .sql(load_sql("session_summary"))
        .filter("started_at >= '2026-01-18'")
    )
    expected = holdout_sessions.select("user_id, session_id, purchased").fetchall()
    assert sorted(zip(result.user_id, result.session_id, result.purchased)) == sorted(
        expected
    )
    assert result.probability.between(0, 1).all()
    assert area_under_curve(result.probability, result.purchased) >= 0.63


def test_recommendations_outperform_popularity_baseline(spark, folder, sales):
    history = sales[sales.date < "2025-12-01"]
    past_purchases = history.groupby("user_id").product_id.agg(set)
    top_products = (
        history.groupby("product_id")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    result = (
        queries.product_recommendations(spark, folder).toPandas().groupby("user_id")
    )
    recommendations = result.product_id.agg(set)
    assert list(recommendations.index) == list(past_purchases.index)
    assert all(ranks == list(range(1, 11)) for ranks in result["rank"].agg(sorted))
    assert all(
        len(recommendations[user_id] - past_purchases[user_id]) == 10
        for user_id in past_purchases.index
    )

    hits = baseline_hits = 0
    for user_id, holdout_purchases in (
        filter_december_sales(sales).groupby("user_id").product_id.agg(set).items()
    ):
        if user_id in past_purchases:
            hits += bool(holdout_purchases & recommendations[user_id])
            baseline_hits += bool(
                holdout_purchases
                & set(top_products[~top_products.isin(past_purchases[user_id])][:10])
            )
    assert hits > baseline_hits


def test_recommendations_have_no_leakage_from_target_month(
    spark, data_dir, database, tmp_path
):
    shutil.copytree(
        data_dir,
        tmp_path / "shop",
        ignore=shutil.ignore_patterns("dds_fact_sales.parquet"),
    )
    train_sales_sql = "FROM dds_fact_sales WHERE date_sk IN (SELECT date_sk FROM dds_dim_date WHERE date < '2025-12-01')"
    database.sql(train_sales_sql).write_parquet(
        f"{tmp_path}/shop/dds_fact_sales.parquet"
    )
    with_holdout, without_holdout = (
        collect_tuples(queries.product_recommendations(spark, shop_dir))
        for shop_dir in (data_dir, f"{tmp_path}/shop")
    )
    assert with_holdout and with_holdout == without_holdout


def test_recommends_remaining_products_when_customer_bought_most_of_catalog(spark):
    purchases = [("collector", "bulk order", f"p{number}") for number in range(3000)]
    purchases += [
        ("other", "small order", name) for name in ("p1", "rare book", "rare toy")
    ]
    recommendations_df = recommend(
        create_df(
            spark, "user_id string, order_id string, product_id string", purchases
        )
    )
    assert collect_tuples(
        recommendations_df.where("user_id = 'collector'"), "rank", "product_id"
    ) == [(1, "rare book"), (2, "rare toy")]


def test_forecast_outperforms_four_week_mean_baseline(spark, folder, sales):
    result = queries.category_demand_forecast(spark, folder).toPandas()
    categories = sorted(set(sales[sales.date < "2025-12-18"].category))
    assert result.groupby("category").sale_date.nunique().to_dict() == dict.fromkeys(
        categories, 14
    )
    recent_units = (
        sales[sales.date.between("2025-11-20", "2025-12-17")]
        .groupby("category")
        .quantity.sum()
    )
    assert result.baseline_units.to_numpy() == pytest.approx(
        result.category.map(recent_units / 28).fillna(0).to_numpy()
    )
    assert (
        result.actual_units.sum()
        == sales[sales.date.between("2025-12-18", "2025-12-31")].quantity.sum()
    )
    assert (result.forecast_units >= 0).all()
    errors = (
        result[["forecast_units", "baseline_units"]]
        .sub(result.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < errors.baseline_units


def test_injected_outliers_are_flagged_with_expected_reason(spark, empty_dir):
    normal_orders = [
        order(number, f"u{number % 20}", [line("A", 1 + number % 3)])
        for number in range(300)
    ]
    outliers_by_reason = {
        "below_list_price": order(1001, "u1", [line("A", 1, 1.0)]),
        "bulk_quantity": order(1002, "u2", [line("A", 100)]),
        "high_for_buyer": order(1003, "u3", [line("UNLISTED", 1, 5000.0)]),
    }
    orders_df = documents(spark, ORDERS, [*normal_orders, *outliers_by_reason.values()])
    shop = ShopData(spark, empty_dir)
    prices_df = create_df(
        spark,
        "product_id string, list_price double, listed_at timestamp",
        [(product_id("A"), 10.0, NOON)],
    )
    headers_df = staged_orders(orders_df)
    items_df = build_staged_order_items(orders_df)
    signals_df = outliers.compute_order_signals(
        headers_df, items_df, prices_df, shop.fact_sales, shop.dim_users
    )
    reasons_by_order = dict(
        collect_tuples(
            outliers.score_orders(signals_df).where("is_unusual"), "order_id", "reasons"
        )
    )
    assert sorted(reasons_by_order) == [
        order_id(number) for number in (1001, 1002, 1003)
    ]
    assert all(
        reason in reasons_by_order[outlier["order_id"]]
        for reason, outlier in outliers_by_reason.items()
    )


def test_outlier_rate_is_low_on_sample_orders(spark, folder):
    result = queries.unusual_orders(spark, folder).toArrow().to_pandas()
    assert len(result) == len(connect_duckdb(folder).sql(load_sql("staged_orders")))
    assert np.isfinite(result.score).all()
    assert ((result.reasons != "") == result.is_unusual).all()
    assert 0 < result.is_unusual.mean() < 0.05


@pytest.mark.parametrize(
    "query",
    [
        queries.customer_segments,
        queries.repeat_purchase_model,
        queries.customer_value_model,
        queries.session_conversion_model,
        queries.product_recommendations,
        queries.category_demand_forecast,
        queries.unusual_orders,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
