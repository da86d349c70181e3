"""Tests that recommender task size stays bounded as the purchase history grows."""

from tillhouse.models import recommendations


def test_scoring_parallelism_scales_with_candidate_count(
    spark, settings, measured, monkeypatch
):
    purchase_count = 3000
    history = spark.range(purchase_count).selectExpr(
        "string(id div 3) AS user_id",
        "string(id div 3) AS order_id",
        "string(id % 40) AS product_id",
    )
    expected = sorted(recommendations.recommend(history, count=1).collect())
    monkeypatch.setattr(recommendations, "OFFERS_PER_TASK", purchase_count)
    with settings({"spark.sql.shuffle.partitions": "1"}), measured() as metrics:
        actual = sorted(recommendations.recommend(history, count=1).collect())
    assert actual == expected and len(actual) == purchase_count // 3
    assert metrics.most_rows_received < 3 * purchase_count
