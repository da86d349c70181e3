"""Incrementally refresh the top-products mart from a stream of sales facts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.marts.store import TOP_PRODUCTS, snapshot
from tillhouse.schemas import LONG, MONEY_TOTAL, schema
from tillhouse.sources.shop import Star
from tillhouse.sources.tables import TableLayout
from tillhouse.streaming.job import StreamJob, Streams
from tillhouse.warehouse.facts import DATE_BLOCK, date_block, aggregate_daily_sales
from tillhouse.warehouse.store import FACT_SALES

PRODUCT_DAILY_SALES = TableLayout(
    "product_days",
    schema(
        product_sk=LONG,
        date_sk=LONG,
        quantity=LONG,
        amount=MONEY_TOTAL,
        date_block=LONG,
    ),
    partitioning=FACT_SALES.partitioning,
)


class TopProductsJob(StreamJob):
    """Overwrite the mart after each batch with the best sellers of the 30 days before the batch's run time.

    Each batch appends its daily totals per product, so a product with low early sales can still rank later,
    and old days drop out of the rolling window. ``load_star`` is called per batch to get the current dimensions.
    """

    inputs = ("sales",)

    def __init__(self, spark: SparkSession, target: str, load_star: Callable[[], Star]):
        super().__init__(spark, target)
        self.star = load_star
        self.sums = self._table(PRODUCT_DAILY_SALES)
        self.mart = self._table(TOP_PRODUCTS)

    def transform(self, streams: Streams) -> DataFrame:
        return streams["sales"]

    def store(self, batch: DataFrame, run_id: str) -> None:
        run_time = self._run_time(run_id)
        self.sums.append(
            aggregate_daily_sales(batch, "product_sk").withColumn(
                DATE_BLOCK, date_block(col("date_sk"))
            ),
            run_id,
        )
        self.mart.replace(
            snapshot(
                TOP_PRODUCTS,
                self.star()._replace(fact_sales=self.sums.read()),
                run_time,
            ),
            run_id,
        )
