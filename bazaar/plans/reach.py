"""Distinct buyers of any period from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import year_month

SKETCH_BITS = 12  # 4,096 registers: some 2 % standard error and at most a few KB a summary


def daily_buyers(stg_lines: DataFrame, stg_orders: DataFrame, stg_products: DataFrame) -> DataFrame:
    """For each day and category with sales, a HyperLogLog sketch of the distinct customers.

    Sketches are merged map-side, so that a category's busiest day is counted by many tasks.
    """
    orders = stg_orders.select("order_id", "order_date", "customer_id")
    categories = stg_products.select("product_id", "product_category")
    sales = stg_lines.select("order_id", "product_id").join(categories, "product_id").join(orders, "order_id")
    return sales.groupBy("order_date", "product_category").agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("buyers")
    )


def buyers_by_period(daily: DataFrame) -> DataFrame:
    """Estimated distinct customers per category in each month and year, from the daily sketches alone."""
    periods = F.array(year_month("order_date"), F.date_format("order_date", "yyyy"))
    return daily.select("*", F.explode(periods).alias("period")).groupBy("period", "product_category").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(1).cast("long")).alias("approx_customers"),
        F.count_distinct("order_date").alias("days_with_sales"),
    )
