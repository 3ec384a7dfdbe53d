"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.plans.silver import STG_ORDER_ITEMS_SQL, STG_ORDERS_SQL, STG_PRODUCTS_SQL
from bazaar.session import materialize

PART_PRODUCTS = 500  # products of a basket that one task pairs with all others of it


def products_bought_together(
    stg_lines: DataFrame, stg_orders: DataFrame, stg_products: DataFrame, part_products: int = PART_PRODUCTS
) -> DataFrame:
    """Pairs of active products that share orders, how many, and how often by chance (``lift`` 1).

    A basket is joined with itself.  One with very many products is dealt out in parts, each of which
    meets a copy of the whole basket, so its pairs are counted by many tasks.  Pairs are summed up
    before they are shuffled.
    """
    known = stg_lines.join(stg_orders, "order_id", "left_semi").join(stg_products, "product_id", "left_semi")
    baskets = materialize(known.select("order_id", "product_id").distinct())
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("size"))
    baskets_total = F.lit(sizes.count())
    # A basket of one product has no pairs.
    sized = baskets.join(sizes.where("size > 1"), "order_id").withColumn("parts", F.ceil(F.col("size") / part_products))
    one = sized.select("order_id", "product_id", F.pmod(F.xxhash64("product_id"), "parts").alias("part"))
    other = sized.select(
        "order_id",
        F.col("product_id").alias("other_product_id"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
    )
    pairs = one.join(other, ["order_id", "part"]).where("product_id < other_product_id")
    pairs = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("orders_together"))
    orders = baskets.groupBy("product_id").agg(F.count("*").alias("product_orders"))
    others = orders.select(F.col("product_id").alias("other_product_id"), F.col("product_orders").alias("other_product_orders"))
    chance = F.col("product_orders").cast("double") * F.col("other_product_orders")
    return pairs.join(orders, "product_id").join(others, "other_product_id").select(
        "product_id",
        "other_product_id",
        "orders_together",
        "product_orders",
        "other_product_orders",
        (F.col("orders_together").cast("double") * baskets_total / chance).alias("lift"),
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM ({STG_ORDER_ITEMS_SQL})
                 WHERE order_id IN (SELECT order_id FROM ({STG_ORDERS_SQL}))
                   AND product_id IN (SELECT product_id FROM ({STG_PRODUCTS_SQL}))),
counts AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.product_id, p.other_product_id, p.orders_together, a.orders AS product_orders, b.orders AS other_product_orders,
       CAST(p.orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (CAST(a.orders AS DOUBLE) * b.orders)
           AS lift
FROM pairs p JOIN counts a ON a.product_id = p.product_id JOIN counts b ON b.product_id = p.other_product_id
"""
