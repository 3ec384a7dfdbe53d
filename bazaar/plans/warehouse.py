"""The whole warehouse as named tables, one catalog schema per layer."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans import catalog, gold, inventory, reviews, sales, silver
from bazaar.sources import SOURCE_SCHEMAS, publish_source, save_table

Tables = Callable[[str], DataFrame]


def _velocity(t: Tables) -> DataFrame:
    return inventory.sales_velocity(t("silver.stg_order_items"), t("silver.stg_orders"), t("silver.stg_products"))


def _primaries(t: Tables) -> DataFrame:
    return inventory.primary_suppliers(t("silver.stg_product_suppliers"), t("silver.stg_suppliers"))


# In the order in which they are built: each model reads tables published before it.
MODELS: dict[str, Callable[[Tables], DataFrame]] = {
    "silver.stg_customers": lambda t: silver.stg_customers(t("raw.customers")),
    "silver.stg_orders": lambda t: silver.stg_orders(t("raw.orders")),
    "silver.stg_order_items": lambda t: silver.stg_order_items(t("raw.order_items")),
    "silver.stg_products": lambda t: silver.stg_products(t("raw.products")),
    "silver.stg_marketing_campaigns": lambda t: silver.stg_marketing_campaigns(t("raw.marketing_campaigns")),
    "silver.stg_categories": lambda t: catalog.stg_categories(t("raw.categories")),
    "silver.stg_reviews": lambda t: reviews.stg_reviews(t("raw.reviews")),
    "silver.stg_suppliers": lambda t: inventory.stg_suppliers(t("raw.suppliers")),
    "silver.stg_product_suppliers": lambda t: inventory.stg_product_suppliers(
        t("raw.product_suppliers"), t("silver.stg_products"), t("silver.stg_suppliers")
    ),
    "silver.stg_inventory_transactions": lambda t: inventory.stg_inventory_transactions(t("raw.inventory_transactions")),
    "silver.stg_inventory_snapshots": lambda t: inventory.stg_inventory_snapshots(t("raw.inventory_snapshots"), _velocity(t)),
    "gold.dim_customers": lambda t: gold.dim_customers(t("silver.stg_customers"), t("silver.stg_orders")),
    "gold.fct_orders": lambda t: gold.fct_orders(
        t("silver.stg_orders"), t("silver.stg_customers"), t("silver.stg_order_items")
    ),
    "gold.fct_order_items": lambda t: gold.fct_order_items(
        t("silver.stg_order_items"), t("silver.stg_orders"), t("silver.stg_products"), t("silver.stg_customers")
    ),
    "gold.dim_products": lambda t: sales.dim_products(t("silver.stg_products"), t("gold.fct_order_items")),
    "gold.rpt_customer_metrics": lambda t: gold.rpt_customer_metrics(t("gold.dim_customers")),
    "gold.rpt_product_performance": lambda t: gold.rpt_product_performance(t("silver.stg_products"), t("gold.fct_order_items")),
    "gold.rpt_monthly_sales": lambda t: sales.rpt_monthly_sales(t("silver.stg_orders")),
    "gold.rpt_campaign_summary": lambda t: sales.rpt_campaign_summary(t("silver.stg_marketing_campaigns")),
    "gold.rpt_campaign_return_on_spend": lambda t: sales.rpt_campaign_return_on_spend(
        t("silver.stg_marketing_campaigns"), t("raw.order_campaigns"), t("silver.stg_orders")
    ),
    "gold.dim_categories": lambda t: catalog.dim_categories(t("silver.stg_categories")),
    "gold.rpt_sales_by_category": lambda t: catalog.rpt_sales_by_category(
        t("gold.dim_categories"), t("silver.stg_products"), t("silver.stg_order_items")
    ),
    "gold.rpt_category_sales_by_month": lambda t: catalog.rpt_category_sales_by_month(
        t("gold.dim_categories"), t("silver.stg_products"), t("silver.stg_order_items"), t("silver.stg_orders")
    ),
    "gold.fct_reviews": lambda t: reviews.fct_reviews(t("silver.stg_reviews"), silver.AS_OF),
    "gold.rpt_product_ratings": lambda t: reviews.rpt_product_ratings(t("gold.fct_reviews"), t("silver.stg_products")),
    "gold.rpt_customer_review_activity": lambda t: reviews.rpt_customer_review_activity(
        t("gold.fct_reviews"), t("silver.stg_customers"), silver.AS_OF
    ),
    "gold.rpt_rating_distribution": lambda t: reviews.rpt_rating_distribution(t("silver.stg_reviews")),
    "gold.dim_suppliers": lambda t: inventory.dim_suppliers(t("silver.stg_suppliers"), t("silver.stg_product_suppliers")),
    "gold.fct_inventory_movements": lambda t: inventory.fct_inventory_movements(
        t("silver.stg_inventory_transactions"), t("silver.stg_products"), _primaries(t)
    ),
    "gold.dim_inventory_history": lambda t: inventory.dim_inventory_history(t("raw.inventory_snapshots")),
    "gold.rpt_inventory_health": lambda t: inventory.rpt_inventory_health(
        t("gold.dim_inventory_history"), t("silver.stg_products"), _velocity(t), _primaries(t)
    ),
    "gold.rpt_supplier_performance": lambda t: inventory.rpt_supplier_performance(
        t("silver.stg_suppliers"), t("silver.stg_product_suppliers"), t("gold.fct_inventory_movements"), t("raw.inventory_snapshots")
    ),
    "gold.rpt_inventory_anomalies": lambda t: inventory.rpt_inventory_anomalies(t("silver.stg_inventory_transactions")),
}


def build_warehouse_catalog(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Publish raw, cleaned and mart tables as ``raw.*``, ``silver.*`` and ``gold.*``; returns the rows of each.

    Raw tables are names for the source files, which are not copied.  The others are stored under ``target_root``, and
    each model reads the tables stored before it.  Another run replaces them all, also after one that was stopped.
    """
    published = [publish_source(spark, source_root, name, "raw") for name in SOURCE_SCHEMAS]
    for name, model in MODELS.items():
        layer, table = name.split(".")
        published.append(save_table(model(spark.table), table, layer, target_root))
    counts = [
        spark.table(name).agg(F.count("*").alias("row_count")).select(
            F.lit(name.split(".")[0]).alias("schema_name"), F.lit(name.split(".")[1]).alias("table_name"), "row_count"
        )
        for name in published
    ]
    return reduce(DataFrame.union, counts)
