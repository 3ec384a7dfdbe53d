"""Sales and marketing reports over the staged orders, lines and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import MONEY, cents_to_dollars, dec, money, money_mean, money_sum, safe_ratio
from bazaar.plans import gold, silver
from bazaar.plans import sqltext as sql


def rpt_monthly_sales(stg_orders: DataFrame) -> DataFrame:
    """Revenue, distinct orders and mean order value per ``YYYY-MM``, all statuses."""
    agg = stg_orders.groupBy("order_year_month").agg(
        money_sum("total_amount").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"),
    )
    return agg.select(
        "order_year_month",
        F.col("revenue").cast(MONEY).alias("revenue"),
        "order_count",
        safe_ratio("revenue", "order_count", 2).cast(MONEY).alias("avg_order_value"),
    )


def dim_products(stg_products: DataFrame, fct_lines: DataFrame) -> DataFrame:
    """Staged products with completed net sales, units and mean discount."""
    sales = (
        fct_lines.where(F.col("is_completed"))
        .groupBy("product_id")
        .agg(
            money_sum("line_total_after_discount").alias("net"),
            F.sum("quantity").alias("units"),
            money_mean("discount_percentage", 2).alias("avg_dp"),
        )
    )
    joined = stg_products.join(sales, "product_id", "left")
    keep = [c for c in stg_products.columns if c != "loaded_at"]
    return joined.select(
        *keep,
        F.coalesce(F.col("net"), F.lit(0)).cast(MONEY).alias("total_sales"),
        F.coalesce(F.col("units"), F.lit(0).cast("long")).alias("total_units"),
        F.col("avg_dp").alias("avg_discount_percentage"),
    )


def rpt_campaign_summary(stg_campaigns: DataFrame) -> DataFrame:
    """Campaign roll-up per (type, status) with blended rates."""
    agg = stg_campaigns.groupBy("campaign_type", "campaign_status").agg(
        F.count(F.lit(1)).alias("campaign_count"),
        money_sum("budget").alias("total_budget"),
        money_sum("spend").alias("total_spend"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.sum("conversions").alias("total_conversions"),
        F.count_if("is_over_budget").alias("over_budget_count"),
    )
    return agg.select(
        "*",
        safe_ratio("total_clicks", "total_impressions", 4, factor=100).cast(T.DoubleType()).alias("ctr_percentage"),
        safe_ratio("total_conversions", "total_clicks", 4, factor=100).cast(T.DoubleType()).alias(
            "conversion_rate_percentage"
        ),
        safe_ratio("total_spend", "total_conversions", 2).cast(MONEY).alias("cost_per_acquisition"),
        safe_ratio("total_spend", "total_budget", 2, factor=100).cast(MONEY).alias("budget_utilization_pct"),
    )


def amounts_in_dollars(df: DataFrame, cents_col: str, out: str = "total_dollars", places: int = 2) -> DataFrame:
    """Add ``out``: integer cents converted to currency, NULL kept."""
    return df.withColumn(out, cents_to_dollars(F.col(cents_col), places).cast(dec(places)))


def rpt_campaign_return_on_spend(stg_campaigns: DataFrame, credits: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Orders credited to each campaign, their revenue, and that revenue over the campaign's spend.

    Credits are summed up per campaign before they meet the campaigns; a campaign without any stays, with zeros.
    """
    credited = credits.where("campaign_id IS NOT NULL").select("order_id", "campaign_id").dropDuplicates(["order_id"])
    orders = stg_orders.select("order_id", "total_amount").dropDuplicates(["order_id"])
    earned = credited.join(orders, "order_id").groupBy("campaign_id").agg(
        F.count("*").alias("attributed_orders"), money_sum("total_amount").alias("attributed_revenue")
    )
    revenue = money("attributed_revenue")
    return stg_campaigns.join(earned, "campaign_id", "left").select(
        "campaign_id",
        "campaign_name",
        "campaign_type",
        "spend",
        F.coalesce("attributed_orders", F.lit(0).cast("long")).alias("attributed_orders"),
        revenue.alias("attributed_revenue"),
        safe_ratio(revenue, "spend", 2).cast(MONEY).alias("return_on_ad_spend"),
    )


# ------------------------------------------------------- reference SQL (DuckDB)

RPT_CAMPAIGN_RETURN_ON_SPEND_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, total_amount FROM ({silver.STG_ORDERS_SQL})),
e AS (SELECT campaign_id, count(*) AS n, sum(total_amount) AS revenue
      FROM (SELECT DISTINCT order_id, campaign_id FROM order_campaigns) JOIN o USING (order_id) GROUP BY campaign_id)
SELECT c.campaign_id, campaign_name, campaign_type, spend, coalesce(n, 0) AS attributed_orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS attributed_revenue,
       CAST(CASE WHEN spend > 0 THEN {sql.rdiv(sql.cents('coalesce(revenue, 0)'), sql.cents('spend'), 2)} ELSE 0 END
            AS DECIMAL(18,2)) AS return_on_ad_spend
FROM ({silver.STG_MARKETING_CAMPAIGNS_SQL}) c LEFT JOIN e ON e.campaign_id = c.campaign_id
"""

RPT_MONTHLY_SALES_SQL = f"""
SELECT order_year_month, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue, count(DISTINCT order_id) AS order_count,
       CAST({sql.rdiv(f"sum({sql.cents('total_amount')})", '100 * count(DISTINCT order_id)', 2)} AS DECIMAL(18,2))
           AS avg_order_value
FROM ({silver.STG_ORDERS_SQL}) GROUP BY order_year_month
"""

DIM_PRODUCTS_SQL = f"""
WITH f AS ({gold.FCT_ORDER_ITEMS_SQL}),
s AS (SELECT product_id, sum(line_total_after_discount) AS net, sum(quantity) AS u,
             sum({sql.cents('discount_percentage')}) AS dp_c, count(discount_percentage) AS dp_n
      FROM f WHERE is_completed GROUP BY product_id)
SELECT p.* EXCLUDE (loaded_at), CAST(coalesce(s.net, 0) AS DECIMAL(18,2)) AS total_sales, coalesce(s.u, 0) AS total_units,
       CAST(CASE WHEN s.dp_n > 0 THEN {sql.rdiv('s.dp_c', '100 * s.dp_n', 2)} END AS DECIMAL(18,2)) AS avg_discount_percentage
FROM ({silver.STG_PRODUCTS_SQL}) p LEFT JOIN s ON p.product_id = s.product_id
"""

RPT_CAMPAIGN_SUMMARY_SQL = f"""
WITH a AS (
  SELECT campaign_type, campaign_status, count(*) AS campaign_count,
         CAST(sum(budget) AS DECIMAL(18,2)) AS total_budget, CAST(sum(spend) AS DECIMAL(18,2)) AS total_spend,
         sum(impressions) AS total_impressions, sum(clicks) AS total_clicks, sum(conversions) AS total_conversions,
         count_if(is_over_budget) AS over_budget_count
  FROM ({silver.STG_MARKETING_CAMPAIGNS_SQL}) GROUP BY ALL
)
SELECT *,
       CAST(CASE WHEN total_impressions > 0 THEN {sql.rdiv('100 * total_clicks', 'total_impressions', 4)} ELSE 0 END AS DOUBLE)
           AS ctr_percentage,
       CAST(CASE WHEN total_clicks > 0 THEN {sql.rdiv('100 * total_conversions', 'total_clicks', 4)} ELSE 0 END AS DOUBLE)
           AS conversion_rate_percentage,
       CAST(CASE WHEN total_conversions > 0 THEN {sql.rdiv(sql.cents('total_spend'), '100 * total_conversions', 2)} ELSE 0 END
            AS DECIMAL(18,2)) AS cost_per_acquisition,
       CAST(CASE WHEN total_budget > 0 THEN {sql.rdiv('100 * ' + sql.cents('total_spend'), sql.cents('total_budget'), 2)}
            ELSE 0 END AS DECIMAL(18,2)) AS budget_utilization_pct
FROM a
"""
