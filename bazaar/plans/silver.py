"""Staging (silver) models: row-wise cleaning and filtering of one raw table.

Every staging model is one ``where`` plus one ``select`` over raw columns, so
Catalyst fuses it into the Parquet scan's whole-stage-codegen span, pushes the
null and range filters on raw columns down to the reader, and prunes unused
columns.  Derived columns are computed from the *raw* inputs in the same
``select`` (a flag that reads ``order_status`` sees the raw text, not the
cleaned one), which is why ``withColumn`` chains are avoided here.

``rejected_rows`` returns, per raw table, the rows its staging filter drops
with the first rule each breaks; kept plus rejected rows equal the raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import (
    MONEY,
    clean_label,
    days_between,
    digits_only,
    flag,
    lit_date,
    lit_ts,
    money,
    safe_ratio,
    short_day_name,
    snake_label,
    title_case,
    trim_spaces,
    year_month,
    years_between,
)
from bazaar.plans import sqltext as sql

AS_OF = "2025-01-01"
RUN_TS = "2025-01-01 00:00:00"

# Order statuses a staged order may carry, after trimming and lower-casing.
ORDER_STATUSES = ("pending", "processing", "shipped", "delivered", "cancelled", "returned")
# Campaign types a staged campaign may carry, after trimming and lower-casing.
CAMPAIGN_TYPES = ("email", "social", "search", "display", "affiliate", "influencer", "other")

Date = str | dt.date
Stamp = str | dt.datetime


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose 'broken' predicate holds, else NULL."""
    expr = None
    for name, broken in rules:
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr


# ---------------------------------------------------------------- customers


def _customer_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_email", F.col("email").isNull()),
        ("missing_created_at", F.col("created_at").isNull()),
    ]


def stg_customers(customers: DataFrame, as_of: Date = AS_OF, run_ts: Stamp = RUN_TS) -> DataFrame:
    """Customer profiles with tidy names, email and phone, age and tenure.

    Every raw row with an id, an email and a creation time is kept; repeated
    rows and repeated ids are not deduplicated here (see ``dedupe_latest``).
    """
    as_of_d = lit_date(as_of)
    return customers.where(
        F.col("customer_id").isNotNull() & F.col("email").isNotNull() & F.col("created_at").isNotNull()
    ).select(
        "customer_id",
        title_case(trim_spaces("first_name")).alias("first_name"),
        title_case(trim_spaces("last_name")).alias("last_name"),
        F.lower(trim_spaces("email")).alias("email"),
        digits_only("phone").alias("phone_clean"),
        "date_of_birth",
        years_between("date_of_birth", as_of_d).cast("int").alias("customer_age"),
        "created_at",
        "updated_at",
        days_between("created_at", as_of_d).cast("int").alias("days_since_signup"),
        money("customer_lifetime_value").alias("customer_lifetime_value"),
        F.lower("acquisition_channel").alias("acquisition_channel"),
        lit_ts(run_ts).alias("loaded_at"),
    )


# ------------------------------------------------------------------- orders


def _order_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_order_date", F.col("order_date").isNull()),
        ("missing_created_at", F.col("created_at").isNull()),
        ("negative_total", money("total_amount") < 0),
        ("invalid_status", ~flag(clean_label("order_status").isin(*ORDER_STATUSES))),
    ]


def stage_orders_columns(run_ts: Stamp = RUN_TS) -> list[Column]:
    """The ``stg_orders`` projection over raw order columns."""
    status = F.col("order_status")
    total, shipping, tax, discount = (
        money("total_amount"),
        money("shipping_cost"),
        money("tax_amount"),
        money("discount_amount"),
    )
    order_date = F.col("order_date").cast("date")
    return [
        "order_id",
        "customer_id",
        order_date.alias("order_date"),
        clean_label(status).alias("order_status"),
        total.alias("total_amount"),
        shipping.alias("shipping_cost"),
        tax.alias("tax_amount"),
        discount.alias("discount_amount"),
        (total - shipping - tax + discount).cast(MONEY).alias("subtotal_amount"),
        clean_label("payment_method").alias("payment_method"),
        trim_spaces("shipping_address").alias("shipping_address"),
        F.year(order_date).alias("order_year"),
        F.month(order_date).alias("order_month"),
        F.quarter(order_date).alias("order_quarter"),
        year_month(order_date).alias("order_year_month"),
        short_day_name(order_date).alias("order_day_of_week"),
        flag(status.isin("delivered", "completed")).alias("is_completed"),
        flag(status == "cancelled").alias("is_cancelled"),
        flag(F.col("discount_amount") > 0).alias("has_discount"),
        "created_at",
        lit_ts(run_ts).alias("loaded_at"),
    ]


def stage_orders_filter() -> Column:
    """Rows ``stg_orders`` keeps."""
    return (
        F.col("order_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("order_date").isNotNull()
        & F.col("created_at").isNotNull()
        & (money("total_amount") >= 0)
        & clean_label("order_status").isin(*ORDER_STATUSES)
    )


def stg_orders(orders: DataFrame, run_ts: Stamp = RUN_TS) -> DataFrame:
    """Order headers with normalised status and money, calendar parts and flags.

    Flags read the raw status exactly: ``' Delivered '`` is kept (its cleaned
    status is valid) but is not completed, and ``completed`` sets the flag yet
    fails the status filter.
    """
    return orders.where(stage_orders_filter()).select(stage_orders_columns(run_ts))


# -------------------------------------------------------------- order lines


def _item_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_order_item_id", F.col("order_item_id").isNull()),
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_product_id", F.col("product_id").isNull()),
        ("bad_quantity", ~flag(F.col("quantity") > 0)),
        ("negative_price", money("unit_price") < 0),
        ("negative_total", money("line_total") < 0),
    ]


def stg_order_items(items: DataFrame, run_ts: Stamp = RUN_TS) -> DataFrame:
    """Order lines with money defaults, totals after discount and discount share."""
    qty = F.col("quantity")
    unit_price, line_total, discount = money("unit_price"), money("line_total"), money("discount_applied")
    base = F.coalesce(F.col("line_total"), (qty * F.col("unit_price")).cast(MONEY))
    return items.where(
        F.col("order_item_id").isNotNull()
        & F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
        & (qty > 0)
        & (unit_price >= 0)
        & (line_total >= 0)
    ).select(
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        unit_price.alias("unit_price"),
        line_total.alias("line_total"),
        discount.alias("discount_applied"),
        (qty * unit_price).cast(MONEY).alias("calculated_line_total"),
        (base - discount).cast(MONEY).alias("line_total_after_discount"),
        safe_ratio(discount, base, 2, factor=100).cast(MONEY).alias("discount_percentage"),
        flag(F.col("discount_applied") > 0).alias("has_discount"),
        "created_at",
        lit_ts(run_ts).alias("loaded_at"),
    )


# ----------------------------------------------------------------- products


def _product_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_product_id", F.col("product_id").isNull()),
        ("missing_cost", F.col("cost").isNull()),
        ("bad_price", ~flag(F.col("price") > 0)),
        ("inactive", ~flag(F.col("is_active"))),
    ]


def price_band(price: Column) -> Column:
    """``budget`` under 50, ``mid_range`` up to 150, else ``premium``."""
    return F.when(price < 50, "budget").when(price <= 150, "mid_range").otherwise("premium")


def stg_products(products: DataFrame, as_of: Date = AS_OF, run_ts: Stamp = RUN_TS) -> DataFrame:
    """Active catalog with cleaned labels, margin and price band."""
    price, cost = F.col("price"), F.col("cost")
    return products.where(
        F.col("product_id").isNotNull() & cost.isNotNull() & (price > 0) & F.col("is_active")
    ).select(
        "product_id",
        title_case(trim_spaces("product_name")).alias("product_name"),
        snake_label("product_category").alias("product_category"),
        snake_label("product_subcategory").alias("product_subcategory"),
        title_case(trim_spaces("brand")).alias("brand"),
        price.cast(MONEY).alias("price"),
        cost.cast(MONEY).alias("cost"),
        (price - cost).cast(MONEY).alias("profit_amount"),
        safe_ratio(price - cost, price, 2, factor=100, default=None).cast(MONEY).alias("profit_margin_pct"),
        price_band(price).alias("price_category"),
        "sku",
        "is_active",
        days_between("created_at", lit_date(as_of)).cast("int").alias("days_since_created"),
        "created_at",
        "updated_at",
        lit_ts(run_ts).alias("loaded_at"),
    )


# ---------------------------------------------------------------- campaigns


def _campaign_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_campaign_id", F.col("campaign_id").isNull()),
        ("missing_name", F.col("campaign_name").isNull()),
        ("missing_dates", F.col("start_date").isNull() | F.col("end_date").isNull()),
        ("end_before_start", F.col("start_date") > F.col("end_date")),
        ("invalid_type", ~flag(clean_label("campaign_type").isin(*CAMPAIGN_TYPES))),
    ]


def campaign_status(start: Column, end: Column, as_of: Column) -> Column:
    return (
        F.when(as_of < start, "upcoming")
        .when((as_of >= start) & (as_of <= end), "active")
        .otherwise("completed")
    )


def stg_marketing_campaigns(campaigns: DataFrame, as_of: Date = AS_OF, run_ts: Stamp = RUN_TS) -> DataFrame:
    """Campaigns with budget use, click-through, conversion, cost per click and
    per acquisition, and status against ``as_of``.  Each ratio is 0 unless its
    denominator is positive."""
    start, end = F.col("start_date"), F.col("end_date")
    budget, spend = money("budget"), money("spend")
    impressions = F.coalesce(F.col("impressions"), F.lit(0).cast("long"))
    clicks = F.coalesce(F.col("clicks"), F.lit(0).cast("long"))
    conversions = F.coalesce(F.col("conversions"), F.lit(0).cast("long"))
    return campaigns.where(
        F.col("campaign_id").isNotNull()
        & F.col("campaign_name").isNotNull()
        & start.isNotNull()
        & end.isNotNull()
        & (start <= end)
        & clean_label("campaign_type").isin(*CAMPAIGN_TYPES)
    ).select(
        "campaign_id",
        trim_spaces("campaign_name").alias("campaign_name"),
        clean_label("campaign_type").alias("campaign_type"),
        "start_date",
        "end_date",
        F.datediff(end, start).cast("int").alias("campaign_duration_days"),
        budget.alias("budget"),
        spend.alias("spend"),
        safe_ratio(spend, budget, 2, factor=100).cast(MONEY).alias("budget_utilization_pct"),
        impressions.alias("impressions"),
        clicks.alias("clicks"),
        conversions.alias("conversions"),
        safe_ratio(clicks, impressions, 4, factor=100).cast(T.DoubleType()).alias("ctr_percentage"),
        safe_ratio(conversions, clicks, 4, factor=100).cast(T.DoubleType()).alias("conversion_rate_percentage"),
        safe_ratio(spend, clicks, 2).cast(MONEY).alias("cost_per_click"),
        safe_ratio(spend, conversions, 2).cast(MONEY).alias("cost_per_acquisition"),
        campaign_status(start, end, lit_date(as_of)).alias("campaign_status"),
        flag(F.col("spend") > F.col("budget")).alias("is_over_budget"),
        (conversions > 0).alias("has_conversions"),
        "created_at",
        lit_ts(run_ts).alias("loaded_at"),
    )


# --------------------------------------------------------------- quarantine

_REJECT_RULES = {
    "raw_customers": ("customer_id", _customer_rules),
    "raw_orders": ("order_id", _order_rules),
    "raw_order_items": ("order_item_id", _item_rules),
    "raw_products": ("product_id", _product_rules),
    "marketing_campaigns": ("campaign_id", _campaign_rules),
}


def rejected_rows(raw: DataFrame, source_table: str) -> DataFrame:
    """Rows of ``source_table`` that its staging model drops, with the first
    rule each breaks, as ``(source_table, record_id, reason)``."""
    key, rules = _REJECT_RULES[source_table]
    reason = _first_failure(rules())
    return raw.select(
        F.lit(source_table).alias("source_table"),
        F.col(key).cast("long").alias("record_id"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def staging_rejected_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Quarantine of every raw row the five staging filters drop."""
    parts = [rejected_rows(raw_tables[name], name) for name in _REJECT_RULES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


__all__ = [
    "AS_OF",
    "CAMPAIGN_TYPES",
    "ORDER_STATUSES",
    "RUN_TS",
    "campaign_status",
    "price_band",
    "rejected_rows",
    "stage_orders_columns",
    "stage_orders_filter",
    "staging_rejected_rows",
    "stg_customers",
    "stg_marketing_campaigns",
    "stg_order_items",
    "stg_orders",
    "stg_products",
]


# ------------------------------------------------------- reference SQL (DuckDB)

_STATUS_LIST = ", ".join(f"'{s}'" for s in ORDER_STATUSES)
_TYPE_LIST = ", ".join(f"'{s}'" for s in CAMPAIGN_TYPES)

STG_CUSTOMERS_SQL = f"""
SELECT customer_id,
       {sql.title_case(sql.trim_spaces('first_name'))} AS first_name,
       {sql.title_case(sql.trim_spaces('last_name'))} AS last_name,
       lower(trim(email, ' ')) AS email,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone_clean,
       date_of_birth,
       CAST(2025 - year(date_of_birth) AS INTEGER) AS customer_age,
       created_at, updated_at,
       CAST(DATE '2025-01-01' - CAST(created_at AS DATE) AS INTEGER) AS days_since_signup,
       CAST(coalesce(customer_lifetime_value, 0) AS DECIMAL(18,2)) AS customer_lifetime_value,
       lower(acquisition_channel) AS acquisition_channel,
       TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM raw_customers
WHERE customer_id IS NOT NULL AND email IS NOT NULL AND created_at IS NOT NULL
"""

STG_ORDERS_SQL = f"""
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
       lower(trim(order_status, ' ')) AS order_status,
       CAST(coalesce(total_amount, 0) AS DECIMAL(18,2)) AS total_amount,
       CAST(coalesce(shipping_cost, 0) AS DECIMAL(18,2)) AS shipping_cost,
       CAST(coalesce(tax_amount, 0) AS DECIMAL(18,2)) AS tax_amount,
       CAST(coalesce(discount_amount, 0) AS DECIMAL(18,2)) AS discount_amount,
       CAST(coalesce(total_amount, 0) - coalesce(shipping_cost, 0) - coalesce(tax_amount, 0)
            + coalesce(discount_amount, 0) AS DECIMAL(18,2)) AS subtotal_amount,
       lower(trim(payment_method, ' ')) AS payment_method,
       trim(shipping_address, ' ') AS shipping_address,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       strftime(order_date, '%Y-%m') AS order_year_month,
       strftime(order_date, '%a') AS order_day_of_week,
       coalesce(order_status IN ('delivered', 'completed'), false) AS is_completed,
       coalesce(order_status = 'cancelled', false) AS is_cancelled,
       coalesce(discount_amount > 0, false) AS has_discount,
       created_at,
       TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL AND created_at IS NOT NULL
  AND coalesce(total_amount, 0) >= 0
  AND lower(trim(order_status, ' ')) IN ({_STATUS_LIST})
"""

_BASE_CENTS = sql.cents("coalesce(line_total, quantity * unit_price)")
STG_ORDER_ITEMS_SQL = f"""
SELECT order_item_id, order_id, product_id, quantity,
       CAST(coalesce(unit_price, 0) AS DECIMAL(18,2)) AS unit_price,
       CAST(coalesce(line_total, 0) AS DECIMAL(18,2)) AS line_total,
       CAST(coalesce(discount_applied, 0) AS DECIMAL(18,2)) AS discount_applied,
       CAST(quantity * coalesce(unit_price, 0) AS DECIMAL(18,2)) AS calculated_line_total,
       CAST(coalesce(line_total, quantity * unit_price) - coalesce(discount_applied, 0) AS DECIMAL(18,2))
           AS line_total_after_discount,
       CAST(CASE WHEN coalesce(line_total, quantity * unit_price) > 0
                 THEN {sql.rdiv('100 * ' + sql.cents('coalesce(discount_applied, 0)'), _BASE_CENTS, 2)}
                 ELSE 0 END AS DECIMAL(18,2)) AS discount_percentage,
       coalesce(discount_applied > 0, false) AS has_discount,
       created_at,
       TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM raw_order_items
WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0
  AND coalesce(unit_price, 0) >= 0 AND coalesce(line_total, 0) >= 0
"""

STG_PRODUCTS_SQL = f"""
SELECT product_id,
       {sql.title_case(sql.trim_spaces('product_name'))} AS product_name,
       lower(replace(product_category, ' ', '_')) AS product_category,
       lower(replace(product_subcategory, ' ', '_')) AS product_subcategory,
       {sql.title_case(sql.trim_spaces('brand'))} AS brand,
       CAST(price AS DECIMAL(18,2)) AS price,
       CAST(cost AS DECIMAL(18,2)) AS cost,
       CAST(price - cost AS DECIMAL(18,2)) AS profit_amount,
       CAST({sql.rdiv('100 * ' + sql.cents('price - cost'), sql.cents('price'), 2)} AS DECIMAL(18,2)) AS profit_margin_pct,
       CASE WHEN price < 50 THEN 'budget' WHEN price <= 150 THEN 'mid_range' ELSE 'premium' END AS price_category,
       sku, is_active,
       CAST(DATE '2025-01-01' - CAST(created_at AS DATE) AS INTEGER) AS days_since_created,
       created_at, updated_at,
       TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM raw_products
WHERE product_id IS NOT NULL AND cost IS NOT NULL AND price > 0 AND is_active
"""

STG_MARKETING_CAMPAIGNS_SQL = f"""
WITH c AS (
  SELECT *, coalesce(budget, 0) AS b, coalesce(spend, 0) AS s,
         coalesce(impressions, 0) AS im, coalesce(clicks, 0) AS cl, coalesce(conversions, 0) AS cv
  FROM marketing_campaigns
  WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
    AND start_date <= end_date AND lower(trim(campaign_type, ' ')) IN ({_TYPE_LIST})
)
SELECT campaign_id, trim(campaign_name, ' ') AS campaign_name, lower(trim(campaign_type, ' ')) AS campaign_type,
       start_date, end_date, CAST(end_date - start_date AS INTEGER) AS campaign_duration_days,
       CAST(b AS DECIMAL(18,2)) AS budget, CAST(s AS DECIMAL(18,2)) AS spend,
       CAST(CASE WHEN b > 0 THEN {sql.rdiv('100 * ' + sql.cents('s'), sql.cents('b'), 2)} ELSE 0 END AS DECIMAL(18,2))
           AS budget_utilization_pct,
       im AS impressions, cl AS clicks, cv AS conversions,
       CAST(CASE WHEN im > 0 THEN {sql.rdiv('100 * cl', 'im', 4)} ELSE 0 END AS DOUBLE) AS ctr_percentage,
       CAST(CASE WHEN cl > 0 THEN {sql.rdiv('100 * cv', 'cl', 4)} ELSE 0 END AS DOUBLE) AS conversion_rate_percentage,
       CAST(CASE WHEN cl > 0 THEN {sql.rdiv(sql.cents('s'), '100 * cl', 2)} ELSE 0 END AS DECIMAL(18,2)) AS cost_per_click,
       CAST(CASE WHEN cv > 0 THEN {sql.rdiv(sql.cents('s'), '100 * cv', 2)} ELSE 0 END AS DECIMAL(18,2))
           AS cost_per_acquisition,
       CASE WHEN DATE '2025-01-01' < start_date THEN 'upcoming'
            WHEN DATE '2025-01-01' BETWEEN start_date AND end_date THEN 'active'
            ELSE 'completed' END AS campaign_status,
       coalesce(spend > budget, false) AS is_over_budget,
       cv > 0 AS has_conversions,
       created_at,
       TIMESTAMP '2025-01-01 00:00:00' AS loaded_at
FROM c
"""
