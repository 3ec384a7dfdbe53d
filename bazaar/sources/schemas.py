"""Declared schemas of the raw landing tables.

Types are declared once here and never inferred: money is ``decimal(18,2)``,
event times are ``timestamp_ntz`` and calendar days are ``date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_customers": _schema(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("phone", T.StringType()),
        ("date_of_birth", T.DateType()),
        ("created_at", TS),
        ("updated_at", TS),
        ("customer_lifetime_value", MONEY),
        ("acquisition_channel", T.StringType()),
    ),
    "raw_orders": _schema(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_date", T.DateType()),
        ("order_status", T.StringType()),
        ("total_amount", MONEY),
        ("shipping_cost", MONEY),
        ("tax_amount", MONEY),
        ("discount_amount", MONEY),
        ("payment_method", T.StringType()),
        ("shipping_address", T.StringType()),
        ("created_at", TS),
    ),
    "raw_order_items": _schema(
        ("order_item_id", T.LongType()),
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", T.LongType()),
        ("unit_price", MONEY),
        ("line_total", MONEY),
        ("discount_applied", MONEY),
        ("created_at", TS),
    ),
    "raw_products": _schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("product_category", T.StringType()),
        ("product_subcategory", T.StringType()),
        ("brand", T.StringType()),
        ("price", MONEY),
        ("cost", MONEY),
        ("sku", T.StringType()),
        ("is_active", T.BooleanType()),
        ("created_at", TS),
        ("updated_at", TS),
    ),
    "marketing_campaigns": _schema(
        ("campaign_id", T.LongType()),
        ("campaign_name", T.StringType()),
        ("campaign_type", T.StringType()),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
        ("budget", MONEY),
        ("spend", MONEY),
        ("impressions", T.LongType()),
        ("clicks", T.LongType()),
        ("conversions", T.LongType()),
        ("created_at", TS),
    ),
    "categories": _schema(
        ("category_id", T.LongType()),
        ("category_name", T.StringType()),
        ("department", T.StringType()),
        ("created_at", T.DateType()),
        ("parent_category_id", T.LongType()),
    ),
    "reviews": _schema(
        ("review_id", T.LongType()),
        ("product_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("rating", T.IntegerType()),
        ("review_title", T.StringType()),
        ("review_text", T.StringType()),
        ("review_date", T.DateType()),
    ),
    "suppliers": _schema(
        ("supplier_id", T.LongType()),
        ("supplier_name", T.StringType()),
        ("contact_email", T.StringType()),
        ("country", T.StringType()),
        ("lead_time_days", T.IntegerType()),
        ("reliability_score", T.DecimalType(3, 2)),
        ("payment_terms_days", T.IntegerType()),
        ("is_preferred", T.BooleanType()),
        ("contract_start_date", T.DateType()),
        ("contract_end_date", T.DateType()),
    ),
    "product_suppliers": _schema(
        ("product_supplier_id", T.LongType()),
        ("product_id", T.LongType()),
        ("supplier_id", T.LongType()),
        ("unit_cost", MONEY),
        ("minimum_order_quantity", T.IntegerType()),
        ("is_primary_supplier", T.BooleanType()),
        ("effective_date", T.DateType()),
    ),
    "inventory_transactions": _schema(
        ("transaction_id", T.LongType()),
        ("product_id", T.LongType()),
        ("transaction_type", T.StringType()),
        ("quantity", T.LongType()),
        ("unit_cost", MONEY),
        ("transaction_date", T.DateType()),
        ("reference_id", T.StringType()),
        ("notes", T.StringType()),
        ("ingested_at", TS),
    ),
    "inventory_snapshots": _schema(
        ("snapshot_id", T.LongType()),
        ("product_id", T.LongType()),
        ("snapshot_date", T.DateType()),
        ("quantity_on_hand", T.LongType()),
        ("quantity_reserved", T.LongType()),
        ("quantity_available", T.LongType()),
        ("reorder_point", T.LongType()),
        ("reorder_quantity", T.LongType()),
    ),
}

# Tables that only link others.  They can be read like the rest, but are not among the tables that are ingested and profiled.
LINK_SCHEMAS: dict[str, T.StructType] = {
    "order_campaigns": _schema(
        ("order_id", T.LongType()),
        ("campaign_id", T.LongType()),
        ("clicked_at", TS),
    ),
}

SOURCE_SCHEMAS: dict[str, T.StructType] = {**RAW_SCHEMAS, **LINK_SCHEMAS}

RAW_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)
