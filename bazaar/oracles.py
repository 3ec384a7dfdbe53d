"""Reference SQL (DuckDB dialect) stating what some queries return, used by
the tests to cross-check the Spark plans on the same tables.  Each statement
lives beside the code of its model; this module only collects them."""

from bazaar import jobs
from bazaar.plans import (
    baskets,
    catalog,
    gold,
    inventory,
    profiles,
    restatements,
    retention,
    reviews,
    sales,
    silver,
)

ORACLE_SQL: dict[str, str] = {
    "stg_customers": silver.STG_CUSTOMERS_SQL,
    "check_unique_keys": jobs.CHECK_UNIQUE_KEYS_SQL,
    "check_not_null": jobs.CHECK_NOT_NULL_SQL,
    "check_accepted_values": jobs.CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": jobs.CHECK_RELATIONSHIPS_SQL,
    "check_accepted_range": jobs.CHECK_ACCEPTED_RANGE_SQL,
    "check_expression": jobs.CHECK_EXPRESSION_SQL,
    "check_recency": jobs.CHECK_RECENCY_SQL,
    "source_freshness": jobs.SOURCE_FRESHNESS_SQL,
    "check_scd2_history": jobs.CHECK_SCD2_HISTORY_SQL,
    "dedupe_latest_customers": jobs.DEDUPE_LATEST_CUSTOMERS_SQL,
    "staging_rejected_rows": jobs.STAGING_REJECTED_ROWS_SQL,
    "rpt_monthly_sales": sales.RPT_MONTHLY_SALES_SQL,
    "dim_products": sales.DIM_PRODUCTS_SQL,
    "rpt_campaign_summary": sales.RPT_CAMPAIGN_SUMMARY_SQL,
    "stg_orders": silver.STG_ORDERS_SQL,
    "stg_order_items": silver.STG_ORDER_ITEMS_SQL,
    "stg_products": silver.STG_PRODUCTS_SQL,
    "stg_marketing_campaigns": silver.STG_MARKETING_CAMPAIGNS_SQL,
    "dim_customers": gold.DIM_CUSTOMERS_SQL,
    "rpt_customer_metrics": gold.RPT_CUSTOMER_METRICS_SQL,
    "fct_orders": gold.FCT_ORDERS_SQL,
    "fct_order_items": gold.FCT_ORDER_ITEMS_SQL,
    "rpt_product_performance": gold.RPT_PRODUCT_PERFORMANCE_SQL,
    "stg_suppliers": inventory.STG_SUPPLIERS_SQL,
    "stg_product_suppliers": inventory.STG_PRODUCT_SUPPLIERS_SQL,
    "dim_suppliers": inventory.DIM_SUPPLIERS_SQL,
    "stg_inventory_transactions": inventory.STG_INVENTORY_TRANSACTIONS_SQL,
    "fct_inventory_movements": inventory.FCT_INVENTORY_MOVEMENTS_SQL,
    "weekly_inventory_snapshots": inventory.WEEKLY_INVENTORY_SNAPSHOTS_SQL,
    "dim_inventory_history": inventory.DIM_INVENTORY_HISTORY_SQL,
    "point_in_time_inventory": inventory.POINT_IN_TIME_INVENTORY_SQL,
    "sales_velocity": inventory.SALES_VELOCITY_SQL,
    "stg_inventory_snapshots": inventory.STG_INVENTORY_SNAPSHOTS_SQL,
    "rpt_inventory_health": inventory.RPT_INVENTORY_HEALTH_SQL,
    "low_stock_alert": inventory.LOW_STOCK_ALERT_SQL,
    "abc_analysis": inventory.ABC_ANALYSIS_SQL,
    "rpt_supplier_performance": inventory.RPT_SUPPLIER_PERFORMANCE_SQL,
    "rpt_inventory_anomalies": inventory.RPT_INVENTORY_ANOMALIES_SQL,
    "inventory_rule_anomalies": inventory.INVENTORY_RULE_ANOMALIES_SQL,
    "economic_order_quantity": inventory.ECONOMIC_ORDER_QUANTITY_SQL,
    "inventory_turnover": inventory.INVENTORY_TURNOVER_SQL,
    "seasonality": inventory.SEASONALITY_SQL,
    "moving_average_forecast": inventory.MOVING_AVERAGE_FORECAST_SQL,
    "single_supplier_risk": inventory.SINGLE_SUPPLIER_RISK_SQL,
    "check_single_primary_supplier": inventory.CHECK_SINGLE_PRIMARY_SUPPLIER_SQL,
    "rpt_campaign_return_on_spend": sales.RPT_CAMPAIGN_RETURN_ON_SPEND_SQL,
    "dim_customer_history": profiles.DIM_CUSTOMER_HISTORY_SQL,
    "customer_identities": profiles.CUSTOMER_IDENTITIES_SQL,
    "inventory_restatements": restatements.INVENTORY_RESTATEMENTS_SQL,
    "customer_retention": retention.CUSTOMER_RETENTION_SQL,
    "products_bought_together": baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "stg_reviews": reviews.STG_REVIEWS_SQL,
    "fct_reviews": reviews.FCT_REVIEWS_SQL,
    "rpt_product_ratings": reviews.RPT_PRODUCT_RATINGS_SQL,
    "top_rated_products": reviews.TOP_RATED_PRODUCTS_SQL,
    "rpt_customer_review_activity": reviews.RPT_CUSTOMER_REVIEW_ACTIVITY_SQL,
    "reviews_needing_response": reviews.REVIEWS_NEEDING_RESPONSE_SQL,
    "review_velocity": reviews.REVIEW_VELOCITY_SQL,
    "rpt_rating_distribution": reviews.RPT_RATING_DISTRIBUTION_SQL,
    "verified_purchases": reviews.VERIFIED_PURCHASES_SQL,
    "check_unique_combination": reviews.CHECK_UNIQUE_COMBINATION_SQL,
    "stg_categories": catalog.STG_CATEGORIES_SQL,
    "dim_categories": catalog.DIM_CATEGORIES_SQL,
    "rpt_sales_by_category": catalog.RPT_SALES_BY_CATEGORY_SQL,
    "rpt_category_sales_by_month": catalog.RPT_CATEGORY_SALES_BY_MONTH_SQL,
    "category_rank": catalog.CATEGORY_RANK_SQL,
    "category_hierarchy": catalog.CATEGORY_HIERARCHY_SQL,
}
