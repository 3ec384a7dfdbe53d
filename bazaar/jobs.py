"""Runnable jobs: each reads the raw tables under ``root`` and returns the
DataFrame of one mart, report or check.

Every function has the signature ``(spark, root) -> DataFrame`` and uses the
reporting date 2025-01-01 and load time 2025-01-01 00:00:00 unless a
parameter is given.  Results are lazy; the caller decides where they go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import as_date, as_timestamp
from bazaar.operators import quality
from bazaar.plans import (
    baskets,
    builds,
    catalog,
    gold,
    history,
    inventory,
    profiles,
    reach,
    restatements,
    retention,
    reviews,
    sales,
    silver,
    stock_matching,
    warehouse,
)
from bazaar.sources import RAW_SCHEMAS, RawTables, read_table, warehouse_root, write_table

AS_OF = silver.AS_OF
RUN_TS = silver.RUN_TS


class Staged:
    """The five staging models over one set of raw tables, built lazily."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = AS_OF, run_ts: str = RUN_TS):
        self.raw = RawTables(spark, root)
        self.as_of = as_of
        self.run_ts = run_ts

    @property
    def customers(self) -> DataFrame:
        return silver.stg_customers(self.raw.raw_customers, self.as_of, self.run_ts)

    @property
    def orders(self) -> DataFrame:
        return silver.stg_orders(self.raw.raw_orders, self.run_ts)

    @property
    def order_items(self) -> DataFrame:
        return silver.stg_order_items(self.raw.raw_order_items, self.run_ts)

    @property
    def products(self) -> DataFrame:
        return silver.stg_products(self.raw.raw_products, self.as_of, self.run_ts)

    @property
    def campaigns(self) -> DataFrame:
        return silver.stg_marketing_campaigns(self.raw.marketing_campaigns, self.as_of, self.run_ts)

    @property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.orders, self.as_of)

    @property
    def fct_orders(self) -> DataFrame:
        return gold.fct_orders(self.orders, self.customers, self.order_items)

    @property
    def fct_order_items(self) -> DataFrame:
        return gold.fct_order_items(self.order_items, self.orders, self.products, self.customers)


# ------------------------------------------------------------------ staging


def stg_customers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned customer profiles."""
    return Staged(spark, root).customers


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order headers."""
    return Staged(spark, root).orders


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned order lines."""
    return Staged(spark, root).order_items


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    """Active catalog with margin and price band."""
    return Staged(spark, root).products


def stg_marketing_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns with KPIs and status."""
    return Staged(spark, root).campaigns


def staging_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row the staging filters drop, with the first rule it breaks,
    written to the quarantine table in the warehouse."""
    return builds.quarantine_rejected_rows(spark, root, warehouse_root(spark))


# --------------------------------------------------------------------- gold


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension with order history and segments."""
    return Staged(spark, root).dim_customers


def fct_orders(spark: SparkSession, root: str) -> DataFrame:
    """Order fact."""
    return Staged(spark, root).fct_orders


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Order-line fact."""
    return Staged(spark, root).fct_order_items


def rpt_customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Customer cohort report with exact revenue percentiles."""
    return gold.rpt_customer_metrics(Staged(spark, root).dim_customers)


def rpt_product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per active product completed sales report."""
    s = Staged(spark, root)
    return gold.rpt_product_performance(s.products, s.fct_order_items)


def approx_revenue_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Cohort revenue percentiles from a bounded sketch."""
    return gold.approx_revenue_percentiles(Staged(spark, root).dim_customers)


def approx_product_reach(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers and orders per sold product."""
    s = Staged(spark, root)
    return gold.approx_product_reach(s.products, s.fct_order_items)


def rpt_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and mean order value per month, all statuses."""
    return sales.rpt_monthly_sales(Staged(spark, root).orders)


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Active products with completed net sales and mean discount."""
    s = Staged(spark, root)
    return sales.dim_products(s.products, s.fct_order_items)


def rpt_campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    """Campaign roll-up per type and status."""
    return sales.rpt_campaign_summary(Staged(spark, root).campaigns)


def rpt_campaign_return_on_spend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of the orders credited to each campaign over its spend."""
    staged = Staged(spark, root)
    return sales.rpt_campaign_return_on_spend(staged.campaigns, staged.raw.order_campaigns, staged.orders)


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer profiles with the days on which each state of them held."""
    return profiles.dim_customer_history(Staged(spark, root).customers)


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    """Customers that share an email or phone, directly or through others."""
    return profiles.customer_identities(RawTables(spark, root).raw_customers)


def dedupe_latest_customers(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every customer profile."""
    return history.dedupe_latest(RawTables(spark, root).raw_customers, "customer_id", "updated_at")


# ------------------------------------------------------------------ catalog


def _catalog(spark: SparkSession, root: str) -> tuple[DataFrame, Staged]:
    s = Staged(spark, root)
    return catalog.dim_categories(catalog.stg_categories(s.raw.categories)), s


def stg_categories(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned categories."""
    return catalog.stg_categories(RawTables(spark, root).categories)


def dim_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category dimension with an MD5 surrogate key."""
    return _catalog(spark, root)[0]


def rpt_sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category, empty categories kept."""
    dim, s = _catalog(spark, root)
    return catalog.rpt_sales_by_category(dim, s.products, s.order_items)


def rpt_category_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Category sales per calendar month."""
    dim, s = _catalog(spark, root)
    return catalog.rpt_category_sales_by_month(dim, s.products, s.order_items, s.orders)


def category_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Root, depth and path of every category."""
    return catalog.category_hierarchy(catalog.stg_categories(RawTables(spark, root).categories))


def category_rank(spark: SparkSession, root: str) -> DataFrame:
    """Categories ranked by revenue."""
    return catalog.category_rank(rpt_sales_by_category(spark, root))


# ------------------------------------------------------------------ reviews


def stg_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned reviews."""
    return reviews.stg_reviews(RawTables(spark, root).reviews)


def fct_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Review fact with age and rating category."""
    return reviews.fct_reviews(stg_reviews(spark, root), AS_OF)


def rpt_product_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating summary per staged product plus one group for unknown products."""
    return reviews.rpt_product_ratings(fct_reviews(spark, root), Staged(spark, root).products)


def top_rated_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten best-rated products."""
    return reviews.top_rated_products(rpt_product_ratings(spark, root))


def rpt_customer_review_activity(spark: SparkSession, root: str) -> DataFrame:
    """Review activity per reviewer profile."""
    return reviews.rpt_customer_review_activity(fct_reviews(spark, root), Staged(spark, root).customers, AS_OF)


def reviews_needing_response(spark: SparkSession, root: str) -> DataFrame:
    """Reviews mentioning broken, refund or terrible."""
    return reviews.reviews_needing_response(stg_reviews(spark, root))


def review_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Review counts and mean rating per week and per month."""
    return reviews.review_velocity(stg_reviews(spark, root))


def rpt_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per rating level, zero-filled."""
    return reviews.rpt_rating_distribution(stg_reviews(spark, root))


def verified_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Reviews flagged when the author bought the product beforehand."""
    s = Staged(spark, root)
    return reviews.verified_purchases(stg_reviews(spark, root), s.order_items, s.orders)


# ---------------------------------------------------------------- inventory


class Stock:
    """Inventory models over one set of raw tables, built lazily."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = AS_OF):
        self.staged = Staged(spark, root, as_of)
        self.raw = self.staged.raw
        self.as_of = as_of

    @property
    def suppliers(self) -> DataFrame:
        return inventory.stg_suppliers(self.raw.suppliers, self.as_of)

    @property
    def links(self) -> DataFrame:
        return inventory.stg_product_suppliers(self.raw.product_suppliers, self.staged.products, self.suppliers)

    @property
    def primaries(self) -> DataFrame:
        return inventory.primary_suppliers(self.links, self.suppliers)

    @property
    def ledger(self) -> DataFrame:
        return inventory.clean_ledger(self.raw.inventory_transactions)

    @property
    def ledger_with_balance(self) -> DataFrame:
        return inventory.stg_inventory_transactions(self.raw.inventory_transactions)

    @property
    def velocity(self) -> DataFrame:
        s = self.staged
        return inventory.sales_velocity(s.order_items, s.orders, s.products, self.as_of)

    @property
    def snapshots(self) -> DataFrame:
        return inventory.stg_inventory_snapshots(self.raw.inventory_snapshots, self.velocity)

    @property
    def history(self) -> DataFrame:
        return inventory.dim_inventory_history(self.raw.inventory_snapshots)

    @property
    def health(self) -> DataFrame:
        return inventory.rpt_inventory_health(self.history, self.staged.products, self.velocity, self.primaries)


def stg_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned suppliers."""
    return Stock(spark, root).suppliers


def stg_product_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Valid product-supplier links with margin."""
    return Stock(spark, root).links


def stg_inventory_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ledger with running balance."""
    return Stock(spark, root).ledger_with_balance


def sales_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product over the last 30 days."""
    return Stock(spark, root).velocity


def stg_inventory_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots with supply, flags, weekly change and health."""
    return Stock(spark, root).snapshots


def weekly_inventory_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Weekly closing stock derived from the ledger."""
    return inventory.weekly_inventory_snapshots(Stock(spark, root).ledger)


def dim_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Supplier dimension with tier."""
    st = Stock(spark, root)
    return inventory.dim_suppliers(st.suppliers, st.links, st.as_of)


def fct_inventory_movements(spark: SparkSession, root: str) -> DataFrame:
    """Ledger fact with product, primary supplier and recency rank."""
    st = Stock(spark, root)
    return inventory.fct_inventory_movements(st.ledger, st.staged.products, st.primaries)


def dim_inventory_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 stock history."""
    return Stock(spark, root).history


def point_in_time_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stock of every product as of 2024-10-15."""
    return inventory.point_in_time_inventory(Stock(spark, root).history)


def rpt_inventory_health(spark: SparkSession, root: str) -> DataFrame:
    """Current stock, supply, risk and reorder advice."""
    return Stock(spark, root).health


def low_stock_alert(spark: SparkSession, root: str) -> DataFrame:
    """Products with under seven days of supply."""
    return inventory.low_stock_alert(Stock(spark, root).health)


def abc_analysis(spark: SparkSession, root: str) -> DataFrame:
    """A/B/C classes by share of inventory value."""
    st = Stock(spark, root)
    return inventory.abc_analysis(st.health, st.staged.products)


def rpt_supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Supplier scorecard."""
    st = Stock(spark, root)
    movements = inventory.movements_base(st.ledger, st.staged.products, st.primaries)
    return inventory.rpt_supplier_performance(st.suppliers, st.links, movements, st.raw.inventory_snapshots)


def rpt_inventory_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows beyond mean plus three deviations."""
    return inventory.rpt_inventory_anomalies(Stock(spark, root).ledger)


def inventory_rule_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Rule-based ledger and snapshot anomalies."""
    st = Stock(spark, root)
    return inventory.inventory_rule_anomalies(st.ledger_with_balance, st.snapshots)


def economic_order_quantity(spark: SparkSession, root: str) -> DataFrame:
    """EOQ per active product."""
    s = Staged(spark, root)
    return inventory.economic_order_quantity(s.products, s.order_items, s.orders)


def inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Units sold over mean units on hand."""
    st = Stock(spark, root)
    return inventory.inventory_turnover(st.staged.products, st.ledger, st.raw.inventory_snapshots)


def seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal products by peak month."""
    s = Staged(spark, root)
    return inventory.seasonality(s.order_items, s.orders)


def moving_average_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly demand with a four-week moving-average forecast."""
    s = Staged(spark, root)
    return inventory.moving_average_forecast(s.order_items, s.orders)


def single_supplier_risk(spark: SparkSession, root: str) -> DataFrame:
    """Products with a single supplier."""
    return inventory.single_supplier_risk(Stock(spark, root).links)


def fifo_cost_of_sales(spark: SparkSession, root: str) -> DataFrame:
    """What the units of each sale cost when they were bought, first in, first out."""
    return stock_matching.fifo_cost_of_sales(RawTables(spark, root).inventory_transactions)


def stock_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Stock counts against the movements booked since the count before."""
    raw = RawTables(spark, root)
    return stock_matching.stock_count_reconciliation(raw.inventory_snapshots, raw.inventory_transactions)


def stock_at_order(spark: SparkSession, root: str) -> DataFrame:
    """The stock on record when each order line was placed, and whether it covered the line."""
    staged = Staged(spark, root)
    return stock_matching.stock_at_order(staged.order_items, staged.orders, staged.raw.inventory_snapshots)


def inventory_restatements(spark: SparkSession, root: str) -> DataFrame:
    """What late and corrected ledger rows changed in month-end stock after the close."""
    return restatements.inventory_restatements(RawTables(spark, root).inventory_transactions)


def daily_reach_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Estimated buyers per category, month and year, from daily summaries stored in the warehouse."""
    staged, target = Staged(spark, root), warehouse_root(spark)
    write_table(reach.daily_buyers(staged.order_items, staged.orders, staged.products), target, "daily_buyers", "gold")
    return reach.buyers_by_period(read_table(spark, target, "daily_buyers", "gold"))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers by month of first order who order again in later months."""
    return retention.customer_retention(Staged(spark, root).orders)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of active products in the same order, and how far above chance."""
    staged = Staged(spark, root)
    return baskets.products_bought_together(staged.order_items, staged.orders, staged.products)


# ------------------------------------------------------------------- checks


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated ids in the first column of every raw table."""
    raw = RawTables(spark, root)
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        col = schema.fields[0].name
        parts.append(
            quality.check_unique(raw[name], col).select(
                F.lit(name).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("long").alias("key_value"),
                "occurrences",
            )
        )
    return _union(parts)


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column of every raw table."""
    raw = RawTables(spark, root)
    return _union([quality.null_profile(raw[name], name) for name in RAW_SCHEMAS])


ACCEPTED_VALUES = (
    ("raw_orders", "order_status", silver.ORDER_STATUSES),
    ("marketing_campaigns", "campaign_type", silver.CAMPAIGN_TYPES),
    ("inventory_transactions", "transaction_type", inventory.TRANSACTION_TYPES),
)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw values outside the accepted lists."""
    raw = RawTables(spark, root)
    return _union(
        [
            quality.check_accepted_values(raw[t], c, values).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("bad_value"), "rows"
            )
            for t, c, values in ACCEPTED_VALUES
        ]
    )


RELATIONSHIPS = (
    ("raw_orders", "customer_id", "raw_customers", "customer_id"),
    ("raw_order_items", "order_id", "raw_orders", "order_id"),
    ("raw_order_items", "product_id", "raw_products", "product_id"),
    ("reviews", "product_id", "raw_products", "product_id"),
    ("product_suppliers", "product_id", "raw_products", "product_id"),
    ("inventory_transactions", "product_id", "raw_products", "product_id"),
    ("inventory_snapshots", "product_id", "raw_products", "product_id"),
    ("reviews", "customer_id", "raw_customers", "customer_id"),
    ("product_suppliers", "supplier_id", "suppliers", "supplier_id"),
    ("categories", "parent_category_id", "categories", "category_id"),
)


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows and values per foreign-key relationship."""
    raw = RawTables(spark, root)
    return _union(
        [
            quality.orphan_summary(raw[ct], cc, raw[pt], pc).select(
                F.lit(ct).alias("child_table"),
                F.lit(cc).alias("child_column"),
                F.lit(pt).alias("parent_table"),
                F.lit(pc).alias("parent_column"),
                "orphan_rows",
                "orphan_values",
            )
            for ct, cc, pt, pc in RELATIONSHIPS
        ]
    )


RANGES = (
    ("reviews", "rating", 1, 5),
    ("suppliers", "reliability_score", 0, 1),
    ("suppliers", "lead_time_days", 3, 30),
    ("inventory_snapshots", "quantity_on_hand", 0, None),
)


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Rows outside each inclusive range."""
    raw = RawTables(spark, root)
    money = T.DecimalType(18, 2)
    return _union(
        [
            quality.check_accepted_range(raw[t], c, lo, hi)
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(lo).cast(money).alias("min_value"),
                F.lit(hi).cast(money).alias("max_value"),
                "failures",
            )
            for t, c, lo, hi in RANGES
        ]
    )


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """(product, customer) pairs reviewed more than once."""
    return quality.check_unique_combination(stg_reviews(spark, root), ["product_id", "customer_id"], "review_rows")


def check_single_primary_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Products with several primary supplier links."""
    return quality.check_single_primary(Stock(spark, root).links, "product_id", "is_primary_supplier")


def check_expression(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose available stock is not on hand minus reserved."""
    snaps = RawTables(spark, root).inventory_snapshots
    return quality.check_expression(
        snaps, F.col("quantity_available") == F.col("quantity_on_hand") - F.col("quantity_reserved")
    ).select("snapshot_id", "product_id", "snapshot_date", "quantity_on_hand", "quantity_reserved", "quantity_available")


def check_recency(spark: SparkSession, root: str) -> DataFrame:
    """Fail when the newest snapshot is more than 14 days old."""
    snaps = RawTables(spark, root).inventory_snapshots
    return quality.check_recency(snaps, "snapshot_date", 14, as_date(AS_OF), "inventory_snapshots")


FRESHNESS_COLUMNS = (
    ("raw_customers", "updated_at"),
    ("raw_orders", "created_at"),
    ("raw_order_items", "created_at"),
    ("raw_products", "updated_at"),
    ("marketing_campaigns", "created_at"),
    ("reviews", "review_date"),
    ("inventory_transactions", "ingested_at"),
    ("inventory_snapshots", "snapshot_date"),
)


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Newest record time, age and status per raw source."""
    raw = RawTables(spark, root)
    return quality.freshness([(t, c, raw[t]) for t, c in FRESHNESS_COLUMNS], as_timestamp(RUN_TS))


def check_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the type-2 stock history."""
    return quality.check_scd2(Stock(spark, root).history)


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The 56 declared checks over raw, staged and mart tables."""
    return builds.run_quality_report(spark, root)


# ------------------------------------------------------------------- builds


def ingest_raw_sources(spark: SparkSession, root: str) -> DataFrame:
    """Copy the raw tables with declared schemas into the raw layer."""
    return builds.ingest_raw_sources(spark, root, warehouse_root(spark))


def build_commerce_marts(spark: SparkSession, root: str) -> DataFrame:
    """Stage, build and check the commerce marts."""
    return builds.build_commerce_marts(spark, root, warehouse_root(spark))


def build_category_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build the category tables."""
    return builds.build_category_marts(spark, root, warehouse_root(spark))


def build_review_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build the review tables."""
    return builds.build_review_marts(spark, root, warehouse_root(spark))


def build_inventory_marts(spark: SparkSession, root: str) -> DataFrame:
    """Build the inventory tables."""
    return builds.build_inventory_marts(spark, root, warehouse_root(spark))


def build_warehouse_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every layer as named catalog tables, with their rows."""
    return warehouse.build_warehouse_catalog(spark, root, f"{warehouse_root(spark)}/catalog")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------- reference SQL (DuckDB)


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_KEYS_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{s.fields[0].name}' AS column_name, CAST({s.fields[0].name} AS BIGINT) AS key_value, "
        f"count(*) AS occurrences FROM {t} WHERE {s.fields[0].name} IS NOT NULL GROUP BY {s.fields[0].name} HAVING count(*) > 1"
        for t, s in RAW_SCHEMAS.items()
    ]
)

CHECK_NOT_NULL_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({f.name}) AS null_rows FROM {t}"
        for t, s in RAW_SCHEMAS.items()
        for f in s.fields
    ]
)

CHECK_ACCEPTED_VALUES_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS bad_value, count(*) AS rows FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in values)}) GROUP BY {c}"
        for t, c, values in ACCEPTED_VALUES
    ]
)

CHECK_RELATIONSHIPS_SQL = _sql_union(
    [
        f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, '{pt}' AS parent_table, '{pc}' AS parent_column, "
        f"count(*) AS orphan_rows, count(DISTINCT {cc}) AS orphan_values FROM {ct} "
        f"WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL)"
        for ct, cc, pt, pc in RELATIONSHIPS
    ]
)

CHECK_ACCEPTED_RANGE_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({lo} AS DECIMAL(18,2)) AS min_value, "
        f"CAST({'NULL' if hi is None else hi} AS DECIMAL(18,2)) AS max_value, "
        f"count_if({c} < {lo}{'' if hi is None else f' OR {c} > {hi}'}) AS failures FROM {t}"
        for t, c, lo, hi in RANGES
    ]
)

CHECK_EXPRESSION_SQL = """
SELECT snapshot_id, product_id, snapshot_date, quantity_on_hand, quantity_reserved, quantity_available
FROM inventory_snapshots WHERE NOT (quantity_available = quantity_on_hand - quantity_reserved)
"""

CHECK_RECENCY_SQL = """
SELECT 'inventory_snapshots' AS table_name, 'snapshot_date' AS column_name, max(snapshot_date) AS newest_value,
       DATE '2024-12-18' AS threshold,
       CASE WHEN max(snapshot_date) IS NULL OR max(snapshot_date) < DATE '2024-12-18' THEN 'fail' ELSE 'pass' END AS status
FROM inventory_snapshots
"""

SOURCE_FRESHNESS_SQL = """
SELECT source_table, freshness_column, newest_at, age_hours,
       CASE WHEN newest_at IS NULL OR age_hours > 168 THEN 'error' WHEN age_hours > 48 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT *, CAST(floor(epoch(TIMESTAMP '2025-01-01 00:00:00' - newest_at) / 3600) AS BIGINT) AS age_hours
      FROM (""" + _sql_union(
    [
        f"SELECT '{t}' AS source_table, '{c}' AS freshness_column, CAST(max({c}) AS TIMESTAMP) AS newest_at FROM {t}"
        for t, c in FRESHNESS_COLUMNS
    ]
) + "))"

CHECK_SCD2_HISTORY_SQL = f"""
WITH h AS ({inventory.DIM_INVENTORY_HISTORY_SQL})
SELECT 'gap_or_overlap' AS check_name, product_id, valid_from
FROM (SELECT *, lag(valid_to) OVER (PARTITION BY product_id ORDER BY valid_from) AS pt FROM h)
WHERE pt IS NOT NULL AND valid_from <> CAST(pt + INTERVAL 1 DAY AS DATE)
UNION ALL
SELECT 'current_count', product_id, NULL FROM h GROUP BY product_id HAVING count_if(is_current) <> 1
UNION ALL
SELECT 'duplicate_sk', NULL, NULL FROM h GROUP BY inventory_sk HAVING count(*) > 1
UNION ALL
SELECT 'bad_interval', product_id, valid_from FROM h WHERE valid_to < valid_from
"""

DEDUPE_LATEST_CUSTOMERS_SQL = """
SELECT * EXCLUDE (rk) FROM (
  SELECT DISTINCT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) AS rk
  FROM (SELECT DISTINCT * FROM raw_customers WHERE customer_id IS NOT NULL)
) WHERE rk = 1
"""

STAGING_REJECTED_ROWS_SQL = """
SELECT 'raw_customers' AS source_table, customer_id AS record_id,
       CASE WHEN customer_id IS NULL THEN 'missing_customer_id' WHEN email IS NULL THEN 'missing_email'
            WHEN created_at IS NULL THEN 'missing_created_at' END AS reason
FROM raw_customers WHERE customer_id IS NULL OR email IS NULL OR created_at IS NULL
UNION ALL
SELECT 'raw_orders', order_id,
       CASE WHEN order_id IS NULL THEN 'missing_order_id' WHEN customer_id IS NULL THEN 'missing_customer_id'
            WHEN order_date IS NULL THEN 'missing_order_date' WHEN created_at IS NULL THEN 'missing_created_at'
            WHEN coalesce(total_amount, 0) < 0 THEN 'negative_total'
            WHEN NOT coalesce(lower(trim(order_status, ' ')) IN
                 ('pending', 'processing', 'shipped', 'delivered', 'cancelled', 'returned'), false) THEN 'invalid_status' END
FROM raw_orders
UNION ALL
SELECT 'raw_order_items', order_item_id,
       CASE WHEN order_item_id IS NULL THEN 'missing_order_item_id' WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN product_id IS NULL THEN 'missing_product_id' WHEN NOT coalesce(quantity > 0, false) THEN 'bad_quantity'
            WHEN coalesce(unit_price, 0) < 0 THEN 'negative_price' WHEN coalesce(line_total, 0) < 0 THEN 'negative_total' END
FROM raw_order_items
UNION ALL
SELECT 'raw_products', product_id,
       CASE WHEN product_id IS NULL THEN 'missing_product_id' WHEN cost IS NULL THEN 'missing_cost'
            WHEN NOT coalesce(price > 0, false) THEN 'bad_price' WHEN NOT coalesce(is_active, false) THEN 'inactive' END
FROM raw_products
UNION ALL
SELECT 'marketing_campaigns', campaign_id,
       CASE WHEN campaign_id IS NULL THEN 'missing_campaign_id' WHEN campaign_name IS NULL THEN 'missing_name'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'missing_dates' WHEN start_date > end_date THEN 'end_before_start'
            WHEN NOT coalesce(lower(trim(campaign_type, ' ')) IN
                 ('email', 'social', 'search', 'display', 'affiliate', 'influencer', 'other'), false) THEN 'invalid_type' END
FROM marketing_campaigns
"""
STAGING_REJECTED_ROWS_SQL = f"SELECT * FROM ({STAGING_REJECTED_ROWS_SQL}) WHERE reason IS NOT NULL"
