"""Whole builds: write staging and mart tables in dependency order, check them,
and report what was written.

Each build writes a table, then reads the written copy back for the models
downstream, so every model is computed once and later stages start from
Parquet instead of re-running the lineage.  Only small check summaries and
row counts reach the driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import as_date
from bazaar.operators import quality
from bazaar.plans import catalog, checks, gold, inventory, reviews, silver
from bazaar.sources import RAW_SCHEMAS, RawTables, read_raw, read_table, write_table
from bazaar.session import checkpoint_dir

log = logging.getLogger(__name__)

def _counts(spark: SparkSession, written: list[tuple[str, str]]) -> DataFrame:
    """Lazy ``(table_name, row_count)`` over the written copies."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write(spark: SparkSession, df: DataFrame, root: str, name: str, layer: str, written: list) -> DataFrame:
    path = write_table(df, root, name, layer)
    written.append((name, path))
    return read_table(spark, root, name, layer)


# ------------------------------------------------------------------- ingest


def ingest_raw_sources(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Copy every raw table, read with its declared schema, into the raw layer.

    A file lacking a declared column or holding an incompatible type raises
    ``SchemaMismatch`` for that table.  Output: rows loaded and declared
    column count per table, counted from the written copies.
    """
    written: list[tuple[str, str]] = []
    for name, schema in RAW_SCHEMAS.items():
        df = read_raw(spark, source_root, name)
        written.append((name, write_table(df, target_root, name, "raw")))
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(name).alias("table_name"), "rows_loaded", F.lit(len(RAW_SCHEMAS[name].fields)).alias("column_count")
        )
        for name, path in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------- quarantine


def quarantine_rejected_rows(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Write every raw row the five staging filters drop, with the first rule
    it breaks, to the quarantine table ``<target_root>/quarantine/staging_rejected_rows``
    (replacing the previous copy) and return the written rows."""
    raw = RawTables(spark, source_root)
    rejected = silver.staging_rejected_rows(
        {name: raw[name] for name in ("raw_customers", "raw_orders", "raw_order_items", "raw_products", "marketing_campaigns")}
    )
    write_table(rejected, target_root, "staging_rejected_rows", "quarantine")
    return read_table(spark, target_root, "staging_rejected_rows", "quarantine")


# ------------------------------------------------------------------ commerce

COMMERCE_ORDER: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("stg_customers", "silver", ("raw_customers",)),
    ("stg_orders", "silver", ("raw_orders",)),
    ("stg_order_items", "silver", ("raw_order_items",)),
    ("stg_products", "silver", ("raw_products",)),
    ("stg_marketing_campaigns", "silver", ("marketing_campaigns",)),
    ("dim_customers", "gold", ("stg_customers", "stg_orders")),
    ("fct_orders", "gold", ("stg_orders", "stg_customers", "stg_order_items")),
    ("fct_order_items", "gold", ("stg_order_items", "stg_orders", "stg_products", "stg_customers")),
    ("rpt_customer_metrics", "gold", ("dim_customers",)),
    ("rpt_product_performance", "gold", ("stg_products", "fct_order_items")),
)


def _model(name: str, t: dict[str, DataFrame], as_of: str, run_ts: str) -> DataFrame:
    builders = {
        "stg_customers": lambda: silver.stg_customers(t["raw_customers"], as_of, run_ts),
        "stg_orders": lambda: silver.stg_orders(t["raw_orders"], run_ts),
        "stg_order_items": lambda: silver.stg_order_items(t["raw_order_items"], run_ts),
        "stg_products": lambda: silver.stg_products(t["raw_products"], as_of, run_ts),
        "stg_marketing_campaigns": lambda: silver.stg_marketing_campaigns(t["marketing_campaigns"], as_of, run_ts),
        "dim_customers": lambda: gold.dim_customers(t["stg_customers"], t["stg_orders"], as_of),
        "fct_orders": lambda: gold.fct_orders(t["stg_orders"], t["stg_customers"], t["stg_order_items"]),
        "fct_order_items": lambda: gold.fct_order_items(
            t["stg_order_items"], t["stg_orders"], t["stg_products"], t["stg_customers"]
        ),
        "rpt_customer_metrics": lambda: gold.rpt_customer_metrics(t["dim_customers"]),
        "rpt_product_performance": lambda: gold.rpt_product_performance(t["stg_products"], t["fct_order_items"]),
    }
    return builders[name]()


def _failure_count(check: checks.Check, tables: dict[str, DataFrame]) -> int:
    return checks.failing(check, tables).count()


def build_commerce_marts(
    spark: SparkSession, source_root: str, target_root: str, as_of: str = silver.AS_OF, run_ts: str = silver.RUN_TS
) -> DataFrame:
    """Stage the five raw tables, build the five marts, check each table right
    after it is built and skip anything downstream of a failed check.

    Output: every declared check with its failures and status; checks on a
    skipped table report ``skipped`` with NULL failures.
    """
    raw = RawTables(spark, source_root)
    tables: dict[str, DataFrame] = {name: raw[name] for name in RAW_SCHEMAS}
    skipped: set[str] = set()
    results: dict[checks.Check, tuple[int | None, str]] = {}

    def run_ready_checks() -> None:
        """Run every check whose table and parent exist; a check touching a
        skipped table is reported as skipped."""
        for c in checks.DECLARED_CHECKS:
            if c in results:
                continue
            if any(t in skipped for t in c.reads):
                results[c] = (None, "skipped")
            elif all(t in tables for t in c.reads):
                n = _failure_count(c, tables)
                results[c] = (n, "pass" if n == 0 else "fail")

    def passed(table: str) -> bool:
        mine = checks.checks_for(table)
        return table in tables and all(c in results and results[c][1] == "pass" for c in mine)

    run_ready_checks()
    for name, layer, reads in COMMERCE_ORDER:
        if all(passed(r) for r in reads):
            df = _model(name, tables, as_of, run_ts)
            write_table(df, target_root, name, layer)
            tables[name] = read_table(spark, target_root, name, layer)
        else:
            log.info("skipping %s: a check on its inputs failed", name)
            skipped.add(name)
        run_ready_checks()
    rows = [(c.table, c.column, c.name, results[c][0], results[c][1]) for c in checks.DECLARED_CHECKS]
    schema = "table_name string, column_name string, check_name string, failures bigint, status string"
    return spark.createDataFrame(rows, schema)


def run_quality_report(
    spark: SparkSession, source_root: str, as_of: str = silver.AS_OF, run_ts: str = silver.RUN_TS
) -> DataFrame:
    """The 56 declared checks over raw, staged and mart tables.

    Models are checkpointed (written once to ``spark.checkpoint.dir``) so the
    56 check branches read materialized tables instead of recomputing lineage.
    """
    checkpoint_dir(spark)
    raw = RawTables(spark, source_root)
    tables: dict[str, DataFrame] = {name: raw[name] for name in RAW_SCHEMAS}
    for name, _layer, _reads in COMMERCE_ORDER:
        tables[name] = _model(name, tables, as_of, run_ts).checkpoint(eager=True)
    return checks.quality_report(tables)


# ----------------------------------------------------------------- catalog


def build_category_marts(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Write category staging, dimension and both category sales reports."""
    raw = RawTables(spark, source_root)
    written: list[tuple[str, str]] = []
    stg = _write(spark, catalog.stg_categories(raw.categories), target_root, "stg_categories", "silver", written)
    dim = _write(spark, catalog.dim_categories(stg), target_root, "dim_categories", "gold", written)
    products = silver.stg_products(raw.raw_products)
    lines = silver.stg_order_items(raw.raw_order_items)
    orders = silver.stg_orders(raw.raw_orders)
    _write(spark, catalog.rpt_sales_by_category(dim, products, lines), target_root, "rpt_sales_by_category", "gold", written)
    _write(
        spark,
        catalog.rpt_category_sales_by_month(dim, products, lines, orders),
        target_root,
        "rpt_category_sales_by_month",
        "gold",
        written,
    )
    return _counts(spark, written)


def _report_checks(spark: SparkSession, failures: dict[str, int], target_root: str, name: str) -> None:
    """Write each check's failures and status to table ``name`` of the quality layer; warn of those that fail."""
    rows = [(check, found, "fail" if found else "pass") for check, found in failures.items()]
    for check, found, status in rows:
        if status == "fail":
            log.warning("%s: %s failed for %d", name, check, found)
    write_table(spark.createDataFrame(rows, "check_name string, failures long, status string"), target_root, name, "quality")


# ----------------------------------------------------------------- reviews


def build_review_marts(spark: SparkSession, source_root: str, target_root: str, as_of: str = silver.AS_OF) -> DataFrame:
    """Write review staging, fact and rating reports, then check the staged reviews."""
    raw = RawTables(spark, source_root)
    written: list[tuple[str, str]] = []
    stg = _write(spark, reviews.stg_reviews(raw.reviews), target_root, "stg_reviews", "silver", written)
    fct = _write(spark, reviews.fct_reviews(stg, as_of), target_root, "fct_reviews", "gold", written)
    products = silver.stg_products(raw.raw_products, as_of)
    customers = silver.stg_customers(raw.raw_customers, as_of)
    _write(spark, reviews.rpt_product_ratings(fct, products), target_root, "rpt_product_ratings", "gold", written)
    _write(
        spark,
        reviews.rpt_customer_review_activity(fct, customers, as_of),
        target_root,
        "rpt_customer_review_activity",
        "gold",
        written,
    )
    _write(spark, reviews.rpt_rating_distribution(stg), target_root, "rpt_rating_distribution", "gold", written)
    pairs = quality.check_unique_combination(stg, ["product_id", "customer_id"], "review_rows").count()
    out_of_range = quality.check_accepted_range(stg, "rating", 1, 5).count()
    failures = {"one review per product and customer": pairs, "rating from 1 to 5": out_of_range}
    _report_checks(spark, failures, target_root, "review_checks")
    return _counts(spark, written)


# --------------------------------------------------------------- inventory


def build_inventory_marts(spark: SparkSession, source_root: str, target_root: str, as_of: str = silver.AS_OF) -> DataFrame:
    """Write the ten inventory tables in dependency order, then run the
    primary-supplier, stock-arithmetic and recency checks."""
    raw = RawTables(spark, source_root)
    written: list[tuple[str, str]] = []
    products = silver.stg_products(raw.raw_products, as_of)
    sup = _write(spark, inventory.stg_suppliers(raw.suppliers, as_of), target_root, "stg_suppliers", "silver", written)
    links = _write(
        spark,
        inventory.stg_product_suppliers(raw.product_suppliers, products, sup),
        target_root,
        "stg_product_suppliers",
        "silver",
        written,
    )
    ledger = _write(
        spark,
        inventory.stg_inventory_transactions(raw.inventory_transactions),
        target_root,
        "stg_inventory_transactions",
        "silver",
        written,
    )
    velocity = inventory.sales_velocity(
        silver.stg_order_items(raw.raw_order_items), silver.stg_orders(raw.raw_orders), products, as_of
    )
    _write(
        spark,
        inventory.stg_inventory_snapshots(raw.inventory_snapshots, velocity),
        target_root,
        "stg_inventory_snapshots",
        "silver",
        written,
    )
    _write(spark, inventory.dim_suppliers(sup, links, as_of), target_root, "dim_suppliers", "gold", written)
    primaries = inventory.primary_suppliers(links, sup)
    movements = _write(
        spark,
        inventory.fct_inventory_movements(ledger, products, primaries),
        target_root,
        "fct_inventory_movements",
        "gold",
        written,
    )
    history = _write(
        spark, inventory.dim_inventory_history(raw.inventory_snapshots), target_root, "dim_inventory_history", "gold", written
    )
    _write(
        spark,
        inventory.rpt_inventory_health(history, products, velocity, primaries),
        target_root,
        "rpt_inventory_health",
        "gold",
        written,
    )
    _write(
        spark,
        inventory.rpt_supplier_performance(sup, links, movements, raw.inventory_snapshots),
        target_root,
        "rpt_supplier_performance",
        "gold",
        written,
    )
    _write(spark, inventory.rpt_inventory_anomalies(ledger), target_root, "rpt_inventory_anomalies", "gold", written)
    multi_primary = quality.check_single_primary(links, "product_id", "is_primary_supplier").count()
    snaps = raw.inventory_snapshots
    arithmetic = quality.check_expression(
        snaps, F.col("quantity_available") == F.col("quantity_on_hand") - F.col("quantity_reserved")
    ).count()
    recency = quality.check_recency(
        snaps, "snapshot_date", 14, as_date(as_of), "inventory_snapshots"
    ).first()
    failures = {
        "one primary supplier per product": multi_primary,
        "available stock is on hand minus reserved": arithmetic,
        "newest snapshot within 14 days": 0 if recency and recency["status"] == "pass" else 1,
    }
    _report_checks(spark, failures, target_root, "inventory_checks")
    return _counts(spark, written)
