"""Suppliers, stock ledger, weekly snapshots, type-2 stock history and the
inventory reports built on them.

The ledger grows with the business; suppliers, links and snapshots scale with
the catalog.  Ledger-wide orderings (running balance, recency rank) use the
range-partitioned prefix scan in ``bazaar.operators.scan``, so a best-selling
product is split across tasks instead of landing in one.  Per-product windows
over snapshots or weekly rows see at most one row per product and week.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import (
    MONEY,
    clean_label,
    days_of_supply,
    dec,
    exact_ratio,
    flag,
    lit_date,
    money_mean,
    money_sum,
    safe_ratio,
    surrogate_key,
    trim_spaces,
    week_start,
)
from bazaar.operators.scan import position_in_group, running_total
from bazaar.plans import silver
from bazaar.plans import sqltext as sql
from bazaar.plans.silver import AS_OF, Date
from bazaar.operators.stats import value_bucket
from bazaar.session import materialize

# End date of a type-2 version that is still current.
OPEN_END = dt.date(9999, 12, 31)
# Ledger types that add stock, that remove it, and all accepted types.
INBOUND_TYPES = ("restock", "return")
OUTBOUND_TYPES = ("sale", "damaged")
TRANSACTION_TYPES = ("restock", "sale", "adjustment", "return", "damaged")
# Holidays of 2024 on which ledger activity counts as unusual.
HOLIDAYS = ("2024-01-01", "2024-05-27", "2024-07-04", "2024-09-02", "2024-11-28", "2024-12-25")
# Days of sales that set the daily sales velocity.
VELOCITY_DAYS = 30



def ledger_order() -> list[Column]:
    """Ledger order for running balances: date (NULL last), id, load time."""
    return [F.col("transaction_date").asc_nulls_last(), F.col("transaction_id").asc(), F.col("ingested_at").asc()]


# Ids of one date that are ordered together; a hot product's busy day is cut into such ranges.
LEDGER_RANGE = 1 << 20


def ledger_buckets() -> list[Column]:
    """Date and range of ids: what cuts the ledger's order, either way, into buckets."""
    return [F.col("transaction_date"), F.shiftright("transaction_id", LEDGER_RANGE.bit_length() - 1)]


def recency_order() -> list[Column]:
    """Newest first: date descending (NULL last), then id and load time descending."""
    return [F.col("transaction_date").desc_nulls_last(), F.col("transaction_id").desc(), F.col("ingested_at").desc()]


# ---------------------------------------------------------------- suppliers


def lead_time_category(days: Column) -> Column:
    return F.when(days <= 7, "fast").when(days <= 14, "medium").otherwise("slow")


def stg_suppliers(suppliers: DataFrame, as_of: Date = AS_OF) -> DataFrame:
    """Suppliers with a valid (0-1 or NULL) reliability score, contract state
    and lead-time band."""
    as_of_d = lit_date(as_of)
    end = F.col("contract_end_date")
    score = F.col("reliability_score")
    return suppliers.where(score.isNull() | score.between(0, 1)).select(
        "supplier_id",
        trim_spaces("supplier_name").alias("supplier_name"),
        F.lower(trim_spaces("contact_email")).alias("contact_email"),
        trim_spaces("country").alias("country"),
        "lead_time_days",
        lead_time_category(F.col("lead_time_days")).alias("lead_time_category"),
        "reliability_score",
        "payment_terms_days",
        "is_preferred",
        "contract_start_date",
        "contract_end_date",
        flag((F.col("contract_start_date") <= as_of_d) & (end.isNull() | (end >= as_of_d))).alias(
            "is_active_contract"
        ),
        F.datediff(end, as_of_d).cast("int").alias("contract_days_remaining"),
    )


def stg_product_suppliers(links: DataFrame, stg_products: DataFrame, stg_suppliers: DataFrame) -> DataFrame:
    """Links whose product and supplier are both staged, with cost variance,
    margin and a cost-above-price flag."""
    prices = stg_products.select("product_id", F.col("price").alias("product_price"))
    valid = links.join(stg_suppliers.select("supplier_id"), "supplier_id", "left_semi").join(
        prices, "product_id", "inner"
    )
    price, cost = F.col("product_price"), F.col("unit_cost")
    return valid.select(
        "product_supplier_id",
        "product_id",
        "supplier_id",
        "unit_cost",
        "minimum_order_quantity",
        "is_primary_supplier",
        "effective_date",
        "product_price",
        (price - cost).cast(MONEY).alias("cost_variance_from_retail"),
        F.when(cost.isNotNull(), safe_ratio(price - cost, price, 2, factor=100, default=None))
        .cast(MONEY)
        .alias("margin_percentage"),
        flag(cost > price).alias("is_cost_above_retail"),
    )


def primary_suppliers(stg_links: DataFrame, stg_suppliers: DataFrame) -> DataFrame:
    """Per product: its primary link with the smallest id, and that supplier's
    staged row (``supplier_id``, ``supplier_name``, ``lead_time_days``)."""
    primary = (
        stg_links.where(F.col("is_primary_supplier"))
        .groupBy("product_id")
        .agg(F.min(F.struct("product_supplier_id", "supplier_id")).alias("p"))
        .select("product_id", F.col("p.supplier_id").alias("supplier_id"))
    )
    return primary.join(
        stg_suppliers.select("supplier_id", "supplier_name", "lead_time_days"), "supplier_id", "inner"
    )


def supplier_tier(preferred: Column, score: Column) -> Column:
    return (
        F.when(flag(preferred & (score > 0.9)), "platinum")
        .when(flag(preferred) | flag(score > 0.85), "gold")
        .otherwise("silver")
    )


def dim_suppliers(stg_suppliers: DataFrame, stg_links: DataFrame, as_of: Date = AS_OF) -> DataFrame:
    """Suppliers with products supplied, mean link margin, tenure and tier."""
    per_supplier = stg_links.groupBy("supplier_id").agg(
        F.count_distinct("product_id").alias("total_products_supplied"),
        money_mean("margin_percentage", 2).alias("avg_margin_percentage"),
    )
    joined = stg_suppliers.join(per_supplier, "supplier_id", "left")
    return joined.select(
        *stg_suppliers.columns,
        F.coalesce(F.col("total_products_supplied"), F.lit(0).cast("long")).alias("total_products_supplied"),
        "avg_margin_percentage",
        F.datediff(lit_date(as_of), F.col("contract_start_date")).cast("int").alias("days_as_supplier"),
        supplier_tier(F.col("is_preferred"), F.col("reliability_score")).alias("supplier_tier"),
    )


# ------------------------------------------------------------------- ledger


def clean_ledger(txns: DataFrame) -> DataFrame:
    """Ledger rows with lower-case type, signed quantity, value, inbound flag
    and order number; no row is dropped."""
    ttype = clean_label("transaction_type")
    q = F.col("quantity")
    signed = (
        F.when(ttype.isin(*INBOUND_TYPES), F.abs(q)).when(ttype.isin(*OUTBOUND_TYPES), -F.abs(q)).otherwise(q)
    )
    digits = F.regexp_extract(trim_spaces("reference_id"), r"^(?i)ORD-([0-9]+)$", 1)
    order_number = F.when(digits != "", digits.try_cast(T.LongType()))
    return txns.select(
        "transaction_id",
        "product_id",
        ttype.alias("transaction_type"),
        signed.alias("quantity"),
        "unit_cost",
        (signed * F.col("unit_cost")).cast(MONEY).alias("transaction_value"),
        flag(ttype.isin(*INBOUND_TYPES)).alias("is_inbound"),
        "transaction_date",
        "reference_id",
        order_number.alias("order_number"),
        "notes",
        "ingested_at",
    )


def stg_inventory_transactions(txns: DataFrame) -> DataFrame:
    """Cleaned ledger with the running stock balance per product.

    The balance orders rows by date (NULL last), id and load time.  Dates and
    ranges of ids are summed up first, so no product's history, however large,
    meets in one task.
    """
    return running_total(
        clean_ledger(txns),
        by=["product_id"],
        buckets=ledger_buckets(),
        order=ledger_order(),
        value=F.col("quantity"),
        out="running_inventory_balance",
    )


def movements_base(ledger: DataFrame, stg_products: DataFrame, primaries: DataFrame) -> DataFrame:
    """Cleaned ledger with product name and, on restocks, the primary supplier."""
    names = stg_products.select("product_id", "product_name")
    sup = primaries.select("product_id", F.col("supplier_id").alias("p_supplier_id"), F.col("supplier_name").alias("p_supplier_name"))
    joined = ledger.join(names, "product_id", "left").join(sup, "product_id", "left")
    restock = F.col("transaction_type") == "restock"
    return joined.select(
        "transaction_id",
        "product_id",
        "product_name",
        "transaction_type",
        "quantity",
        "unit_cost",
        "transaction_value",
        F.col("transaction_value").alias("inventory_value_change"),
        "is_inbound",
        "transaction_date",
        "order_number",
        F.when(restock, F.col("p_supplier_id")).alias("supplier_id"),
        F.when(restock, F.col("p_supplier_name")).alias("supplier_name"),
        "ingested_at",
    )


MOVEMENT_COLUMNS = (
    "transaction_id",
    "product_id",
    "product_name",
    "transaction_type",
    "quantity",
    "unit_cost",
    "transaction_value",
    "inventory_value_change",
    "is_inbound",
    "transaction_date",
    "order_number",
    "supplier_id",
    "supplier_name",
    "transaction_recency_rank",
)


def with_recency_rank(movements: DataFrame) -> DataFrame:
    """Add the per-product position, newest first (date desc, NULL dates last,
    then id desc, then load time desc)."""
    ranked = position_in_group(
        movements, ["product_id"], ledger_buckets(), recency_order(), "transaction_recency_rank", descending=True
    )
    return ranked.select(*MOVEMENT_COLUMNS)


def fct_inventory_movements(ledger: DataFrame, stg_products: DataFrame, primaries: DataFrame) -> DataFrame:
    """Ledger fact with product, primary supplier on restocks and recency rank."""
    return with_recency_rank(movements_base(ledger, stg_products, primaries))


# ------------------------------------------------------------ sales velocity


def dated_lines(
    stg_lines: DataFrame, stg_orders: DataFrame, first: Column | None = None, last: Column | None = None
) -> DataFrame:
    """Staged lines dated by their order, from ``first`` through ``last`` where given.

    Repeated order rows are copies and count once, so the dates are filtered
    before they are grouped and the filter reaches the scan.
    """
    if first is not None and last is not None:
        stg_orders = stg_orders.where(F.col("order_date").between(first, last))
    order_dates = stg_orders.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    return stg_lines.select("order_id", "product_id", "quantity").join(order_dates, "order_id", "inner")


def sales_velocity(
    stg_lines: DataFrame, stg_orders: DataFrame, stg_products: DataFrame, as_of: Date = AS_OF, days: int = VELOCITY_DAYS
) -> DataFrame:
    """Units sold per staged product from ``as_of - days`` through ``as_of``,
    distinct selling days and units per day (always divided by ``days``)."""
    as_of_d = lit_date(as_of)
    lines = (
        dated_lines(stg_lines, stg_orders, F.date_sub(as_of_d, days), as_of_d)
        .join(stg_products.select("product_id"), "product_id", "left_semi")
    )
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("total_sold"),
        F.count_distinct("order_date").alias("days_with_sales"),
        (F.sum("quantity") / F.lit(float(days))).alias("avg_daily_units"),
    )


def _supply_days(available: Column, total_sold: Column, days: int = VELOCITY_DAYS) -> Column:
    return days_of_supply(available, total_sold, days)


# ---------------------------------------------------------------- snapshots


def inventory_health(available: Column, reorder_point: Column) -> Column:
    return (
        F.when(available == 0, "critical")
        .when(available < reorder_point, "low")
        .when(available > reorder_point * 3, "overstocked")
        .otherwise("healthy")
    )


def stg_inventory_snapshots(snapshots: DataFrame, velocity: DataFrame) -> DataFrame:
    """Snapshots with days of supply, flags, change from the previous snapshot
    of the product and health status."""
    v = velocity.select("product_id", F.col("total_sold").alias("v_total"))
    joined = snapshots.join(v, "product_id", "left")
    w = Window.partitionBy("product_id").orderBy("snapshot_date", "snapshot_id")
    prev = F.lag("quantity_on_hand").over(w)
    change = F.col("quantity_on_hand") - prev
    qa, rp = F.col("quantity_available"), F.col("reorder_point")
    return joined.select(
        "snapshot_id",
        "product_id",
        "snapshot_date",
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        "reorder_point",
        "reorder_quantity",
        _supply_days(qa, F.col("v_total")).alias("days_of_supply"),
        (qa < rp).alias("is_below_reorder_point"),
        (qa == 0).alias("is_stockout"),
        change.alias("wow_quantity_change"),
        F.when(prev != 0, exact_ratio(change, prev, 2, factor=100, scale=0)).cast(MONEY).alias("wow_change_percentage"),
        inventory_health(qa, rp).alias("inventory_health"),
    )


def weekly_inventory_snapshots(ledger: DataFrame, through: Date = "2024-12-31") -> DataFrame:
    """Weekly closing stock per product derived from the ledger.

    Movements are summed per (product, Monday week) first; weeks without
    movement are filled from the product's first week through the week holding
    ``through``, and the closing stock is a running sum over those weeks.
    """
    last_week = week_start(lit_date(through))
    rows = ledger.where(F.col("product_id").isNotNull() & F.col("transaction_date").isNotNull())
    weekly = rows.groupBy("product_id", week_start("transaction_date").alias("week_start")).agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("week_movement")
    )
    first = weekly.groupBy("product_id").agg(F.min("week_start").alias("first_week"))
    calendar = first.where(F.col("first_week") <= last_week).select(
        "product_id",
        F.explode(F.sequence(F.col("first_week"), last_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    filled = calendar.join(weekly, ["product_id", "week_start"], "left").select(
        "product_id", "week_start", F.coalesce(F.col("week_movement"), F.lit(0).cast("long")).alias("week_movement")
    )
    w = Window.partitionBy("product_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("product_id", "week_start", "week_movement", F.sum("week_movement").over(w).alias("closing_quantity"))


# ------------------------------------------------------------------ history


def dim_inventory_history(snapshots: DataFrame) -> DataFrame:
    """Type-2 stock history: each snapshot is valid until the day before the
    product's next later snapshot date; the last one is current."""
    day = F.datediff(F.col("snapshot_date"), F.lit(dt.date(1970, 1, 1)))
    # Newest first, so that the frame only grows; one that shrinks is computed anew for each row.
    w = Window.partitionBy("product_id").orderBy(day.desc()).rangeBetween(Window.unboundedPreceding, -1)
    nxt = F.min("snapshot_date").over(w)
    return snapshots.select(
        surrogate_key(F.col("product_id"), F.date_format("snapshot_date", "yyyy-MM-dd")).alias("inventory_sk"),
        "product_id",
        "snapshot_date",
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        "reorder_point",
        "reorder_quantity",
        F.col("snapshot_date").alias("valid_from"),
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END)).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def point_in_time(history: DataFrame, probes: DataFrame, key: str = "product_id", at: str = "probe_date") -> DataFrame:
    """The history row valid at each probe: equi-join on ``key`` plus
    ``valid_from <= at <= valid_to``.  Intervals of one key never overlap, so
    each probe matches at most one version; the join is an equi-join with a
    range filter, never a cross product."""
    h = history.alias("h")
    p = probes.select(F.col(key).alias("__pk"), F.col(at).alias(at)).alias("p")
    cond = (F.col(f"h.{key}") == F.col("p.__pk")) & (F.col("h.valid_from") <= F.col(f"p.{at}")) & (
        F.col(f"p.{at}") <= F.col("h.valid_to")
    )
    return h.join(p, cond, "inner").select(F.col(f"p.{at}").alias(at), "h.*")


def point_in_time_inventory(history: DataFrame, probe_date: Date = "2024-10-15") -> DataFrame:
    """Each product's history row valid on ``probe_date``.

    A single date probes every product, so this filters the history directly
    (the intervals of one product never overlap); ``point_in_time`` takes a
    table of (product, date) probes instead.
    """
    probe = lit_date(probe_date)
    return history.where((F.col("valid_from") <= probe) & (probe <= F.col("valid_to"))).select(
        probe.alias("probe_date"),
        "product_id",
        "snapshot_date",
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        "reorder_point",
    )


# ------------------------------------------------------------------ reports


def rpt_inventory_health(
    history: DataFrame, stg_products: DataFrame, velocity: DataFrame, primaries: DataFrame
) -> DataFrame:
    """Current stock per staged product: days of supply, stockout risk, value
    at risk and reorder advice."""
    current = history.where(F.col("is_current")).join(
        stg_products.select("product_id", "product_name", "cost"), "product_id", "inner"
    )
    v = velocity.select("product_id", "total_sold", "avg_daily_units")
    sup = primaries.select("product_id", "supplier_id", "lead_time_days")
    joined = current.join(v, "product_id", "left").join(sup, "product_id", "left")
    qa, rp = F.col("quantity_available"), F.col("reorder_point")
    daily = F.coalesce(F.col("avg_daily_units"), F.lit(0.0))
    dos = _supply_days(qa, F.col("total_sold"))
    lead = F.col("lead_time_days")
    raw_risk = (F.lit(1).cast(dec(1, 20)) - dos / lead.cast(T.DecimalType(10, 0))).cast(T.DoubleType())
    risk = (
        F.when(qa == 0, F.lit(1.0))
        .when(daily == 0, F.lit(0.0))
        .when(lead.isNull() | (lead <= 0), F.lit(None).cast(T.DoubleType()))
        .otherwise(F.least(F.greatest(raw_risk, F.lit(0.0)), F.lit(1.0)))
    )
    below = qa < rp
    return joined.select(
        "product_id",
        "product_name",
        "snapshot_date",
        "quantity_on_hand",
        "quantity_available",
        "reorder_point",
        daily.cast(T.DoubleType()).alias("avg_daily_units"),
        dos.alias("days_of_supply"),
        "supplier_id",
        "lead_time_days",
        risk.alias("stockout_risk_score"),
        F.when(below, (F.col("quantity_on_hand") * F.col("cost")).cast(MONEY))
        .otherwise(F.lit(0).cast(MONEY))
        .alias("value_at_risk"),
        F.when(below, F.col("reorder_quantity")).otherwise(F.lit(0).cast("long")).alias(
            "recommended_reorder_quantity"
        ),
    )


def low_stock_alert(health: DataFrame, days: int = 7) -> DataFrame:
    """Products with fewer than ``days`` days of supply left."""
    return health.where(F.col("days_of_supply") < days).select(
        "product_id",
        "product_name",
        "days_of_supply",
        "quantity_available",
        "stockout_risk_score",
        "recommended_reorder_quantity",
    )


def abc_analysis(health: DataFrame, stg_products: DataFrame) -> DataFrame:
    """A/B/C class by share of current inventory value held by higher-valued
    products (A below 20 %, B below 50 %, else C).

    The cumulative value starts from sums over ranges of values, so no single
    task orders the whole catalog.
    """
    costs = stg_products.select("product_id", F.col("cost").alias("p_cost"))
    valued = health.select("product_id", "quantity_on_hand").join(costs, "product_id", "left").select(
        "product_id",
        (F.coalesce(F.col("quantity_on_hand"), F.lit(0).cast("long")) * F.col("p_cost")).cast(MONEY).alias(
            "inventory_value"
        ),
    )
    valued = materialize(valued)
    cents = (F.col("inventory_value") * 100).cast("long")
    cum = running_total(
        valued,
        by=[],
        buckets=[value_bucket(F.col("inventory_value"))],
        order=[F.col("inventory_value").desc_nulls_last(), F.col("product_id").asc()],
        value=cents,
        out="__through_cents",
        descending=True,
    )
    # The grand total is one number: fetched once and used as a literal.
    grand = valued.agg(money_sum("inventory_value")).first()[0]
    t = F.lit(grand if grand is not None else 0).cast(T.DecimalType(38, 2))
    through = (F.col("__through_cents").cast(T.DecimalType(38, 0)) / 100).cast(T.DecimalType(38, 2))
    before = through - F.coalesce(F.col("inventory_value"), F.lit(0))
    return cum.select(
        "product_id",
        "inventory_value",
        F.when(t != 0, before.cast("double") / t.cast("double"))
        .otherwise(F.lit(0.0))
        .alias("share_before"),
        F.when((t != 0) & (before * 5 < t), "A").when((t != 0) & (before * 2 < t), "B").otherwise("C").alias(
            "abc_class"
        ),
    )


def rpt_supplier_performance(
    stg_suppliers: DataFrame,
    stg_links: DataFrame,
    movements: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Per supplier: products, restocked value, mean margin, stockouts,
    reliability, value rank and margin against the supplier average."""
    links = stg_links.groupBy("supplier_id").agg(
        F.count_distinct("product_id").alias("total_products_supplied"),
        money_mean("margin_percentage", 2).alias("avg_margin"),
    )
    restocks = (
        movements.where((F.col("transaction_type") == "restock") & F.col("supplier_id").isNotNull())
        .groupBy("supplier_id")
        .agg(money_sum("transaction_value").alias("restock_value"))
    )
    stockouts_per_product = (
        snapshots.where(F.col("quantity_available") == 0).groupBy("product_id").agg(F.count(F.lit(1)).alias("so"))
    )
    stockouts = (
        stg_links.select("supplier_id", "product_id")
        .distinct()
        .join(stockouts_per_product, "product_id", "inner")
        .groupBy("supplier_id")
        .agg(F.sum("so").alias("stockout_count"))
    )
    base = (
        stg_suppliers.select("supplier_id", "supplier_name", "reliability_score")
        .join(links, "supplier_id", "left")
        .join(restocks, "supplier_id", "left")
        .join(stockouts, "supplier_id", "left")
    )
    value = F.coalesce(F.col("restock_value"), F.lit(0)).cast(MONEY)
    avg_margin = F.col("avg_margin")
    shaped = base.select(
        "supplier_id",
        "supplier_name",
        F.coalesce(F.col("total_products_supplied"), F.lit(0).cast("long")).alias("total_products_supplied"),
        value.alias("total_inventory_value"),
        avg_margin.alias("avg_margin_percentage"),
        F.coalesce(F.col("stockout_count"), F.lit(0).cast("long")).alias("stockout_count"),
        "reliability_score",
    )
    # One row per supplier: the global windows below run over a catalog-sized table.
    everyone = Window.partitionBy()
    mean_sum = F.sum("avg_margin_percentage").over(everyone)
    mean_n = F.count("avg_margin_percentage").over(everyone)
    exact_mean = mean_sum.cast(T.DecimalType(30, 2)) / mean_n.cast(T.DecimalType(20, 0))
    return shaped.select(
        "*",
        F.rank().over(Window.orderBy(F.col("total_inventory_value").desc())).cast("int").alias("value_rank"),
        F.round(F.col("avg_margin_percentage") - exact_mean, 2).cast(MONEY).alias("margin_vs_average"),
    ).select(
        "supplier_id",
        "supplier_name",
        "total_products_supplied",
        "total_inventory_value",
        "avg_margin_percentage",
        "stockout_count",
        "reliability_score",
        "value_rank",
        "margin_vs_average",
    )


def rpt_inventory_anomalies(ledger: DataFrame) -> DataFrame:
    """Ledger rows larger than the product's mean plus three sample standard
    deviations of transaction size (absolute quantity)."""
    rows = ledger.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()).withColumn(
        "__size", F.abs(F.col("quantity")).cast(T.DoubleType())
    )
    stats = rows.groupBy("product_id").agg(
        F.avg("__size").alias("avg_transaction_size"),
        F.stddev_samp("__size").alias("stddev_transaction_size"),
    )
    joined = rows.join(stats, "product_id", "inner")
    return joined.where(
        F.col("stddev_transaction_size").isNotNull()
        & (F.col("__size") > F.col("avg_transaction_size") + F.lit(3.0) * F.col("stddev_transaction_size"))
    ).select(
        "transaction_id",
        "product_id",
        "transaction_type",
        "quantity",
        "transaction_date",
        "avg_transaction_size",
        "stddev_transaction_size",
        F.lit("Large Transaction Anomaly").alias("anomaly_type"),
    )


def inventory_rule_anomalies(
    ledger_with_balance: DataFrame, stg_snapshots: DataFrame, holidays: tuple[str, ...] = HOLIDAYS
) -> DataFrame:
    """One row per (rule, record) hit over the staged ledger and snapshots."""
    led = ledger_with_balance.where(F.col("product_id").isNotNull())
    snaps = stg_snapshots.where(F.col("product_id").isNotNull())
    on_hand = snaps.groupBy("product_id").agg(
        F.sum("quantity_on_hand").alias("oh_sum"), F.count("quantity_on_hand").alias("oh_n")
    )
    costs = led.groupBy("product_id").agg(F.sum("unit_cost").alias("c_sum"), F.count("unit_cost").alias("c_n"))
    led = led.join(on_hand, "product_id", "left").join(costs, "product_id", "left")

    q = F.col("quantity")
    large = (F.col("transaction_type") == "adjustment") & (F.col("oh_n") > 0) & (
        F.abs(q) * 10 * F.col("oh_n") > F.col("oh_sum")
    )
    day = F.col("transaction_date")
    weekend = F.dayofweek(day).isin(1, 7) | day.isin(*[lit_date(h) for h in holidays])
    cost = F.col("unit_cost")
    unusual = (F.col("c_n") > 0) & (F.abs(cost * F.col("c_n") - F.col("c_sum")) * 4 > F.col("c_sum"))
    rules = {
        "large_adjustment": large,
        "negative_stock": F.col("running_inventory_balance") < 0,
        "weekend_or_holiday": weekend,
        "unusual_cost": unusual,
    }
    # All rules see a ledger row together, so the ledger is read once.
    hits = F.array_compact(F.array(*(F.when(cond, F.lit(rule)) for rule, cond in rules.items())))
    ledger_hits = led.select(
        F.explode(hits).alias("rule"),
        F.lit("stg_inventory_transactions").alias("source_table"),
        F.col("transaction_id").alias("record_id"),
        "product_id",
        F.col("transaction_date").alias("event_date"),
    )
    depleted = snaps.where(F.col("wow_change_percentage") < -50).select(
        F.lit("rapid_depletion").alias("rule"),
        F.lit("stg_inventory_snapshots").alias("source_table"),
        F.col("snapshot_id").alias("record_id"),
        "product_id",
        F.col("snapshot_date").alias("event_date"),
    )
    return ledger_hits.unionByName(depleted)


def economic_order_quantity(
    stg_products: DataFrame,
    stg_lines: DataFrame,
    stg_orders: DataFrame,
    as_of: Date = AS_OF,
    order_cost: float = 50.0,
    holding_rate: float = 0.25,
) -> DataFrame:
    """EOQ per staged product from the previous 365 days of units."""
    as_of_d = lit_date(as_of)
    units = (
        dated_lines(stg_lines, stg_orders, F.date_sub(as_of_d, 365), F.date_sub(as_of_d, 1))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    joined = stg_products.select("product_id", "cost").join(units, "product_id", "left")
    annual = F.coalesce(F.col("units"), F.lit(0).cast("long"))
    cost = F.col("cost")
    eoq = F.sqrt(
        (F.lit(2.0) * annual.cast("double") * F.lit(float(order_cost)))
        / (F.lit(float(holding_rate)) * cost.cast("double"))
    )
    return joined.select(
        "product_id",
        annual.alias("annual_units"),
        cost.alias("unit_cost"),
        F.when(cost > 0, eoq).alias("eoq"),
    )


def inventory_turnover(stg_products: DataFrame, ledger: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Units sold in the ledger over mean units on hand, per staged product."""
    sold = (
        ledger.where(F.col("transaction_type") == "sale")
        .groupBy("product_id")
        .agg(F.sum(F.abs(F.col("quantity"))).alias("units_sold"))
    )
    on_hand = snapshots.groupBy("product_id").agg(F.avg(F.col("quantity_on_hand").cast("double")).alias("avg_on_hand"))
    joined = stg_products.select("product_id").join(sold, "product_id", "left").join(on_hand, "product_id", "left")
    units = F.coalesce(F.col("units_sold"), F.lit(0).cast("long"))
    return joined.select(
        "product_id",
        units.alias("units_sold"),
        "avg_on_hand",
        F.when(F.col("avg_on_hand") > 0, units.cast("double") / F.col("avg_on_hand")).alias("turnover"),
    )


def seasonality(stg_lines: DataFrame, stg_orders: DataFrame, threshold: float = 1.5) -> DataFrame:
    """Peak month-of-year units against the product's monthly mean."""
    monthly = (
        dated_lines(stg_lines, stg_orders)
        .where(F.col("order_date").isNotNull())
        .groupBy("product_id", F.month("order_date").alias("m"))
        .agg(F.sum("quantity").alias("units"))
    )
    per_product = monthly.groupBy("product_id").agg(
        F.sum("units").alias("total_units"),
        F.max(F.struct(F.col("units"), (-F.col("m")).alias("neg_m"))).alias("peak"),
    )
    peak_units = F.col("peak.units")
    total = F.col("total_units")
    index = (peak_units.cast("double") * F.lit(12.0)) / total.cast("double")
    num, den = _threshold_fraction(threshold)
    return per_product.where(total > 0).select(
        "product_id",
        "total_units",
        (-F.col("peak.neg_m")).cast("int").alias("peak_month"),
        index.alias("peak_index"),
        (peak_units * 12 * den >= total * num).alias("is_seasonal"),
    )


def _threshold_fraction(threshold: float) -> tuple[int, int]:
    """``threshold`` as an exact fraction (numerator, denominator)."""
    f = Fraction(str(threshold))
    return f.numerator, f.denominator


def moving_average_forecast(stg_lines: DataFrame, stg_orders: DataFrame, n: int = 4, through: Date = "2024-12-31") -> DataFrame:
    """Weekly units per product with the mean of the previous ``n`` weeks as
    forecast, through the week after the one holding ``through``."""
    final_week = F.date_add(week_start(lit_date(through)), 7)
    weekly = (
        dated_lines(stg_lines, stg_orders)
        .where(F.col("order_date").isNotNull())
        .groupBy("product_id", week_start("order_date").alias("week_start"))
        .agg(F.sum("quantity").alias("units"))
    )
    first = weekly.groupBy("product_id").agg(F.min("week_start").alias("first_week"))
    calendar = first.where(F.col("first_week") <= final_week).select(
        "product_id",
        F.explode(F.sequence(F.col("first_week"), final_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    filled = calendar.join(weekly, ["product_id", "week_start"], "left").select(
        "product_id",
        "week_start",
        F.when(F.col("week_start") == final_week, F.lit(None).cast("long"))
        .otherwise(F.coalesce(F.col("units"), F.lit(0).cast("long")))
        .alias("units"),
    )
    w = Window.partitionBy("product_id").orderBy("week_start").rowsBetween(-n, -1)
    return filled.select(
        "product_id",
        "week_start",
        "units",
        F.when(F.count(F.lit(1)).over(w) == n, F.avg(F.col("units").cast("double")).over(w)).alias("forecast_units"),
    )


def single_supplier_risk(stg_links: DataFrame) -> DataFrame:
    """Products supplied by exactly one supplier."""
    return stg_links.groupBy("product_id").agg(F.count_distinct("supplier_id").alias("supplier_count")).select(
        "product_id", "supplier_count", (F.col("supplier_count") == 1).alias("is_single_supplier")
    )


__all__ = [
    "HOLIDAYS",
    "MOVEMENT_COLUMNS",
    "OPEN_END",
    "TRANSACTION_TYPES",
    "abc_analysis",
    "clean_ledger",
    "dated_lines",
    "dim_inventory_history",
    "dim_suppliers",
    "economic_order_quantity",
    "fct_inventory_movements",
    "inventory_rule_anomalies",
    "inventory_turnover",
    "low_stock_alert",
    "moving_average_forecast",
    "movements_base",
    "point_in_time",
    "point_in_time_inventory",
    "primary_suppliers",
    "rpt_inventory_anomalies",
    "rpt_inventory_health",
    "rpt_supplier_performance",
    "sales_velocity",
    "seasonality",
    "single_supplier_risk",
    "stg_inventory_snapshots",
    "stg_inventory_transactions",
    "stg_product_suppliers",
    "stg_suppliers",
    "weekly_inventory_snapshots",
    "with_recency_rank",
]


# ------------------------------------------------------- reference SQL (DuckDB)

STG_SUPPLIERS_SQL = """
SELECT supplier_id, trim(supplier_name, ' ') AS supplier_name, lower(trim(contact_email, ' ')) AS contact_email,
       trim(country, ' ') AS country, lead_time_days,
       CASE WHEN lead_time_days <= 7 THEN 'fast' WHEN lead_time_days <= 14 THEN 'medium' ELSE 'slow' END
           AS lead_time_category,
       reliability_score, payment_terms_days, is_preferred, contract_start_date, contract_end_date,
       coalesce(contract_start_date <= DATE '2025-01-01'
                AND (contract_end_date IS NULL OR contract_end_date >= DATE '2025-01-01'), false) AS is_active_contract,
       CAST(contract_end_date - DATE '2025-01-01' AS INTEGER) AS contract_days_remaining
FROM suppliers
WHERE reliability_score IS NULL OR reliability_score BETWEEN 0 AND 1
"""

STG_PRODUCT_SUPPLIERS_SQL = f"""
WITH p AS ({silver.STG_PRODUCTS_SQL}), s AS ({STG_SUPPLIERS_SQL})
SELECT ps.product_supplier_id, ps.product_id, ps.supplier_id, ps.unit_cost, ps.minimum_order_quantity,
       ps.is_primary_supplier, ps.effective_date, p.price AS product_price,
       CAST(p.price - ps.unit_cost AS DECIMAL(18,2)) AS cost_variance_from_retail,
       CAST(CASE WHEN ps.unit_cost IS NOT NULL AND p.price <> 0
                 THEN {sql.rdiv('100 * ' + sql.cents('p.price - ps.unit_cost'), sql.cents('p.price'), 2)} END
            AS DECIMAL(18,2)) AS margin_percentage,
       coalesce(ps.unit_cost > p.price, false) AS is_cost_above_retail
FROM product_suppliers ps JOIN p ON ps.product_id = p.product_id
WHERE ps.supplier_id IN (SELECT supplier_id FROM s)
"""

_LINKS = f"""
p AS ({silver.STG_PRODUCTS_SQL}),
s AS ({STG_SUPPLIERS_SQL}),
links AS ({STG_PRODUCT_SUPPLIERS_SQL}),
prim AS (
  SELECT x.product_id, x.supplier_id, s.supplier_name, s.lead_time_days
  FROM (SELECT product_id, supplier_id,
               row_number() OVER (PARTITION BY product_id ORDER BY product_supplier_id) AS rk
        FROM links WHERE is_primary_supplier) x
  JOIN s ON x.supplier_id = s.supplier_id
  WHERE x.rk = 1
)
"""

DIM_SUPPLIERS_SQL = f"""
WITH {_LINKS},
a AS (SELECT supplier_id, count(DISTINCT product_id) AS n, sum({sql.cents('margin_percentage')}) AS m_c,
             count(margin_percentage) AS m_n
      FROM links GROUP BY supplier_id)
SELECT s.*, coalesce(a.n, 0) AS total_products_supplied,
       CAST(CASE WHEN a.m_n > 0 THEN {sql.rdiv('a.m_c', '100 * a.m_n', 2)} END AS DECIMAL(18,2)) AS avg_margin_percentage,
       CAST(DATE '2025-01-01' - s.contract_start_date AS INTEGER) AS days_as_supplier,
       CASE WHEN coalesce(s.is_preferred AND s.reliability_score > 0.9, false) THEN 'platinum'
            WHEN coalesce(s.is_preferred, false) OR coalesce(s.reliability_score > 0.85, false) THEN 'gold'
            ELSE 'silver' END AS supplier_tier
FROM s LEFT JOIN a ON s.supplier_id = a.supplier_id
"""

LEDGER_CTE = """
ledger AS (
  SELECT transaction_id, product_id, tt AS transaction_type, sq AS quantity, unit_cost,
         CAST(sq * unit_cost AS DECIMAL(18,2)) AS transaction_value,
         coalesce(tt IN ('restock', 'return'), false) AS is_inbound, transaction_date, reference_id,
         CASE WHEN regexp_matches(trim(reference_id, ' '), '^(?i)ORD-[0-9]+$')
              THEN TRY_CAST(regexp_extract(trim(reference_id, ' '), '^(?i)ORD-([0-9]+)$', 1) AS BIGINT) END
             AS order_number,
         notes, ingested_at
  FROM (SELECT *, CASE WHEN tt IN ('restock', 'return') THEN abs(quantity)
                       WHEN tt IN ('sale', 'damaged') THEN -abs(quantity) ELSE quantity END AS sq
        FROM (SELECT *, lower(trim(transaction_type, ' ')) AS tt FROM inventory_transactions))
)
"""

STG_INVENTORY_TRANSACTIONS_SQL = f"""
WITH {LEDGER_CTE}
SELECT *, sum(coalesce(quantity, 0)) OVER (
           PARTITION BY product_id ORDER BY transaction_date NULLS LAST, transaction_id, ingested_at
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_inventory_balance
FROM ledger
"""

_MOVES = """
moves AS (
  SELECT l.transaction_id, l.product_id, p.product_name, l.transaction_type, l.quantity, l.unit_cost,
         l.transaction_value, l.transaction_value AS inventory_value_change, l.is_inbound, l.transaction_date,
         l.order_number,
         CASE WHEN l.transaction_type = 'restock' THEN prim.supplier_id END AS supplier_id,
         CASE WHEN l.transaction_type = 'restock' THEN prim.supplier_name END AS supplier_name,
         l.ingested_at
  FROM ledger l LEFT JOIN p ON l.product_id = p.product_id LEFT JOIN prim ON l.product_id = prim.product_id
)
"""

FCT_INVENTORY_MOVEMENTS_SQL = f"""
WITH {_LINKS}, {LEDGER_CTE}, {_MOVES}
SELECT transaction_id, product_id, product_name, transaction_type, quantity, unit_cost, transaction_value,
       inventory_value_change, is_inbound, transaction_date, order_number, supplier_id, supplier_name,
       CAST(row_number() OVER (PARTITION BY product_id
                               ORDER BY transaction_date DESC NULLS LAST, transaction_id DESC, ingested_at DESC)
            AS INTEGER) AS transaction_recency_rank
FROM moves
"""

WEEKLY_INVENTORY_SNAPSHOTS_SQL = f"""
WITH {LEDGER_CTE},
w AS (SELECT product_id, CAST(date_trunc('week', transaction_date) AS DATE) AS week_start,
             sum(coalesce(quantity, 0)) AS mv
      FROM ledger WHERE product_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL),
cal AS (SELECT product_id, CAST(unnest(generate_series(min(week_start), DATE '2024-12-30', INTERVAL 7 DAY)) AS DATE)
               AS week_start
        FROM w GROUP BY product_id HAVING min(week_start) <= DATE '2024-12-30')
SELECT cal.product_id, cal.week_start, coalesce(w.mv, 0) AS week_movement,
       sum(coalesce(w.mv, 0)) OVER (PARTITION BY cal.product_id ORDER BY cal.week_start) AS closing_quantity
FROM cal LEFT JOIN w ON cal.product_id = w.product_id AND cal.week_start = w.week_start
"""

DIM_INVENTORY_HISTORY_SQL = """
WITH h AS (
  SELECT s.*, (SELECT min(s2.snapshot_date) FROM inventory_snapshots s2
               WHERE s2.product_id = s.product_id AND s2.snapshot_date > s.snapshot_date) AS nxt
  FROM inventory_snapshots s
)
SELECT md5(CAST(product_id AS VARCHAR) || '-' || strftime(snapshot_date, '%Y-%m-%d')) AS inventory_sk,
       product_id, snapshot_date, quantity_on_hand, quantity_reserved, quantity_available, reorder_point,
       reorder_quantity, snapshot_date AS valid_from,
       coalesce(CAST(nxt - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS valid_to, nxt IS NULL AS is_current
FROM h
"""

POINT_IN_TIME_INVENTORY_SQL = f"""
WITH hist AS ({DIM_INVENTORY_HISTORY_SQL})
SELECT DATE '2024-10-15' AS probe_date, product_id, snapshot_date, quantity_on_hand, quantity_reserved,
       quantity_available, reorder_point
FROM hist WHERE valid_from <= DATE '2024-10-15' AND DATE '2024-10-15' <= valid_to
"""

_VELOCITY = f"""
li AS ({silver.STG_ORDER_ITEMS_SQL}),
o AS ({silver.STG_ORDERS_SQL}),
od AS (SELECT order_id, min(order_date) AS order_date FROM o GROUP BY order_id),
vel AS (
  SELECT li.product_id, sum(li.quantity) AS total_sold, count(DISTINCT od.order_date) AS days_with_sales,
         sum(li.quantity) / 30.0 AS avg_daily_units
  FROM li JOIN od ON li.order_id = od.order_id
  WHERE li.product_id IN (SELECT product_id FROM p)
    AND od.order_date BETWEEN DATE '2024-12-02' AND DATE '2025-01-01'
  GROUP BY li.product_id
)
"""

SALES_VELOCITY_SQL = f"""
WITH p AS ({silver.STG_PRODUCTS_SQL}), {_VELOCITY}
SELECT * FROM vel
"""

STG_INVENTORY_SNAPSHOTS_SQL = f"""
WITH p AS ({silver.STG_PRODUCTS_SQL}), {_VELOCITY},
x AS (
  SELECT s.*, vel.total_sold,
         lag(s.quantity_on_hand) OVER (PARTITION BY s.product_id ORDER BY s.snapshot_date, s.snapshot_id) AS prev
  FROM inventory_snapshots s LEFT JOIN vel ON s.product_id = vel.product_id
)
SELECT snapshot_id, product_id, snapshot_date, quantity_on_hand, quantity_reserved, quantity_available,
       reorder_point, reorder_quantity,
       CAST(CASE WHEN total_sold > 0 THEN {sql.rdiv('30 * quantity_available', 'total_sold', 1)} END AS DECIMAL(18,1))
           AS days_of_supply,
       quantity_available < reorder_point AS is_below_reorder_point,
       quantity_available = 0 AS is_stockout,
       quantity_on_hand - prev AS wow_quantity_change,
       CAST(CASE WHEN prev <> 0 THEN {sql.rdiv('100 * (quantity_on_hand - prev)', 'prev', 2)} END AS DECIMAL(18,2))
           AS wow_change_percentage,
       CASE WHEN quantity_available = 0 THEN 'critical' WHEN quantity_available < reorder_point THEN 'low'
            WHEN quantity_available > 3 * reorder_point THEN 'overstocked' ELSE 'healthy' END AS inventory_health
FROM x
"""

_HEALTH = f"""
hist AS ({DIM_INVENTORY_HISTORY_SQL}),
health AS (
  SELECT h.product_id, p.product_name, h.snapshot_date, h.quantity_on_hand, h.quantity_available, h.reorder_point,
         CAST(coalesce(vel.avg_daily_units, 0) AS DOUBLE) AS avg_daily_units,
         CAST(CASE WHEN vel.total_sold > 0 THEN {sql.rdiv('30 * h.quantity_available', 'vel.total_sold', 1)} END
              AS DECIMAL(18,1)) AS days_of_supply,
         prim.supplier_id, prim.lead_time_days, h.reorder_quantity, p.cost
  FROM hist h JOIN p ON h.product_id = p.product_id
  LEFT JOIN vel ON h.product_id = vel.product_id LEFT JOIN prim ON h.product_id = prim.product_id
  WHERE h.is_current
),
report AS (
  SELECT product_id, product_name, snapshot_date, quantity_on_hand, quantity_available, reorder_point,
         avg_daily_units, days_of_supply, supplier_id, lead_time_days,
         CASE WHEN quantity_available = 0 THEN 1.0 WHEN avg_daily_units = 0 THEN 0.0
              WHEN lead_time_days IS NULL OR lead_time_days <= 0 THEN NULL
              ELSE greatest(0.0, least(1.0, 1 - CAST(days_of_supply AS DOUBLE) / lead_time_days)) END
             AS stockout_risk_score,
         CAST(CASE WHEN quantity_available < reorder_point THEN quantity_on_hand * cost ELSE 0 END AS DECIMAL(18,2))
             AS value_at_risk,
         CASE WHEN quantity_available < reorder_point THEN reorder_quantity ELSE 0 END AS recommended_reorder_quantity,
         cost
  FROM health
)
"""

RPT_INVENTORY_HEALTH_SQL = f"""
WITH {_LINKS}, {_VELOCITY}, {_HEALTH}
SELECT * EXCLUDE (cost) FROM report
"""

LOW_STOCK_ALERT_SQL = f"""
WITH {_LINKS}, {_VELOCITY}, {_HEALTH}
SELECT product_id, product_name, days_of_supply, quantity_available, stockout_risk_score, recommended_reorder_quantity
FROM report WHERE days_of_supply < 7
"""

ABC_ANALYSIS_SQL = f"""
WITH {_LINKS}, {_VELOCITY}, {_HEALTH},
v AS (SELECT product_id, CAST(coalesce(quantity_on_hand, 0) * cost AS DECIMAL(18,2)) AS inventory_value FROM report),
c AS (SELECT *, coalesce(sum(inventory_value) OVER (ORDER BY inventory_value DESC, product_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(inventory_value) OVER () AS total
      FROM v)
SELECT product_id, inventory_value,
       CASE WHEN total <> 0 THEN CAST(before AS DOUBLE) / CAST(total AS DOUBLE) ELSE 0.0 END AS share_before,
       CASE WHEN total <> 0 AND before * 5 < total THEN 'A' WHEN total <> 0 AND before * 2 < total THEN 'B' ELSE 'C' END
           AS abc_class
FROM c
"""

RPT_SUPPLIER_PERFORMANCE_SQL = f"""
WITH {_LINKS}, {LEDGER_CTE}, {_MOVES},
a AS (SELECT supplier_id, count(DISTINCT product_id) AS n, sum({sql.cents('margin_percentage')}) AS m_c,
             count(margin_percentage) AS m_n FROM links GROUP BY supplier_id),
r AS (SELECT supplier_id, sum(transaction_value) AS v FROM moves
      WHERE transaction_type = 'restock' AND supplier_id IS NOT NULL GROUP BY supplier_id),
so AS (SELECT l.supplier_id, count(*) AS so
       FROM (SELECT DISTINCT supplier_id, product_id FROM links) l
       JOIN inventory_snapshots sn ON l.product_id = sn.product_id WHERE sn.quantity_available = 0
       GROUP BY l.supplier_id),
base AS (
  SELECT s.supplier_id, s.supplier_name, coalesce(a.n, 0) AS total_products_supplied,
         CAST(coalesce(r.v, 0) AS DECIMAL(18,2)) AS total_inventory_value,
         CAST(CASE WHEN a.m_n > 0 THEN {sql.rdiv('a.m_c', '100 * a.m_n', 2)} END AS DECIMAL(18,2)) AS avg_margin_percentage,
         coalesce(so.so, 0) AS stockout_count, s.reliability_score
  FROM s LEFT JOIN a ON s.supplier_id = a.supplier_id LEFT JOIN r ON s.supplier_id = r.supplier_id
  LEFT JOIN so ON s.supplier_id = so.supplier_id
),
g AS (SELECT *, sum({sql.cents('avg_margin_percentage')}) OVER () AS g_c, count(avg_margin_percentage) OVER () AS g_n
      FROM base)
SELECT supplier_id, supplier_name, total_products_supplied, total_inventory_value, avg_margin_percentage,
       stockout_count, reliability_score,
       CAST(rank() OVER (ORDER BY total_inventory_value DESC) AS INTEGER) AS value_rank,
       CAST(CASE WHEN avg_margin_percentage IS NOT NULL
                 THEN {sql.rdiv(sql.cents('avg_margin_percentage') + ' * g_n - g_c', '100 * g_n', 2)} END
            AS DECIMAL(18,2)) AS margin_vs_average
FROM g
"""

RPT_INVENTORY_ANOMALIES_SQL = f"""
WITH {LEDGER_CTE},
r AS (SELECT *, CAST(abs(quantity) AS DOUBLE) AS sz FROM ledger WHERE product_id IS NOT NULL AND quantity IS NOT NULL),
st AS (SELECT product_id, avg(sz) AS a, stddev_samp(sz) AS sd FROM r GROUP BY product_id)
SELECT r.transaction_id, r.product_id, r.transaction_type, r.quantity, r.transaction_date,
       st.a AS avg_transaction_size, st.sd AS stddev_transaction_size, 'Large Transaction Anomaly' AS anomaly_type
FROM r JOIN st ON r.product_id = st.product_id
WHERE st.sd IS NOT NULL AND r.sz > st.a + 3 * st.sd
"""

_HOLIDAY_LIST = ", ".join(f"DATE '{h}'" for h in HOLIDAYS)

INVENTORY_RULE_ANOMALIES_SQL = f"""
WITH p AS ({silver.STG_PRODUCTS_SQL}), {_VELOCITY},
bal AS ({STG_INVENTORY_TRANSACTIONS_SQL}),
oh AS (SELECT product_id, sum(quantity_on_hand) AS s, count(quantity_on_hand) AS n FROM inventory_snapshots
       WHERE product_id IS NOT NULL GROUP BY product_id),
uc AS (SELECT product_id, sum(unit_cost) AS s, count(unit_cost) AS n FROM bal WHERE product_id IS NOT NULL
       GROUP BY product_id),
led AS (SELECT b.*, oh.s AS oh_s, oh.n AS oh_n, uc.s AS c_s, uc.n AS c_n
        FROM bal b LEFT JOIN oh ON b.product_id = oh.product_id LEFT JOIN uc ON b.product_id = uc.product_id
        WHERE b.product_id IS NOT NULL)
SELECT 'large_adjustment' AS rule, 'stg_inventory_transactions' AS source_table, transaction_id AS record_id,
       product_id, transaction_date AS event_date
FROM led WHERE transaction_type = 'adjustment' AND oh_n > 0 AND abs(quantity) * 10 * oh_n > oh_s
UNION ALL
SELECT 'rapid_depletion', 'stg_inventory_snapshots', snapshot_id, product_id, snapshot_date
FROM ({STG_INVENTORY_SNAPSHOTS_SQL}) WHERE product_id IS NOT NULL AND wow_change_percentage < -50
UNION ALL
SELECT 'negative_stock', 'stg_inventory_transactions', transaction_id, product_id, transaction_date
FROM led WHERE running_inventory_balance < 0
UNION ALL
SELECT 'weekend_or_holiday', 'stg_inventory_transactions', transaction_id, product_id, transaction_date
FROM led WHERE dayofweek(transaction_date) IN (0, 6) OR transaction_date IN ({_HOLIDAY_LIST})
UNION ALL
SELECT 'unusual_cost', 'stg_inventory_transactions', transaction_id, product_id, transaction_date
FROM led WHERE c_n > 0 AND abs(unit_cost * c_n - c_s) * 4 > c_s
"""

ECONOMIC_ORDER_QUANTITY_SQL = f"""
WITH p AS ({silver.STG_PRODUCTS_SQL}), li AS ({silver.STG_ORDER_ITEMS_SQL}), o AS ({silver.STG_ORDERS_SQL}),
od AS (SELECT order_id, min(order_date) AS order_date FROM o GROUP BY order_id),
u AS (SELECT li.product_id, sum(li.quantity) AS units FROM li JOIN od ON li.order_id = od.order_id
      WHERE od.order_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-31' GROUP BY li.product_id)
SELECT p.product_id, coalesce(u.units, 0) AS annual_units, p.cost AS unit_cost,
       CASE WHEN p.cost > 0 THEN sqrt(2.0 * coalesce(u.units, 0) * 50.0 / (0.25 * CAST(p.cost AS DOUBLE))) END AS eoq
FROM p LEFT JOIN u ON p.product_id = u.product_id
"""

INVENTORY_TURNOVER_SQL = f"""
WITH p AS ({silver.STG_PRODUCTS_SQL}), {LEDGER_CTE},
sold AS (SELECT product_id, sum(abs(quantity)) AS u FROM ledger WHERE transaction_type = 'sale' GROUP BY product_id),
oh AS (SELECT product_id, avg(CAST(quantity_on_hand AS DOUBLE)) AS a FROM inventory_snapshots GROUP BY product_id)
SELECT p.product_id, coalesce(sold.u, 0) AS units_sold, oh.a AS avg_on_hand,
       CASE WHEN oh.a > 0 THEN coalesce(sold.u, 0) / oh.a END AS turnover
FROM p LEFT JOIN sold ON p.product_id = sold.product_id LEFT JOIN oh ON p.product_id = oh.product_id
"""

_DATED = f"""
li AS ({silver.STG_ORDER_ITEMS_SQL}), o AS ({silver.STG_ORDERS_SQL}),
od AS (SELECT order_id, min(order_date) AS order_date FROM o GROUP BY order_id),
dl AS (SELECT li.product_id, li.quantity, od.order_date FROM li JOIN od ON li.order_id = od.order_id
       WHERE od.order_date IS NOT NULL)
"""

SEASONALITY_SQL = f"""
WITH {_DATED},
m AS (SELECT product_id, month(order_date) AS mo, sum(quantity) AS u FROM dl GROUP BY ALL),
t AS (SELECT product_id, sum(u) AS total FROM m GROUP BY product_id),
pk AS (SELECT product_id, mo, u, row_number() OVER (PARTITION BY product_id ORDER BY u DESC, mo) AS rk FROM m)
SELECT t.product_id, t.total AS total_units, CAST(pk.mo AS INTEGER) AS peak_month,
       CAST(pk.u AS DOUBLE) * 12 / t.total AS peak_index, pk.u * 12 * 2 >= t.total * 3 AS is_seasonal
FROM t JOIN pk ON t.product_id = pk.product_id AND pk.rk = 1
WHERE t.total > 0
"""

MOVING_AVERAGE_FORECAST_SQL = f"""
WITH {_DATED},
w AS (SELECT product_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start, sum(quantity) AS u
      FROM dl GROUP BY ALL),
cal AS (SELECT product_id, CAST(unnest(generate_series(min(week_start), DATE '2025-01-06', INTERVAL 7 DAY)) AS DATE)
               AS week_start
        FROM w GROUP BY product_id HAVING min(week_start) <= DATE '2025-01-06'),
f AS (SELECT cal.product_id, cal.week_start,
             CASE WHEN cal.week_start = DATE '2025-01-06' THEN NULL ELSE coalesce(w.u, 0) END AS units
      FROM cal LEFT JOIN w ON cal.product_id = w.product_id AND cal.week_start = w.week_start)
SELECT product_id, week_start, units,
       CASE WHEN count(*) OVER wnd = 4 THEN avg(CAST(units AS DOUBLE)) OVER wnd END AS forecast_units
FROM f
WINDOW wnd AS (PARTITION BY product_id ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""

SINGLE_SUPPLIER_RISK_SQL = f"""
WITH p AS ({silver.STG_PRODUCTS_SQL}), s AS ({STG_SUPPLIERS_SQL}), links AS ({STG_PRODUCT_SUPPLIERS_SQL})
SELECT product_id, count(DISTINCT supplier_id) AS supplier_count, count(DISTINCT supplier_id) = 1 AS is_single_supplier
FROM links GROUP BY product_id
"""

CHECK_SINGLE_PRIMARY_SUPPLIER_SQL = f"""
WITH p AS ({silver.STG_PRODUCTS_SQL}), s AS ({STG_SUPPLIERS_SQL}), links AS ({STG_PRODUCT_SUPPLIERS_SQL})
SELECT product_id, count(*) AS primary_count FROM links WHERE is_primary_supplier
GROUP BY product_id HAVING count(*) > 1
"""
