"""Gold marts: customer dimension, order and line facts, cohort and product reports.

Plans aggregate before they join: order lines are rolled up per order and
orders per customer before meeting the (larger) dimension rows, so every
shuffle carries pre-aggregated rows.  Distinct counts are computed in two
levels (first per (customer, order), then per customer) instead of letting
several ``count(DISTINCT ...)`` expand every row once per distinct column.
Joins carry no hints: the planner broadcasts the catalog by its size estimate,
and adaptive execution converts a join to broadcast when the measured shuffle
side is small, or splits skewed partitions (reseller customers, best-selling
product) of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import MONEY, dec, exact_ratio, flag, lit_date, money_mean, money_sum, safe_ratio
from bazaar.operators.relational import sort_report
from bazaar.operators.stats import approx_percentiles, exact_percentiles, null_safe_join
from bazaar.plans import silver
from bazaar.plans import sqltext as sql
from bazaar.plans.silver import AS_OF, Date
from bazaar.session import materialize

# Labels of the customer segments, value tiers and activity statuses, and of the
# product performance and margin tiers, in threshold order.
SEGMENTS = ("never_purchased", "one_time", "occasional", "regular", "champion")
VALUE_TIERS = ("no_value", "low_value", "medium_value", "high_value", "vip")
ACTIVITY_STATUSES = ("never_ordered", "active", "at_risk", "churned")
PERFORMANCE_TIERS = ("top_performer", "strong_performer", "moderate_performer", "low_performer")
MARGIN_TIERS = ("high_margin", "medium_margin", "low_margin")

# Grouping of the cohort report and the revenue percentiles it reports.
COHORT_KEYS = ("customer_segment", "value_tier", "activity_status", "acquisition_channel")
REVENUE_PERCENTILES = (0.25, 0.5, 0.75, 0.9)
REVENUE_PERCENTILE_NAMES = ("revenue_p25", "revenue_median", "revenue_p75", "revenue_p90")


def _zero(c: Column, dtype: T.DataType) -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))


def customer_segment(total_orders: Column) -> Column:
    return (
        F.when(total_orders == 0, "never_purchased")
        .when(total_orders == 1, "one_time")
        .when(total_orders.between(2, 5), "occasional")
        .when(total_orders.between(6, 10), "regular")
        .otherwise("champion")
    )


def value_tier(revenue: Column) -> Column:
    return (
        F.when(revenue.isNull() | (revenue == 0), "no_value")
        .when(revenue < 100, "low_value")
        .when(revenue < 500, "medium_value")
        .when(revenue < 1000, "high_value")
        .otherwise("vip")
    )


def activity_status(days_since_last: Column) -> Column:
    return (
        F.when(days_since_last.isNull(), "never_ordered")
        .when(days_since_last <= 30, "active")
        .when(days_since_last <= 90, "at_risk")
        .otherwise("churned")
    )


def customer_order_history(stg_orders: DataFrame) -> DataFrame:
    """Per customer: distinct order counts by flag, revenue, discount, dates.

    Revenue and discount sum every order row (repeated rows count each time);
    the order counts are distinct.
    """
    per_order = stg_orders.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        money_sum("total_amount").alias("revenue"),
        money_sum("discount_amount").alias("discounts"),
        F.max("is_completed").alias("completed"),
        F.max("is_cancelled").alias("cancelled"),
        F.max("has_discount").alias("discounted"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if("completed").alias("completed_orders"),
        F.count_if("cancelled").alias("cancelled_orders"),
        F.count_if("discounted").alias("orders_with_discount"),
        money_sum("revenue").alias("lifetime_revenue"),
        F.sum("rows").alias("order_rows"),
        money_sum("discounts").alias("total_discounts_received"),
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("most_recent_order_date"),
    )


def dim_customers(stg_customers: DataFrame, stg_orders: DataFrame, as_of: Date = AS_OF) -> DataFrame:
    """One row per staged customer row with its order history and segments."""
    history = customer_order_history(stg_orders)
    c = stg_customers.alias("c")
    h = history.alias("h")
    total_orders = _zero(F.col("h.total_orders"), T.LongType())
    revenue = _zero(F.col("h.lifetime_revenue"), MONEY).cast(MONEY)
    days_since = F.datediff(lit_date(as_of), F.col("h.most_recent_order_date"))
    completed = _zero(F.col("h.completed_orders"), T.LongType())
    cancelled = _zero(F.col("h.cancelled_orders"), T.LongType())
    discounted = _zero(F.col("h.orders_with_discount"), T.LongType())
    avg_value = F.when(
        F.col("h.order_rows") > 0, exact_ratio(F.col("h.lifetime_revenue"), F.col("h.order_rows"), 6)
    ).otherwise(F.lit(0))
    return c.join(h, F.col("c.customer_id") == F.col("h.customer_id"), "left").select(
        F.col("c.customer_id").alias("customer_id"),
        "c.email",
        "c.first_name",
        "c.last_name",
        F.concat(F.col("c.first_name"), F.lit(" "), F.col("c.last_name")).alias("full_name"),
        F.col("c.phone_clean").alias("phone"),
        "c.date_of_birth",
        "c.customer_age",
        "c.acquisition_channel",
        F.col("c.created_at").alias("account_created_at"),
        F.col("c.days_since_signup").alias("customer_tenure_days"),
        total_orders.alias("total_orders"),
        completed.alias("completed_orders"),
        cancelled.alias("cancelled_orders"),
        revenue.alias("lifetime_revenue"),
        avg_value.cast(dec(6)).alias("avg_order_value"),
        discounted.alias("orders_with_discount"),
        _zero(F.col("h.total_discounts_received"), MONEY).cast(MONEY).alias("total_discounts_received"),
        F.col("h.first_order_date").alias("first_order_date"),
        F.col("h.most_recent_order_date").alias("most_recent_order_date"),
        days_since.cast("int").alias("days_since_last_order"),
        customer_segment(total_orders).alias("customer_segment"),
        value_tier(revenue).alias("value_tier"),
        activity_status(days_since).alias("activity_status"),
        (total_orders > 0).alias("has_purchased"),
        (cancelled > 0).alias("has_cancelled_order"),
        (discounted > 0).alias("uses_discounts"),
        "c.loaded_at",
    )


def order_baskets(stg_order_items: DataFrame) -> DataFrame:
    """Per order: distinct products and total quantity of its staged lines.

    Lines are shuffled by order first, which serves both levels of the distinct count.
    """
    return stg_order_items.repartition("order_id").groupBy("order_id").agg(
        F.count_distinct("product_id").alias("unique_products_count"),
        F.sum("quantity").alias("total_items_quantity"),
    )


def fct_orders(stg_orders: DataFrame, stg_customers: DataFrame, stg_order_items: DataFrame) -> DataFrame:
    """Order fact with customer names and channel, basket size and revenue.

    A customer id with several staged profiles yields one row per profile.
    """
    o = stg_orders.alias("o")
    c = stg_customers.select(
        "customer_id", "first_name", "last_name", "acquisition_channel", "customer_age", "days_since_signup"
    ).alias("c")
    b = order_baskets(stg_order_items).alias("b")
    products = _zero(F.col("b.unique_products_count"), T.LongType())
    items = _zero(F.col("b.total_items_quantity"), T.LongType())
    total, discount = F.col("o.total_amount"), F.col("o.discount_amount")
    joined = o.join(c, F.col("o.customer_id") == F.col("c.customer_id"), "left").join(
        b, F.col("o.order_id") == F.col("b.order_id"), "left"
    )
    return joined.select(
        F.col("o.order_id").alias("order_id"),
        F.col("o.customer_id").alias("customer_id"),
        "o.order_date",
        "o.order_status",
        "o.total_amount",
        "o.shipping_cost",
        "o.tax_amount",
        "o.discount_amount",
        "o.subtotal_amount",
        "o.payment_method",
        "o.shipping_address",
        "o.order_year",
        "o.order_month",
        "o.order_quarter",
        "o.order_year_month",
        "o.order_day_of_week",
        "o.is_completed",
        "o.is_cancelled",
        "o.has_discount",
        F.col("o.created_at").alias("order_created_at"),
        F.col("c.first_name").alias("customer_first_name"),
        F.col("c.last_name").alias("customer_last_name"),
        F.col("c.acquisition_channel").alias("customer_acquisition_channel"),
        products.alias("unique_products_count"),
        items.alias("total_items_quantity"),
        safe_ratio(discount, total, 2, factor=100).cast(MONEY).alias("discount_percentage"),
        (total - discount).cast(MONEY).alias("net_revenue"),
        safe_ratio(F.col("o.subtotal_amount"), items, 2).cast(MONEY).alias("avg_item_value"),
        (total >= 100).alias("is_large_order"),
        (products >= 5).alias("is_multi_product_order"),
        F.col("c.customer_age").alias("customer_age_at_order"),
        F.col("c.days_since_signup").alias("customer_tenure_at_order"),
        "o.loaded_at",
    )


def fct_order_items(
    stg_order_items: DataFrame, stg_orders: DataFrame, stg_products: DataFrame, stg_customers: DataFrame
) -> DataFrame:
    """Order-line fact joined to its order, active product and customer.

    Lines without a staged order or an active product are dropped; a missing
    customer leaves NULL customer fields.
    """
    li = stg_order_items.alias("li")
    o = stg_orders.select(
        "order_id", "customer_id", "order_date", "order_status", "order_year", "order_month",
        "order_quarter", "is_completed", "is_cancelled",
    ).alias("o")
    p = stg_products.select(
        "product_id", "product_name", "product_category", "product_subcategory", "brand", "price", "cost"
    ).alias("p")
    c = stg_customers.select(
        F.col("customer_id").alias("c_customer_id"), "first_name", "last_name", "acquisition_channel"
    )
    # Customers attach to orders first (an order-sized join), so the line rows,
    # the largest input, are shuffled once, on order_id.
    o = o.join(c, F.col("o.customer_id") == F.col("c_customer_id"), "left").alias("o")
    joined = li.join(o, F.col("li.order_id") == F.col("o.order_id"), "inner").join(
        p, F.col("li.product_id") == F.col("p.product_id"), "inner"
    )
    qty = F.col("li.quantity")
    net = F.col("li.line_total_after_discount")
    est_cost = (qty * F.col("p.cost")).cast(MONEY)
    profit = (net - est_cost).cast(MONEY)
    unit_price, price = F.col("li.unit_price"), F.col("p.price")
    return joined.select(
        F.col("li.order_item_id").alias("order_item_id"),
        F.col("li.order_id").alias("order_id"),
        F.col("li.product_id").alias("product_id"),
        F.col("o.customer_id").alias("customer_id"),
        "p.product_name",
        "p.product_category",
        "p.product_subcategory",
        "p.brand",
        F.col("o.first_name").alias("customer_first_name"),
        F.col("o.last_name").alias("customer_last_name"),
        F.col("o.acquisition_channel").alias("customer_acquisition_channel"),
        "o.order_date",
        "o.order_status",
        "o.order_year",
        "o.order_month",
        "o.order_quarter",
        "li.quantity",
        "li.unit_price",
        "li.line_total",
        "li.discount_applied",
        "li.line_total_after_discount",
        "li.discount_percentage",
        est_cost.alias("estimated_cost"),
        profit.alias("estimated_profit"),
        safe_ratio(profit, net, 2, factor=100).cast(MONEY).alias("estimated_profit_margin_pct"),
        (unit_price - price).cast(MONEY).alias("price_difference_from_current"),
        F.when(unit_price > price, "higher_than_current")
        .when(unit_price < price, "lower_than_current")
        .otherwise("same_as_current")
        .alias("price_vs_current"),
        "o.is_completed",
        "o.is_cancelled",
        "li.has_discount",
        (qty >= 3).alias("is_bulk_purchase"),
        flag(net >= 100).alias("is_high_value_line"),
        F.col("li.created_at").alias("line_item_created_at"),
        "li.loaded_at",
    )


def _mean(col: str, places: int, scale: int = 2) -> Column:
    """Mean of non-NULL values rounded half away from zero; NULL when none."""
    return F.when(
        F.count(col) > 0, exact_ratio(F.sum(col), F.count(col), places, scale=scale)
    ).cast(dec(places))


def _pct_of_rows(predicate: str) -> Column:
    return safe_ratio(F.count_if(predicate), F.count(F.lit(1)), 2, factor=100).cast(MONEY)


COHORT_MEASURES = (
    "customer_id", "total_orders", "completed_orders", "cancelled_orders", "lifetime_revenue", "avg_order_value",
    "customer_tenure_days", "days_since_last_order", "customer_age", "orders_with_discount",
    "total_discounts_received", "has_purchased", "has_cancelled_order", "uses_discounts", "loaded_at",
)


def rpt_customer_metrics(dim: DataFrame) -> DataFrame:
    """Cohort report per (segment, value tier, activity status, channel),
    highest total revenue first.

    The customer dimension feeds both the totals and the several passes of
    the exact percentiles, so its needed columns are checkpointed once.
    """
    keys = list(COHORT_KEYS)
    dim = materialize(dim.select(*keys, *COHORT_MEASURES))
    totals = dim.groupBy(*keys).agg(
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("completed_orders").alias("completed_orders"),
        F.sum("cancelled_orders").alias("cancelled_orders"),
        money_sum("lifetime_revenue").alias("total_revenue"),
        money_mean("lifetime_revenue", 2).alias("avg_customer_lifetime_value"),
        _mean("avg_order_value", 2, scale=6).alias("avg_order_value"),
        _mean("customer_tenure_days", 0, scale=0).alias("avg_tenure_days"),
        _mean("days_since_last_order", 0, scale=0).alias("avg_days_since_last_order"),
        _mean("customer_age", 1, scale=0).alias("avg_customer_age"),
        F.sum("orders_with_discount").alias("total_orders_with_discount"),
        money_sum("total_discounts_received").alias("total_discount_amount"),
        money_mean("total_discounts_received", 2).alias("avg_discount_per_customer"),
        _pct_of_rows("has_purchased").alias("pct_customers_purchased"),
        _pct_of_rows("has_cancelled_order").alias("pct_customers_with_cancellation"),
        _pct_of_rows("uses_discounts").alias("pct_customers_using_discounts"),
        F.max("loaded_at").alias("last_updated_at"),
    )
    pct = exact_percentiles(
        dim, keys, "lifetime_revenue", REVENUE_PERCENTILES, REVENUE_PERCENTILE_NAMES
    )
    joined = null_safe_join(totals, pct, keys, "left")

    def rate(num: str) -> Column:
        return safe_ratio(F.col(num), F.col("total_orders"), 2, factor=100).cast(MONEY)

    report = joined.select(
        *keys,
        "customer_count",
        "total_orders",
        "completed_orders",
        "cancelled_orders",
        rate("completed_orders").alias("order_completion_rate_pct"),
        rate("cancelled_orders").alias("order_cancellation_rate_pct"),
        "total_revenue",
        "avg_customer_lifetime_value",
        "avg_order_value",
        *REVENUE_PERCENTILE_NAMES,
        "avg_tenure_days",
        "avg_days_since_last_order",
        "avg_customer_age",
        "total_orders_with_discount",
        "total_discount_amount",
        "avg_discount_per_customer",
        rate("total_orders_with_discount").alias("discount_usage_rate_pct"),
        "pct_customers_purchased",
        "pct_customers_with_cancellation",
        "pct_customers_using_discounts",
        "last_updated_at",
    )
    return sort_report(report, "total_revenue", tiebreak=keys)


def approx_revenue_percentiles(dim: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Cohort revenue quartiles and 90th percentile from a bounded sketch."""
    keys = list(COHORT_KEYS)
    out = approx_percentiles(
        dim, keys, "lifetime_revenue", REVENUE_PERCENTILES, REVENUE_PERCENTILE_NAMES, accuracy
    )
    return out.select(*keys, "customer_count", *[F.col(n).cast(MONEY).alias(n) for n in REVENUE_PERCENTILE_NAMES])


def performance_tier(net_revenue: Column) -> Column:
    return (
        F.when(net_revenue >= 10000, "top_performer")
        .when(net_revenue >= 5000, "strong_performer")
        .when(net_revenue >= 1000, "moderate_performer")
        .otherwise("low_performer")
    )


def product_sales(completed_lines: DataFrame) -> DataFrame:
    """Per product aggregates over completed fact lines.

    Sums and distinct counts are taken apart.  Sums shrink to a row per product
    before they are shuffled, and the distinct counts see ids alone, so no task
    holds the amounts of single lines.
    """
    sums = completed_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("total_units_sold"),
        money_sum("line_total").alias("gross_revenue"),
        money_sum("discount_applied").alias("total_discounts_given"),
        money_sum("line_total_after_discount").alias("net_revenue"),
        money_sum("estimated_cost").alias("total_estimated_cost"),
        money_sum("estimated_profit").alias("total_estimated_profit"),
        money_mean("unit_price", 2).alias("avg_selling_price"),
        money_mean("line_total_after_discount", 2).alias("avg_line_value"),
        _mean("quantity", 2, scale=0).alias("avg_quantity_per_order"),
        money_mean("estimated_profit_margin_pct", 2).alias("avg_profit_margin_pct"),
        money_mean("discount_percentage", 2).alias("avg_discount_percentage"),
        money_sum("estimated_profit_margin_pct").alias("__margin_sum"),
        F.count("estimated_profit_margin_pct").alias("__margin_n"),
        F.count_if("has_discount").alias("__discounted_lines"),
        F.count_if("is_bulk_purchase").alias("__bulk_lines"),
        F.max("loaded_at").alias("last_updated_at"),
    )
    distinct = completed_lines.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders_containing_product"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct(F.when(F.col("has_discount"), F.col("order_item_id"))).alias("discounted_line_items"),
    )
    return sums.join(distinct, "product_id")


def rpt_product_performance(stg_products: DataFrame, fct_lines: DataFrame) -> DataFrame:
    """Per active product: completed sales, revenue, profit, discounts, tiers;
    best net revenue first (unsold products, with NULL revenue, first)."""
    sales = product_sales(fct_lines.where(F.col("is_completed"))).alias("s")
    p = stg_products.alias("p")
    joined = p.join(sales, F.col("p.product_id") == F.col("s.product_id"), "left")
    margin_sum, margin_n = F.col("s.__margin_sum"), F.col("s.__margin_n")
    margin_tier = (
        F.when((margin_n > 0) & (margin_sum >= margin_n * 40), "high_margin")
        .when((margin_n > 0) & (margin_sum >= margin_n * 20), "medium_margin")
        .otherwise("low_margin")
    )
    lines = _zero(F.col("s.lines"), T.LongType())
    report = joined.select(
        F.col("p.product_id").alias("product_id"),
        "p.product_name",
        "p.product_category",
        "p.product_subcategory",
        "p.brand",
        "p.price_category",
        F.col("p.price").alias("current_price"),
        F.col("p.cost").alias("current_cost"),
        F.col("p.profit_margin_pct").alias("current_profit_margin_pct"),
        _zero(F.col("s.orders_containing_product"), T.LongType()).alias("orders_containing_product"),
        _zero(F.col("s.unique_customers"), T.LongType()).alias("unique_customers"),
        "s.total_units_sold",
        "s.gross_revenue",
        "s.total_discounts_given",
        "s.net_revenue",
        "s.total_estimated_cost",
        "s.total_estimated_profit",
        "s.avg_selling_price",
        "s.avg_line_value",
        "s.avg_quantity_per_order",
        "s.avg_profit_margin_pct",
        _zero(F.col("s.discounted_line_items"), T.LongType()).alias("discounted_line_items"),
        "s.avg_discount_percentage",
        safe_ratio(F.col("s.__discounted_lines"), lines, 2, factor=100).cast(MONEY).alias("pct_sales_with_discount"),
        performance_tier(F.col("s.net_revenue")).alias("performance_tier"),
        margin_tier.alias("margin_tier"),
        (_zero(F.col("s.__bulk_lines"), T.LongType()) > 0).alias("has_bulk_purchases"),
        "s.last_updated_at",
    )
    return sort_report(report, "net_revenue", tiebreak=["product_id"])


def approx_product_reach(stg_products: DataFrame, fct_lines: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per sold product: HyperLogLog estimates of distinct customers and orders
    on completed lines, with exact units.  Sketches merge across partitions, so
    no distinct set is ever held in memory."""
    completed = fct_lines.where(F.col("is_completed")).join(
        stg_products.select("product_id"), "product_id", "left_semi"
    )
    agg = completed.groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_unique_customers"),
        F.approx_count_distinct("order_id", rsd).alias("approx_orders"),
        F.sum("quantity").alias("total_units_sold"),
    )
    return agg.select(
        "product_id",
        F.greatest(F.col("approx_unique_customers"), F.lit(1)).cast("long").alias("approx_unique_customers"),
        F.greatest(F.col("approx_orders"), F.lit(1)).cast("long").alias("approx_orders"),
        "total_units_sold",
    )


# ------------------------------------------------------- reference SQL (DuckDB)

_STAGED = f"""
c AS ({silver.STG_CUSTOMERS_SQL}),
o AS ({silver.STG_ORDERS_SQL}),
li AS ({silver.STG_ORDER_ITEMS_SQL}),
p AS ({silver.STG_PRODUCTS_SQL})
"""

DIM_CUSTOMERS_SQL = f"""
WITH {_STAGED},
h AS (
  SELECT customer_id,
         count(DISTINCT order_id) AS total_orders,
         count(DISTINCT CASE WHEN is_completed THEN order_id END) AS completed_orders,
         count(DISTINCT CASE WHEN is_cancelled THEN order_id END) AS cancelled_orders,
         count(DISTINCT CASE WHEN has_discount THEN order_id END) AS orders_with_discount,
         sum(total_amount) AS rev, count(*) AS n, sum(discount_amount) AS disc,
         min(order_date) AS first_d, max(order_date) AS last_d
  FROM o GROUP BY customer_id
),
d AS (
  SELECT c.*, coalesce(h.total_orders, 0) AS t_orders, coalesce(h.completed_orders, 0) AS t_completed,
         coalesce(h.cancelled_orders, 0) AS t_cancelled, coalesce(h.orders_with_discount, 0) AS t_disc_orders,
         CAST(coalesce(h.rev, 0) AS DECIMAL(18,2)) AS t_rev, h.n, CAST(coalesce(h.disc, 0) AS DECIMAL(18,2)) AS t_disc,
         h.first_d, h.last_d, CAST(DATE '2025-01-01' - h.last_d AS INTEGER) AS days_since
  FROM c LEFT JOIN h ON c.customer_id = h.customer_id
)
SELECT customer_id, email, first_name, last_name, first_name || ' ' || last_name AS full_name,
       phone_clean AS phone, date_of_birth, customer_age, acquisition_channel,
       created_at AS account_created_at, days_since_signup AS customer_tenure_days,
       t_orders AS total_orders, t_completed AS completed_orders, t_cancelled AS cancelled_orders,
       t_rev AS lifetime_revenue,
       CAST(CASE WHEN n > 0 THEN {sql.rdiv(sql.cents('t_rev'), '100 * n', 6)} ELSE 0 END AS DECIMAL(18,6)) AS avg_order_value,
       t_disc_orders AS orders_with_discount, t_disc AS total_discounts_received,
       first_d AS first_order_date, last_d AS most_recent_order_date, days_since AS days_since_last_order,
       CASE WHEN t_orders = 0 THEN 'never_purchased' WHEN t_orders = 1 THEN 'one_time'
            WHEN t_orders <= 5 THEN 'occasional' WHEN t_orders <= 10 THEN 'regular' ELSE 'champion' END AS customer_segment,
       CASE WHEN t_rev = 0 THEN 'no_value' WHEN t_rev < 100 THEN 'low_value' WHEN t_rev < 500 THEN 'medium_value'
            WHEN t_rev < 1000 THEN 'high_value' ELSE 'vip' END AS value_tier,
       CASE WHEN days_since IS NULL THEN 'never_ordered' WHEN days_since <= 30 THEN 'active'
            WHEN days_since <= 90 THEN 'at_risk' ELSE 'churned' END AS activity_status,
       t_orders > 0 AS has_purchased, t_cancelled > 0 AS has_cancelled_order, t_disc_orders > 0 AS uses_discounts,
       loaded_at
FROM d
"""


def _pct_sql(p100: int) -> str:
    """Interpolated percentile of cents ``v`` at ``p100``/100 over ranks ``rn``."""
    lo = f"(({p100} * (n - 1)) // 100)"
    hi = f"((({p100} * (n - 1)) + 99) // 100)"
    frac = f"(({p100} * (n - 1)) - 100 * {lo})"
    vlo = f"max(CASE WHEN rn = {lo} THEN v END)"
    vhi = f"max(CASE WHEN rn = {hi} THEN v END)"
    return f"CAST({sql.rdiv(f'{vlo} * 100 + ({vhi} - {vlo}) * {frac}', '10000', 2)} AS DECIMAL(18,2))"


_COHORT = "customer_segment, value_tier, activity_status, acquisition_channel"
_COHORT_JOIN = " AND ".join(f"a.{k} IS NOT DISTINCT FROM q.{k}" for k in COHORT_KEYS)

RPT_CUSTOMER_METRICS_SQL = f"""
WITH d AS ({DIM_CUSTOMERS_SQL}),
a AS (
  SELECT {_COHORT},
         count(DISTINCT customer_id) AS customer_count,
         sum(total_orders) AS total_orders, sum(completed_orders) AS completed_orders,
         sum(cancelled_orders) AS cancelled_orders, CAST(sum(lifetime_revenue) AS DECIMAL(18,2)) AS total_revenue,
         count(*) AS n_rows, sum({sql.cents('lifetime_revenue')}) AS rev_c,
         sum(CAST(avg_order_value * 1000000 AS HUGEINT)) AS aov_u,
         sum(customer_tenure_days) AS ten_s, count(customer_tenure_days) AS ten_n,
         sum(days_since_last_order) AS ds_s, count(days_since_last_order) AS ds_n,
         sum(customer_age) AS age_s, count(customer_age) AS age_n,
         sum(orders_with_discount) AS total_orders_with_discount,
         CAST(sum(total_discounts_received) AS DECIMAL(18,2)) AS total_discount_amount,
         sum({sql.cents('total_discounts_received')}) AS disc_c,
         count_if(has_purchased) AS n_purchased, count_if(has_cancelled_order) AS n_cancel,
         count_if(uses_discounts) AS n_disc, max(loaded_at) AS last_updated_at
  FROM d GROUP BY ALL
),
r AS (
  SELECT {_COHORT}, {sql.cents('lifetime_revenue')} AS v,
         row_number() OVER (PARTITION BY {_COHORT} ORDER BY lifetime_revenue) - 1 AS rn,
         count(*) OVER (PARTITION BY {_COHORT}) AS n
  FROM d
),
q AS (
  SELECT {_COHORT}, {_pct_sql(25)} AS revenue_p25, {_pct_sql(50)} AS revenue_median,
         {_pct_sql(75)} AS revenue_p75, {_pct_sql(90)} AS revenue_p90
  FROM r GROUP BY {_COHORT}, n
)
SELECT a.customer_segment, a.value_tier, a.activity_status, a.acquisition_channel,
       customer_count, total_orders, completed_orders, cancelled_orders,
       CAST(CASE WHEN total_orders > 0 THEN {sql.rdiv('100 * completed_orders', 'total_orders', 2)} ELSE 0 END AS DECIMAL(18,2))
           AS order_completion_rate_pct,
       CAST(CASE WHEN total_orders > 0 THEN {sql.rdiv('100 * cancelled_orders', 'total_orders', 2)} ELSE 0 END AS DECIMAL(18,2))
           AS order_cancellation_rate_pct,
       total_revenue,
       CAST({sql.rdiv('rev_c', '100 * n_rows', 2)} AS DECIMAL(18,2)) AS avg_customer_lifetime_value,
       CAST({sql.rdiv('aov_u', '1000000 * n_rows', 2)} AS DECIMAL(18,2)) AS avg_order_value,
       revenue_p25, revenue_median, revenue_p75, revenue_p90,
       CAST(CASE WHEN ten_n > 0 THEN {sql.rdiv('ten_s', 'ten_n', 0)} END AS DECIMAL(18,0)) AS avg_tenure_days,
       CAST(CASE WHEN ds_n > 0 THEN {sql.rdiv('ds_s', 'ds_n', 0)} END AS DECIMAL(18,0)) AS avg_days_since_last_order,
       CAST(CASE WHEN age_n > 0 THEN {sql.rdiv('age_s', 'age_n', 1)} END AS DECIMAL(18,1)) AS avg_customer_age,
       total_orders_with_discount, total_discount_amount,
       CAST({sql.rdiv('disc_c', '100 * n_rows', 2)} AS DECIMAL(18,2)) AS avg_discount_per_customer,
       CAST(CASE WHEN total_orders > 0 THEN {sql.rdiv('100 * total_orders_with_discount', 'total_orders', 2)} ELSE 0 END
            AS DECIMAL(18,2)) AS discount_usage_rate_pct,
       CAST({sql.rdiv('100 * n_purchased', 'n_rows', 2)} AS DECIMAL(18,2)) AS pct_customers_purchased,
       CAST({sql.rdiv('100 * n_cancel', 'n_rows', 2)} AS DECIMAL(18,2)) AS pct_customers_with_cancellation,
       CAST({sql.rdiv('100 * n_disc', 'n_rows', 2)} AS DECIMAL(18,2)) AS pct_customers_using_discounts,
       last_updated_at
FROM a JOIN q ON {_COHORT_JOIN}
"""

FCT_ORDERS_SQL = f"""
WITH {_STAGED},
b AS (SELECT order_id, count(DISTINCT product_id) AS up, sum(quantity) AS tq FROM li GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date, o.order_status, o.total_amount, o.shipping_cost, o.tax_amount,
       o.discount_amount, o.subtotal_amount, o.payment_method, o.shipping_address, o.order_year, o.order_month,
       o.order_quarter, o.order_year_month, o.order_day_of_week, o.is_completed, o.is_cancelled, o.has_discount,
       o.created_at AS order_created_at, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
       c.acquisition_channel AS customer_acquisition_channel,
       coalesce(b.up, 0) AS unique_products_count, coalesce(b.tq, 0) AS total_items_quantity,
       CAST(CASE WHEN o.total_amount > 0 THEN {sql.rdiv('100 * ' + sql.cents('o.discount_amount'), sql.cents('o.total_amount'), 2)}
            ELSE 0 END AS DECIMAL(18,2)) AS discount_percentage,
       CAST(o.total_amount - o.discount_amount AS DECIMAL(18,2)) AS net_revenue,
       CAST(CASE WHEN coalesce(b.tq, 0) > 0 THEN {sql.rdiv(sql.cents('o.subtotal_amount'), '100 * b.tq', 2)} ELSE 0 END
            AS DECIMAL(18,2)) AS avg_item_value,
       o.total_amount >= 100 AS is_large_order, coalesce(b.up, 0) >= 5 AS is_multi_product_order,
       c.customer_age AS customer_age_at_order, c.days_since_signup AS customer_tenure_at_order, o.loaded_at
FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN b ON o.order_id = b.order_id
"""

_FCT_LINES = f"""
SELECT li.order_item_id, li.order_id, li.product_id, o.customer_id, p.product_name, p.product_category,
       p.product_subcategory, p.brand, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
       c.acquisition_channel AS customer_acquisition_channel, o.order_date, o.order_status, o.order_year,
       o.order_month, o.order_quarter, li.quantity, li.unit_price, li.line_total, li.discount_applied,
       li.line_total_after_discount, li.discount_percentage,
       CAST(li.quantity * p.cost AS DECIMAL(18,2)) AS estimated_cost,
       CAST(li.line_total_after_discount - li.quantity * p.cost AS DECIMAL(18,2)) AS estimated_profit,
       CAST(CASE WHEN li.line_total_after_discount > 0
                 THEN {sql.rdiv('100 * ' + sql.cents('li.line_total_after_discount - li.quantity * p.cost'),
                                sql.cents('li.line_total_after_discount'), 2)}
                 ELSE 0 END AS DECIMAL(18,2)) AS estimated_profit_margin_pct,
       CAST(li.unit_price - p.price AS DECIMAL(18,2)) AS price_difference_from_current,
       CASE WHEN li.unit_price > p.price THEN 'higher_than_current'
            WHEN li.unit_price < p.price THEN 'lower_than_current' ELSE 'same_as_current' END AS price_vs_current,
       o.is_completed, o.is_cancelled, li.has_discount, li.quantity >= 3 AS is_bulk_purchase,
       coalesce(li.line_total_after_discount >= 100, false) AS is_high_value_line, li.created_at AS line_item_created_at, li.loaded_at
FROM li JOIN o ON li.order_id = o.order_id JOIN p ON li.product_id = p.product_id
LEFT JOIN c ON o.customer_id = c.customer_id
"""

FCT_ORDER_ITEMS_SQL = f"WITH {_STAGED}\n{_FCT_LINES}"


def _mean_sql(col: str, places: int) -> str:
    return f"CAST(CASE WHEN count({col}) > 0 THEN {sql.rdiv(f'sum({sql.cents(col)})', f'100 * count({col})', places)} END AS DECIMAL(18,{places}))"


RPT_PRODUCT_PERFORMANCE_SQL = f"""
WITH {_STAGED}, f AS ({_FCT_LINES}),
s AS (
  SELECT product_id, count(*) AS lines, count(DISTINCT order_id) AS oc, count(DISTINCT customer_id) AS uc,
         count(DISTINCT CASE WHEN has_discount THEN order_item_id END) AS dli,
         sum(quantity) AS units, CAST(sum(line_total) AS DECIMAL(18,2)) AS gross,
         CAST(sum(discount_applied) AS DECIMAL(18,2)) AS disc, CAST(sum(line_total_after_discount) AS DECIMAL(18,2)) AS net,
         CAST(sum(estimated_cost) AS DECIMAL(18,2)) AS ecost, CAST(sum(estimated_profit) AS DECIMAL(18,2)) AS eprofit,
         {_mean_sql('unit_price', 2)} AS asp, {_mean_sql('line_total_after_discount', 2)} AS alv,
         CAST({sql.rdiv('sum(quantity)', 'count(quantity)', 2)} AS DECIMAL(18,2)) AS aq,
         {_mean_sql('estimated_profit_margin_pct', 2)} AS apm, {_mean_sql('discount_percentage', 2)} AS adp,
         sum(estimated_profit_margin_pct) AS m_sum, count(estimated_profit_margin_pct) AS m_n,
         count_if(has_discount) AS dl, count_if(is_bulk_purchase) AS bulk, max(loaded_at) AS lu
  FROM f WHERE is_completed GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.product_category, p.product_subcategory, p.brand, p.price_category,
       p.price AS current_price, p.cost AS current_cost, p.profit_margin_pct AS current_profit_margin_pct,
       coalesce(oc, 0) AS orders_containing_product, coalesce(uc, 0) AS unique_customers,
       units AS total_units_sold, gross AS gross_revenue, disc AS total_discounts_given, net AS net_revenue,
       ecost AS total_estimated_cost, eprofit AS total_estimated_profit, asp AS avg_selling_price,
       alv AS avg_line_value, aq AS avg_quantity_per_order, apm AS avg_profit_margin_pct,
       coalesce(dli, 0) AS discounted_line_items, adp AS avg_discount_percentage,
       CAST(CASE WHEN coalesce(lines, 0) > 0 THEN {sql.rdiv('100 * dl', 'lines', 2)} ELSE 0 END AS DECIMAL(18,2))
           AS pct_sales_with_discount,
       CASE WHEN net >= 10000 THEN 'top_performer' WHEN net >= 5000 THEN 'strong_performer'
            WHEN net >= 1000 THEN 'moderate_performer' ELSE 'low_performer' END AS performance_tier,
       CASE WHEN m_n > 0 AND m_sum >= 40 * m_n THEN 'high_margin'
            WHEN m_n > 0 AND m_sum >= 20 * m_n THEN 'medium_margin' ELSE 'low_margin' END AS margin_tier,
       coalesce(bulk, 0) > 0 AS has_bulk_purchases, lu AS last_updated_at
FROM p LEFT JOIN s ON p.product_id = s.product_id
"""
