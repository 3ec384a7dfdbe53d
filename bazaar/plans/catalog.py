"""Product categories: staging, dimension, tree resolution and category sales.

Categories and the catalog are small, slowly changing tables; order lines are
the large input.  Lines are mapped to categories through the catalog (a join
the planner broadcasts by size) and aggregated without shuffling line rows
before the partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.plans import silver
from bazaar.plans import sqltext as sql
from bazaar.functions import money_sum, month_start, snake_label, surrogate_key, title_case, trim_spaces

MAX_DEPTH = 10


def stg_categories(categories: DataFrame) -> DataFrame:
    """Categories with trimmed, title-cased name and department."""
    return categories.select(
        "category_id",
        title_case(trim_spaces("category_name")).alias("category_name"),
        title_case(trim_spaces("department")).alias("department"),
        F.col("created_at").cast("date").alias("created_at"),
        "parent_category_id",
    )


def dim_categories(stg: DataFrame) -> DataFrame:
    """Staged categories with an MD5 surrogate key of the category id."""
    return stg.select(
        surrogate_key(F.col("category_id")).alias("category_sk"),
        "category_id",
        "category_name",
        "department",
        "created_at",
        "parent_category_id",
    )


def _product_groups(dim: DataFrame, stg_products: DataFrame) -> DataFrame:
    """The (category_name, department) of each product.

    A product belongs to a category when its staged category label equals the
    category's cleaned name in snake form.  Categories that share a name and
    department are one reporting group, so each line is counted once per group.
    """
    groups = dim.select(
        "category_name", "department", snake_label(F.col("category_name")).alias("category_key")
    ).distinct()
    products = stg_products.select("product_id", F.col("product_category").alias("category_key"))
    return products.join(groups, "category_key", "inner").select("product_id", "category_name", "department")


def _category_lines(dim: DataFrame, stg_products: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """Order lines tagged with (category_name, department)."""
    return stg_lines.select("order_id", "product_id", "quantity", "line_total").join(
        _product_groups(dim, stg_products), "product_id", "inner"
    )


def rpt_sales_by_category(dim: DataFrame, stg_products: DataFrame, stg_lines: DataFrame) -> DataFrame:
    """Distinct orders, units and gross revenue per category; empty categories kept.

    Units and revenue are summed per product before they meet the categories, so
    that only ids are shuffled to count orders.
    """
    keys = ["category_name", "department"]
    orders = _category_lines(dim, stg_products, stg_lines).groupBy(*keys).agg(F.count_distinct("order_id").alias("total_orders"))
    per_product = stg_lines.groupBy("product_id").agg(F.sum("quantity").alias("units"), money_sum("line_total").alias("revenue"))
    sums = per_product.join(_product_groups(dim, stg_products), "product_id").groupBy(*keys).agg(
        F.sum("units").alias("total_units_sold"), money_sum("revenue").alias("total_revenue")
    )
    joined = dim.select(*keys).distinct().join(orders, keys, "left").join(sums, keys, "left")
    return joined.select(
        "category_name",
        "department",
        F.coalesce(F.col("total_orders"), F.lit(0).cast("long")).alias("total_orders"),
        "total_units_sold",
        "total_revenue",
    )


def rpt_category_sales_by_month(
    dim: DataFrame, stg_products: DataFrame, stg_lines: DataFrame, stg_orders: DataFrame
) -> DataFrame:
    """Category sales per calendar month of the order date."""
    order_dates = stg_orders.groupBy("order_id").agg(F.min("order_date").alias("order_date"))
    lines = _category_lines(dim, stg_products, stg_lines).join(order_dates, "order_id", "inner")
    return (
        lines.withColumn("sales_month", month_start("order_date"))
        .groupBy("category_name", "department", "sales_month")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("quantity").alias("total_units_sold"),
            money_sum("line_total").alias("total_revenue"),
        )
    )


def category_rank(sales_by_category: DataFrame) -> DataFrame:
    """Rank by total revenue with ties sharing a rank; unsold categories last.

    The window runs over one row per category (an aggregated, catalog-sized
    input), so a single ordered partition is cheap.
    """
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last())
    return sales_by_category.select(
        "category_name",
        "department",
        "total_revenue",
        F.rank().over(w).cast("int").alias("category_rank"),
    )


def category_hierarchy(stg: DataFrame, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Root, depth and ``Root > ... > Name`` path of every category.

    The chain is followed upward with one join per level, at most
    ``max_depth`` levels.  A missing parent, a cycle (including a category
    that is its own parent) or a chain longer than ``max_depth`` marks the row
    invalid with NULL root, depth and path.
    """
    lookup = (
        stg.groupBy("category_id")
        .agg(F.min(F.struct("category_name", "parent_category_id")).alias("v"))
        .select(
            F.col("category_id").alias("p_id"),
            F.col("v.category_name").alias("p_name"),
            F.col("v.parent_category_id").alias("p_parent"),
        )
    )
    is_root = F.col("parent_category_id").isNull()
    state = stg.select(
        "category_id",
        "category_name",
        F.col("parent_category_id").alias("next_id"),
        F.lit(0).alias("depth"),
        F.col("category_name").alias("path"),
        F.array(F.col("category_id")).alias("seen"),
        F.when(is_root, F.lit("valid")).otherwise(F.lit("open")).alias("state"),
        F.when(is_root, F.col("category_id")).alias("root_id"),
    )
    for _ in range(max_depth):
        joined = state.join(lookup, (F.col("state") == "open") & (F.col("next_id") == F.col("p_id")), "left")
        is_open = F.col("state") == "open"
        missing = is_open & F.col("p_id").isNull()
        cycle = is_open & F.col("p_id").isNotNull() & F.array_contains(F.col("seen"), F.col("p_id"))
        step = is_open & ~missing & ~cycle
        reaches_root = step & F.col("p_parent").isNull()
        state = joined.select(
            "category_id",
            "category_name",
            F.when(step, F.col("p_parent")).otherwise(F.col("next_id")).alias("next_id"),
            F.when(step, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
            F.when(step, F.concat_ws(" > ", F.col("p_name"), F.col("path"))).otherwise(F.col("path")).alias("path"),
            F.when(step, F.array_append(F.col("seen"), F.col("p_id"))).otherwise(F.col("seen")).alias("seen"),
            F.when(missing | cycle, F.lit("invalid"))
            .when(reaches_root, F.lit("valid"))
            .otherwise(F.col("state"))
            .alias("state"),
            F.when(reaches_root, F.col("p_id")).otherwise(F.col("root_id")).alias("root_id"),
        )
    valid = F.col("state") == "valid"
    return state.select(
        "category_id",
        "category_name",
        F.when(valid, F.col("root_id")).cast(T.LongType()).alias("root_category_id"),
        F.when(valid, F.col("depth")).cast("int").alias("depth"),
        F.when(valid, F.col("path")).alias("path"),
        valid.alias("is_valid"),
    )


# ------------------------------------------------------- reference SQL (DuckDB)

STG_CATEGORIES_SQL = f"""
SELECT category_id, {sql.title_case(sql.trim_spaces('category_name'))} AS category_name,
       {sql.title_case(sql.trim_spaces('department'))} AS department, CAST(created_at AS DATE) AS created_at,
       parent_category_id
FROM categories
"""

DIM_CATEGORIES_SQL = f"""
SELECT md5(CAST(category_id AS VARCHAR)) AS category_sk, * FROM ({STG_CATEGORIES_SQL})
"""

_CATEGORY_LINES = f"""
d AS ({DIM_CATEGORIES_SQL}),
p AS ({silver.STG_PRODUCTS_SQL}),
li AS ({silver.STG_ORDER_ITEMS_SQL}),
g AS (SELECT DISTINCT category_name, department, lower(replace(category_name, ' ', '_')) AS k FROM d),
cl AS (SELECT g.category_name, g.department, li.order_id, li.quantity, li.line_total
       FROM li JOIN p ON li.product_id = p.product_id JOIN g ON p.product_category = g.k)
"""

RPT_SALES_BY_CATEGORY_SQL = f"""
WITH {_CATEGORY_LINES},
s AS (SELECT category_name, department, count(DISTINCT order_id) AS o, sum(quantity) AS u,
             CAST(sum(line_total) AS DECIMAL(18,2)) AS r FROM cl GROUP BY ALL)
SELECT g.category_name, g.department, coalesce(s.o, 0) AS total_orders, s.u AS total_units_sold,
       s.r AS total_revenue
FROM (SELECT DISTINCT category_name, department FROM g) g
LEFT JOIN s ON g.category_name = s.category_name AND g.department = s.department
"""

RPT_CATEGORY_SALES_BY_MONTH_SQL = f"""
WITH {_CATEGORY_LINES},
o AS ({silver.STG_ORDERS_SQL}),
od AS (SELECT order_id, min(order_date) AS order_date FROM o GROUP BY order_id)
SELECT category_name, department, CAST(date_trunc('month', od.order_date) AS DATE) AS sales_month,
       count(DISTINCT cl.order_id) AS total_orders, sum(quantity) AS total_units_sold,
       CAST(sum(line_total) AS DECIMAL(18,2)) AS total_revenue
FROM cl JOIN od ON cl.order_id = od.order_id
GROUP BY ALL
"""

CATEGORY_RANK_SQL = f"""
SELECT category_name, department, total_revenue,
       CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS category_rank
FROM ({RPT_SALES_BY_CATEGORY_SQL})
"""

CATEGORY_HIERARCHY_SQL = f"""
WITH RECURSIVE s AS ({STG_CATEGORIES_SQL}),
lk AS (SELECT category_id AS id, min(category_name) AS nm, min(parent_category_id) AS par FROM s GROUP BY category_id),
walk(start_id, cur, par, depth, path, seen, done) AS (
  SELECT category_id, category_id, parent_category_id, 0, category_name, [category_id], parent_category_id IS NULL
  FROM s
  UNION ALL
  SELECT w.start_id, lk.id, lk.par, w.depth + 1, lk.nm || ' > ' || w.path, list_append(w.seen, lk.id), lk.par IS NULL
  FROM walk w JOIN lk ON w.par = lk.id
  WHERE NOT w.done AND w.depth < {MAX_DEPTH} AND NOT list_contains(w.seen, lk.id)
),
ok AS (SELECT start_id, cur AS root_id, depth, path FROM walk WHERE done)
SELECT s.category_id, s.category_name, ok.root_id AS root_category_id, CAST(ok.depth AS INTEGER) AS depth, ok.path,
       ok.start_id IS NOT NULL AS is_valid
FROM s LEFT JOIN ok ON s.category_id = ok.start_id
"""
