"""Which customers order again in the months after their first order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import MONEY, as_date, lit_date, money_sum, month_start, safe_ratio, year_month
from bazaar.plans import sqltext as sql
from bazaar.plans.silver import AS_OF, STG_ORDERS_SQL


def customer_retention(stg_orders: DataFrame, as_of: str | dt.date = AS_OF) -> DataFrame:
    """For each month of first orders and each month since, the customers active and what they spent.

    Months without orders are listed too, up to the last one that ended before ``as_of``.  Orders are summed up
    per customer and month first, so that a reseller's many orders meet in no single task.
    """
    orders = stg_orders.where(F.col("order_date") < lit_date(as_of)).dropDuplicates(["order_id"])
    active = orders.groupBy("customer_id", month_start("order_date").alias("month")).agg(money_sum("total_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort")
    months = active.select("month", "revenue", first).groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), money_sum("revenue").alias("revenue")
    )
    last = lit_date((as_date(as_of) - dt.timedelta(days=1)).replace(day=1))
    cohorts = months.where("month = cohort").select("cohort", F.col("active_customers").alias("cohort_size"))
    grid = cohorts.select("*", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    active_customers = F.coalesce("active_customers", F.lit(0).cast("long"))
    return grid.join(months, ["cohort", "month"], "left").select(
        year_month("cohort").alias("cohort_month"),
        F.round(F.months_between("month", "cohort")).cast("int").alias("months_since_first"),
        "cohort_size",
        active_customers.alias("active_customers"),
        safe_ratio(100 * active_customers, "cohort_size", 2).cast(MONEY).alias("retention_pct"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )


CUSTOMER_RETENTION_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, customer_id, date_trunc('month', order_date) AS month, total_amount
           FROM ({STG_ORDERS_SQL}) WHERE order_date < DATE '{AS_OF}'),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM o),
s AS (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY cohort),
g AS (SELECT s.*, unnest(range(0, date_diff('month', cohort, DATE '{AS_OF}'))) AS n FROM s),
a AS (SELECT cohort, date_diff('month', cohort, month) AS n, count(DISTINCT customer_id) AS active, sum(total_amount) AS revenue
      FROM c GROUP BY ALL)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, CAST(g.n AS INTEGER) AS months_since_first, cohort_size,
       coalesce(active, 0) AS active_customers,
       {sql.rdiv("100 * coalesce(active, 0)", "cohort_size", 2)} AS retention_pct,
       CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.n = g.n
"""
