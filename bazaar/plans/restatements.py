"""What late and corrected ledger rows changed in month-end stock after the books were closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.plans.inventory import STG_INVENTORY_TRANSACTIONS_SQL, clean_ledger

YEAR = 2024
CLOSING_DAYS = 5  # the books of a month stay open for these days of the next one
MEASURES = ("reported_units", "late_units", "restated_units")


def _month_number(day: Column, year: int) -> Column:
    """1 for January of ``year`` and all before, 12 for December, more for later years."""
    return F.greatest((F.year(day) - year) * 12 + F.month(day), F.lit(1))


def inventory_restatements(transactions: DataFrame, year: int = YEAR, closing_days: int = CLOSING_DAYS) -> DataFrame:
    """Units per product and month end: as reported at the close, come in late, corrected, and as known today.

    Each version of a transaction counts in the months whose close fell between its load and the next version's.
    It is booked as a plus in the first of these months and a minus after the last.  The bookings are summed
    up per product and month before they are added over the year, so no product's ledger meets in one task.
    """
    in_order = Window.partitionBy("transaction_id").orderBy("ingested_at")
    versions = clean_ledger(transactions).select(
        "product_id",
        "transaction_date",
        F.coalesce("quantity", F.lit(0)).cast("long").alias("units"),
        "ingested_at",
        F.lead("ingested_at").over(in_order).alias("replaced_at"),
        F.min("ingested_at").over(Window.partitionBy("transaction_id")).alias("first_at"),
    )

    def first_close(loaded: str) -> Column:
        """The first month closed with what was loaded then, from the month of the transaction on."""
        opened = F.col(loaded) - F.expr(f"INTERVAL {closing_days} DAYS")
        return F.greatest(_month_number(opened, year), _month_number(F.col("transaction_date"), year))

    none, units, latest = F.lit(0).cast("long"), F.col("units"), F.col("replaced_at").isNull()

    def booking(month: Column, reported: Column = none, late: Column = none, restated: Column = none) -> Column:
        return F.struct(month.alias("month"), *[m.alias(name) for m, name in zip((reported, late, restated), MEASURES)])

    start = _month_number(F.col("transaction_date"), year)
    bookings = F.concat(
        F.array(booking(first_close("ingested_at"), reported=units)),
        F.when(latest, F.array(booking(start, late=units, restated=units), booking(first_close("first_at"), late=-units)))
        .otherwise(F.array(booking(first_close("replaced_at"), reported=-units))),
    )
    dated = versions.where("product_id IS NOT NULL AND transaction_date IS NOT NULL")
    booked = dated.select("product_id", F.inline(bookings)).where("month <= 12")
    months = booked.groupBy("product_id", "month").agg(*[F.sum(name).alias(name) for name in MEASURES])
    products = transactions.where("product_id IS NOT NULL").select("product_id").distinct()
    grid = products.select("product_id", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    so_far = Window.partitionBy("product_id").orderBy("month")
    totals = [F.sum(F.coalesce(name, none)).over(so_far).alias(name) for name in MEASURES]
    return grid.join(months, ["product_id", "month"], "left").select("product_id", "month", *totals).select(
        "product_id",
        F.last_day(F.make_date(F.lit(year), "month", F.lit(1))).alias("month_end"),
        "reported_units",
        "late_units",
        (F.col("restated_units") - F.col("reported_units") - F.col("late_units")).alias("corrected_units"),
        "restated_units",
    )


INVENTORY_RESTATEMENTS_SQL = f"""
WITH v AS (SELECT DISTINCT transaction_id, ingested_at, product_id, transaction_date, coalesce(quantity, 0) AS units
           FROM ({STG_INVENTORY_TRANSACTIONS_SQL})),
m AS (SELECT last_day(make_date({YEAR}, CAST(n AS INTEGER), 1)) AS month_end FROM range(1, 13) r(n)),
p AS (SELECT DISTINCT product_id FROM v WHERE product_id IS NOT NULL),
f AS (SELECT *, min(ingested_at) OVER (PARTITION BY transaction_id) AS first_at FROM v),
today AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1),
known AS (SELECT month_end, f.* FROM m JOIN f ON ingested_at < month_end + INTERVAL {CLOSING_DAYS + 1} DAY
          QUALIFY row_number() OVER (PARTITION BY month_end, transaction_id ORDER BY ingested_at DESC) = 1),
r AS (SELECT month_end, product_id, sum(units) AS units FROM known WHERE transaction_date <= month_end GROUP BY ALL),
t AS (SELECT month_end, product_id, sum(units) AS units,
             sum(units) FILTER (first_at >= month_end + INTERVAL {CLOSING_DAYS + 1} DAY) AS late
      FROM m JOIN today ON transaction_date <= month_end GROUP BY ALL)
SELECT p.product_id, m.month_end, CAST(coalesce(r.units, 0) AS BIGINT) AS reported_units,
       CAST(coalesce(t.late, 0) AS BIGINT) AS late_units,
       CAST(coalesce(t.units, 0) - coalesce(r.units, 0) - coalesce(t.late, 0) AS BIGINT) AS corrected_units,
       CAST(coalesce(t.units, 0) AS BIGINT) AS restated_units
FROM p CROSS JOIN m LEFT JOIN r ON r.product_id = p.product_id AND r.month_end = m.month_end
LEFT JOIN t ON t.product_id = p.product_id AND t.month_end = m.month_end
"""
