"""Daily sales per product, kept current as orders and order lines arrive.

A run takes the orders and lines of all days that arrived since the last one, in one go or day by day; the
table is the same either way.  New lines are matched with the orders known by then; those whose order is still
missing wait for it.  Matched lines are stored by the month of their order, so correcting the days that they
touch reads those months alone, and only these days are written anew.

A run ends with a commit marker that names the last day taken.  What was written without one, by a run that was
stopped, is never read, and the next run replaces it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import lit_date, money_sum, year_month
from bazaar.plans.silver import STG_ORDER_ITEMS_SQL, STG_ORDERS_SQL

WAITING = (
    "order_item_id long, order_id long, product_id long, quantity long, line_total decimal(18,2), line_day date"
)
SOLD = f"{WAITING}, order_date date, order_day date, month string"
DAYS = (
    "order_date date, product_id long, order_count long, units_sold long, revenue decimal(18,2), last_load_date date"
)


@dataclass(frozen=True)
class Run:
    """A committed run: its number, the last day taken, and whether it started anew."""

    number: int
    until: dt.date
    full: bool

    def marker(self) -> str:
        return f"{self.number}_{self.until}_{'full' if self.full else 'more'}"

    @classmethod
    def parse(cls, marker: str) -> Run:
        number, until, kind = marker.split("_")
        return cls(int(number), dt.date.fromisoformat(until), kind == "full")


class DailySales:
    """The table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def runs(self) -> list[Run]:
        """Committed runs since the last one that started anew, in order."""
        folder, files = self._file("commits")
        found = [Run.parse(status.getPath().getName()) for status in files.listStatus(folder)] if files.exists(folder) else []
        found.sort(key=lambda run: run.number)
        starts = [i for i, run in enumerate(found) if run.full]
        return found[starts[-1] :] if starts else []

    def _read(self, name: str, schema: str, runs: list[Run]) -> DataFrame:
        paths = [f"{self.path}/{name}/run={run.number}" for run in runs]
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{name}").parquet(*paths)

    def take(self, until: dt.date, stg_lines: DataFrame, stg_orders: DataFrame, full: bool = False) -> bool:
        """Take everything that arrived up to and including the day ``until``; with ``full``, start anew.

        The arguments hold all staged rows so far.  Lines without an arrival time come with the first run.
        Returns False when that day was already taken, and then changes nothing.
        """
        runs = [] if full else self.runs()
        if runs and until <= runs[-1].until:
            return False
        number = max((run.number for run in self.runs()), default=0) + 1
        line_day, order_day = F.to_date("created_at").alias("line_day"), F.to_date("created_at").alias("order_day")
        lines = stg_lines.select("order_item_id", "order_id", "product_id", "quantity", "line_total", line_day)
        orders = stg_orders.select("order_id", "order_date", order_day).where(F.col("order_day") <= lit_date(until))
        orders = orders.dropDuplicates(["order_id"])
        if runs:
            lines = lines.where((F.col("line_day") > lit_date(runs[-1].until)) & (F.col("line_day") <= lit_date(until)))
        else:
            lines = lines.where(F.col("line_day").isNull() | (F.col("line_day") <= lit_date(until)))
        lines = lines.dropDuplicates(["order_item_id"])
        if runs:
            lines = lines.unionByName(self._read("waiting", WAITING, runs[-1:]).drop("run"))

        lines.join(orders, "order_id", "left_anti").write.mode("overwrite").parquet(f"{self.path}/waiting/run={number}")
        sold = lines.join(orders, "order_id").withColumn("month", year_month("order_date"))
        sold.write.mode("overwrite").partitionBy("month").parquet(f"{self.path}/sold/run={number}")
        run = Run(number, until, not runs)
        self._correct_days([*runs, run]).write.mode("overwrite").parquet(f"{self.path}/days/run={number}")
        marker, files = self._file(f"commits/{run.marker()}")
        files.create(marker, True).close()
        return True

    def _correct_days(self, runs: list[Run]) -> DataFrame:
        """The days that lines of the last of ``runs`` belong to, from all lines of these days."""
        touched = self._read("sold", SOLD, runs[-1:])
        months = [row.month for row in touched.select("month").distinct().collect()]
        sold = self._read("sold", SOLD, runs).where(F.col("month").isin(months))
        sold = sold.join(touched.select("order_date").distinct(), "order_date", "left_semi")
        # One row per order first, so that counting orders needs no second shuffle of the lines.
        orders = sold.groupBy("order_date", "product_id", "order_id").agg(
            F.sum("quantity").alias("units"),
            money_sum("line_total").alias("revenue"),
            F.max(F.greatest("line_day", "order_day")).alias("day"),
        )
        return orders.groupBy("order_date", "product_id").agg(
            F.count("*").alias("order_count"),
            F.sum("units").alias("units_sold"),
            money_sum("revenue").alias("revenue"),
            F.max("day").alias("last_load_date"),
        )

    def table(self) -> DataFrame | None:
        """Sales by order date and product; None before the first run."""
        runs = self.runs()
        if not runs:
            return None
        days = self._read("days", DAYS, runs)
        newest = days.groupBy("order_date").agg(F.max("run").alias("run"))
        return days.join(newest, ["order_date", "run"]).select(
            "order_date", "product_id", "order_count", "units_sold", "revenue", "last_load_date"
        )

    def catch_up(self, days: Iterable[dt.date], stg_lines: DataFrame, stg_orders: DataFrame) -> DataFrame | None:
        """Take all arrivals up to each of ``days`` in turn."""
        for until in days:
            self.take(until, stg_lines, stg_orders)
        return self.table()


DAILY_SALES_SQL = f"""
WITH o AS (SELECT order_id, min(order_date) AS order_date, min(created_at) AS created_at FROM ({STG_ORDERS_SQL}) GROUP BY order_id),
l AS (SELECT order_item_id, order_id, product_id, quantity, line_total, created_at FROM ({STG_ORDER_ITEMS_SQL})
      QUALIFY row_number() OVER (PARTITION BY order_item_id) = 1)
SELECT o.order_date, l.product_id, count(DISTINCT l.order_id) AS order_count, CAST(sum(l.quantity) AS BIGINT) AS units_sold,
       CAST(sum(l.line_total) AS DECIMAL(18,2)) AS revenue,
       CAST(max(greatest(l.created_at, o.created_at)) AS DATE) AS last_load_date
FROM l JOIN o ON l.order_id = o.order_id GROUP BY o.order_date, l.product_id
"""
