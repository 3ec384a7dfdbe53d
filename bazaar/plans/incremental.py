"""Incremental upsert of the inventory movements fact.

Each load takes the ledger rows it needs: the first run every row it sees,
later runs those whose ``transaction_date`` is later than the target's newest
date minus ``lookback_days``.  Among taken rows the newest ``ingested_at`` per id
wins, and a later load wins over an earlier one.

A load writes only the rows it takes, to ``<path>/rows/load=<n>``, and then a
commit marker whose name holds the target's newest date.  A load whose marker
exists is skipped, so running it again changes nothing, and a stopped sequence
resumes after the last committed load.  Reading the table merges the loads and
ranks the result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar.plans import history, inventory

KEY = "transaction_id"
CURSOR = "transaction_date"
VERSION = "ingested_at"


@dataclass(order=True, frozen=True)
class Commit:
    """A committed load, the target's newest date after it, and whether it replaced all rows."""

    load: int
    newest: dt.date | None
    full: bool

    def name(self) -> str:
        return f"{self.load}_{self.newest or ''}_{'full' if self.full else 'merge'}"

    @classmethod
    def parse(cls, name: str) -> Commit:
        load, newest, kind = name.split("_")
        return cls(int(load), dt.date.fromisoformat(newest) if newest else None, kind == "full")


class IncrementalMovements:
    """The movements fact at ``path``, kept current load by load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stg_products: DataFrame,
        primaries: DataFrame,
        lookback_days: int = 0,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.products = stg_products
        self.primaries = primaries
        self.lookback_days = lookback_days

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def commits(self) -> list[Commit]:
        """Committed loads in order."""
        folder, files = self._file("commits")
        if not files.exists(folder):
            return []
        return sorted(
            (Commit.parse(status.getPath().getName()) for status in files.listStatus(folder)),
            key=lambda commit: commit.load,
        )

    def _rows(self, commits: list[Commit]) -> DataFrame:
        """The target's cleaned ledger rows after ``commits``."""
        start = max(i for i, commit in enumerate(commits) if commit.full)
        paths = [f"{self.path}/rows/load={commit.load}" for commit in commits[start:]]
        rows = self.spark.read.option("basePath", f"{self.path}/rows").parquet(*paths)
        rows = rows.withColumn("order", F.struct("load", VERSION))
        return history.dedupe_latest(rows, KEY, "order").drop("order", "load")

    def table(self) -> DataFrame | None:
        """The target in the movements fact's columns; None before the first load."""
        commits = self.commits()
        if not commits:
            return None
        return inventory.fct_inventory_movements(self._rows(commits), self.products, self.primaries)

    def merge(self, load: int, seen: DataFrame, full: bool = False) -> bool:
        """Merge load ``load`` given every cleaned ledger row it sees (``inventory.clean_ledger``).

        Returns False when the load was already committed (nothing changes).
        With ``full``, or into an empty target, it takes every row.
        """
        commits = self.commits()
        if any(commit.load == load for commit in commits):
            return False
        newest = commits[-1].newest if commits and not full else None
        taken = seen
        if newest is not None:
            taken = seen.where(F.col(CURSOR) > F.lit(newest - dt.timedelta(days=self.lookback_days)))
        seen_dates = Observation()
        taken = history.dedupe_latest(taken, KEY, VERSION).observe(seen_dates, F.max(CURSOR).alias("newest"))
        taken.write.mode("overwrite").parquet(f"{self.path}/rows/load={load}")
        commit = Commit(load, seen_dates.get["newest"] or newest, newest is None)
        if newest is not None and self.lookback_days:
            # A correction within the lookback may have moved the newest row to an earlier date.
            latest = self._rows([*commits, commit]).agg(F.max(CURSOR)).first()[0]
            commit = Commit(load, latest, False)
        marker, files = self._file(f"commits/{commit.name()}")
        files.create(marker, True).close()
        return True

    def run(self, loads: Iterable[tuple[int, DataFrame]]) -> DataFrame | None:
        """Merge each ``(load, seen rows)`` in order; committed loads are skipped."""
        for load, seen in loads:
            self.merge(load, seen)
        return self.table()

    def catch_up(self, ledger: DataFrame) -> DataFrame:
        """Merge the loads of a whole cleaned ledger, one for each calendar day of ``ingested_at``.

        Each load sees all rows up to the end of its day.  The ledger is stored by day while this runs,
        so that a load reads only the days that hold dates it can take, not everything before it.
        """
        name, day = f"ledger-{uuid.uuid4().hex}", F.to_date(VERSION).alias("load_day")
        by_day = ledger.select("*", day).where("load_day IS NOT NULL")
        by_day.hint("rebalance", F.col("load_day")).write.partitionBy("load_day").parquet(f"{self.path}/{name}")
        stored = self.spark.read.schema(by_day.schema).parquet(f"{self.path}/{name}")
        latest = dict(stored.groupBy("load_day").agg(F.max(CURSOR)).collect())
        for load, last in enumerate(sorted(latest)):
            commits = self.commits()
            days = [day for day in latest if day <= last]
            if commits and commits[-1].newest:
                mark = commits[-1].newest - dt.timedelta(days=self.lookback_days)
                days = [day for day in days if latest[day] and latest[day] > mark]
            self.merge(load, stored.where(F.col("load_day").isin(days)).drop("load_day"))
        folder, files = self._file(name)
        files.delete(folder, True)
        return self.table() if latest else self.full_refresh(0, ledger)

    def full_refresh(self, load: int, seen: DataFrame) -> DataFrame:
        """Rebuild the target from every row seen, as a single first run."""
        self.merge(load, seen, full=True)
        return self.table()
