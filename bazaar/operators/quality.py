"""Data-quality checks.  Each check returns the failing rows (or failing
values with counts) as a DataFrame; an empty result means pass.

Checks are aggregations or anti-joins, so they run distributed and only their
small summaries reach the driver when a caller counts them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.functions import lit_ts


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` seen on more than one row, with counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no ``field`` match in the parent."""
    keys = parent.select(F.col(field).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("__pk"), "left_anti")


def check_accepted_range(df: DataFrame, col: str, lo: float | None, hi: float | None) -> DataFrame:
    """Rows whose non-NULL ``col`` lies outside the inclusive ``[lo, hi]``."""
    c = F.col(col)
    outside = F.lit(False)
    if lo is not None:
        outside = outside | (c < F.lit(lo))
    if hi is not None:
        outside = outside | (c > F.lit(hi))
    return df.where(c.isNotNull() & outside)


def check_unique_combination(df: DataFrame, cols: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Combinations of ``cols`` (NULL is a value) on more than one row."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def check_single_primary(df: DataFrame, key: str, flag_col: str) -> DataFrame:
    """Keys with more than one flagged row; keys with none pass."""
    return (
        df.where(F.col(flag_col))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("primary_count"))
        .where(F.col("primary_count") > 1)
    )


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false; NULL passes."""
    return df.where(~predicate)


def check_recency(df: DataFrame, col: str, days: int, as_of: dt.date, table: str) -> DataFrame:
    """One row: the newest value, the threshold and pass/fail."""
    threshold = F.date_sub(F.lit(as_of), days)
    newest = df.agg(F.max(col).alias("newest_value"))
    return newest.select(
        F.lit(table).alias("table_name"),
        F.lit(col).alias("column_name"),
        "newest_value",
        threshold.alias("threshold"),
        F.when(F.col("newest_value").isNull() | (F.col("newest_value") < threshold), "fail")
        .otherwise("pass")
        .alias("status"),
    )


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Rows and NULL rows of every column of ``df`` from one scan."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    one = df.agg(*aggs)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows")) for i, c in enumerate(df.columns)])
    )
    return one.select(F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"), pairs.alias("p")).select(
        "table_name", F.col("p.column_name").alias("column_name"), "row_count", F.col("p.null_rows").alias("null_rows")
    )


def orphan_summary(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """One row: orphan rows and distinct orphan values of a relationship."""
    orphans = check_relationships(child, col, parent, field)
    return orphans.agg(
        F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(F.col(col)).alias("orphan_values")
    )


def check_scd2(history: DataFrame, key: str = "product_id") -> DataFrame:
    """Type-2 history violations: gaps or overlaps, current-row count, duplicate
    surrogate keys and intervals ending before they start."""
    w = Window.partitionBy(key).orderBy("valid_from")
    prev_to = F.lag("valid_to").over(w)
    gaps = (
        history.select(key, "valid_from", prev_to.alias("__prev_to"))
        .where(F.col("__prev_to").isNotNull() & (F.col("valid_from") != F.date_add(F.col("__prev_to"), 1)))
        .select(F.lit("gap_or_overlap").alias("check_name"), F.col(key).alias(key), "valid_from")
    )
    current = (
        history.groupBy(key)
        .agg(F.count_if("is_current").alias("__c"))
        .where(F.col("__c") != 1)
        .select(F.lit("current_count").alias("check_name"), F.col(key), F.lit(None).cast(T.DateType()).alias("valid_from"))
    )
    dup_sk = (
        history.groupBy("inventory_sk")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select(
            F.lit("duplicate_sk").alias("check_name"),
            F.lit(None).cast(T.LongType()).alias(key),
            F.lit(None).cast(T.DateType()).alias("valid_from"),
        )
    )
    bad = history.where(F.col("valid_to") < F.col("valid_from")).select(
        F.lit("bad_interval").alias("check_name"), F.col(key), "valid_from"
    )
    return gaps.unionByName(current).unionByName(dup_sk).unionByName(bad)


def freshness(
    sources: Iterable[tuple[str, str, DataFrame]], as_of: dt.datetime, warn_hours: int = 48, error_hours: int = 168
) -> DataFrame:
    """Newest record time per source, its age in whole hours and a status."""
    parts = []
    as_of_lit = lit_ts(as_of)
    for table, col, df in sources:
        newest = df.agg(F.max(F.col(col).cast("timestamp_ntz")).alias("newest_at"))
        # Differences are cut off towards zero, so whole hours would round a time just ahead up.
        micros = F.timestamp_diff("MICROSECOND", F.col("newest_at"), as_of_lit)
        age = ((micros - F.pmod(micros, F.lit(3_600_000_000))) / 3_600_000_000).cast("long")
        parts.append(
            newest.select(
                F.lit(table).alias("source_table"),
                F.lit(col).alias("freshness_column"),
                "newest_at",
                age.alias("age_hours"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.col("age_hours")
    return out.select(
        "*",
        F.when(F.col("newest_at").isNull() | (age > error_hours), "error").when(age > warn_hours, "warn").otherwise("pass").alias(
            "status"
        ),
    )
