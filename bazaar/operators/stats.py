"""Exact percentiles that never hold a whole group in one task.

``F.percentile`` keeps every distinct value of a group in one hash map, so a
cohort holding a third of all customers would sit in one task's memory.  Here
an exact, linearly interpolated percentile is found by selection instead:

1. count rows per (group, value); partial aggregation merges duplicates
   map-side, so hot groups are pre-aggregated before the shuffle;
2. count per (group, coarse bucket), where the bucket is a monotone function
   of the value with a bounded number of buckets (about 16 per doubling), and
   take running counts over the buckets of each group: a window over at most a
   few thousand rows per group;
3. the wanted ranks ``floor(p*(n-1))`` and ``ceil(p*(n-1))`` pick at most two
   buckets per percentile; only the (group, value) counts inside those buckets
   are ranked, so the final window sees a small slice of each group;
4. interpolate in decimal arithmetic: ``lo + (hi - lo) * frac`` is exact for
   money values, and is rounded half away from zero at the end.

The tables of buckets and wanted ranks are bounded by groups x buckets and
groups x percentiles; adaptive execution broadcasts them when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def value_bucket(value: Column) -> Column:
    """Monotone coarse bucket: sign(v) * floor(16 * log2(|v| + 1))."""
    mag = F.floor(F.log2(F.abs(value).cast("double") + F.lit(1.0)) * F.lit(16.0))
    return F.when(value < 0, -mag).otherwise(mag).cast("long")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (group keys may be NULL)."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    places: int = 2,
    value_scale: int = 2,
) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per ``by`` group.

    Returns ``by`` plus one ``decimal(18, places)`` column per name, rounded
    half away from zero.  NULL values are ignored; a group without values gets
    NULLs.  ``value_scale`` is the number of decimal places of ``value``.
    """
    by = list(by)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count(F.lit(1)).alias("__cnt"))
        .withColumn("__bucket", value_bucket(F.col(value)))
    )
    buckets = counts.groupBy(*by, "__bucket").agg(F.sum("__cnt").alias("__bcnt"))
    w_bucket = Window.partitionBy(*by).orderBy("__bucket")
    buckets = (
        buckets.withColumn("__bend", F.sum("__bcnt").over(w_bucket.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("__bstart", F.col("__bend") - F.col("__bcnt"))
        .withColumn("__n", F.sum("__bcnt").over(Window.partitionBy(*by)))
    )
    # Wanted 0-based ranks per group and percentile; each group's first bucket
    # (bstart = 0) carries its size, so no separate pass over the groups.
    prob_rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("pi"), F.lit(str(p)).cast(T.DecimalType(10, 6)).alias("p"))
                for i, p in enumerate(probs)
            ]
        )
    )
    firsts = buckets.where(F.col("__bstart") == 0).select(*by, "__n", prob_rows.alias("__pr"))
    pos = (F.col("__pr.p") * (F.col("__n") - 1).cast(T.DecimalType(20, 0))).cast(T.DecimalType(30, 6))
    targets = firsts.select(
        *by,
        F.col("__pr.pi").alias("__pi"),
        pos.alias("__pos"),
        F.floor(pos).cast("long").alias("__lo"),
        F.ceil(pos).cast("long").alias("__hi"),
    )
    wanted = targets.select("*", F.explode(F.array_distinct(F.array("__lo", "__hi"))).alias("__rank"))
    # Buckets holding a wanted rank.
    hit = null_safe_join(wanted, buckets.select(*by, "__bucket", "__bstart", "__bend"), by).where(
        (F.col("__rank") >= F.col("__bstart")) & (F.col("__rank") < F.col("__bend"))
    )
    hit_keys = hit.select(*by, "__bucket", "__bstart").distinct()
    # Rank the distinct values inside the hit buckets only.
    w_val = Window.partitionBy(*by, "__bucket").orderBy(value)
    sliced = (
        null_safe_join(counts, hit_keys, by + ["__bucket"])
        .withColumn("__vend", F.col("__bstart") + F.sum("__cnt").over(w_val.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("__vstart", F.col("__vend") - F.col("__cnt"))
        .select(*by, "__bucket", "__vstart", "__vend", F.col(value).alias("__v"))
    )
    picked = null_safe_join(hit.drop("__bstart", "__bend"), sliced, by + ["__bucket"]).where(
        (F.col("__rank") >= F.col("__vstart")) & (F.col("__rank") < F.col("__vend"))
    )
    # Interpolate: lo + (hi - lo) * (pos - floor(pos)), in exact decimals.
    ends = picked.groupBy(*by, "__pi", "__pos", "__lo").agg(
        F.max(F.when(F.col("__rank") == F.col("__lo"), F.col("__v"))).alias("__vlo"),
        F.max(F.when(F.col("__rank") == F.col("__hi"), F.col("__v"))).alias("__vhi"),
    )
    exact = T.DecimalType(38, value_scale + 6)
    frac = (F.col("__pos") - F.col("__lo").cast(T.DecimalType(20, 0))).cast(T.DecimalType(10, 6))
    interpolated = F.round(
        F.col("__vlo").cast(exact) + (F.col("__vhi").cast(exact) - F.col("__vlo").cast(exact)) * frac, places
    ).cast(T.DecimalType(18, places))
    result = ends.select(*by, "__pi", interpolated.alias("__pv"))
    return result.groupBy(*by).agg(
        *[F.max(F.when(F.col("__pi") == i, F.col("__pv"))).alias(name) for i, name in enumerate(names)]
    )


def approx_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10000,
) -> DataFrame:
    """Per-group percentiles from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group (relative rank
    error ``1 / accuracy``) and merges summaries across partitions, so memory
    does not grow with group size.  Each result is an actual value of the group.
    """
    approx = F.percentile_approx(F.col(value), list(probs), accuracy)
    out = df.groupBy(*by).agg(F.count(F.col(value)).alias("customer_count"), approx.alias("__q"))
    return out.select(
        *by,
        "customer_count",
        *[F.col("__q")[i].alias(name) for i, name in enumerate(names)],
    )
