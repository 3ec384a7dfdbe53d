"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import checkpoint_dir


def star_links(df: DataFrame, member: str, value: str) -> DataFrame:
    """Links ``low``, ``high`` that join all members with the same ``value``.

    Each member is linked to the smallest one alone, so a value that very many
    share gives one link for each of them and never a pair for every two.
    """
    held = df.where(F.col(value).isNotNull()).select(F.col(member).alias("high"), F.col(value).alias("shared")).distinct()
    smallest = held.groupBy("shared").agg(F.min("high").alias("low"), F.count("*").alias("members"))
    return held.join(smallest.where("members > 1"), "shared").where("low < high").select("low", "high").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """``member`` and ``group``, the smallest member it reaches, for links ``low`` < ``high``.

    The smallest member of a group is its ``group`` and has no row of its own, nor have members without links.
    In each pass the upper, then the lower neighbours of every member move to the smallest of its neighbours.
    Even long chains thus become stars around their smallest member in few passes.  Each pass is written to
    ``spark.checkpoint.dir``, so that neither the plan nor the work after a lost executor grows with the passes.
    """
    checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    state = None
    while True:
        below = links.groupBy(F.col("high").alias("hub")).agg(F.min("low").alias("smallest"))
        # A member without lower neighbours is itself the smallest, and its links stay as they are.
        upper = links.join(below, links["low"] == below["hub"], "left")
        moved = upper.select(F.coalesce("smallest", "low").alias("low"), "high").distinct()
        smallest = moved.groupBy("high").agg(F.min("low").alias("smallest"))
        lower = moved.join(smallest, "high").where("low > smallest").select(F.col("smallest").alias("low"), F.col("low").alias("high"))
        links = lower.union(smallest.select(F.col("smallest").alias("low"), "high")).distinct().checkpoint()
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("member"), F.col("low").alias("group"))
