"""Lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .near_pages import page_groups, with_sketch
from .storage import kept
from .words import with_value

MAX_RATIO = 0.05
MIN_PAGES = 3  # two pages may share a quotation
BROADCAST_LINES = 1_000_000  # line hashes, 8 bytes each


def boilerplate_lines(
    pages: DataFrame,
    site_column: str = "source",
    text_column: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """For each ``site`` the hashes of the ``lines`` on more than ``max_ratio`` of its pages.

    Near copies of a page count as one page, as copies don't make its lines
    boilerplate, and so do repeats of a line within a page.  A line must
    be on ``min_pages`` pages at least, without which every line of a tiny site
    would be frequent.  Blank lines, null texts and null sites are left out.
    A site's list stays short: it has at most ``1 / max_ratio`` times the lines
    of its average page.
    """
    lines = F.transform(F.split(text_column, "\n"), lambda line: F.trim(line))
    lines = F.transform(F.filter(lines, lambda line: line != ""), lambda line: F.xxhash64(line))
    pages = pages.where(F.col(site_column).isNotNull() & F.col(text_column).isNotNull())
    # A null line stands for the page itself, so one count serves both.
    lines = F.concat(F.array(F.lit(None).cast("long")), lines)
    rows = pages.select(F.col(site_column).alias("site"), lines.alias("lines"), F.col(text_column).alias("text"))
    # Computed once for each page, not for each line; only the page's own row keeps its sketch.
    rows = with_value(with_sketch(rows, "text").drop("text"), "page", F.xxhash64("sketch"))
    rows = rows.select("site", "page", "sketch", F.explode("lines").alias("line"))
    rows = kept(rows.withColumn("sketch", F.when(F.col("line").isNull(), F.col("sketch"))).distinct())
    groups = page_groups(rows.where("line is null").select("page", "sketch"))
    rows = rows.join(groups, "page").select("site", "root", "line").distinct()
    counts = rows.groupBy("site", "line").agg(F.count("*").alias("pages"))
    counts = kept(counts.where((F.col("pages") >= min_pages) | F.col("line").isNull()))
    totals = counts.where("line is null").select("site", F.col("pages").alias("all_pages"))
    frequent = counts.where("line is not null").join(totals, "site")
    frequent = frequent.where(F.col("pages") > max_ratio * F.col("all_pages"))
    return frequent.groupBy("site").agg(F.collect_set("line").alias("lines"))


def without_boilerplate(
    pages: DataFrame,
    site_column: str = "source",
    text_column: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """``pages`` with the boilerplate lines of each site cut from its texts.

    All rows and columns stay; a text may end up empty.  Texts without such
    lines, null texts and pages of a null site are returned as they are.
    """
    frequent = kept(boilerplate_lines(pages, site_column, text_column, max_ratio, min_pages))
    size = frequent.agg(F.sum(F.size("lines"))).first()[0] or 0
    side = F.broadcast(frequent) if size <= BROADCAST_LINES else frequent
    text, cut = pages[text_column], frequent["lines"]
    rest = F.filter(
        F.split(text, "\n"), lambda line: ~F.array_contains(cut, F.xxhash64(F.trim(line)))
    )
    cleaned = F.when(cut.isNull(), text).otherwise(F.array_join(rest, "\n")).alias(text_column)
    return pages.join(side, pages[site_column] == frequent["site"], "left").select(
        *(cleaned if name == text_column else pages[name] for name in pages.columns)
    )
