"""Pages that are near copies of each other, with Spark expressions alone.

A page is stood for by the smallest hashes of its word shingles.  Two pages share about as many
of these as they share shingles, so they tell how similar the pages are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import kept
from .words import gram_hashes, with_value, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCH_HASHES = 32
BANDS, BAND_HASHES = 6, 3  # pages of the least similarity share a band in 98 of 100 cases


def with_sketch(pages: DataFrame, text_column: str) -> DataFrame:
    """Adds ``sketch``, the smallest shingle hashes of each text; a short text is one shingle.

    Words are what stands between spaces: copies need no finer rule, and this one is quick.
    """
    pages = with_value(pages, "word_hashes", word_hashes(F.split(text_column, " ")))
    pages = with_value(pages, "shingles", gram_hashes("word_hashes", SHINGLE_WORDS))
    smallest = F.slice(F.sort_array(F.array_distinct("shingles")), 1, SKETCH_HASHES)
    whole = F.array(F.xxhash64("word_hashes"))
    sketch = F.when(F.size("shingles") > 0, smallest).otherwise(whole)
    return with_value(pages, "sketch", sketch).drop("word_hashes", "shingles")


def _bands() -> Column:
    """Keys of which two pages share one with a chance that rises steeply with their similarity."""
    least = lambda salt: F.array_min(F.transform("sketch", lambda hash: F.xxhash64(hash, F.lit(salt))))
    return F.array(
        *(F.xxhash64(F.lit(band), *(least(band * BAND_HASHES + i) for i in range(BAND_HASHES))) for band in range(BANDS))
    )


def similarity(a: str, b: str) -> Column:
    """The share of shingles that two pages have in common, as their sketches show it."""
    both = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH_HASHES)
    return F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both)


def page_groups(sketches: DataFrame) -> DataFrame:
    """``page`` and ``root``, equal for near copies, for rows of ``page`` and its ``sketch``.

    Of the pages that share a band each is compared with the smallest one.
    """
    sketches = kept(sketches.groupBy("page").agg(F.first("sketch").alias("sketch")))
    bands = kept(sketches.select("page", F.explode(_bands()).alias("band")))
    firsts = kept(bands.groupBy("band").agg(F.min("page").alias("first"), F.count("*").alias("pages")).where("pages > 1"))
    pairs = bands.join(firsts, "band").where("page <> first").select("page", "first").distinct()
    first = sketches.select(F.col("page").alias("first"), F.col("sketch").alias("first_sketch"))
    near = pairs.join(sketches, "page").join(first, "first").where(similarity("sketch", "first_sketch") >= SIMILARITY)
    roots = connected_components(near.select(F.col("page").alias("a"), F.col("first").alias("b")))
    return sketches.join(roots, F.col("page") == F.col("node"), "left").select("page", F.coalesce("root", "page").alias("root"))
