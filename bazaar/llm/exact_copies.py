"""Documents with equal texts, found by two passes over a Bloom filter.

The first pass counts how many documents set each bit of the filter.  The second
looks every document up in the bits that were set more than once.  Only documents
that find all of their bits there may have copies, so only those are shuffled to be
grouped; all others pass straight through.
"""

from __future__ import annotations

from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import kept

BITMAP_BITS = 32_768  # the size of the bitmaps that Spark's functions build
BITS_PER_DOC = 16
PROBES = 3  # bits that a document sets, all in one bitmap
BITMAPS_AT_ONCE = 16_384  # bitmaps of 4 KB that are broadcast together


def text_digest(text: Column | str) -> Column:
    """SHA-256 of each text with any run of white space as one space; a null text counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain, 256))


def _probes() -> list[Column]:
    """The positions that a document sets in its bitmap."""
    own = F.xxhash64("digest", F.lit(1))
    return [F.shiftrightunsigned(own, 15 * i).bitwiseAND(F.lit(BITMAP_BITS - 1)) for i in range(PROBES)]


def _is_set(bits: str, position: Column) -> Column:
    byte = F.substring(bits, (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
    return F.getbit(F.conv(F.hex(byte), 16, 10).cast("long"), (position % 8).cast("int")) == 1


def _maybe_repeated(rows: DataFrame, bitmaps: int, at_once: int) -> DataFrame:
    """Adds ``repeated``: false only for documents whose ``digest`` no other one has.

    The filter takes ``BITS_PER_DOC`` bits for each document.  Where it is too large to
    be broadcast whole, its parts are looked up one after the other, each by the
    documents whose bitmap lies in it.
    """
    rows = rows.withColumn("bitmap", F.pmod(F.xxhash64("digest"), F.lit(bitmaps)))
    set_bits = rows.select("bitmap", F.explode(F.array(*_probes())).alias("position"))
    again = set_bits.groupBy("bitmap", "position").count().where("count > 1")
    again = kept(again.groupBy("bitmap").agg(F.bitmap_construct_agg("position").alias("bits")))
    found = F.coalesce(reduce(Column.__and__, (_is_set("bits", at) for at in _probes())), F.lit(False))
    parts = []
    for first in range(0, bitmaps, at_once):
        inside = F.col("bitmap").between(first, first + at_once - 1)
        part = rows.where(inside).join(F.broadcast(again.where(inside)), "bitmap", "left")
        parts.append(part.withColumn("repeated", found).drop("bitmap", "bits"))
    return reduce(DataFrame.unionByName, parts)


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    bits_per_doc: int = BITS_PER_DOC,
    bitmaps_at_once: int = BITMAPS_AT_ONCE,
) -> DataFrame:
    """One row per document: ``id``, ``digest`` of its text, ``keep_id``, ``group_size`` and ``kept``.

    Texts that differ only in white space are equal; a null text equals an empty one.
    Of equal texts the row with the smallest id is ``kept`` and gives the ``keep_id``; null ids
    come last, and of rows that share the smallest id one stays.
    """
    rows = docs.select(F.col(id_column).alias("id"), text_digest(text_column).alias("digest"))
    rows = kept(rows.withColumn("row", F.monotonically_increasing_id()))
    bitmaps = max(1, ceil(rows.count() * bits_per_doc / BITMAP_BITS))
    rows = _maybe_repeated(rows, bitmaps, bitmaps_at_once)
    alone = rows.where("not repeated").select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    rows = rows.where("repeated").select("id", "digest", "row")
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    # Computed apart, so that the join below can divide the rows of a very large group among tasks.
    groups = kept(rows.groupBy("digest").agg(F.min(order).alias("first"), F.count("*").alias("group_size")))
    grouped = rows.join(groups, "digest").select(
        "id", "digest", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept")
    )
    return alone.unionByName(grouped)
