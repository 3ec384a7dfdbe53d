"""Benchmark passages in documents, found by winnowed word fingerprints.

A run of words is stood for by the hashes of its short grams.  Of every few
neighbouring grams only the smallest hash is kept, on both sides.  Any passage
of ``SPAN_WORDS`` words that a document shares with an item then has a kept hash
in common, at the same place in the passage, and from there the match is
extended word by word.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import kept
from .words import gram_hashes, lower_words, with_value, word_hashes

SPAN_WORDS = 13
GRAM_WORDS = 5
BROADCAST_HASHES = 4_000_000  # fingerprints of items, 8 bytes each


def _anchors(texts: DataFrame, gram: int, span: int) -> DataFrame:
    """Adds a row for each kept gram: ``at``, its first word, and ``hash``.

    ``texts`` has the column ``words``.  Of each ``span - gram + 1`` neighbouring
    grams the first one with the smallest hash is kept.
    """
    width = span - gram + 1
    texts = with_value(texts.where(F.size("words") >= span), "word_hashes", word_hashes("words"))
    texts = with_value(texts, "grams", gram_hashes("word_hashes", gram)).drop("word_hashes")
    starts = F.explode(F.sequence(F.lit(0), F.size("grams") - width))
    rows = texts.select("*", starts.alias("window"))
    near = F.slice("grams", F.col("window") + 1, F.lit(width))
    rows = with_value(rows, "hash", F.array_min(near))
    # The next window mostly keeps the same gram, which then counts once: the smallest
    # hash can only change when a gram as small comes in or goes out.
    came, went = F.get("grams", F.col("window") + width - 1), F.get("grams", F.col("window") - 1)
    rows = rows.where((F.col("window") == 0) | (came <= F.col("hash")) | (went <= F.col("hash")))
    at = F.col("window") + F.array_position(near, F.col("hash")) - 1
    return rows.withColumn("at", at.cast("int")).drop("window", "grams")


def _same_words(ours: str, theirs: str) -> Column:
    """How many words two arrays have in common from their start."""
    same = F.zip_with(ours, theirs, lambda a, b: F.coalesce(a == b, F.lit(False)))
    differs = F.array_position(same, F.lit(False))
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1).cast("int")


def _words_before(at: Column, most: int) -> Column:
    """Up to ``most`` words before position ``at``, the nearest first."""
    return F.reverse(F.slice("words", F.greatest(at - most, F.lit(0)) + 1, F.least(at, F.lit(most))))


def _matches(docs: DataFrame, items: DataFrame, gram: int, span: int) -> DataFrame:
    """``id``, ``item``, and ``hit``: the document's words from ``start`` to before ``end`` match."""
    around = span - gram

    def anchored(*names: str) -> list[Column]:
        words = F.slice("words", F.col("at") + 1, gram)
        after = F.slice("words", F.col("at") + gram + 1, around)
        values = words, _words_before(F.col("at"), around), after
        return [F.col("hash"), *(value.alias(name) for value, name in zip(values, names))]

    own = kept(_anchors(items, gram, span).select("item", *anchored("gram", "left", "right")))
    hashes = kept(own.select("hash").distinct())
    side = F.broadcast(hashes) if hashes.count() <= BROADCAST_HASHES else hashes
    # Most fingerprints of documents are in no item; the few others take the words around them along.
    rows = _anchors(docs, gram, span).join(side, "hash", "left_semi")
    rows = rows.select("id", "at", *anchored("own_gram", "before", "after")).join(own, "hash")
    rows = rows.where(F.col("own_gram") == F.col("gram"))
    start = F.col("at") - _same_words("before", "left")
    end = F.col("at") + gram + _same_words("after", "right")
    rows = with_value(rows, "hit", F.struct(start.alias("start"), end.alias("end")))
    return rows.where(F.col("hit.end") - F.col("hit.start") >= span).select("id", "item", "hit")


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """For each document its ``id``, ``text_key``, ``n_words``, ``n_hit`` and the sorted ``items`` found in it.

    A word is hit when it lies in 13 words that also follow each other in an
    item, or in the whole of a shorter item.  Words are runs of letters and
    digits, A-Z as a-z.  Null texts and texts without words have none and match
    nothing.  An item with a null id hits words but is not listed.  Ids may
    repeat or be null: each row of ``docs`` gives one of the result.
    """
    # What is found depends on the text alone, so rows with the same id and text share their matches.
    key = F.struct(F.col(id_column).alias("id"), text_key(text_column).alias("text_key"))
    docs = with_value(docs.select(F.col(text_column).alias("text"), key.alias("key")), "id", F.col("key"))
    docs = with_value(docs, "words", lower_words("text")).drop("text", "key")
    items = items.select(F.col(item_column).cast("string").alias("item"), lower_words(text_column).alias("words"))
    items = kept(items.where(F.size("words") > 0).distinct())
    size = F.least(F.size("words"), F.lit(SPAN_WORDS))
    spans = [row[0] for row in items.select(size).distinct().collect()]  # 13 values at most
    rows = docs.select("id", F.size("words").cast("long").alias("n_words"), F.lit(1).alias("copies"), *_no_match())
    for span in sorted(spans):
        # Items of fewer words than a span match as a whole, so each of their lengths is a span.
        part = items.where(size == span)
        matches = _matches(docs, part, GRAM_WORDS if span == SPAN_WORDS else span, span)
        rows = rows.unionByName(
            matches.select("id", F.lit(0).cast("long").alias("n_words"), F.lit(0).alias("copies"), "item", "hit")
        )
    covered = F.aggregate(
        F.array_sort(F.collect_set("hit")),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("upto")),
        lambda done, hit: F.struct(
            (done.words + F.greatest(hit.end - F.greatest(hit.start, done.upto), F.lit(0))).alias("words"),
            F.greatest(done.upto, hit.end).alias("upto"),
        ),
        lambda done: done.words.cast("long"),
    )
    found = rows.groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        covered.alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"),
        F.sum("copies").alias("copies"),
    )
    found = found.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    return found.select("id.id", "id.text_key", "n_words", "n_hit", "items")


def text_key(text: Column | str) -> Column:
    """What ``benchmark_overlap`` tells texts apart by."""
    return F.md5(F.coalesce(text, F.lit("")))


def _no_match() -> list[Column]:
    return [
        F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("struct<start: int, end: int>").alias("hit"),
    ]


def is_contaminated() -> Column:
    """At least a twentieth of the document's words are hit."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
