"""Words of texts and hashes of word sequences, as Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything in ASCII but letters and digits; other characters belong to words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_words(text: Column | str) -> Column:
    """The words of each text with A-Z as a-z; an empty array for a null text."""
    plain = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.array_remove(F.split(plain, BETWEEN_WORDS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that is computed once per row.

    The optimizer copies a plain column's expression to each place that uses
    it, so an array would be built anew for every element looked up in it.  It
    does not copy what an ``explode`` returns.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def word_hashes(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def gram_hashes(hashes: str, width: int) -> Column:
    """A hash of each run of ``width`` words, from the words' own; none if there are too few."""
    starts = F.sequence(F.lit(0), F.size(hashes) - width)
    grams = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(width))))
    return F.when(F.size(hashes) >= width, grams).otherwise(F.array().cast("array<bigint>"))
