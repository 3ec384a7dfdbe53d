"""Training sequences of power-of-two lengths that never cross documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import kept, stored
from .tokens import CACHED_BYTES, encoder

SMALL_CACHE = 48_000_000  # bytes of encoded words, for processes that hold models of other stages too
BATCH_BYTES = 1_000_000  # of token ids that are handed on together
PIECES = "id long, start long, length long, tokens binary, doc_tokens long, task long, place long"


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two that sum to ``n``, largest first, none above ``longest``.

    ``longest`` is a power of two itself.
    """
    rest = n % longest
    return [longest] * (n // longest) + [
        1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1
    ]


def split_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    longest: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
    cached_bytes: int = CACHED_BYTES,
) -> DataFrame:
    """Cut the tokens of each document into pieces of power-of-two length.

    Each document's ids end in ``end_id``, also those of a null or empty text,
    so every row yields a piece.  Columns: ``id``, ``start`` (the document's
    ids before the piece), ``length``, ``tokens`` (little-endian unsigned
    32-bit ids), ``doc_tokens``, and ``task`` and ``place``, which number the
    pieces of one length within the task that made them.
    """
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task, places = encoder(tokenizer, cached_bytes), TaskContext.get().partitionId(), {}
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for key, text in zip(*batch.columns):
                key, ids = key.as_py(), own.encode(text.as_py()) + end
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, longest):
                    place = places[length] = places.get(length, -1) + 1
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((key, start, length, piece, total, task, place))
                    start, size = start + length, size + len(piece)
                    if size >= BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        yield _batch(rows)

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(pieces, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = ["id", "start", "length", "tokens", "doc_tokens", "task", "place"]
    columns = list(zip(*rows)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def number_sequences(pieces: DataFrame, longest: int = 1024) -> DataFrame:
    """Give each piece its ``sequence_id``: those of one length are in a row, shortest first.

    ``pieces`` must be stored, as ``task`` and ``place`` have to stay what they
    are while they are counted and numbered.  Each task has one row of counts, by
    length, so adding them up and sending them out is small work at any size.
    """
    lengths = [1 << bit for bit in range(longest.bit_length())]
    counts = pieces.groupBy("task").agg(*(F.count_if(F.col("length") == n).alias(f"n{n}") for n in lengths))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    every = earlier.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts, shorter = [], F.lit(0)
    for n in lengths:
        firsts.append(shorter + F.coalesce(F.sum(f"n{n}").over(earlier), F.lit(0)))
        shorter = shorter + F.sum(f"n{n}").over(every)
    counts = counts.select("task", F.array(*firsts).alias("firsts"))
    first = F.get("firsts", F.log2("length").cast("int"))
    numbered = pieces.join(F.broadcast(counts), "task").withColumn("sequence_id", first + F.col("place"))
    return numbered.drop("firsts", "task", "place")


def _with_digests(pieces: DataFrame, longest: int, *more: str) -> DataFrame:
    """The numbered pieces by name, with the columns ``more`` at the end."""
    return number_sequences(pieces, longest).select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        *more,
    )


def sequence_digests(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 1024) -> DataFrame:
    """Where each piece lies and the checksum of its ids, without the ids themselves."""
    crc32 = F.crc32("tokens").alias("ids_crc32")
    pieces = split_documents(docs, tokenizer, end_id, longest)
    return _with_digests(kept(pieces.select("id", "start", "length", crc32, "doc_tokens", "task", "place")), longest)


def training_sequences(docs: DataFrame, tokenizer: str, end_id: int, longest: int = 1024) -> DataFrame:
    """The columns of ``sequence_digests`` and ``tokens``, each piece's ids as little-endian unsigned 32-bit numbers."""
    pieces = split_documents(docs, tokenizer, end_id, longest, cached_bytes=SMALL_CACHE)
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens"))
    return _with_digests(stored(pieces, "sequences"), longest, "tokens")
