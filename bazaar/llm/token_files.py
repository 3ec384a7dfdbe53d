"""Token files: the ids of whole documents in id order, entropy-coded in independent blocks.

A token file is a folder with two tables.  ``frequencies`` has a row for each
token id in use; all blocks share it.  ``blocks`` has a row for each block:
the documents it holds, how many ids each has, and the coded ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .entropy_coding import TokenCoder, scaled_frequencies
from .storage import delete, new_path
from .tokens import encoder

BLOCK_TOKENS = 1 << 18
BLOCKS = "task long, start long, ids array<long>, lengths array<long>, payload binary"


def _tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``id`` and ``tokens``, in as few bytes an id as the vocabulary allows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        kind = _id_kind(own.library.get_vocab_size())
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                tokens = [
                    np.frombuffer(own.encode(text.as_py()) + end, "<u4").astype(kind).tobytes()
                    for text in part[1]
                ]
                yield pa.RecordBatch.from_arrays(
                    [part[0], pa.array(tokens, pa.binary())], ["id", "tokens"]
                )

    return docs.mapInArrow(encode, "id long, tokens binary")


def _id_kind(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _token_counts(tokens: DataFrame, kind: str) -> np.ndarray:
    """How often each id occurs; the vocabulary bounds the table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch[0]:
                found = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                found[: len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    parts = tokens.select("tokens").mapInArrow(count, "id long, n long")
    rows = parts.groupBy("id").agg(F.sum("n")).collect()
    counts = np.zeros(max((row[0] for row in rows), default=-1) + 1, dtype=np.int64)
    for token, n in rows:
        counts[token] = n
    return counts


def write_token_file(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write the ids of every text to a new token file at ``path``, in ascending id order.

    Each document's ids end in ``end_id``, so a null or empty text has that
    one.  Documents never share an id sequence with others, but a block holds
    many; a document longer than a block makes one of its own.
    """
    spark = docs.sparkSession
    scratch = new_path(spark, "token-ids")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), text_column)
    _tokenized(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(scratch)
    tokens = spark.read.parquet(scratch)
    kind = _id_kind(encoder(tokenizer).library.get_vocab_size())
    frequencies = scaled_frequencies(_token_counts(tokens, kind))
    table = [(int(i), int(frequencies[i])) for i in np.flatnonzero(frequencies)]
    spark.createDataFrame(table, "id int, frequency int").coalesce(1).write.parquet(
        f"{path}/frequencies"
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task, start = TokenCoder(frequencies), TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        parts: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            lengths = [len(part) for part in parts]
            row = [task, start, keys, lengths, coder.encode(np.concatenate(parts))]
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            names = ["task", "start", "ids", "lengths", "payload"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

        for batch in batches:
            for key, ids in zip(batch[0].to_pylist(), batch[1]):
                keys.append(key)
                parts.append(np.frombuffer(ids.as_py(), kind))
                held += len(parts[-1])
                if held >= BLOCK_TOKENS:
                    yield block()
                    start, held, keys, parts = start + held, 0, [], []
        if keys:
            yield block()

    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")
    delete(spark, scratch)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` (the ids of all documents before it) and ``tokens`` of each document.

    ``tokens`` holds little-endian unsigned 32-bit ids.
    """
    rows = spark.read.parquet(f"{path}/frequencies").collect()  # bounded by the vocabulary
    frequencies = np.zeros(max((row.id for row in rows), default=-1) + 1, dtype=np.int64)
    for row in rows:
        frequencies[row.id] = row.frequency

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = TokenCoder(frequencies)
        for batch in batches:
            for task, start, keys, lengths, payload in zip(*batch.columns):
                ids = coder.decode(payload.as_py()).astype("<u4")
                ends = np.cumsum(lengths.as_py())
                if len(ids) != ends[-1]:
                    raise ValueError("a token block does not hold the ids of its documents")
                starts = ends - lengths.as_py()
                tokens = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                columns = [
                    keys.values,
                    pa.array(starts + start.as_py()),
                    pa.array(tokens, pa.binary()),
                    pa.array([task.as_py()] * len(ends)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "start", "tokens", "task"])

    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select(
        "task", F.expr("aggregate(lengths, 0L, (total, length) -> total + length)").alias("n")
    )
    before, first = 0, []
    for task, n in sorted(map(tuple, sizes.groupBy("task").agg(F.sum("n")).collect())):
        first.append((task, before))
        before += n
    offsets = spark.createDataFrame(first, "task long, first long")
    docs = blocks.mapInArrow(documents, "id long, start long, tokens binary, task long")
    return docs.join(F.broadcast(offsets), "task").select(
        "id", (F.col("first") + F.col("start")).alias("start"), "tokens"
    )
