"""The best documents for each of a set of queries, by the words they share.

A word's impact on a document's score grows with its occurrences and shrinks with the
document's length.  A document's impacts are hashed into a sketch of fixed size that keeps the
largest of those that meet in one place, so a query's words looked up there score the document
too high, never too low.  Documents are then scored exactly from the highest such bound down, until
the bound falls below the scores already found.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from heapq import heappush, heappushpop
from math import ceil, floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import kept
from .words import lower_words

SKETCH_SIZE = 8192
QUERIES, QUERY_WORDS = 1000, 200_000  # about as many are answered in one reading of the documents
BATCH_DOCS, BATCH_BYTES = 256, 8_000_000  # documents sketched together
TASKS_AT_ONCE = 1000  # whose best documents are compared in one task

FOUND = "query long, score long, id long, row long"
NO_ID = 1 << 63  # after all ids

_PLAIN = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z as a-z; as ``words.lower_words``."""
    return text.translate(_PLAIN).split() if text else []


def weight(docs: int, docs_with_word: int) -> int:
    """How much a word counts, by how rare it is."""
    return floor(1000 * log((2 * docs + 2) / (2 * docs_with_word + 1)))


def impact(count, length):
    """How much ``count`` occurrences of a word add in a document of relative ``length``; at most a million."""
    return 1_000_000_000 * count // (1000 * count + 20 * length)


def relative_length(n_words: int, docs: int, all_words: int) -> int:
    """100 for a document of average length; only half of the difference to it counts."""
    return 100 - 50 + 50 * n_words * docs // all_words


def _statistics(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes | None, tuple[int, int]]:
    """For each word of ``vocabulary`` the number of documents that hold it.

    Under None are the number of documents with any word and that of all their words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_words = Counter(), 0, 0
        for batch in batches:
            for text in batch[0]:
                words = words_of(text.as_py())
                n_docs, n_words = n_docs + bool(words), n_words + len(words)
                held.update(vocabulary.intersection(words))
        columns = [None, *held], [n_docs, *held.values()], [n_words, *[0] * len(held)]
        kinds = pa.binary(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["word", "docs", "words"])

    parts = docs.select("text").mapInArrow(count, "word binary, docs long, words long")
    found = parts.groupBy("word").agg(F.sum("docs"), F.sum("words")).collect()
    return {word and bytes(word): (docs, words) for word, docs, words in found}


class Searcher:
    """Keeps the ``most`` best of the documents it is shown for each query, given the weights of the query's words."""

    def __init__(self, queries: dict[int, dict[bytes, int]], docs: int, all_words: int, most: int):
        self.queries, self.docs, self.all_words, self.most = queries, docs, all_words, most
        self.best: dict[int, list[tuple[int, int, int]]] = {query: [] for query in queries}
        # A row for each place of the sketch: looking all queries up is a matrix product.
        self.lookup = np.zeros((SKETCH_SIZE, len(queries)))
        for column, weights in enumerate(queries.values()):
            for word, own in weights.items():
                self.lookup[crc32(word) % SKETCH_SIZE, column] += own

    def sketches(self, counts: list[Counter], lengths: list[int]) -> np.ndarray:
        """For each document the largest impact in every place that its words are hashed to."""
        sizes = [len(own) for own in counts]
        total = sum(sizes)
        places = np.fromiter((crc32(word) for own in counts for word in own), np.int64, total) % SKETCH_SIZE
        places += np.repeat(np.arange(len(counts)) * SKETCH_SIZE, sizes)
        occurrences = np.fromiter((count for own in counts for count in own.values()), np.int64, total)
        flat = np.zeros(len(counts) * SKETCH_SIZE)
        np.maximum.at(flat, places, impact(occurrences, np.repeat(np.array(lengths, np.int64), sizes)).astype(float))
        return flat.reshape(-1, SKETCH_SIZE)

    def show(self, docs: list[tuple[int, int, list[bytes]]]) -> None:
        """Search documents given by id, row and words, none of them without words."""
        counts = [Counter(words) for _, _, words in docs]
        lengths = [relative_length(len(words), self.docs, self.all_words) for _, _, words in docs]
        # Whole numbers far below 2**53, so the products are exact.
        bounds = self.sketches(counts, lengths) @ self.lookup
        for (query, weights), bound in zip(self.queries.items(), bounds.T):
            best = self.best[query]
            least = best[0][0] if len(best) == self.most else 1
            promising = np.flatnonzero(bound >= least)
            for at in promising[np.argsort(-bound[promising])].tolist():
                if len(best) == self.most and bound[at] < best[0][0]:
                    break
                own, length = counts[at], lengths[at]
                score = sum(w * impact(own[word], length) for word, w in weights.items() if word in own)
                if score:
                    key, row, _ = docs[at]
                    entry = (score, -key, -row)  # of equal scores the smallest id is best
                    heappush(best, entry) if len(best) < self.most else heappushpop(best, entry)

    def found(self) -> pa.RecordBatch:
        rows = [(q, score, None if key == -NO_ID else -key, -row) for q, own in self.best.items() for score, key, row in own]
        columns = list(zip(*rows)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "score", "id", "row"])


def _search(docs: DataFrame, queries: dict[int, dict[bytes, int]], n_docs: int, n_words: int, most: int) -> DataFrame:
    """The best documents of each task for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, size = Searcher(queries, n_docs, n_words, most), [], 0
        for batch in batches:
            for text, key, row in zip(*batch.columns):
                text = text.as_py()
                if words := words_of(text):
                    key = key.as_py()
                    held.append((NO_ID if key is None else key, row.as_py(), words))
                    size += len(text)
                if len(held) == BATCH_DOCS or size > BATCH_BYTES:
                    own.show(held)
                    held, size = [], 0
        if held:
            own.show(held)
        yield own.found()

    return docs.mapInArrow(search, FOUND)


def _best(rows: DataFrame, most: int, *group: str) -> DataFrame:
    order = F.col("score").desc(), F.col("id").asc_nulls_last(), "row"
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= most)


def best_documents(
    docs: DataFrame,
    queries: DataFrame,
    most: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    query_id_column: str = "item_id",
    query_column: str = "text",
) -> DataFrame:
    """For each query the ``most`` documents with the highest scores: ``query_id``, ``rank``, ``id``, ``score``.

    Each row of ``queries`` is a query of its own.  Documents that share no word with it are left out; of
    equal scores the smallest id comes first, null ids last.  The documents are read twice for
    each block of some ``QUERIES`` queries or ``QUERY_WORDS`` words of queries.
    """
    words = F.array_distinct(lower_words(query_column))
    queries = queries.select(F.col(query_id_column).alias("query_id"), words.alias("words"))
    queries = kept(queries.withColumn("query", F.monotonically_increasing_id()))
    text, key = F.col(text_column).cast("binary").alias("text"), F.col(id_column).cast("long").alias("id")
    docs = docs.select(text, key, F.monotonically_increasing_id().alias("row"))
    n_queries, n_words = queries.agg(F.count("*"), F.sum(F.size("words"))).first()
    blocks = ceil(max(n_queries / QUERIES, (n_words or 0) / QUERY_WORDS))
    found = docs.sparkSession.createDataFrame([], FOUND).withColumn("rank", F.lit(0))
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "words").collect()
        terms = {query: [word.encode() for word in words] for query, words in own}
        held = _statistics(docs, {word for words in terms.values() for word in words})
        n_docs, n_words = held.get(None, (0, 0))
        weights = {q: {word: weight(n_docs, held[word][0]) for word in words if word in held} for q, words in terms.items()}
        rows = _search(docs, weights, n_docs, n_words, most)
        rows = rows.withColumn("part", F.expr(f"spark_partition_id() div {TASKS_AT_ONCE}"))
        found = found.unionByName(_best(_best(rows, most, "query", "part").drop("part"), most, "query"))
    return found.join(queries, "query").select("query_id", "rank", "id", "score")
