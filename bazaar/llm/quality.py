"""Document quality: fixed rules, then an isolation forest over the rules' statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .isolation import IsolationForest, best_threshold

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["marks", "capitals", "distinct_words"]
LABELLED_ROWS = 20_000  # labelled documents that the forest and its threshold are fitted on

WHITE_SPACE = b" \t\n\r\v\f"
SYMBOLS = b"#*$%&|<>"
MARKS = b".,;:!?"
REPEAT_WORDS = 3


def repeated_words(words: list[bytes], width: int = REPEAT_WORDS) -> int:
    """Words inside windows of ``width`` words that occur twice or more in the text."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words])
    windows = ids[: len(ids) - width + 1]
    for i in range(1, width):  # renumbered each time, so that the products stay small
        windows = windows * len(numbers) + ids[i : len(ids) - width + 1 + i]
        _, windows, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.zeros(len(ids) + 1, dtype=np.int64)
    at = np.flatnonzero(counts[windows] > 1)
    starts[at] += 1
    starts[at + width] -= 1
    return int((np.cumsum(starts) > 0).sum())


def statistics_of(text: str | None) -> list[int]:
    """``STATISTICS`` and ``FEATURES`` of a text; all 0 for a null one."""
    data = (text or "").encode()
    words = data.split()  # bytes split at ASCII white space only
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    seen, repeats = set(), 0
    for line in filter(bytes.strip, data.split(b"\n")):
        repeats += line in seen
        seen.add(line)
    code_points = len(data) - bytes_of[0x80:0xC0].sum()
    return [
        len(words),
        int(code_points - bytes_of[list(WHITE_SPACE)].sum()),
        int(bytes_of[list(SYMBOLS)].sum()),
        repeats,
        repeated_words(words),
        int(bytes_of[list(MARKS)].sum()),
        int(bytes_of[ord("A") : ord("Z") + 1].sum()),
        len(set(words)),
    ]


def _rates(table: np.ndarray) -> np.ndarray:
    """The statistics as rates, which don't grow with the text; the fixed rules cover repetition."""
    words, chars, symbols, _, _, marks, capitals, distinct = table.astype(float).T
    words, chars = np.maximum(words, 1), np.maximum(chars, 1)
    # Distinct words thin out as a text grows; this exponent evens that out.
    rates = [chars / words, symbols / words, marks / words, capitals / chars, distinct / words**0.9]
    return np.stack(rates, axis=1)


def text_statistics(text: Column | str, forest: IsolationForest | None = None) -> Column:
    """A struct of ``STATISTICS``, ``FEATURES`` and, with a forest, the text's anomaly ``score``."""
    names = [*STATISTICS, *FEATURES]
    kinds = ", ".join(f"{name} long" for name in names) + ", score double"

    @F.pandas_udf(kinds)
    def statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            table = np.array([statistics_of(text) for text in texts]).reshape(-1, len(names))
            found = pd.DataFrame(table, columns=names)
            yield found.assign(score=forest.scores(_rates(table)) if forest else np.nan)

    return statistics(text)


def base_failed(statistics: str) -> Column:
    """Texts of under 50 words, or with over half of their words in repeated passages."""
    return F.expr(
        f"{statistics}.n_words < 50 or 100 * {statistics}.n_repeat_words > 50 * {statistics}.n_words"
    )


def fit(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> tuple[IsolationForest, float]:
    """A forest over labelled documents and the score above which one is an anomaly.

    Takes at most ``rows`` rows of ``labels`` (``doc_id``, ``quality`` 0 or 1),
    spread evenly over the ids.  Documents that fail the fixed rules are left
    out, as the forest has no say on them.
    """
    chosen = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    table = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most ``rows`` rows of two numbers
        .select("doc_id", "quality", text_statistics("text").alias("own"))
        .where(~base_failed("own"))
        .select("doc_id", "quality", "own.*")
        .toPandas()
        .sort_values(["doc_id", "quality"])
    )
    rates = _rates(table[[*STATISTICS, *FEATURES]].to_numpy())
    forest = IsolationForest(rates)
    return forest, best_threshold(forest.scores(rates), table["quality"].to_numpy() == 0)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rule statistics of every document, ``base_failed``, its anomaly ``score`` and ``kept``.

    A document is kept if it passes the fixed rules and its score stays within
    the threshold that suits the labelled documents best.  A null text has no
    words and so fails.  Without labels of both kinds only the rules decide.
    """
    forest, threshold = fit(docs, labels)
    found = docs.select("doc_id", text_statistics("text", forest).alias("own"))
    return found.select(
        "doc_id",
        *(F.col(f"own.{name}") for name in STATISTICS),
        base_failed("own").alias("base_failed"),
        (~base_failed("own") & (F.col("own.score") <= threshold)).alias("kept"),
        "own.score",
    )
