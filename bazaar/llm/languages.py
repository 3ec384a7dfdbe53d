"""Language identification with a recurrent network over the bytes of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .byte_gru import ByteGru

UNKNOWN = "und"
WINDOW_BYTES = 64  # texts are read in windows of so many bytes, side by side
WINDOWS_AT_ONCE = 2048
DOCS_PER_LANGUAGE = 500  # documents learned from, for each language
WINDOWS_PER_DOC = 8  # windows of each that are learned from
SCORE_STEPS = 1 << 14  # steps from 0 to 1 in which documents are counted by score


def _windows(data: bytes) -> np.ndarray:
    """All of ``data`` in rows of ``WINDOW_BYTES``; the last row is filled up with spaces."""
    data += b" " * (-len(data) % WINDOW_BYTES)
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW_BYTES)


def window_sample(text: str, windows: int = WINDOWS_PER_DOC) -> Column:
    """Up to ``windows`` windows from anywhere in each text, one after the other."""

    @F.pandas_udf("binary")
    def sample(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _some_windows(text, windows))

    return sample(text)


def _some_windows(text: str, windows: int = WINDOWS_PER_DOC) -> bytes:
    rows = _windows(text.encode())
    random = np.random.default_rng(3)
    return rows[random.permutation(len(rows))[:windows]].tobytes()


class LanguageModel:
    """A trained network and the languages it tells apart.

    It learns from the ``window_sample`` of each document and the document's language.
    """

    def __init__(self, samples: list[bytes], languages: list[str]):
        self.languages = sorted(set(languages))
        self.network = ByteGru(max(1, len(self.languages)))
        data, labels = [], []
        for sample, language in zip(samples, languages):
            rows = _windows(sample)
            data.append(rows)
            labels += [self.languages.index(language)] * len(rows)
        if len(self.languages) > 1:
            self.network.train(np.concatenate(data), np.array(labels))

    def pooled(self, texts: list[str]) -> np.ndarray:
        """For each text the mean of the probabilities at all of its positions."""
        rows = [_windows(text.encode()) for text in texts]
        sizes = [len(part) for part in rows]
        total = np.zeros((len(texts), len(self.languages)))
        if not sum(sizes):
            return total
        rows, owners = np.concatenate(rows), np.repeat(np.arange(len(texts)), sizes)
        for at in range(0, len(rows), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            means = self.network.label(rows[part].T).mean(axis=1).T
            np.add.at(total, owners[part], means)
        return total / np.maximum(sizes, 1)[:, None]


def held_out(doc_id: Column | str) -> Column:
    """The fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_languages(
    docs: DataFrame, per_language: int = DOCS_PER_LANGUAGE, windows_per_doc: int = WINDOWS_PER_DOC
) -> LanguageModel:
    """Fit a model on a sample: ``windows_per_doc`` windows of each of ``per_language`` documents of each ``lang``.

    The documents are those with the smallest hashes of their ids, so the
    choice does not depend on how the table is stored.  Held-out documents,
    null languages and texts without letters are never used.  Of rows that share
    an id one is taken.
    """
    usable = docs.where(~held_out("doc_id") & F.col("lang").isNotNull() & has_letters("text"))
    sizes = usable.groupBy("lang").agg(F.approx_count_distinct("doc_id")).collect()
    if not sizes:
        return LanguageModel([], [])
    # Hashes are spread evenly, so a bound on them yields a little over the documents wanted, in one scan.
    bounds = {lang: min(2**63 - 1, 2**64 * 3 * per_language // (2 * max(n, 1)) - 2**63) for lang, n in sizes}
    bound = F.create_map(*(F.lit(x) for pair in bounds.items() for x in pair))[F.col("lang")]
    order = F.xxhash64("doc_id").alias("order")
    rows = usable.select("lang", order, "doc_id", "text").where(F.col("order") <= bound)
    rows = rows.select("lang", "order", "doc_id", window_sample("text", windows_per_doc).alias("sample"))
    found: dict[str, list[bytes]] = {lang: [] for lang in sorted(bounds)}
    for row in sorted(rows.groupBy("lang", "order", "doc_id").agg(F.max("sample")).collect()):
        if len(found[row.lang]) < per_language:
            found[row.lang].append(bytes(row[3]))
    samples = [sample for own in found.values() for sample in own]
    return LanguageModel(samples, [lang for lang, own in found.items() for _ in own])


def has_letters(text: str) -> Column:
    """Whether a text has a letter of any alphabet; not so for a null one."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def language(text: str, model: LanguageModel) -> Column:
    """A struct of ``lang``, one of the learned languages, and ``score``, its probability.

    ``lang`` is ``und`` with score 0 for a null text, one without letters, and
    where nothing was learned.  All bytes of a text count.
    """

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found: list[tuple[str, float]] = []
            for at in range(0, len(texts), 500):
                part = [text or "" for text in texts.iloc[at : at + 500]]
                for own in model.pooled(part):
                    best = int(np.argmax(own)) if len(own) else -1
                    found.append((model.languages[best], own[best]) if len(own) else (UNKNOWN, 0.0))
            yield pd.DataFrame(found, columns=["lang", "score"])

    lettered = F.when(has_letters(text), F.col(text))
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(has_letters(text), predict(lettered)).otherwise(unknown)


def fewest_errors(scores: np.ndarray, right: np.ndarray, counts: np.ndarray | int = 1) -> float:
    """The score below which to reject predictions, so that fewest right ones go and wrong ones stay.

    Each entry stands for ``counts`` predictions.  The result is just above the highest
    score to reject, or 0, which rejects nothing, where no score parts them.
    """
    order = np.argsort(scores)
    gains = np.where(right, -1, 1) * counts
    scores = scores[order]
    gain = np.append(0, np.cumsum(gains[order]))  # by how many lowest scores are rejected
    gain[1:-1][scores[1:] == scores[:-1]] = -1  # ties fall on one side
    best = int(np.argmax(gain))
    return float(np.nextafter(scores[best - 1], 2)) if best else 0.0


def least_score(docs: DataFrame, model: LanguageModel) -> float:
    """The score under which a prediction is more likely wrong than right.

    Set on all held-out documents with a known language, counted by score in ``SCORE_STEPS`` steps.
    """
    usable = docs.where(held_out("doc_id") & F.col("lang").isNotNull() & has_letters("text"))
    scored = usable.select("lang", language("text", model).alias("found"))
    step = (F.ceil(F.col("found.score") * SCORE_STEPS) / SCORE_STEPS).alias("score")
    counted = scored.groupBy(step, (F.col("lang") == F.col("found.lang")).alias("right")).count().collect()
    scores, right, counts = (np.array([row[i] for row in counted], dtype) for i, dtype in enumerate((float, bool, int)))
    return fewest_errors(scores, right, counts)
