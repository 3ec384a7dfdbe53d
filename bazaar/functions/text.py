"""Text cleaning expressions.  All are built-in Spark expressions, so they run
inside the JVM next to the scan and never ship rows to Python."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word starts at the beginning of the text or right after white space or
# ASCII punctuation other than the apostrophe ("o'dowd" stays one word).
_WORD_START = r"(?<=[\s\p{Punct}&&[^']])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters only; tabs are kept."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Lower-case, then upper-case the first letter of every word.

    Words break at white space and punctuation other than the apostrophe, so
    ``marie-claire`` becomes ``Marie-Claire`` and ``o'dowd`` becomes ``O'dowd``.
    Spark's ``initcap`` only breaks at spaces, hence the split and rejoin.
    """
    pieces = F.split(F.lower(_col(c)), _WORD_START)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.array_join(capitalised, "")


def digits_only(c: Column | str) -> Column:
    """Every character other than 0-9 removed; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def snake_label(c: Column | str) -> Column:
    """Each space replaced by an underscore, then lower case (no trimming)."""
    return F.lower(F.replace(_col(c), F.lit(" "), F.lit("_")))


def clean_label(c: Column | str) -> Column:
    """Trimmed and lower-cased free-text code such as a status or a type."""
    return F.lower(F.trim(_col(c)))


def whole_word_pattern(word: str) -> str:
    """Case-insensitive regex for ``word`` not touching a letter, digit or ``_``."""
    return rf"(?i)(?<![\p{{L}}\p{{Nd}}_]){word}(?![\p{{L}}\p{{Nd}}_])"


def matched_words(texts: Sequence[Column], words: Sequence[str]) -> Column:
    """Sorted, comma-joined distinct ``words`` found as whole words in any of
    ``texts``; NULL when none matches."""
    hits = []
    for word in sorted(set(w.lower() for w in words)):
        pattern = whole_word_pattern(word)
        found = F.lit(False)
        for text in texts:
            found = found | F.coalesce(text.rlike(pattern), F.lit(False))
        hits.append(F.when(found, F.lit(word)))
    joined = F.array_join(F.array_compact(F.array(*hits)), ",")
    return F.when(joined != "", joined)
