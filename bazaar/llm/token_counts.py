"""Token counts of whole texts, in bounded memory for huge ones."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from unicodedata import ucd_3_2_0 as settled

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .tokens import encoder

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
WHITE_SPACE = " \t\n\r"


def _ends(library, chunk: str) -> list[int]:
    """Where each token of ``chunk`` ends, in characters."""
    return [end for _, end in library.encode(chunk, add_special_tokens=False).offsets]


def _kind(character: str) -> str:
    """``L`` for a letter, ``N`` for a digit, ``P`` for a mark, ``Z`` for white space, else nothing.

    Characters newer than Unicode 3.2 have no kind, as libraries may disagree on them.
    """
    if character in WHITE_SPACE:
        return "Z"
    return {"L": "L", "N": "N", "P": "P", "S": "P"}.get(settled.category(character)[0], "")


def _is_stable(text: str, at: int, special: list[str]) -> bool:
    """Whether every encoding of ``text`` has a boundary at ``at``, whatever lies around it.

    Byte-level vocabularies split a text into runs of letters, of digits and of marks before they merge
    anything.  A run may begin with a space, and an apostrophe may join the letters after it, so neither of
    these may stand before the boundary.  A special token in the text stays whole.
    """
    if at == len(text):
        return False
    before, after = _kind(text[at - 1]), _kind(text[at])
    if not before or not after or before == after or before == "Z" or text[at - 1] == "'":
        return False
    return not any(text.find(token, max(0, at - len(token) + 1), at + len(token) - 1) >= 0 for token in special)


def _splice(text: str, start: int, left: list[int], right: list[int], begin: int, special: list[str]) -> int | None:
    """The first stable boundary that both encodings share, as a position in ``text``.

    ``left`` and ``right`` hold the token ends of the chunks that begin at ``start`` and ``begin``.
    """
    ends = {begin + end for end in right}
    for end in left[bisect_right(left, begin - start) :]:
        if start + end in ends and _is_stable(text, start + end, special):
            return start + end
    return None


def count_resynchronised(
    library, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS
) -> int:
    """Tokens of ``text``, encoded in chunks that overlap.

    Neighbouring chunks are spliced at a boundary that both have in their
    overlap and that no further context can move.  Where they share none, the
    overlap doubles, if need be until the chunk reaches the end of the text.
    """
    special = [token.content for token in library.get_added_tokens_decoder().values()]
    total, start, size = 0, 0, chunk
    ends = _ends(library, text[:size])
    while start + size < len(text):
        width = overlap
        while True:
            begin = max(start, start + size - width)
            following = _ends(library, text[begin : begin + chunk + width])
            cut = _splice(text, start, ends, following, begin, special)
            if cut is not None:
                break
            if begin == start:  # no stable boundary in the whole chunk
                size, width = size * 2, overlap
                ends = _ends(library, text[start : start + size])
                if start + size >= len(text):
                    return total + len(ends)
            else:
                width *= 2
        total += sum(start + end <= cut for end in ends)
        # What follows the cut becomes the chunk to continue from.
        ends = [begin + end - cut for end in following if begin + end > cut]
        start, size = cut, begin + chunk + width - cut
    return total + len(ends)


def token_count(text: Column | str, tokenizer: str, chunk: int = CHUNK_CHARS) -> Column:
    """The number of tokens of each text; 0 for a null or empty one.

    ``tokenizer`` is the path of a byte-level ``tokenizers`` file.  Begin, end
    and other special tokens are not added; their strings in a text count as
    the library takes them.  Texts of more than ``chunk`` characters are
    encoded in overlapping chunks, so memory grows only with the longest run of
    letters, digits or marks alone.
    """

    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(tokenizer)
        for texts in batches:
            yield pd.Series(
                [
                    count_resynchronised(own.library, text, chunk)
                    if text and len(text) > chunk
                    else len(own.encode(text)) // 4
                    for text in texts
                ],
                dtype="int64",
            )

    return counts(text)
