"""Token ids of whole texts, encoded word by word with a bounded cache."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

CACHED_BYTES = 160_000_000  # of words and their ids, in each Python process
WORD_BYTES = 160  # about what a word and its ids take up
LONGEST_CACHED = 100  # characters; longer words are too rare to keep

# Marks that end words; no special token of a vocabulary ends in one of them.
END_MARKS = ",.;:!?*#$%&"
LONGEST_ENDING = 4  # longer runs of marks are too rare to keep

# Every word of such letters is one word to the tokenizers below, whatever the Unicode version.
LATIN_END = "\u0250"


class _Words(dict):
    """Token ids by word, as little-endian unsigned 32-bit integers.

    Marks that end a word after a letter are looked up apart from it: both kinds
    of tokenizer below split there.  A word of Latin letters goes straight to the
    library's merge model, past its splitting rules.
    """

    def __init__(self, library: Tokenizer, spaced: bool, cached_bytes: int):
        super().__init__()
        self.library, self.model, self.spaced = library, library.model, spaced
        self.marks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.most = cached_bytes // WORD_BYTES // 2
        # Byte-level vocabularies write each byte as a printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [byte for byte in range(256) if byte not in plain]
        self.printable = {byte: 256 + i for i, byte in enumerate(others)}
        self.space = " ".translate(self.printable)

    def whole(self, text: str) -> bytes:
        ids = self.library.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def letters(self, word: str) -> bytes:
        if not self.spaced and (lower := word.lower()) != word:
            return self[lower]
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.printable)
        if self.spaced:
            word = self.space + word
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def ending(self, marks: str) -> bytes:
        found = self.marks.get(marks)
        if found is None:
            found = self.whole(marks)
            if len(marks) <= LONGEST_ENDING:
                self.marks[marks] = found
        return found

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            if word.isalpha() and (word.isascii() or max(word) < LATIN_END and word.lower().isalpha()):
                found = self.letters(word)
            elif (bare := word.rstrip(END_MARKS)) != word and bare[-1:].lower().isalpha():
                found = self[bare] + self.ending(word[len(bare) :])
            else:
                found = self.whole(f" {word}" if self.spaced and word[0] != "\n" else word)
            if len(word) > LONGEST_CACHED:
                return found
        if len(self) >= self.most:
            # Words still in use move over from the older half; the others are dropped with it.
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file, without adding special tokens.

    Most text is words with one space or newline between them.  There, two
    kinds of tokenizer never join characters across the gap, so the ids of a
    text are those of its words in a row: byte-level ones without a normalizer
    (the space belongs to the word after it), and those that split on white
    space and drop it.  Words repeat, so a cache spares most of the work.  Any
    other text or tokenizer goes to the library whole; the ids are the same
    either way.
    """

    def __init__(self, path: str, cached_bytes: int = CACHED_BYTES):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.library = Tokenizer.from_file(path)
        before = settings["pre_tokenizer"] or {}
        steps = before.get("pretokenizers", [before])
        self.spaced = (
            settings["normalizer"] is None
            and len(steps) == 1
            and before.get("type") == "ByteLevel"
            and before["use_regex"]
            and not before["add_prefix_space"]
        )
        self.dropped = steps[0].get("type") == "Split" and steps[0]["behavior"] == "Removed"
        self.words = _Words(self.library, self.spaced, cached_bytes)

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; none for a null or empty text."""
        if not text:
            return b""
        words = text.split()
        regular = words == text.replace("\n", " ").split(" ")
        if regular and self.dropped:
            return b"".join(map(self.words.__getitem__, words))
        if regular and self.spaced:
            first, *rest = text.replace("\n", " \n").split(" ")
            return self.words.whole(first) + b"".join(map(self.words.__getitem__, rest))
        return self.words.whole(text)


@lru_cache(maxsize=2)
def encoder(path: str, cached_bytes: int = CACHED_BYTES) -> TextEncoder:
    """One encoder per file and Python process, so that tasks share its cache."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path, cached_bytes)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
