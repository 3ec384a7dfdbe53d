"""Small tables with odd rows for the tests of the corpus operators."""

from __future__ import annotations

# Invented texts: null, empty, blank, repeated, in other alphabets, one word, and one long text.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "Two words",
    "the same line\nthe same line\n\nanother line",
    "the same line\nthe same line\n\nanother line",
    "Größe ÉTÉ été 不 😀 <|endoftext|> 'tis it's",
    "a b\x1cc  d\r\n\te",
    "1234 ### $$$ 56.78",
    " ".join(f"w{i % 97}" for i in range(30_000)),
]
