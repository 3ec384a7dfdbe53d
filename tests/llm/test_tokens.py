"""Token ids, counts, packing and token files against the tokenizer library itself."""

import random
import zlib

import numpy as np
import pytest
from odd_rows import ODD_TEXTS

from bazaar.llm.entropy_coding import TokenCoder, scaled_frequencies
from bazaar.llm.packing import binary_lengths
from bazaar.llm.token_counts import count_resynchronised
from bazaar.llm.tokens import encoder, tokenizer_path

BYTES, WORDS = (tokenizer_path(name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
PARTS = ["a", "The", "É", "é", "'s", " ", " ", " ", "\n", "\t", ",", ".", "!", "&&", ";", "12", "<|endoftext|>", "İ", "ǀ", "ǅ", "\xa0", "́"]


def library_ids(path, text):
    return encoder(path).library.encode(text or "", add_special_tokens=False).ids


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_cached_ids_equal_the_library(path):
    pick = random.Random(1)
    texts = [*ODD_TEXTS, *("".join(pick.choices(PARTS, k=pick.randint(1, 9))) for _ in range(5000))]
    for text in texts:
        assert encoder(path).encode(text) == np.array(library_ids(path, text), "<u4").tobytes(), text


def test_overlapping_chunks_count_like_one():
    pick = random.Random(2)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 150))) for _ in range(500)] + ["x" * 300]
    for text in texts:
        found = count_resynchronised(encoder(BYTES).library, text, pick.choice([8, 30]), pick.choice([2, 9]))
        assert found == len(library_ids(BYTES, text)), text


def test_texts_without_spaces_are_spliced_in_bounded_chunks():
    pick = random.Random(3)
    parts = ["日本", "語", "の", "。", "、", "「", "」", "'s", "'", "ab", "12", "١", "<|endoftext|>", "\n", "é", "́", "ǅ", "!", "한글"]
    library = encoder(BYTES).library
    for _ in range(1500):
        text = "".join(pick.choices(parts, k=pick.randint(0, 90)))
        found = count_resynchronised(library, text, pick.choice([8, 30]), pick.choice([2, 9]))
        assert found == len(library_ids(BYTES, text)), text

    class Recorder:
        longest = 0

        def encode(self, text, **options):
            self.longest = max(self.longest, len(text))
            return library.encode(text, **options)

        def get_added_tokens_decoder(self):
            return library.get_added_tokens_decoder()

    recorder, text = Recorder(), "日本語の文、次の文。" * 3000
    assert count_resynchronised(recorder, text, 1000, 50) == len(library_ids(BYTES, text))
    assert recorder.longest <= 1100


def test_pieces_are_powers_of_two_and_cover_each_document():
    for n in (1, 2, 3, 1023, 1024, 1025, 5000):
        lengths = binary_lengths(n, 1024)
        assert sum(lengths) == n and all(length & (length - 1) == 0 and length <= 1024 for length in lengths)


def test_coder_round_trip_and_damage():
    random_ids = np.minimum(np.random.default_rng(0).zipf(1.2, 140_000), 40_000)
    for n in (0, 1, 255, 256, 257, 65_536, 65_537, 140_000):
        coder = TokenCoder(scaled_frequencies(np.bincount(random_ids[:n], minlength=3)))
        block = coder.encode(random_ids[:n])
        assert (coder.decode(block) == random_ids[:n]).all()
    assert len(block) < 2 * n
    damaged = block[:-1] + bytes([block[-1] ^ 1])  # one bit deliberately flipped
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(damaged)
    shortened = (int.from_bytes(block[:4], "little") - 8).to_bytes(4, "little") + block[4:]  # deliberately wrong count
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(shortened)
    with pytest.raises(ValueError, match="missing"):
        coder.encode(np.array([39_999 if not coder.frequencies[39_999] else 0, 2]))
