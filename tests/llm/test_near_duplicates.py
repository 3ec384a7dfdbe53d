"""Fingerprints and their groups against brute force."""

import re

import numpy as np
import pytest
import xxhash
from odd_rows import ODD_TEXTS
from bazaar.llm.simhash import fingerprint_of, gray_rank, link_groups


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(near):
    label = np.arange(len(near))
    while True:
        new = np.where(near, label[None], len(near)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def test_fingerprints_equal_their_definition():
    for text in ODD_TEXTS:
        assert fingerprint_of(text) == plain_fingerprint(text)


def clusters(random, n):
    """Codes of which many are a few bits from others."""
    codes = random.integers(0, 2**63, max(1, n // 6), dtype=np.uint64)[random.integers(0, max(1, n // 6), n)]
    for _ in range(3):
        codes ^= np.uint64(1) << random.integers(0, 64, n).astype(np.uint64)
    return np.unique(codes)


@pytest.mark.parametrize("n", [1, 2, 40, 1500])
def test_search_tree_finds_the_groups_of_all_pairs(n):
    random = np.random.default_rng(n)
    codes = clusters(random, n)
    runs = np.unique(np.sort(random.integers(0, 3, len(codes))), return_inverse=True)[1]
    order = np.lexsort((gray_rank(codes), runs))
    codes = codes[order]
    near = (np.bitwise_count(codes[:, None] ^ codes) <= 3) & (runs[:, None] == runs)
    assert (link_groups(codes, runs, 3) == plain_groups(near)).all()
