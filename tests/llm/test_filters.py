"""Contamination, licenses, boilerplate, quality and languages against plain versions."""

import re

import numpy as np
import pytest
from bazaar.llm.byte_gru import ByteGru
from bazaar.llm.isolation import IsolationForest, best_threshold
from bazaar.llm.quality import repeated_words, statistics_of


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain_overlap(docs, items):
    windows = {}
    for item, text in items:
        words = words_of(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item))
    found = {}
    for key, text in docs:
        words, hit, names = words_of(text), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i : i + size])):
                    hit |= set(range(i, i + size))
                    names |= own
        found[key] = (len(words), len(hit), sorted(names))
    return found


def test_repeated_words_equal_their_definition():
    random = np.random.default_rng(5)
    for n in range(60):
        words = [bytes([65 + x]) for x in random.integers(0, 3, n)]
        windows = [tuple(words[i : i + 3]) for i in range(n - 2)]
        hit = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        assert repeated_words(words) == len(hit)


def test_rule_statistics():
    assert statistics_of("É a# b\n\né\na b\na b\n  \n")[:5] == [8, 9, 1, 1, 0]
    assert statistics_of(None)[:5] == statistics_of(" \n ")[:5] == [0] * 5


def test_forest_sets_outliers_apart():
    random = np.random.default_rng(6)
    rows = np.concatenate([random.normal(0, 1, (980, 3)), random.normal(9, 1, (20, 3))])
    bad = np.arange(1000) >= 980
    scores = IsolationForest(rows).scores(rows)
    assert ((scores > best_threshold(scores, bad)) == bad).mean() > 0.98
    assert best_threshold(scores, bad & False) == 1.0


def test_network_gradients():
    network = ByteGru(3, 4)
    network.weights = {name: value.astype(float) for name, value in network.weights.items()}
    data, labels = np.random.default_rng(0).integers(0, 256, (5, 3)), np.arange(3)
    loss = lambda: -np.log(network.label(data)[labels, :, np.arange(3)]).mean()
    for name, slope in network.gradients(data, labels).items():
        at, weights = np.unravel_index(np.abs(slope).argmax(), slope.shape), network.weights[name]
        weights[at] += 1e-3
        above = loss()
        weights[at] -= 2e-3
        assert slope[at] == pytest.approx((above - loss()) / 2e-3, rel=1e-3)
        weights[at] += 1e-3
