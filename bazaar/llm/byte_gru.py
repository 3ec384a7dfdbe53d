"""A bidirectional gated recurrent network over bytes that labels every position.

Training is plain backpropagation through time in numpy.
"""

from __future__ import annotations

import numpy as np


class ByteGru:
    """Two recurrent layers, one for each direction, under one softmax.

    For each direction ``enter`` holds what a byte adds to the update gate,
    reset gate and candidate, ``gates`` and ``turn`` what the state adds.
    """

    def __init__(self, labels: int, hidden: int = 8, seed: int = 5):
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 1 / np.sqrt(hidden), shape).astype(np.float32)
        self.hidden = hidden
        self.weights = {"out": draw(2 * hidden, labels), "bias": np.zeros(labels, np.float32)}
        for way in (0, 1):
            self.weights[f"enter{way}"] = draw(256, 3 * hidden)
            self.weights[f"gates{way}"] = draw(hidden, 2 * hidden)
            self.weights[f"turn{way}"] = draw(hidden, hidden)

    def _run(self, way: int, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte of ``data`` (time, texts); way 1 reads backwards."""
        h, weights = self.hidden, self.weights
        enter, gates, turn = (weights[f"{name}{way}"] for name in ("enter", "gates", "turn"))
        states = np.empty((*data.shape, h), dtype=np.float32)
        state = np.zeros((data.shape[1], h), dtype=np.float32)
        for t in range(len(data) - 1, -1, -1) if way else range(len(data)):
            added = enter.take(data[t], axis=0)
            gate = state @ gates
            gate += added[:, : 2 * h]
            gate *= 0.5  # in place: this loop takes most of the time
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
            update, reset = gate[:, :h], gate[:, h:]
            candidate = (reset * state) @ turn
            candidate += added[:, 2 * h :]
            np.tanh(candidate, out=candidate)
            if keep is not None:
                keep.append((t, state, update, reset, candidate))
            state = state + update * (candidate - state)
            states[t] = state
        return states

    def _probabilities(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """By label, time and text."""
        h, out = self.hidden, self.weights["out"]
        scores = out[:h].T @ forward.reshape(-1, h).T + out[h:].T @ backward.reshape(-1, h).T
        scores += self.weights["bias"][:, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=0)
        return scores.reshape(-1, *forward.shape[:2])

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities by label at every position of ``data`` (time, texts)."""
        return self._probabilities(self._run(0, data), self._run(1, data))

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, each of which has its text's label."""
        h, weights = self.hidden, self.weights
        kept: tuple[list, list] = ([], [])
        states = [self._run(way, data, kept[way]) for way in (0, 1)]
        error = np.moveaxis(self._probabilities(*states), 0, -1)
        error[:, np.arange(len(labels)), labels] -= 1
        error /= data.size
        found = {name: np.zeros_like(value) for name, value in weights.items()}
        found["bias"] = error.sum(axis=(0, 1))
        for way in (0, 1):
            half = slice(way * h, way * h + h)
            found["out"][half] = np.tensordot(states[way], error, ([0, 1], [0, 1]))
            gates, turn = weights[f"gates{way}"], weights[f"turn{way}"]
            down = error @ weights["out"][half].T
            back = np.zeros((data.shape[1], h), dtype=np.float32)
            for t, state, update, reset, candidate in reversed(kept[way]):
                back = back + down[t]
                d_candidate = back * update * (1 - candidate**2)
                d_inner = d_candidate @ turn.T
                d_gate = np.concatenate(
                    [
                        back * (candidate - state) * update * (1 - update),
                        d_inner * state * reset * (1 - reset),
                    ],
                    axis=1,
                )
                found[f"turn{way}"] += (reset * state).T @ d_candidate
                found[f"gates{way}"] += state.T @ d_gate
                entered = np.concatenate([d_gate, d_candidate], axis=1)
                np.add.at(found[f"enter{way}"], data[t], entered)
                back = back * (1 - update) + d_inner * reset + d_gate @ gates.T
        return found

    def train(
        self, data: np.ndarray, labels: np.ndarray, steps: int = 200, batch: int = 128, rate: float = 0.02
    ) -> None:
        """Adam over random batches of ``data`` (texts, time)."""
        random = np.random.default_rng(11)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(data), batch)
            for name, slope in self.gradients(data[chosen].T, labels[chosen]).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope**2 - square[name])
                pace = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
                self.weights[name] -= pace * mean[name] / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
