"""Range asymmetric numeral system for token ids, with one static frequency table.

A block is coded by interleaved lanes that share a stream of 32-bit words.
Checkpoints keep the lanes' states at regular distances, so that its segments
decode side by side, and a checksum guards the whole block.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 256
SEGMENT_STEPS = 256
SCALE_BITS = 20  # frequencies sum to this power of two
LOWEST = np.uint64(1 << 31)  # states stay in [2^31, 2^63)
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)
HEADER = struct.Struct("<III")  # tokens, words, checksum of what follows


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to ``counts`` that sum to 2^20; at least 1 where a count is."""
    total, size = int(counts.sum()), 1 << SCALE_BITS
    present = np.flatnonzero(counts)
    if len(present) > size:
        raise ValueError(f"{len(present)} symbols exceed the table's {size} slots")
    scaled = np.zeros(len(counts), dtype=np.int64)
    if total:
        scaled[present] = np.maximum(1, np.floor(counts[present] / total * size)).astype(np.int64)
    # Rounding leaves the sum a little off; the most frequent symbols take the difference.
    off = size - int(scaled.sum()) if total else 0
    for symbol in present[np.argsort(-counts[present], kind="stable")]:
        change = max(off, 1 - int(scaled[symbol]))
        scaled[symbol] += change
        off -= change
        if not off:
            break
    return scaled


def _checksum(tokens: int, size: int, body: bytes | memoryview) -> int:
    """Covers the sizes in the header too."""
    return zlib.crc32(body, zlib.crc32(HEADER.pack(tokens, size, 0)))


class TokenCoder:
    """Encodes and decodes blocks of ids under one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.symbols = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self.filler = int(np.argmax(frequencies)) if len(frequencies) else 0

    def encode(self, ids: np.ndarray) -> bytes:
        scale = np.uint64(SCALE_BITS)
        rows = -(-len(ids) // LANES)
        padded = np.full(rows * LANES, self.filler, dtype=np.int64)
        padded[: len(ids)] = ids
        frequency = self.frequencies[padded].reshape(rows, LANES)
        if len(ids) and not frequency.all():
            raise ValueError("a token is missing from the frequency table")
        start = self.starts[padded].reshape(rows, LANES)
        limit = frequency << np.uint64(63 - SCALE_BITS)
        state = np.full(LANES, LOWEST)
        words, states = [np.empty(0, np.uint64)] * rows, []
        for row in range(rows - 1, -1, -1):  # the decoder runs the other way
            full = state >= limit[row]
            words[row] = state[full] & LOW_WORD
            state = np.where(full, state >> WORD, state)
            share, rest = np.divmod(state, frequency[row])
            state = (share << scale) + rest + start[row]
            if row % SEGMENT_STEPS == 0:
                states.append(state)
        used = np.cumsum([0, *map(len, words)])[:-1][::SEGMENT_STEPS]
        stream = np.concatenate(words).astype("<u4") if rows else np.empty(0, "<u4")
        body = b"".join(
            [used.astype("<u4").tobytes(), *(s.astype("<u8").tobytes() for s in states[::-1])]
        )
        body += stream.tobytes()
        return HEADER.pack(len(ids), len(stream), _checksum(len(ids), len(stream), body)) + body

    def decode(self, block: bytes) -> np.ndarray:
        """The ids of a block; a damaged one raises ``ValueError``."""
        tokens, size, checksum = HEADER.unpack_from(block)
        if _checksum(tokens, size, memoryview(block)[HEADER.size :]) != checksum:
            raise ValueError("a token block does not match its checksum")
        rows = -(-tokens // LANES)
        segments = -(-rows // SEGMENT_STEPS)
        at = HEADER.size
        position = np.frombuffer(block, "<u4", segments, at).astype(np.int64)
        at += 4 * segments
        state = np.frombuffer(block, "<u8", segments * LANES, at).reshape(segments, LANES).copy()
        words = np.frombuffer(block, "<u4", size, at + 8 * segments * LANES).astype(np.uint64)
        ids = np.zeros((segments, SEGMENT_STEPS, LANES), dtype=np.uint32)
        scale, mask = np.uint64(SCALE_BITS), np.uint64((1 << SCALE_BITS) - 1)
        for step in range(min(rows, SEGMENT_STEPS)):
            live = segments - (rows - (segments - 1) * SEGMENT_STEPS <= step)  # the last may be short
            x = state[:live]
            slot = x & mask
            symbol = self.symbols[slot]
            ids[:live, step] = symbol
            x = self.frequencies[symbol] * (x >> scale) + slot - self.starts[symbol]
            low = x < LOWEST
            order = np.cumsum(low, axis=1)
            x[low] = x[low] << WORD | words[(position[:live, None] + order - 1)[low]]
            position[:live] += order[:, -1]
            state[:live] = x
        return ids.reshape(-1)[:tokens]
