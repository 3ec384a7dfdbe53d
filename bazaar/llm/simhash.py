"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints within ``MAX_BITS`` bits agree on one of ``MAX_BITS + 1`` blocks of
their bits, so those that share a block are brought together; where too many do,
they are told apart by blocks of the other bits.  There they are sorted by Gray
rank, which puts similar ones side by side, and indexed by a tree: each node holds
the bits on which all fingerprints below it agree, so a search counts the
differences on the way down and drops whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import kept

SHINGLE_WORDS = 3
MAX_BITS = 3
FAN_OUT = 16
SEARCH_ROWS = 1 << 20  # codes indexed, and tree nodes visited, at a time
RUN_CODES = 20_000  # a run of more codes is divided, as a search slows down with its size


def fingerprint_of(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Each bit that over half of the hashes of the text's word shingles have set.

    Words are separated by ASCII white space and A-Z count as a-z.  A text of
    fewer words than a shingle is one shingle; one without words yields 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[width - 1 :].tolist())]
    hashes = np.array(hashes or [digest(joined, 42)], dtype="<u8")
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([fingerprint_of(text, width) for text in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return fingerprints(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Where each code stands in the sequence in which neighbours differ by one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A search tree over codes; only codes of the same run are compared.

    ``runs`` numbers the run of each code, in rising order; within a run the
    codes must be sorted by Gray rank.  ``levels`` leads from the codes
    themselves to the roots, one for each run.  A node has the ``mask`` of the
    bits that all codes below share, those ``bits``, the range of its children
    and, while links are gathered, the group that all its codes belong to.
    """

    def __init__(self, codes: np.ndarray, runs: np.ndarray):
        self.codes, self.runs = codes, runs
        every = np.arange(len(codes))
        self.levels = [(np.full(len(codes), ~np.uint64(0)), codes, every, every + 1)]
        while len(runs) > runs[-1] + 1:
            first = np.searchsorted(runs, runs)
            starts = np.flatnonzero((np.arange(len(runs)) - first) % FAN_OUT == 0)
            mask, bits, _, _ = self.levels[-1]
            ones = np.bitwise_and.reduceat(bits & mask, starts)
            zeros = np.bitwise_and.reduceat(~bits & mask, starts)
            self.levels.append((ones | zeros, ones, starts, np.append(starts[1:], len(runs))))
            runs = runs[starts]

    def groups_above(self, groups: np.ndarray) -> list[np.ndarray]:
        """For each level, the group that a node's codes share, or -1."""
        found = [groups]
        for _, _, starts, _ in self.levels[1:]:
            low = np.minimum.reduceat(found[-1], starts)
            high = np.maximum.reduceat(found[-1], starts)
            found.append(np.where((low == high), low, -1))
        return found

    def near(self, queries: np.ndarray, max_bits: int, groups: list[np.ndarray]):
        """Pairs of positions within ``max_bits`` bits, but for those of one group."""
        nodes, asked = self.runs[queries], queries
        for level in range(len(self.levels) - 1, -1, -1):
            mask, bits, starts, ends = self.levels[level]
            apart = np.bitwise_count((self.codes[asked] ^ bits[nodes]) & mask[nodes]) <= max_bits
            apart &= groups[level][nodes] != groups[0][asked]
            nodes, asked = nodes[apart], asked[apart]
            if level:
                sizes = ends[nodes] - starts[nodes]
                skipped = np.repeat(np.cumsum(sizes) - sizes, sizes)
                asked = np.repeat(asked, sizes)
                nodes = np.repeat(starts[nodes], sizes) + np.arange(len(asked)) - skipped
        return asked, nodes


def _merge(groups: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``groups`` after joining those of each pair; a group is named by its smallest member."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for x, y in set(zip(groups[a].tolist(), groups[b].tolist())):
        low, high = sorted((root(x), root(y)))
        parent[high] = low
    if not parent:
        return groups
    old = np.array(sorted(parent))
    new = np.array([root(x) for x in old.tolist()])
    at = np.minimum(np.searchsorted(old, groups), len(old) - 1)
    return np.where(old[at] == groups, new[at], groups)


def link_groups(codes: np.ndarray, runs: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the position of the first one it is linked to, directly or through others.

    Pairs already in one group are skipped, so a dense cluster costs little
    more than its size rather than its square.
    """
    groups = np.arange(len(codes))
    beside = np.flatnonzero(
        (runs[1:] == runs[:-1]) & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits)
    )
    groups = _merge(groups, beside, beside + 1)
    index = GrayIndex(codes, runs)
    step = max(1, SEARCH_ROWS // int(np.bincount(runs).max()))
    above = index.groups_above(groups)
    for at in range(0, len(codes), step):
        a, b = index.near(np.arange(at, min(at + step, len(codes))), max_bits, above)
        if len(a):
            groups = _merge(groups, a, b)
            above = index.groups_above(groups)
    return groups


def _finer_masks(mask: int, parts: int) -> list[int]:
    """``mask`` with one more block of bits, for each of ``parts`` blocks of the bits it lacks."""
    rest = [bit for bit in range(64) if not mask >> bit & 1]
    masks = [mask | sum(1 << bit for bit in part.tolist()) for part in np.array_split(rest, parts)]
    return [finer - (finer >> 63 << 64) for finer in masks]  # as signed longs


def _runs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Each ``code`` with the runs it is compared in: all codes with the same ``bits`` under ``mask``.

    Codes within ``max_bits`` bits of each other agree on a whole block of any
    ``max_bits + 1`` that their bits are divided into.  This also holds for the
    bits outside of a mask, so a run of over ``RUN_CODES`` codes is divided by
    those, until no run is too large for a task.
    """
    key = ["mask", "bits"]
    wide, masks, done = fingerprints.withColumn("mask", F.lit(0).cast("long")), [0], []
    while True:
        finer = [
            (F.lit(mask).cast("long"), F.array(*(F.lit(m).cast("long") for m in _finer_masks(mask % 2**64, max_bits + 1))))
            for mask in masks
        ]
        table = F.create_map(*(column for pair in finer for column in pair))
        rows = wide.select("code", F.explode(table[F.col("mask")]).alias("mask"))
        rows = rows.select("mask", F.col("mask").bitwiseAND(F.col("code")).alias("bits"), "code")
        crowded = kept(rows.groupBy(*key).count().where(F.col("count") > RUN_CODES).select(*key))
        masks = [row.mask for row in crowded.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, [*done, rows])
        done.append(rows.join(crowded, key, "left_anti"))
        wide = rows.join(crowded, key, "left_semi")


def _links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``fingerprints`` has distinct longs ``code``.  Of each group within a run,
    one link per fingerprint is kept.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(np.stack([batch[i].to_numpy() for i in range(3)]))
            size += len(batch)
            if size >= SEARCH_ROWS:
                rows = np.concatenate(held, axis=1)
                last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
                cut = last[-1] + 1 if len(last) else 0  # a run stays whole
                if cut:
                    yield found(rows[:, :cut])
                held, size = [rows[:, cut:]], rows.shape[1] - cut
        if size:
            yield found(np.concatenate(held, axis=1))

    def found(rows: np.ndarray) -> pa.RecordBatch:
        mask, bits, codes = rows[0], rows[1], rows[2].view(np.uint64)
        order = np.lexsort((gray_rank(codes), bits, mask))
        mask, bits, codes = mask[order], bits[order], codes[order]
        runs = np.cumsum(np.append(0, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])))
        groups = link_groups(codes, runs, max_bits)
        linked = np.flatnonzero(groups != np.arange(len(codes)))
        pairs = [pa.array(codes[ends].view(np.int64)) for ends in (linked, groups[linked])]
        return pa.RecordBatch.from_arrays(pairs, ["a", "b"])

    rows = _runs(fingerprints, max_bits).repartition("mask", "bits")
    return rows.sortWithinPartitions("mask", "bits").mapInArrow(links, "a long, b long")


def fingerprint_groups(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``code`` and ``root``, equal for all fingerprints that links of ``max_bits`` bits connect.

    ``fingerprints`` has distinct longs ``code`` and is read twice, so it should be stored.
    """
    codes = fingerprints.select("code")
    roots = connected_components(_links(codes, max_bits))
    return codes.join(roots, F.col("code") == F.col("node"), "left").select(
        "code", F.coalesce("root", "code").alias("root")
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id``, ``code`` (the fingerprint) and ``component``, the smallest id reachable by links.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits.  Null, empty and blank texts share the fingerprint 0 and are linked like any
    others.  Rows with a null id take part; they never name a component unless
    no other id is in it.
    """
    docs = kept(docs.select(F.col(id_column).alias("id"), simhash(text_column, width).alias("code")))
    firsts = kept(docs.groupBy("code").agg(F.min("id").alias("first")))
    rooted = firsts.join(fingerprint_groups(firsts, max_bits), "code")
    named = rooted.groupBy("root").agg(F.min("first").alias("component"))
    components = rooted.join(named, "root").select("code", "component")
    return docs.join(components, "code").select("id", "code", "component")
