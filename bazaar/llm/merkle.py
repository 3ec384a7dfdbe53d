"""A manifest of a table's rows as a tree of hashes.

Each row has a leaf digest.  Of every source, 16 leaves in a row are hashed into one node,
16 of those into the next, until one is left; the sources' last nodes are hashed in the same
way into the root.  The other digests on a row's way up, its path, prove that the row belongs
to the root, without any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import kept

FAN_OUT = 16
PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each written as its length in bytes, a colon and its text; ``-`` for a null."""
    texts = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with ``number``, the place of each row in the given order, from 0.

    Rows are sorted in ranges, so no task gets them all.  ``df`` is read twice.
    """
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number of the range is in the upper bits, the row's place in it in the lower 33.
    rows = kept(rows.withColumn("place", F.monotonically_increasing_id()))
    part = F.shiftright("place", 33).alias("part")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(part).count()  # a row for each task of the sort
    parts = parts.select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.select("*", part).join(F.broadcast(parts), "part").select(*df.columns, number.alias("number"))


def _runs(level: DataFrame) -> DataFrame:
    """Adds ``left`` and ``right``, the digests of each node's siblings, and ``up``, its parent's position.

    ``level`` has the nodes of some trees: ``tree``, ``position``, the ``size`` of the tree's level, and ``digest``.
    A run of siblings is a window of its own, which masks the offsets that reach beyond it.
    """
    level = level.withColumn("up", F.expr(f"position div {FAN_OUT}"))
    run = Window.partitionBy("tree", "up").orderBy("position")
    offsets = range(1, FAN_OUT)
    return level.select(
        "*",
        F.concat_ws("", *(F.lag("digest", k).over(run) for k in reversed(offsets))).alias("left"),
        F.concat_ws("", *(F.lead("digest", k).over(run) for k in offsets)).alias("right"),
    )


def _parents(level: DataFrame) -> DataFrame:
    """The next level: the first node of each run hashes the run.  A tree of one node stays as it is."""
    joined = F.sha2(F.concat("digest", "right"), 256)
    return _runs(level).where(F.col("position") % FAN_OUT == 0).select(
        "tree",
        F.col("up").alias("position"),
        F.expr(f"(size + {FAN_OUT - 1}) div {FAN_OUT}").alias("size"),
        F.when(F.col("size") > 1, joined).otherwise(F.col("digest")).alias("digest"),
    )


def _levels(leaves: DataFrame, size: int) -> list[DataFrame]:
    """``leaves``, of which the largest tree has ``size``, and all levels above, up to the trees' single last nodes."""
    levels = [leaves]
    while len(levels) == 1 or size > 1:
        levels.append(kept(_parents(levels[-1].select("tree", "position", "size", "digest"))))
        size = -(-size // FAN_OUT)
    return levels


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The first of ``levels`` with the ``path`` of each node.

    ``above`` has the paths of the last level's nodes and what else its trees hand down.
    """
    own = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(PATH))
    for level in reversed(levels[:-1]):
        above = above.drop("size", "digest").withColumnsRenamed({"position": "up", "path": "rest"})
        rows = _runs(level).join(above, ["tree", "up"])
        above = rows.withColumn("path", F.concat(own, "rest")).drop("up", "left", "right", "rest")
    return above


def with_proofs(rows: DataFrame, source_column: str, id_column: str, digest_column: str = "leaf") -> DataFrame:
    """``rows`` with ``path``, ``subroot`` (of the row's source) and ``root``.

    ``path`` holds, from the leaf up, the digests to the ``left`` and ``right`` of the row's own branch.
    A source's leaves are in the order of their ids, those of one id in that of their digests, and sources
    in that of their names, nulls first.  Rows may repeat.  Columns that have one of the new names are replaced.
    """
    names = {"source": source_column, "id": id_column, "digest": digest_column}
    leaves = rows.select(F.struct("*").alias("own"), *(F.col(column).alias(name) for name, column in names.items()))
    # The last column parts rows that are equal in all others, so that even those are spread over tasks.
    leaves = numbered(kept(leaves.withColumn("row", F.monotonically_increasing_id())), "source", "id", "digest", "row")
    sources = kept(leaves.groupBy("source").agg(F.min("number").alias("first"), F.count("*").alias("size")))
    trees, largest = sources.agg(F.count("*"), F.max("size")).first()
    sources = numbered(sources, "source").withColumnsRenamed({"source": "name", "number": "tree"})
    leaves = leaves.join(sources, F.col("source").eqNullSafe(F.col("name")))
    leaves = kept(leaves.select("tree", (F.col("number") - F.col("first")).alias("position"), "size", "digest", "own"))

    levels = _levels(leaves, largest or 0)
    zero = F.lit(0).cast("long")
    last = F.col("tree").alias("position"), F.lit(trees).cast("long").alias("size"), "digest"
    upper = _levels(levels[-1].select(zero.alias("tree"), *last), trees)
    top = upper[-1].select("tree", "position", "digest", F.array().cast(PATH).alias("path"))
    root = top.first()
    above = _with_paths(upper, top).select(
        F.col("position").alias("tree"), zero.alias("position"), F.col("digest").alias("subroot"), "path"
    )
    others = [F.col("own")[name].alias(name) for name in rows.columns if name not in ("path", "subroot", "root")]
    return _with_paths(levels, above).select(
        *others, "path", "subroot", F.lit(root and root["digest"]).cast("string").alias("root")
    )


def path_digest(path: Column | str) -> Column:
    """SHA-256 of all digests on a path, from left to right and from the leaf up."""
    sides = F.transform(path, lambda node: F.array(node.left, node.right))
    return F.sha2(F.array_join(F.flatten(sides), ""), 256)


def root_from(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf leads to along a path; another one than the table's if the row was changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda below, node: F.sha2(F.concat(node.left, below, node.right), 256))
