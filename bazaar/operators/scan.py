"""Running totals, last values and positions per key that stay balanced under hot keys.

A plain ``sum().over(Window.partitionBy(product).orderBy(...))`` sends every
row of a product to one task; with one product holding a large share of the
ledger that task becomes the whole job.  Here the order is cut into buckets:

* values are pre-aggregated per key and bucket, with map-side partial
  aggregation, and a running total over the buckets of a key gives what each
  bucket starts from;
* the full order only runs inside one bucket, so a hot product is spread over
  as many tasks as it has buckets.

The bucket offsets are joined back on NULL-free copies of the keys, and the
inner window partitions by the same copies, so a sort-merge join's hash
partitioning already satisfies the window: the large input is shuffled once.
When the offsets are small, adaptive execution broadcasts them instead.

Rows that tie on every ordering column (exact copies) take consecutive
positions, as a ``ROWS`` frame gives them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _filler(dtype: T.DataType) -> Column:
    """Any constant of ``dtype``; paired with an is-NULL flag it stands for NULL."""
    if isinstance(dtype, T.DateType):
        return F.lit(dt.date(1970, 1, 1))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def _null_free_keys(df: DataFrame, cols: Sequence[str], prefix: str) -> tuple[DataFrame, list[str]]:
    """Add ``(value or filler, is NULL)`` column pairs for ``cols``."""
    names: list[str] = []
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType
        v, n = f"{prefix}{i}v", f"{prefix}{i}n"
        df = df.withColumn(v, F.coalesce(F.col(c), _filler(dtype))).withColumn(n, F.col(c).isNull())
        names += [v, n]
    return df, names


def _so_far(
    df: DataFrame,
    by: Sequence[str],
    buckets: Sequence[Column],
    order: Sequence[Column],
    values: dict[str, Column],
    gather: Callable[[str], Column],
    join: Callable[[Column, Column], Column],
    descending: bool = False,
) -> DataFrame:
    """Add each of ``values`` gathered over the rows of its ``by`` group up to and including the row.

    ``gather`` aggregates rows, ``join`` puts what the earlier buckets and the row's own one give together.
    """
    cols = df.columns
    names = [f"__k{i}" for i in range(len(buckets))]
    gathered = [f"__v{i}" for i in range(len(values))]
    own = [value.alias(name) for value, name in zip(values.values(), gathered)]
    keyed = df.select("*", *own, *(b.alias(n) for b, n in zip(buckets, names)))
    keyed, by_keys = _null_free_keys(keyed, by, "__b")
    keyed, bucket_keys = _null_free_keys(keyed, names, "__c")
    keys = by_keys + bucket_keys
    parts = keyed.groupBy(*keys, *names).agg(*(gather(v).alias(f"{v}p") for v in gathered))
    along = [F.col(n).desc_nulls_last() if descending else F.col(n).asc_nulls_last() for n in names]
    earlier = Window.partitionBy(*by_keys).orderBy(*along).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*keys, *(gather(f"{v}p").over(earlier).alias(f"{v}o") for v in gathered))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    found = (join(F.col(f"{v}o"), gather(v).over(inside)).alias(out) for v, out in zip(gathered, values))
    return keyed.join(offsets, keys).select(*cols, *found)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    buckets: Sequence[Column],
    order: Sequence[Column],
    values: dict[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Add for each name in ``values`` the running sum of its value (NULL as 0) per ``by`` group in
    ``order``, up to and including the row.

    ``buckets`` are expressions that follow ``order``: along it they rise (fall
    if ``descending``), with NULLs last, such as a date and a range of ids.
    """
    values = {name: F.coalesce(value, F.lit(0)) for name, value in values.items()}
    join = lambda before, own: F.coalesce(before, F.lit(0)) + own
    return _so_far(df, by, buckets, order, values, F.sum, join, descending)


def running_total(
    df: DataFrame,
    by: Sequence[str],
    buckets: Sequence[Column],
    order: Sequence[Column],
    value: Column,
    out: str,
    descending: bool = False,
) -> DataFrame:
    """``running_totals`` of one value, added as ``out``."""
    return running_totals(df, by, buckets, order, {out: value}, descending)


def latest_so_far(
    df: DataFrame, by: Sequence[str], buckets: Sequence[Column], order: Sequence[Column], value: Column, out: str
) -> DataFrame:
    """Add ``out``: the greatest ``value`` of the ``by`` group up to and including the row, NULLs aside.

    With a struct that starts with what the rows are ordered by, this is the last value that was seen.  It
    answers as-of questions: put the questions among the rows, with a NULL value.
    ``buckets`` are as in ``running_totals``.
    """
    return _so_far(df, by, buckets, order, {out: value}, F.max, F.greatest)


def position_in_group(
    df: DataFrame,
    by: Sequence[str],
    buckets: Sequence[Column],
    order: Sequence[Column],
    out: str,
    descending: bool = False,
) -> DataFrame:
    """Add ``out``: 1-based row position per ``by`` group in ``order`` (a
    ``row_number`` that does not put a hot group in one task)."""
    ranked = running_total(df, by, buckets, order, F.lit(1), out, descending)
    return ranked.withColumn(out, F.col(out).cast("int"))
