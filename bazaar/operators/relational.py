"""Small relational helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_report(
    df: DataFrame, col: str, descending: bool = True, nulls_first: bool = True, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Order a report by ``col`` with explicit NULL placement, then by
    ``tiebreak`` columns so the order is deterministic.

    Reports are aggregated (one row per cohort or product), so the global sort
    runs over few rows; a stored table keeps no order, so this is for results
    read in order.
    """
    c = F.col(col)
    if descending:
        first = c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    else:
        first = c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    return df.orderBy(first, *[F.col(t).asc_nulls_first() for t in tiebreak])
