"""Marking and taking the best rows of small, already aggregated results.

These operate on aggregated outputs whose size is bounded by a category
domain (regions, sizes, statuses, promotions), so a single ordering task is
fine; fact-sized inputs must be aggregated first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, keys: Sequence[str], descending: bool):
    first = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    return [first] + [F.col(k).asc_nulls_last() for k in keys]


def mark_best(df: DataFrame, metric: str, keys: Sequence[str] | str, name: str = "is_top",
              descending: bool = True) -> DataFrame:
    """Add an int flag that is 1 on the single best row, ties to the smallest key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.orderBy(*_order(metric, keys, descending))
    return df.withColumn(name, (F.row_number().over(w) == 1).cast("int"))


def top_n(df: DataFrame, n: int, metric: str, keys: Sequence[str] | str,
          descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by metric (ties to the smallest key) with rank 1..n.

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each partition
    keeps its own n best rows, so only n x partitions rows meet in the end.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = _order(metric, keys, descending)
    best = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def share_of_total(df: DataFrame, value: str, name: str = "share",
                   within: Sequence[str] = ()) -> DataFrame:
    """value / sum(value) over the whole (small) frame or within groups."""
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    total = F.sum(F.col(value)).over(w)
    return df.withColumn(name, F.try_divide(F.col(value).cast("double"), total))
