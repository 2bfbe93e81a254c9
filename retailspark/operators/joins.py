"""Joins against dimension tables, with a checked broadcast.

A dimension is broadcast only after a bounded count proves it small
(``limit(max_rows + 1).count()`` reads at most ``max_rows + 1`` rows);
larger ones take a shuffle join, which spreads a frequent fact key over many
tasks.  Counting runs the dimension's plan, so this is for plain tables;
aggregates are joined as they are, and adaptive execution broadcasts those
that turn out small.  Null fact keys never match, so a broadcast also keeps a large
null-key share from piling into one shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
# Tasks that share the rows of one frequent key in a shuffle join.
SPREAD = 64
# Fact rows that one task of a large shuffle join sorts.
ROWS_PER_TASK = 500_000
# Up to this many tasks, Spark's own number serves as well.
FEWEST_TASKS = 16


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def rows_and_frequent_keys(df: DataFrame, key: str) -> tuple[int, list]:
    """Number of rows of a table, and the keys that hold more than about half a percent
    of them, found with a small sketch in the same pass."""
    found = df.select(F.col(key).alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.expr("approx_top_k(k, 200, 1000)").alias("top")).first()
    return found["n"], [x["item"] for x in found["top"] or [] if x["item"] is not None]


def spread_join(fact: DataFrame, dim: DataFrame, on: str, how: str, frequent: Sequence,
                tasks: int | None = None) -> DataFrame:
    """Shuffle join in which the rows of each frequent key go to many tasks.

    Such a row gets a part number from its own values, and the few dimension rows
    with these keys are repeated for every part.  Rows without a key are spread as
    well; they match nothing.  ``tasks`` sets the number of tasks."""
    is_frequent = F.col(on).isin(*frequent)
    part = (F.when(is_frequent | F.col(on).isNull(), F.pmod(F.xxhash64(*fact.columns), F.lit(SPREAD)).cast("int"))
            .otherwise(0))
    parts = F.when(is_frequent, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    fact, dim = fact.withColumn("_part", part), dim.withColumn("_part", F.explode(parts))
    if tasks:
        fact, dim = (df.repartition(tasks, on, "_part") for df in (fact, dim))
    return fact.join(dim.hint("merge"), [on, "_part"], how).drop("_part")


def dimension_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
                   how: str = "left", max_rows: int = BROADCAST_MAX_ROWS,
                   keys_in: DataFrame | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` on key columns; broadcast ``dim`` if it is small.

    ``keys_in`` is the plain table that ``fact`` has its key from.  With it, a large
    ``dim`` is joined so that no frequent key ends up in one task, and by more tasks
    the more rows there are, so that none of them grows."""
    if is_small(dim, max_rows):
        return fact.join(F.broadcast(dim), on=on, how=how)
    # Judged by its compressed files, a table of millions of rows can pass for a small one.
    dim = dim.hint("merge")
    if keys_in is None:
        return fact.join(dim, on=on, how=how)
    rows, frequent = rows_and_frequent_keys(keys_in, on)
    tasks = rows // ROWS_PER_TASK
    return spread_join(fact, dim, on, how, frequent, tasks if tasks >= FEWEST_TASKS else None)


def next_event(date_col: str | Column, event_dates: Sequence) -> Column:
    """First date in ``event_dates`` on or after the date (null after the last).

    The events are a short literal list (one per year), so this is an
    array expression evaluated per row, not a join.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    events = F.array(*[F.lit(e).cast("date") for e in sorted(event_dates)])
    return F.array_min(F.filter(events, lambda e: e >= d))


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """rows, distinct non-null keys and null keys of one table, as one row."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.col(key)).alias("n_keys"),
        F.sum(F.col(key).isNull().cast("long")).alias("n_null_keys"),
    ).select(
        "n_rows", "n_keys",
        F.coalesce(F.col("n_null_keys"), F.lit(0)).cast("long").alias("n_null_keys"))
