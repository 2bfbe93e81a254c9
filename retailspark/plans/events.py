"""Shopping-event analyses on the daily sales series: uplift of event days,
the run-up to the lunar new year, and the discount/return correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.calendar import calendar_columns, day_span
from retailspark.plans.common import by_order, distinct_orders, distinct_returns, lines
from retailspark.sources.catalog import Catalog, job

TRAIN_END = "2022-12-31"

# Day classes compared with normal days; they overlap on purpose.
DAY_CLASSES = (
    ("Normal day", "is_pre_tet_2w = 0 AND is_1111 = 0 AND is_1212 = 0 AND is_weekend = 0"),
    ("Weekend", "is_weekend = 1"),
    ("Pre-Tet 2w", "is_pre_tet_2w = 1"),
    ("Pre-Tet 1w", "is_pre_tet_1w = 1"),
    ("Tet day", "is_tet = 1"),
    ("11.11", "is_1111 = 1"),
    ("12.12", "is_1212 = 1"),
    ("Black Friday", "is_black_friday = 1"),
)


def _training_days(t: Catalog, end: str) -> DataFrame:
    s = t.daily_sales.where((F.col("date") <= F.lit(end).cast("date")) &
                            F.col("revenue").isNotNull())
    return s.select("date", "revenue", *calendar_columns("date"))


@job
def event_uplift(t: Catalog, end: str = TRAIN_END) -> DataFrame:
    """Mean daily revenue per (overlapping) day class and its uplift over normal days."""
    days = _training_days(t, end)
    classes = F.array(*[F.when(F.expr(rule), F.lit(name)) for name, rule in DAY_CLASSES])
    tagged = days.select("revenue", F.explode(F.array_compact(classes)).alias("day_class"))
    agg = tagged.groupBy("day_class").agg(F.count(F.lit(1)).alias("n_days"),
                                          F.avg("revenue").alias("avg_revenue"))
    # eight rows at most: one window over them reads the normal-day mean
    normal_avg = F.when(F.col("day_class") == "Normal day", F.col("avg_revenue"))
    out = agg.withColumn("_normal", F.max(normal_avg).over(Window.partitionBy()))
    uplift = F.when(F.col("day_class") == "Normal day", F.lit(0.0)).otherwise(
        100.0 * (F.try_divide(F.col("avg_revenue"), F.col("_normal")) - 1))
    return out.select("day_class", "n_days", "avg_revenue", uplift.alias("uplift_pct"))


@job
def lunar_new_year_curve(t: Catalog, end: str = TRAIN_END, cap: int = 30) -> DataFrame:
    """Mean daily revenue by year and days before the lunar new year (capped)."""
    days = _training_days(t, end).where(F.col("days_to_tet").isNotNull())
    capped = F.least(F.col("days_to_tet"), F.lit(cap)).cast("int")
    return days.groupBy(F.col("year"), capped.alias("days_to_tet_capped")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("revenue").alias("avg_revenue"))


@job
def discount_return_correlation(t: Catalog, reason: str = "wrong_size") -> DataFrame:
    """Pearson correlation of daily discount given and daily returns of one reason.

    Both series are reduced to one row per day before they meet on a
    generated day sequence, so days without either count as 0.
    """
    o = distinct_orders(t).select("order_id", "order_date")
    disc = (by_order(t, lines(t).where(F.col("discount_amount").isNotNull()))
            .groupBy("order_id").agg(F.sum("discount_amount").alias("d"))
            .join(o, "order_id").groupBy(F.col("order_date").alias("date"))
            .agg(F.sum("d").alias("discount")))
    ret = (distinct_returns(t).where(F.col("return_reason") == reason)
           .groupBy(F.col("return_date").alias("date")).agg(F.count(F.lit(1)).alias("returns")))
    bounds = o.agg(F.min("order_date").alias("s"), F.max("order_date").alias("e"))
    days = day_span(bounds, "s", "e")
    series = (days.join(disc, "date", "left").join(ret, "date", "left")
              .select(F.coalesce("discount", F.lit(0.0)).alias("x"),
                      F.coalesce("returns", F.lit(0)).cast("double").alias("y")))
    out = series.agg(F.count(F.lit(1)).alias("n_days"),
                     F.corr("x", "y").alias("r"),
                     F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"))
    return out.select("n_days", F.when((F.col("sx") > 0) & (F.col("sy") > 0), F.col("r"))
                      .cast("double").alias("pearson_r"))
