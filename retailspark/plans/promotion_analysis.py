"""Promotion analyses: by type, top and weakest promotions, the promotion
calendar and the link between promotions and returns.

Per-promotion usage comes from one aggregation over lines that carry a
promotion (see :func:`retailspark.plans.marts.promotion_usage`); the
promotion table is small and fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.functions.exprs import nonzero_ratio
from retailspark.operators.joins import dimension_join
from retailspark.operators.topk import top_n
from retailspark.functions.exprs import flag
from retailspark.plans.common import distinct_orders, lines
from retailspark.plans.marts import promotion_usage
from retailspark.sources.catalog import Catalog, job


def used_promotions(t: Catalog) -> DataFrame:
    """Promotions with at least one line, with revenue, discount and roi."""
    used = dimension_join(promotion_usage(t), t.promotions, "promo_id", "inner")
    return used.withColumn("roi", nonzero_ratio("revenue", "total_discount"))


@job
def promo_type_overview(t: Catalog) -> DataFrame:
    """Used promotions by type: count, revenue, discount and mean roi."""
    return used_promotions(t).groupBy("promo_type").agg(
        F.count(F.lit(1)).alias("n_promos"), F.sum("revenue").alias("revenue"),
        F.sum("total_discount").alias("total_discount"), F.avg("roi").alias("avg_roi"))


@job
def top_promotions(t: Catalog, n: int = 10) -> DataFrame:
    """The n used promotions with the highest revenue."""
    best = top_n(used_promotions(t), n, "revenue", "promo_id")
    return best.select(F.col("rank").cast("int"), "promo_id", "promo_name", "promo_type",
                       "discount_value", "revenue", "total_discount", "roi")


@job
def promo_adjusted_roi_lowest(t: Catalog, n: int = 5) -> DataFrame:
    """The n used promotions with the lowest (revenue - discount) / discount."""
    p = used_promotions(t).withColumn(
        "adjusted_roi", nonzero_ratio(F.col("revenue") - F.col("total_discount"), "total_discount"))
    worst = top_n(p.where(F.col("adjusted_roi").isNotNull()), n, "adjusted_roi", "promo_id",
                  descending=False)
    return worst.select(F.col("rank").cast("int"), "promo_id", "promo_type", "revenue",
                        "total_discount", "adjusted_roi")


@job
def promo_calendar(t: Catalog) -> DataFrame:
    """Used promotions by start month and type, every month 1..12 present."""
    used = used_promotions(t).withColumn("start_month", F.month("start_date"))
    grid = used.select("promo_type").distinct().select(
        "promo_type", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("start_month"))
    agg = used.groupBy("start_month", "promo_type").agg(
        F.count(F.lit(1)).alias("n_promos"), F.avg("revenue").alias("avg_revenue"),
        F.avg("roi").alias("avg_roi"))
    out = grid.join(agg, ["start_month", "promo_type"], "left")
    return out.select("start_month", "promo_type",
                      F.coalesce("n_promos", F.lit(0)).cast("long").alias("n_promos"),
                      F.coalesce("avg_revenue", F.lit(0.0)).alias("avg_revenue"), "avg_roi")


@job
def promo_return_link(t: Catalog) -> DataFrame:
    """Lines with and without a promotion: count, share whose order has a return, revenue.

    Orders with returns are reduced to distinct order ids and joined with
    a left semi-style flag join, one row per order on the right side.
    """
    returned = t.product_returns.select("order_id").distinct().withColumn("_ret", F.lit(1))
    l = lines(t).join(returned, "order_id", "left")
    out = l.groupBy(F.col("promo_id").isNotNull().cast("int").alias("with_promo")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("_ret"), F.lit(0)).cast("long").alias("n_with_return"),
        F.sum("line_revenue").alias("revenue"))
    return out.select("with_promo", "n_lines", "n_with_return",
                      (100.0 * nonzero_ratio("n_with_return", "n_lines")).alias("return_rate_pct"),
                      "revenue")


@job
def promo_line_returns(t: Catalog) -> DataFrame:
    """Per promotion, and for lines without one: lines whose own product came back, and their revenue."""
    returned = t.product_returns.select("order_id", "product_id").distinct().withColumn("_ret", F.lit(1))
    l = lines(t).join(returned, ["order_id", "product_id"], "left")
    per_promo = l.groupBy("promo_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count("_ret").alias("n_returned_lines"),
        F.sum("line_revenue").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("_ret") == 1, F.col("line_revenue"))), F.lit(0.0)).alias("returned_revenue"))
    out = dimension_join(per_promo, t.promotions.select("promo_id", "promo_type", "discount_value"), "promo_id")
    return out.select("promo_id", "promo_type", "discount_value", "n_lines", "n_returned_lines",
                      (100.0 * F.col("n_returned_lines") / F.col("n_lines")).alias("return_rate_pct"),
                      "revenue", "returned_revenue")


@job
def promo_leakage(t: Catalog) -> DataFrame:
    """Per used promotion: lines applied outside its dates or outside its category.

    A line is outside the dates when its order date is before the start or
    after the end; outside the category when the promotion names a
    category and the product's category differs.  Lines whose order or
    product is unknown count as neither.
    """
    used = lines(t).where(F.col("promo_id").isNotNull()).select(
        "order_id", "product_id", "promo_id", "discount_amount")
    orders = distinct_orders(t).select("order_id", "order_date")
    l = used.join(orders, "order_id", "left")
    l = dimension_join(l, t.promotions.select("promo_id", "promo_type", "start_date", "end_date",
                                              "applicable_category"), "promo_id", "inner")
    l = dimension_join(l, t.products.select("product_id", "category"), "product_id")
    outside_dates = flag((F.col("order_date") < F.col("start_date")) |
                         (F.col("order_date") > F.col("end_date")))
    wrong_cat = flag(F.col("applicable_category").isNotNull() &
                     (F.col("category") != F.col("applicable_category")))
    out = l.groupBy("promo_id", "promo_type").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(outside_dates).cast("long").alias("n_outside_dates"),
        F.sum(wrong_cat).cast("long").alias("n_wrong_category"),
        F.coalesce(F.sum(F.when(outside_dates == 1, F.col("discount_amount"))), F.lit(0.0))
        .alias("discount_outside_dates"))
    return out.withColumn("pct_outside_dates",
                          100.0 * nonzero_ratio("n_outside_dates", "n_lines"))
