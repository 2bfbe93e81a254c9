"""Product-side analyses: categories, size and segment revenue, return
reasons, return-risk tiers, the margin/return quadrant and top lists.

The product table has a fixed, small size; every per-product figure is
aggregated from the line and return facts first, then attached to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.functions.exprs import gross_margin, nonzero_ratio
from retailspark.operators.joins import dimension_join
from retailspark.operators.ranking import interpolated_quantiles
from retailspark.operators.topk import share_of_total, top_n
from retailspark.plans.common import (distinct_orders, distinct_returns, lines, product_lifetime,
                                      sold_product_return_rates)
from retailspark.session import checkpoint_dir
from retailspark.sources.catalog import Catalog, job

SIZES = ("S", "M", "L", "XL")
RISK_TIERS = (("Low Risk", 0.05), ("Medium Risk", 0.15), ("High Risk", None))


@job
def category_overview(t: Catalog) -> DataFrame:
    """Per category: products, revenue, net revenue, mean margin and mean return rate."""
    p = product_lifetime(t)
    rate = F.when(F.col("units_sold") > 0, F.col("return_qty") / F.col("units_sold")).otherwise(0.0)
    margin = F.when(F.col("price") > 0, gross_margin())
    out = p.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.col("revenue") - F.col("total_refund")).alias("net_revenue"),
        F.avg(margin).alias("mean_margin"),
        F.avg(rate).alias("mean_return_rate"))
    return share_of_total(out, "revenue", "revenue_share")


@job
def segment_size_revenue(t: Catalog) -> DataFrame:
    """Revenue of segment by size (S, M, L, XL columns plus total).

    Lines are summed per product first, then the product attributes are
    attached; the pivot lists its values so no extra pass finds them.
    """
    per_product = lines(t).groupBy("product_id").agg(F.sum("line_revenue").alias("revenue"))
    joined = dimension_join(per_product, t.products.select("product_id", "segment", "size"),
                            "product_id", "inner")
    wide = joined.groupBy("segment").pivot("size", list(SIZES)).agg(F.sum("revenue"))
    totals = joined.groupBy("segment").agg(F.sum("revenue").alias("total"))
    out = wide.join(totals, "segment")
    return out.select("segment", *[F.coalesce(F.col(s), F.lit(0.0)).alias(s) for s in SIZES],
                      "total")


@job
def return_reason_mix(t: Catalog) -> DataFrame:
    """Return counts by category, size and reason with the reason's share."""
    r = distinct_returns(t).where(F.col("return_reason").isNotNull())
    r = dimension_join(r.select("product_id", "return_reason"),
                       t.products.select("product_id", "category", "size"), "product_id", "inner")
    out = r.groupBy("category", "size", "return_reason").agg(F.count(F.lit(1)).alias("n_returns"))
    return share_of_total(out, "n_returns", "share", within=("category", "size"))


def _tier(rate):
    expr = None
    for name, upper in RISK_TIERS:
        if upper is None:
            expr = expr.otherwise(F.lit(name))
        elif expr is None:
            expr = F.when(rate < upper, F.lit(name))
        else:
            expr = expr.when(rate < upper, F.lit(name))
    return expr


@job
def return_risk_tiers(t: Catalog) -> DataFrame:
    """Sold products in low / medium / high return-risk tiers (all three present)."""
    p = sold_product_return_rates(t).withColumn("risk_tier", _tier(F.col("return_rate_qty")))
    agg = p.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.median("return_rate_qty").alias("median_return_rate"),
        F.sum("revenue").alias("revenue"),
        F.sum("total_refund").alias("refund"))
    tiers = t.spark.createDataFrame([(n, i) for i, (n, _) in enumerate(RISK_TIERS)],
                                    "risk_tier string, _order int")
    out = tiers.join(agg, "risk_tier", "left")
    return out.orderBy("_order").select(
        "risk_tier", F.coalesce("n_products", F.lit(0)).cast("long").alias("n_products"),
        F.col("median_return_rate").cast("double").alias("median_return_rate"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("refund", F.lit(0.0)).alias("refund"))


@job
def product_action_quadrant(t: Catalog, rate_limit: float = 0.05) -> DataFrame:
    """Star / Fix / Milk / Drop by margin against its median and return rate.

    The per-product figures are checkpointed, because the search for the median
    reads them several times.
    """
    checkpoint_dir(t.spark)
    p = (sold_product_return_rates(t).where(F.col("price") > 0)
         .select("product_id", gross_margin().alias("margin"), "return_rate_qty").checkpoint(eager=True))
    _, (median,) = interpolated_quantiles(p, "margin", [0.5])
    p = p.withColumn("margin_threshold", F.lit(median).cast("double"))
    high = F.col("margin") >= F.col("margin_threshold")
    low_rate = F.col("return_rate_qty") < rate_limit
    quadrant = (F.when(high & low_rate, "Star").when(high, "Fix")
                .when(low_rate, "Milk").otherwise("Drop"))
    return p.select("product_id", "margin", "return_rate_qty", "margin_threshold", quadrant.alias("quadrant"))


@job
def top_products_revenue(t: Catalog, n: int = 10) -> DataFrame:
    """The n products with the most line revenue, with units and returns."""
    p = product_lifetime(t).where(F.col("n_lines") > 0)
    best = top_n(p, n, "revenue", "product_id")
    return best.select(F.col("rank").cast("int"), "product_id", "category", "units_sold",
                       "revenue", "n_returns")


@job
def region_segment_top(t: Catalog, n: int = 10) -> DataFrame:
    """The n (region, segment) pairs with the most line revenue.

    Lines get their order's region first, one shuffle by order, and are reduced
    to (region, product) before attaching segments.
    """
    orders = distinct_orders(t).select("order_id", "zip")
    with_zip = (lines(t).select("order_id", "product_id", F.col("line_revenue").alias("revenue"))
                .join(orders, "order_id", "inner"))
    with_region = dimension_join(with_zip, t.geography.select("zip", "region"), "zip", "inner")
    per_region_product = (with_region.where(F.col("region").isNotNull())
                          .groupBy("region", "product_id").agg(F.sum("revenue").alias("revenue")))
    seg = dimension_join(per_region_product, t.products.select("product_id", "segment"),
                         "product_id", "inner").where(F.col("segment").isNotNull())
    pairs = seg.groupBy("region", "segment").agg(F.sum("revenue").alias("revenue"))
    best = top_n(pairs, n, "revenue", ["region", "segment"])
    return best.select(F.col("rank").cast("int"), "region", "segment", "revenue")


@job
def return_rate_by_segment(t: Catalog) -> DataFrame:
    """Return rate per product segment, by rows and by quantity."""
    p = product_lifetime(t)
    out = p.groupBy("segment").agg(
        F.sum("n_lines").alias("n_lines"), F.sum("units_sold").alias("units_sold"),
        F.sum("n_returns").alias("n_returns"), F.sum("return_qty").alias("return_qty"))
    return out.select("segment", "n_lines", "units_sold", "n_returns", "return_qty",
                      nonzero_ratio("n_returns", "n_lines").alias("return_rate_rows"),
                      nonzero_ratio("return_qty", "units_sold").alias("return_rate_qty"))


@job
def wrong_size_share(t: Catalog, reason: str = "wrong_size") -> DataFrame:
    """Share of one return reason among returns, per category and size
    (one column per size S, M, L, XL; null where a cell has no returns)."""
    mix = return_reason_mix(t)
    cells = mix.groupBy("category", "size").agg(
        F.sum(F.when(F.col("return_reason") == reason, F.col("share")).otherwise(0.0))
        .alias("share"))
    wide = cells.groupBy("category").pivot("size", list(SIZES)).agg(F.first("share"))
    return wide.select("category", *SIZES)
