"""Derived frames that many jobs share, built once per catalog.

The rule throughout: aggregate the many side before joining it to the
one side, so no join multiplies rows and shuffles carry one row per key.
Repeated copies are removed by key (``dropDuplicates`` plans as a hash
aggregate on that key, with map-side combining).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.functions.exprs import ELIGIBLE_STATUSES, flag, line_revenue
from retailspark.sources.catalog import Catalog


#: Rows that one task sorts and sums up, where the tables are large.
ROWS_PER_PART = 500_000
#: With fewer parts than this, Spark's own number of tasks serves as well.
FEWEST_PARTS = 16


def in_parts(t: Catalog, df: DataFrame, table: str, *keys: str) -> DataFrame:
    """Deal rows by keys that few of them share, into more parts the larger ``table`` is.

    A task's memory then stays the same however many rows there are.  Rows are
    dealt before they are aggregated: combining them first would fill memory and
    save nothing.
    """
    parts = (t.stored_rows(table) or 0) // ROWS_PER_PART
    return df.repartition(parts, *keys) if parts >= FEWEST_PARTS else df


def by_order(t: Catalog, df: DataFrame) -> DataFrame:
    """Rows dealt by order_id, about half a million orders a part.  Tables dealt
    this way are joined by order_id without another shuffle."""
    return in_parts(t, df, "shop_orders", "order_id")


def distinct_orders(t: Catalog) -> DataFrame:
    """shop_orders with exact repeated rows removed (one row per order_id)."""
    return t.derived("distinct_orders", lambda: by_order(t, t.shop_orders).dropDuplicates(["order_id"]))


def distinct_returns(t: Catalog) -> DataFrame:
    """product_returns with repeated return_id copies removed."""
    return t.derived("distinct_returns", lambda: t.product_returns.dropDuplicates(["return_id"]))


def distinct_inventory(t: Catalog) -> DataFrame:
    """inventory with exact repeated rows removed."""
    return t.derived("distinct_inventory",
                     lambda: t.inventory.dropDuplicates(["product_id", "snapshot_date"]))


def lines(t: Catalog) -> DataFrame:
    """order_items with line revenue; every row kept (lines have no key)."""
    return t.derived("lines", lambda: t.order_items.withColumn("line_revenue", line_revenue()))


def order_line_totals(t: Catalog) -> DataFrame:
    """One row per order_id that has lines: counts and sums over all its lines."""
    def build():
        return by_order(t, lines(t)).groupBy("order_id").agg(
            F.count(F.lit(1)).alias("n_items"),
            F.countDistinct("product_id").alias("n_unique_products"),
            F.sum("quantity").alias("total_quantity"),
            F.sum("line_revenue").alias("order_revenue"),
            F.coalesce(F.sum("discount_amount"), F.lit(0.0)).alias("total_discount"),
            F.max(F.col("promo_id").isNotNull().cast("int")).alias("has_promo"),
        )
    return t.derived("order_line_totals", build)


def order_revenue(t: Catalog) -> DataFrame:
    """Σ line revenue per order_id (only orders with lines)."""
    return t.derived("order_revenue", lambda: by_order(t, lines(t)).groupBy("order_id").agg(
        F.sum("line_revenue").alias("order_revenue")))


def eligible_orders(t: Catalog) -> DataFrame:
    """Distinct eligible orders with their revenue (0 for orders without lines)."""
    def build():
        orders = distinct_orders(t).where(F.col("order_status").isin(*ELIGIBLE_STATUSES))
        return (orders.join(order_revenue(t), "order_id", "left")
                .withColumn("order_revenue", F.coalesce("order_revenue", F.lit(0.0))))
    return t.derived("eligible_orders", build)


def product_sales(t: Catalog) -> DataFrame:
    """Per product with lines: lines, orders, units, revenue, discount."""
    return t.derived("product_sales", lambda: lines(t).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("order_id").alias("n_orders"),
        F.sum("quantity").alias("units_sold"),
        F.sum("line_revenue").alias("revenue"),
        F.coalesce(F.sum("discount_amount"), F.lit(0.0)).alias("total_discount"),
    ))


def product_returns_summary(t: Catalog) -> DataFrame:
    """Per product with returns: distinct returns, quantity, refund."""
    return t.derived("product_returns_summary", lambda: distinct_returns(t).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.sum("return_quantity").alias("return_qty"),
        F.sum("refund_amount").alias("total_refund"),
    ))


def product_lifetime(t: Catalog) -> DataFrame:
    """Every product with sales and return totals (0 where none)."""
    def build():
        p = t.products
        out = (p.join(product_sales(t), "product_id", "left")
               .join(product_returns_summary(t), "product_id", "left"))
        zero_long = ["n_lines", "n_orders", "units_sold", "n_returns", "return_qty"]
        zero_double = ["revenue", "total_discount", "total_refund"]
        return out.select(
            *[c for c in p.columns],
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in zero_long],
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in zero_double],
        )
    return t.derived("product_lifetime", build)


def sold_product_return_rates(t: Catalog) -> DataFrame:
    """Products with units sold above 0 and their return rate by quantity."""
    return (product_lifetime(t).where(F.col("units_sold") > 0)
            .withColumn("return_rate_qty", F.col("return_qty") / F.col("units_sold")))


def revenue_flag(status: str = "order_status"):
    return flag(F.col(status).isin(*ELIGIBLE_STATUSES))
