"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.functions.exprs import ELIGIBLE_STATUSES
from retailspark.plans.common import distinct_orders
from retailspark.sources.catalog import Catalog, job


@job
def products_bought_together(t: Catalog) -> DataFrame:
    """Pairs of products that share an eligible order, with their lift.

    One row per pair: product_a < product_b, n_orders (orders holding both), n_orders_a,
    n_orders_b and lift (how many times more often than by chance).  Pairs are formed
    within one order and summed up before they are shuffled, so a product that
    is in a tenth of all orders makes no task larger.
    """
    orders = distinct_orders(t).where(F.col("order_status").isin(*ELIGIBLE_STATUSES)).select("order_id")
    # An order's distinct products, at most the catalogue.
    baskets = (t.order_items.select("order_id", "product_id").join(orders, "order_id", "left_semi")
               .groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products")))
    # A product paired with itself counts its baskets, so one pass gives both counts.
    pairs = (baskets.select("products", F.explode("products").alias("product_a"))
             .select("product_a", F.explode(F.filter("products", lambda x: x >= F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")))
    alone = pairs.where("product_a = product_b")
    count_of = lambda side: alone.select(F.col("product_a").alias(f"product_{side}"), F.col("n_orders").alias(f"n_orders_{side}"))
    n_baskets = baskets.agg(F.count(F.lit(1)).alias("n")).scalar()
    return (pairs.where("product_a < product_b").join(count_of("a"), "product_a").join(count_of("b"), "product_b")
            .select("product_a", "product_b", "n_orders", "n_orders_a", "n_orders_b",
                    (F.col("n_orders").cast("double") * n_baskets / (F.col("n_orders_a").cast("double") * F.col("n_orders_b"))).alias("lift")))
