"""The customer mart: one wide row per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.functions.exprs import is_eligible
from retailspark.operators.joins import dimension_join
from retailspark.plans.common import distinct_orders, order_line_totals
from retailspark.plans.marts import order_returns
from retailspark.session import output_root
from retailspark.sources.catalog import Catalog, job
from retailspark.sources.sinks import write_parquet

COUNTS = ("n_orders", "n_cancelled", "n_eligible_orders", "n_promo_orders", "n_returns", "n_reviews")


def customer_orders(t: Catalog) -> DataFrame:
    """Order figures per customer.  The guest account's many orders are summed up
    before they are shuffled."""
    orders = (distinct_orders(t).select("order_id", "customer_id", "order_date", "order_status", "order_source")
              .join(order_line_totals(t).select("order_id", "order_revenue", "has_promo"), "order_id", "left")
              .join(order_returns(t).select("order_id", "n_returns", "total_refund"), "order_id", "left")
              .withColumn("_counts", is_eligible() == 1))
    eligible = lambda column: F.when(F.col("_counts"), F.col(column))
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(F.col("order_status") == "cancelled").alias("n_cancelled"),
        F.count_if("_counts").alias("n_eligible_orders"),
        F.min(eligible("order_date")).alias("first_order_date"),
        F.max(eligible("order_date")).alias("last_order_date"),
        F.sum(eligible("order_revenue")).alias("revenue"),
        F.count_if(F.col("_counts") & (F.col("has_promo") == 1)).alias("n_promo_orders"),
        F.mode(eligible("order_source"), True).alias("main_source"),
        F.sum("n_returns").alias("n_returns"), F.sum("total_refund").alias("total_refund"))


@job
def mart_customers(t: Catalog, out_dir: str | None = None) -> DataFrame:
    """One row per customer with lifetime orders, revenue, returns and reviews.

    Customers without orders are kept.  Revenue, dates, promotion use and the main
    source cover eligible orders; order, cancellation and return counts cover all.
    The mart is written to ``<out_dir>/marts/mart_customers``.
    """
    reviews = t.reviews.dropDuplicates(["review_id"]).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("rating").alias("avg_rating"))
    customers = dimension_join(t.customers, t.geography.select("zip", "region"), "zip")
    wide = customers.join(customer_orders(t), "customer_id", "left").join(reviews, "customer_id", "left")
    wide = wide.withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in COUNTS}
                            | {c: F.coalesce(c, F.lit(0.0)) for c in ("revenue", "total_refund")})
    mart = wide.select(
        "customer_id", "gender", "age_group", "acquisition_channel", "region", "n_orders", "n_cancelled",
        "n_eligible_orders", "first_order_date", "last_order_date", "revenue",
        F.try_divide("revenue", "n_eligible_orders").alias("aov"), "n_promo_orders", "main_source", "n_returns",
        "total_refund", (F.col("revenue") - F.col("total_refund")).alias("net_revenue"), "n_reviews", "avg_rating")
    path = f"{output_root(t.spark, out_dir)}/marts/mart_customers"
    write_parquet(mart, path)
    return t.spark.read.schema(mart.schema).parquet(path)
