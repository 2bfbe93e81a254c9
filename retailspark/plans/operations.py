"""Fulfilment and stock analyses: delivery lead times per region, and
monthly inventory health per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from retailspark.functions.exprs import count_if, days_between
from retailspark.operators.joins import dimension_join
from retailspark.plans.common import distinct_orders
from retailspark.sources.catalog import Catalog, job


@job
def delivery_lead_time_by_region(t: Catalog) -> DataFrame:
    """Shipments per region (by the order's zip): delivered share, mean and
    median lead time in days, and shipments delivered before they shipped.

    Lead times are whole days with few distinct values, so the exact
    median's per-region value map stays small.
    """
    s = t.shipments.select("order_id", days_between("delivery_date", "ship_date").alias("lead"))
    o = distinct_orders(t).select("order_id", "zip")
    j = dimension_join(s.join(o, "order_id", "inner"), t.geography.select("zip", "region"),
                       "zip", "inner").where(F.col("region").isNotNull())
    return j.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_shipments"),
        F.count("lead").alias("n_delivered"),
        F.avg("lead").alias("mean_lead_days"),
        F.median("lead").cast("double").alias("median_lead_days"),
        count_if(F.col("lead") < 0).alias("n_delivered_before_ship"))


@job
def inventory_health(t: Catalog) -> DataFrame:
    """Per product category and month: products stocked, stockouts, days of
    supply, reorder and overstock flags, units received and sold.

    A product counts once per month, on its latest snapshot of that month
    (some months carry an extra mid-month snapshot); exact repeated rows
    are dropped first.  Inventory is a product-by-month table, so its
    shuffles are bounded by the catalogue, not by order volume.
    """
    month = F.trunc("snapshot_date", "month")
    inv = t.inventory.dropDuplicates().withColumn("snapshot_month", month)
    last = F.max("snapshot_date").over(Window.partitionBy("product_id", "snapshot_month"))
    snap = inv.withColumn("_last", last).where(F.col("snapshot_date") == F.col("_last"))
    snap = dimension_join(snap.drop("category"), t.products.select("product_id", "category"),
                          "product_id", "left")
    flag = lambda c: F.col(c) == 1
    return snap.groupBy("category", "snapshot_month").agg(
        F.countDistinct("product_id").alias("n_products"),
        count_if(flag("stockout_flag")).alias("n_stockout"),
        (count_if(flag("stockout_flag")) / F.count(F.lit(1))).alias("stockout_share"),
        F.sum("stockout_days").cast("long").alias("stockout_days"),
        F.avg("days_of_supply").alias("mean_days_of_supply"),
        count_if(flag("reorder_flag")).alias("n_reorder"),
        count_if(flag("overstock_flag")).alias("n_overstock"),
        F.sum("units_received").cast("long").alias("units_received"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        F.avg("fill_rate").alias("mean_fill_rate"),
        F.avg("sell_through_rate").alias("mean_sell_through"))
