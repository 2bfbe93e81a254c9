"""The five data marts and the calendar dimension.

Each mart aggregates its many-side inputs per key before joining them to
its grain, so no join multiplies rows:

* mart_order_lines   one row per order line (fact grain kept exactly)
* mart_orders        one row per distinct order
* mart_products      one row per product
* mart_daily_ops     one row per calendar day, with the holiday calendar
* mart_promotion_perf one row per promotion

Order-level joins all use order_id, so the per-order aggregates and the
de-duplicated orders share one hash partitioning.  Small dimensions go
through a checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.functions.calendar import calendar_columns, day_span
from retailspark.functions.exprs import (SHIPPED_STATUSES, days_between, flag, gross_margin,
                                         is_eligible, nonzero_ratio, ratio)
from retailspark.operators.joins import dimension_join, key_profile
from retailspark.plans.clean import clean_all, clean_frames, ingest_raw_tables
from retailspark.plans.common import (by_order, distinct_inventory, distinct_orders, distinct_returns,
                                      in_parts, lines, order_line_totals, order_revenue, product_lifetime)
from retailspark.session import output_root, run_concurrently
from retailspark.sources.catalog import Catalog, job
from retailspark.sources.sinks import write_parquet

DAILY_OPS_END = "2024-07-01"
TRAIN_END = "2022-12-31"

# Dimension tables and the key that must be unique before the mart joins.
DIMENSION_KEYS = (
    ("products", "product_id"), ("customers", "customer_id"), ("geography", "zip"),
    ("promotions", "promo_id"), ("payments", "order_id"), ("shipments", "order_id"),
)


def _zero(c: str, dtype: str = "long"):
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)


@job
def mart_order_lines(t: Catalog) -> DataFrame:
    """One wide row per order line, row count equal to order_items.

    Customer and geography attributes are attached to the orders first.  Only
    then are these dealt by order_id, once for removing repeats and for the lines.  Products and
    promotions are broadcast: the promotion key is null on most lines, and
    a shuffle would send all of those to one task.
    """
    orders = t.shop_orders.select(
        "order_id", "order_date", "customer_id", "zip", "order_status", "payment_method",
        "device_type", "order_source")
    cust = t.customers.select("customer_id", "gender", "age_group")
    geo = t.geography.select("zip", "region", "district")
    order_dim = dimension_join(dimension_join(orders, cust, "customer_id", keys_in=t.shop_orders), geo, "zip").drop("zip")
    items = lines(t).drop("promo_id_2")
    out = by_order(t, items).join(by_order(t, order_dim).dropDuplicates(["order_id"]), "order_id", "left")
    out = dimension_join(out, t.products.select("product_id", "category", "segment", "size",
                                                "price", "cogs"), "product_id")
    out = dimension_join(out, t.promotions.select("promo_id", "promo_type", "discount_value"),
                         "promo_id")
    d = F.col("order_date")
    return out.select(
        "order_id", "product_id", "quantity", "unit_price", "discount_amount", "promo_id",
        "line_revenue", "category", "segment", "size", "price", "cogs", "order_date",
        "customer_id", "order_status", "payment_method", "device_type", "order_source",
        is_eligible().alias("is_revenue_eligible"), "gender", "age_group", "region", "district",
        "promo_type", "discount_value",
        F.year(d).alias("order_year"), F.month(d).alias("order_month"),
        F.quarter(d).alias("order_quarter"), F.weekday(d).alias("order_dow"))


def order_returns(t: Catalog) -> DataFrame:
    return by_order(t, distinct_returns(t)).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.sum("return_quantity").alias("total_return_qty"),
        F.sum("refund_amount").alias("total_refund"))


@job
def mart_orders(t: Catalog) -> DataFrame:
    """One row per distinct order with line, payment, shipment and return totals."""
    pay = t.payments.select("order_id", "payment_value", "installments")
    ship = t.shipments.select("order_id", "ship_date", "delivery_date",
                              F.lit(1).alias("_shipped"))
    cust = t.customers.select("customer_id", "signup_date")
    geo = t.geography.select("zip", "region")
    # Customers and regions first, while the rows are narrow.
    o = dimension_join(dimension_join(t.shop_orders, cust, "customer_id", keys_in=t.shop_orders), geo, "zip")
    out = (by_order(t, o).dropDuplicates(["order_id"]).join(order_line_totals(t), "order_id", "left")
           .join(pay, "order_id", "left")
           .join(ship, "order_id", "left")
           .join(order_returns(t), "order_id", "left"))
    has_ship = F.coalesce(F.col("_shipped"), F.lit(0))
    status = F.col("order_status")
    return out.select(
        "order_id", "order_date", "customer_id", "order_status", "payment_method", "device_type",
        "order_source", _zero("n_items"), _zero("n_unique_products"), _zero("total_quantity"),
        _zero("order_revenue", "double"), _zero("total_discount", "double"),
        _zero("has_promo", "int"), "payment_value", "installments", "region",
        has_ship.cast("int").alias("has_shipment"), "ship_date", "delivery_date",
        _zero("n_returns"), _zero("total_return_qty"), _zero("total_refund", "double"),
        flag(status == "returned").alias("is_returned"),
        flag(status == "cancelled").alias("is_cancelled"),
        flag(status.isin(*SHIPPED_STATUSES) & (has_ship == 0)).alias("flag_status_shipment_mismatch"),
        days_between("order_date", "signup_date").cast("int").alias("customer_tenure_days"),
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))


def top_return_reason(t: Catalog) -> DataFrame:
    """Most frequent return reason per product, ties to the smallest reason."""
    counts = (distinct_returns(t).where(F.col("return_reason").isNotNull())
              .groupBy("product_id", "return_reason").agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("product_id").agg(
        F.min_by("return_reason", F.struct(-F.col("n"), F.col("return_reason")))
        .alias("top_return_reason"))


def product_inventory(t: Catalog) -> DataFrame:
    return distinct_inventory(t).groupBy("product_id").agg(
        F.avg("stock_on_hand").alias("avg_stock_on_hand"),
        F.sum("units_received").alias("total_units_received"),
        F.avg("fill_rate").alias("avg_fill_rate"),
        F.sum("stockout_flag").alias("n_stockout_snapshots"))


@job
def mart_products(t: Catalog) -> DataFrame:
    """One row per product with lifetime sales, returns, inventory and flags."""
    base = product_lifetime(t)
    out = (base.join(top_return_reason(t), "product_id", "left")
           .join(product_inventory(t), "product_id", "left"))
    return out.select(
        "product_id", "category", "segment", "size", "price", "cogs",
        gross_margin().alias("gross_margin"),
        "n_lines", "n_orders", "units_sold", "revenue", "total_discount",
        "n_returns", "return_qty", "total_refund", "top_return_reason",
        nonzero_ratio("return_qty", "units_sold").alias("return_rate_qty"),
        nonzero_ratio("n_returns", "n_lines").alias("return_rate_rows"),
        (F.col("revenue") - F.col("total_refund")).alias("net_revenue"),
        "avg_stock_on_hand", _zero("total_units_received"), "avg_fill_rate",
        _zero("n_stockout_snapshots"),
        flag(F.col("n_lines") == 0).alias("flag_never_sold"))


@job
def holiday_calendar(t: Catalog, start: str | None = None, end: str = DAILY_OPS_END) -> DataFrame:
    """One row per day with calendar parts, shopping events, lunar new year and holidays."""
    if start is None:
        bounds = t.daily_sales.agg(F.min("date").alias("s")).select(
            "s", F.lit(end).cast("date").alias("e"))
    else:
        bounds = t.spark.range(1).select(F.lit(start).cast("date").alias("s"),
                                         F.lit(end).cast("date").alias("e"))
    days = day_span(bounds, "s", "e")
    return days.select("date", *calendar_columns("date"))


def daily_orders(t: Catalog) -> DataFrame:
    """Order figures per day, summed up per day and customer first."""
    status = F.col("order_status")
    o = distinct_orders(t).join(order_revenue(t), "order_id", "left").select(
        F.col("order_date").alias("date"), "customer_id", flag(status == "cancelled").alias("cancelled"),
        flag(status == "delivered").alias("delivered"), "order_revenue")
    per_customer = in_parts(t, o, "shop_orders", "date", "customer_id").groupBy("date", "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(c) for c in ("cancelled", "delivered", "order_revenue")])
    return per_customer.groupBy("date").agg(
        F.sum("n").alias("n_orders"),
        F.count("customer_id").alias("n_unique_customers"),
        F.sum("cancelled").cast("long").alias("n_cancelled"),
        F.sum("delivered").cast("long").alias("n_delivered"),
        F.coalesce(F.sum("order_revenue"), F.lit(0.0)).alias("revenue_from_orders"))


def monthly_inventory(t: Catalog) -> DataFrame:
    """Inventory per calendar month, over distinct snapshot rows of that month."""
    return distinct_inventory(t).groupBy(F.trunc("snapshot_date", "month").alias("_month")).agg(
        F.sum("stock_on_hand").alias("total_stock_on_hand"),
        F.sum("units_received").alias("total_units_received"),
        F.sum("units_sold").alias("total_units_sold_inv"),
        F.avg("stockout_days").alias("avg_stockout_days"),
        F.avg("stockout_flag").alias("pct_products_stockout"),
        F.avg("overstock_flag").alias("pct_products_overstock"),
        F.avg("fill_rate").alias("avg_fill_rate"),
        F.avg("sell_through_rate").alias("avg_sell_through"),
        F.countDistinct("product_id").alias("n_products_in_stock"))


@job
def daily_lagged_inventory(t: Catalog, lag_months: int = 1, end: str = DAILY_OPS_END) -> DataFrame:
    """Daily stock figures as known before the month began.

    Each day from the first sales day to ``end`` carries the inventory of the month
    ``lag_months`` before its own, so a forecast that uses it doesn't look ahead.
    The figures are null where that month has no snapshot.
    """
    days = holiday_calendar(t, end=end).select("date", F.add_months(F.trunc("date", "month"), -lag_months).alias("_month"))
    return days.join(monthly_inventory(t), "_month", "left").drop("_month")


def daily_returns(t: Catalog) -> DataFrame:
    return distinct_returns(t).groupBy(F.col("return_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.sum("refund_amount").alias("total_refund_daily"))


@job
def mart_daily_ops(t: Catalog, end: str = DAILY_OPS_END) -> DataFrame:
    """One row per day from the first sales day to ``end``.

    Every input is reduced to one row per day (or month) first, so all
    joins are between tables of at most a few thousand rows.
    """
    cal = holiday_calendar(t, end=end)
    sales = t.daily_sales.select("date", "revenue", "cogs")
    traffic = t.web_traffic.select("date", "sessions", "unique_visitors", "page_views",
                                   "bounce_rate", "avg_session_duration_sec", "traffic_source")
    out = (cal.select("date").join(sales, "date", "left").join(traffic, "date", "left")
           .join(daily_orders(t), "date", "left")
           .withColumn("_month", F.trunc("date", "month"))
           .join(monthly_inventory(t), "_month", "left")
           .join(daily_returns(t), "date", "left"))
    out = out.select(
        "date", "revenue", "cogs", "sessions", "unique_visitors", "page_views", "bounce_rate",
        "avg_session_duration_sec", "traffic_source",
        _zero("n_orders"), _zero("n_unique_customers"), _zero("n_cancelled"),
        _zero("n_delivered"), _zero("revenue_from_orders", "double"),
        "total_stock_on_hand", "total_units_received", "total_units_sold_inv",
        "avg_stockout_days", "pct_products_stockout", "pct_products_overstock", "avg_fill_rate",
        "avg_sell_through", "n_products_in_stock",
        _zero("n_returns"), _zero("total_refund_daily", "double"),
        flag(F.col("date") <= F.lit(TRAIN_END).cast("date")).alias("is_train_period"))
    return out.join(cal, "date", "left")


def promotion_usage(t: Catalog) -> DataFrame:
    """Per promo_id used on a line: lines, orders, units, revenue, discount.

    Lines without a promotion (most of them) are filtered out before the
    aggregation, so the null key never forms a group.
    """
    return t.derived("promotion_usage", lambda: (
        lines(t).where(F.col("promo_id").isNotNull()).groupBy("promo_id").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("order_id").alias("n_orders"),
            F.sum("quantity").alias("units"),
            F.sum("line_revenue").alias("revenue"),
            F.coalesce(F.sum("discount_amount"), F.lit(0.0)).alias("total_discount"))))


@job
def mart_promotion_perf(t: Catalog) -> DataFrame:
    """One row per promotion, used or not, with usage, revenue and returns on discount."""
    p = t.promotions
    out = p.join(promotion_usage(t), "promo_id", "left")
    duration = days_between("end_date", "start_date").cast("int")
    out = out.select(
        "promo_id", "promo_type", "discount_value", "start_date", "end_date",
        "applicable_category", _zero("n_lines"), _zero("n_orders"), _zero("units"),
        _zero("revenue", "double"), _zero("total_discount", "double"),
        duration.alias("promo_duration_days"))
    return out.select(
        "*",
        nonzero_ratio("revenue", "total_discount").alias("revenue_per_discount_unit"),
        ratio("revenue", "promo_duration_days").alias("revenue_per_day"),
        flag(F.col("n_lines") == 0).alias("flag_unused_promo"))


class DimensionKeyError(ValueError):
    pass


@job
def dimension_key_check(t: Catalog, strict: bool = False, out_dir: str | None = None
                        ) -> DataFrame:
    """Check that each dimension key is unique and non-null before the mart joins.

    With ``out_dir`` the check rows are written to ``<out_dir>/dimension_key_check``
    first; in strict mode a failed check then raises :class:`DimensionKeyError`.
    """
    parts = [key_profile(t.table(name), key).select(
        F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*")
        for name, key in DIMENSION_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("passed", (F.col("n_rows") == F.col("n_keys")) &
                         (F.col("n_null_keys") == 0))
    if out_dir:
        path = f"{out_dir.rstrip('/')}/dimension_key_check"
        write_parquet(out, path)
        out = t.spark.read.parquet(path)
    if strict:
        failed = [r.table_name for r in out.where(~F.col("passed")).collect()]
        if failed:
            raise DimensionKeyError(f"dimension keys not unique: {failed}")
    return out


MART_BUILDERS = {
    "mart_order_lines": (mart_order_lines, ("order_year",)),
    "mart_orders": (mart_orders, ("order_year",)),
    "mart_products": (mart_products, ()),
    "mart_daily_ops": (mart_daily_ops, ()),
    "mart_promotion_perf": (mart_promotion_perf, ()),
}


@job
def build_all_marts(t: Catalog, out_dir: str | None = None, strict: bool = True) -> DataFrame:
    """Check dimension keys, build the five marts from the cleaned tables and write
    them as zstd Parquet.

    Order-grain marts are partitioned by order_year so later jobs prune by
    year.  Every mart overwrites its folder, so a rerun is safe.
    """
    root = output_root(t.spark, out_dir)
    dimension_key_check(t, strict=strict, out_dir=root)
    rows = write_marts(t.with_frames(**clean_frames(t)), root)
    return t.spark.createDataFrame(rows, "mart_name string, n_rows bigint")


def write_marts(t: Catalog, root: str) -> list[tuple[str, int]]:
    """Build the five marts from a catalog of cleaned tables and write them below
    ``<root>/marts``; returns the rows of each."""
    def task(name, build, partition_by):
        return name, write_parquet(build(t), f"{root}/marts/{name}", partition_by)

    return run_concurrently([lambda n=n, b=b, p=p: task(n, b, p)
                             for n, (b, p) in MART_BUILDERS.items()])


#: The column whose total is a mart's revenue.
MART_REVENUE = {"mart_order_lines": "line_revenue", "mart_orders": "order_revenue", "mart_products": "revenue",
                "mart_daily_ops": "revenue_from_orders", "mart_promotion_perf": "revenue"}


def csv_to_marts(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw CSV files to the five marts: mart_name, n_rows, revenue.

    ``csv_dir`` holds ``<table>.csv`` for each of the twelve raw tables, with a header
    line.  Columns are found by name, and a value that doesn't fit its declared
    type stops the job with its table and column.  The typed tables, the cleaned
    ones and the marts are written below ``out_dir`` and overwritten on a rerun.
    """
    root = output_root(spark, out_dir)
    ingest_raw_tables(Catalog(spark, csv_dir), out_dir=root, fmt="csv")
    raw = Catalog(spark, f"{root}/raw", suffix="")
    clean_all(raw, out_dir=root)
    dimension_key_check(raw, strict=True, out_dir=root)
    counts = write_marts(Catalog(spark, f"{root}/clean", suffix=""), root)
    total = lambda name: spark.read.parquet(f"{root}/marts/{name}").agg(F.sum(MART_REVENUE[name])).first()[0]
    totals = run_concurrently([lambda n=n: total(n) for n, _ in counts])
    return spark.createDataFrame([(name, n, revenue or 0.0) for (name, n), revenue in zip(counts, totals)],
                                 "mart_name string, n_rows bigint, revenue double")
