"""Declared schemas of the twelve raw shop tables.

Ids are longs, money is double, dates carry no time of day.  The order of
fields is the order the tables are stored in.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S, I, DT = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("product_id", L), ("product_name", S), ("category", S), ("segment", S),
        ("size", S), ("color", S), ("price", D), ("cogs", D)),
    "promotions": _schema(
        ("promo_id", S), ("promo_name", S), ("promo_type", S), ("discount_value", D),
        ("start_date", DT), ("end_date", DT), ("applicable_category", S),
        ("promo_channel", S), ("stackable_flag", I), ("min_order_value", L)),
    "geography": _schema(("zip", L), ("city", S), ("region", S), ("district", S)),
    "daily_sales": _schema(("date", DT), ("revenue", D), ("cogs", D)),
    "web_traffic": _schema(
        ("date", DT), ("sessions", L), ("unique_visitors", L), ("page_views", L),
        ("bounce_rate", D), ("avg_session_duration_sec", D), ("traffic_source", S)),
    "inventory": _schema(
        ("snapshot_date", DT), ("product_id", L), ("stock_on_hand", L),
        ("units_received", L), ("units_sold", L), ("stockout_days", L),
        ("days_of_supply", D), ("fill_rate", D), ("stockout_flag", I),
        ("overstock_flag", I), ("reorder_flag", I), ("sell_through_rate", D),
        ("product_name", S), ("category", S), ("segment", S), ("year", I), ("month", I)),
    "customers": _schema(
        ("customer_id", L), ("zip", L), ("city", S), ("signup_date", DT),
        ("gender", S), ("age_group", S), ("acquisition_channel", S)),
    "shop_orders": _schema(
        ("order_id", L), ("order_date", DT), ("customer_id", L), ("zip", L),
        ("order_status", S), ("payment_method", S), ("device_type", S), ("order_source", S)),
    "order_items": _schema(
        ("order_id", L), ("product_id", L), ("quantity", L), ("unit_price", D),
        ("discount_amount", D), ("promo_id", S), ("promo_id_2", S)),
    "payments": _schema(
        ("order_id", L), ("payment_method", S), ("payment_value", D), ("installments", L)),
    "shipments": _schema(
        ("order_id", L), ("ship_date", DT), ("delivery_date", DT), ("shipping_fee", D)),
    "product_returns": _schema(
        ("return_id", S), ("order_id", L), ("product_id", L), ("return_date", DT),
        ("return_reason", S), ("return_quantity", L), ("refund_amount", D)),
}

SHOP_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Columns whose rows are copies of each other when the key repeats.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "product_returns": ("return_id",),
    "inventory": ("product_id", "snapshot_date"),
}
