"""Large tables are dealt into more parts, so that no task grows with them."""

import pytest
from pyspark.sql import functions as F

from retailspark.plans import baskets, common, customer_analysis, events, marts, profiling
from retailspark.sources.catalog import Catalog


@pytest.fixture()
def many_parts(monkeypatch):
    """Tables of a few thousand rows count as large."""
    monkeypatch.setattr(common, "ROWS_PER_PART", 100)


def rows(df):
    return sorted((tuple(round(v, 4) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("build", [common.distinct_orders, common.order_revenue, common.order_line_totals])
def test_more_orders_make_more_parts(spark, sf0001, many_parts, build):
    t = Catalog(spark, sf0001)
    parts = t.shop_orders.count() // 100
    assert parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_task = build(t).groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 0.9 * parts
    assert max(r["count"] for r in per_task) < 200


@pytest.mark.parametrize("build", [
    events.discount_return_correlation, marts.mart_order_lines, marts.mart_orders,
    marts.mart_daily_ops, baskets.products_bought_together, customer_analysis.cohort_retention,
    profiling.profile_duplicates, profiling.profile_fk_orphans, profiling.profile_status_matrix])
def test_parts_do_not_change_the_rows(spark, sf0001, monkeypatch, build):
    expected = rows(build(spark, sf0001))
    monkeypatch.setattr(common, "ROWS_PER_PART", 100)
    assert rows(build(spark, sf0001)) == expected


def test_orders_are_shuffled_by_order_once(spark, sf0001, many_parts, capsys):
    """Removing repeated orders and joining lines, payments, shipments and returns share one shuffle."""
    t = Catalog(spark, sf0001)
    parts = t.shop_orders.count() // 100
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marts.mart_orders(t).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    by_order = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(order_id" in line]
    assert len(by_order) == 5 and all(f", {parts})" in line for line in by_order)


def test_customers_of_a_day_are_counted_in_parts(spark, sf0001, many_parts, capsys):
    """Sums per day and customer are made by more tasks where there are more orders."""
    t = Catalog(spark, sf0001)
    parts = t.shop_orders.count() // 100
    marts.daily_orders(t).explain()
    by_customer = [line for line in capsys.readouterr().out.splitlines()
                   if "Exchange hashpartitioning(" in line and "customer_id" in line]
    assert by_customer and all(f", {parts})" in line for line in by_customer)
