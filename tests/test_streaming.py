"""Streaming and incremental jobs on small hand-built arrivals: lines before
their order, repeated rows, a replayed batch and a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from retailspark.sources.schemas import SCHEMAS
from retailspark.streaming import incremental_orders, returns_stream

D1, D2 = dt.date(2022, 1, 1), dt.date(2022, 1, 2)


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(path)


def _stream(spark, path, schema):
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(path))


def test_returns_stream_drops_repeats(spark, scratch_dir):
    schema = SCHEMAS["product_returns"]
    r = lambda rid, d, reason, amt: (rid, 1, 1, d, reason, 1, amt)
    _write(spark, [r("a", D1, "defective", 10.0), r("b", D1, "defective", 5.0)], schema,
           f"{scratch_dir}/src/1")
    _write(spark, [r("a", D1, "defective", 10.0), r("c", D2, "wrong_size", 1.0)], schema,
           f"{scratch_dir}/src/2")
    returns_stream.start_returns_stream(_stream(spark, f"{scratch_dir}/src", schema),
                                        f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    got = {(x.return_date, x.return_reason): (x.n_returns, x.refund)
           for x in returns_stream.read_daily_refunds(spark, f"{scratch_dir}/out").collect()}
    assert got == {(D1, "defective"): (2, 15.0), (D2, "wrong_size"): (1, 1.0)}


def test_incremental_mart_equals_full_rebuild(spark, scratch_dir, sf0001):
    from retailspark.plans.marts import mart_orders
    tables = {n: spark.read.parquet(f"{sf0001}/{n}.parquet") for n in incremental_orders.ORDER_TABLES}
    store = f"{scratch_dir}/store"
    bucket = lambda df, k: df.where(F.pmod(F.col("order_id"), F.lit(2)) == k)
    b0 = {n: (bucket(df, 0) if "order_id" in df.columns else df) for n, df in tables.items()}
    # the second batch carries the remaining orders and, late, the lines of the first
    b1 = {n: (bucket(df, 1) if "order_id" in df.columns else df.limit(0))
          for n, df in tables.items()}
    b0["order_items"] = tables["order_items"].limit(0)
    b1["order_items"] = tables["order_items"]
    assert incremental_orders.apply_batch(spark, store, b0, "first")
    assert incremental_orders.apply_batch(spark, store, b1, "second")
    assert not incremental_orders.apply_batch(spark, store, b1, "second")
    got = incremental_orders.read_mart(spark, store)
    want = mart_orders(spark, sf0001).select(*incremental_orders.MART_COLUMNS)
    assert got.count() == want.count()
    assert got.subtract(want).count() == 0 and want.subtract(got).count() == 0


def test_equal_lines_in_two_batches_both_count(spark, scratch_dir):
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in incremental_orders.ORDER_TABLES}
    order = spark.createDataFrame([(1, D1, 7, 1, "paid", "cod", "mobile", "direct")], SCHEMAS["shop_orders"])
    line = {"order_items": spark.createDataFrame([(1, 1, 2, 10.0, None, None, None)], SCHEMAS["order_items"])}
    assert incremental_orders.apply_batch(spark, scratch_dir, empty | {"shop_orders": order}, 0)
    # 1/a and 2 hold equal lines; 2 is delivered twice
    got = [incremental_orders.apply_batch(spark, scratch_dir, line, k) for k in ("1/a", 2, 2)]
    assert got == [True, True, False]
    row = incremental_orders.read_mart(spark, scratch_dir).first()
    assert (row.n_items, row.order_revenue) == (2, 40.0)
