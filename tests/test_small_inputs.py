"""Small hand-built inputs for rules that the shop tables rarely exercise."""

import datetime as dt

from retailspark.plans import product_analysis, profiling
from retailspark.sources.catalog import Catalog

import numpy as np
import pandas as pd


def test_csv_catalog_infers_types(spark, scratch_dir):
    # a made-up raw shipments file whose dates use a day/month/year layout
    pd.DataFrame({"order_id": [1, 2], "ship_date": ["03/07/2020", "04/07/2020"],
                  "shipping_fee": [1.5, 0.0]}).to_csv(f"{scratch_dir}/shipments.csv", index=False)
    t = Catalog(spark, scratch_dir, suffix=".csv")
    rows = {r.column_name: r for r in profiling.profile_schema(t, tables=["shipments"]).collect()}
    assert rows["ship_date"].date_like_text and rows["ship_date"].inferred_type == "string"
    samples = profiling.date_text_samples(t, tables=["shipments"]).collect()
    assert [(r.column_name, sorted(r.sample_values)) for r in samples] == [("ship_date", ["03/07/2020", "04/07/2020"])]
    assert rows["order_id"].inferred_type == "int" and rows["order_id"].ordinal == 1
    dates = profiling.profile_dates(t, tables=["shipments"]).collect()[0]
    assert dates.n_unparsable == 2


def test_quadrant_finds_its_median_without_gathering_all_products(spark):
    products = spark.createDataFrame([(k, 10.0, cogs) for k, cogs in enumerate((9.0, 7.0, 4.0, 1.0))],
                                     "product_id long, price double, cogs double")
    items = spark.createDataFrame([(1, k, 10, 10.0, None) for k in range(4)],
                                  "order_id long, product_id long, quantity long, unit_price double, "
                                  "discount_amount double")
    returns = spark.createDataFrame([("a", 1, 1, 10.0), ("b", 3, 1, 10.0)],
                                    "return_id string, product_id long, return_quantity long, refund_amount double")
    got = product_analysis.product_action_quadrant(Catalog.from_frames(
        spark, {"products": products, "order_items": items, "product_returns": returns}))
    assert {r.product_id: (round(r.margin_threshold, 9), r.quadrant) for r in got.collect()} == {
        0: (0.45, "Milk"), 1: (0.45, "Drop"), 2: (0.45, "Star"), 3: (0.45, "Fix")}
    assert "SinglePartition" not in got._jdf.queryExecution().executedPlan().toString()
