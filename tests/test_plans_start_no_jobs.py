"""Planning a job must not run aggregates over order lines just to size them."""

import pytest

from retailspark.plans import marts, product_analysis
from retailspark.sources.catalog import Catalog


@pytest.mark.parametrize("build", [marts.mart_products, marts.mart_promotion_perf, product_analysis.category_overview,
                                   product_analysis.return_risk_tiers])
def test_no_job_before_the_first_action(spark, sf0001, build):
    t = Catalog(spark, sf0001)
    for name in ("products", "promotions", "order_items", "product_returns", "inventory", "shop_orders"):
        t.table(name)  # reading a table's footer is a job of its own
    spark.sparkContext.setJobGroup("planning", build.__name__)
    try:
        build(t)
        started = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    finally:
        spark.sparkContext.setJobGroup("tests", "tests")
    assert len(started) == 0
