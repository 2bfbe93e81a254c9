"""Approximate statistics for dashboards over very large order tables.

HyperLogLog distinct counts (Apache DataSketches, exact-list mode for small
groups, about 1% relative error for large ones) and Greenwald-Khanna
quantiles are both mergeable sketches: each task builds a small sketch and
only the sketches are shuffled, so the cost does not depend on how many
distinct customers or order values exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.operators.joins import dimension_join
from retailspark.plans.common import distinct_orders, eligible_orders
from retailspark.sources.catalog import Catalog, job

# log2 of the HyperLogLog sketch size: 2^14 buckets, about 0.8% relative error.
HLL_LG_K = 14
# Accuracy of the quantile sketch: rank error about 1 / accuracy of the rows.
QUANTILE_ACCURACY = 10_000


@job
def approx_distinct_customers_monthly(t: Catalog, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ordering customers per month and order source.

    Repeated order rows carry the same customer, so the raw rows are
    sketched directly; no de-duplication shuffle is needed.
    """
    o = t.shop_orders.where(F.col("customer_id").isNotNull())
    return o.groupBy(F.trunc("order_date", "month").alias("month"), "order_source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double")
        .alias("est_customers"))


@job
def approx_order_value_quantiles(t: Catalog, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 95th percentile of eligible order value per region."""
    o = dimension_join(eligible_orders(t).select("zip", "order_revenue"),
                       t.geography.select("zip", "region"), "zip", "inner")
    o = o.where(F.col("region").isNotNull())
    q = F.percentile_approx("order_revenue", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = o.groupBy("region").agg(F.count(F.lit(1)).alias("n_orders"), q.alias("q"))
    return out.select("region", "n_orders", *[F.col("q")[i].alias(name) for i, name in
                                              enumerate(("q25", "q50", "q75", "q95"))])
