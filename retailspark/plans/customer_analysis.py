"""Customer and channel analyses: demographics, device and payment mix,
cancellation, channel funnel, traffic sources, RFM segments and channel
quality.

All order-level figures come from distinct orders with their line revenue
summed per order first.  RFM scoring needs exact quantiles and a rank over
all customers; both are computed without gathering customers into one
task (see :mod:`retailspark.operators.ranking`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.exprs import nonzero_ratio
from retailspark.operators.joins import dimension_join
from retailspark.operators.ranking import (interpolated_quantiles, order_statistics,
                                            value_histogram)
from retailspark.plans.common import distinct_orders, eligible_orders
from retailspark.session import checkpoint_dir, run_concurrently
from retailspark.sources.catalog import Catalog, job

TRAIN_END = "2022-12-31"
QUINTILE_PROBS = (0.2, 0.4, 0.6, 0.8)

# Ordered RFM segment rules: first rule that holds names the customer.
SEGMENT_RULES = (
    ("Champions", "rfm_total >= 13"),
    ("Loyal", "rfm_total >= 10"),
    ("New / Promising", "r_score >= 4"),
    ("At Risk", "r_score <= 2 AND f_score >= 3"),
    ("Lost", "r_score <= 2"),
)
DEFAULT_SEGMENT = "Need Attention"


@job
def customer_demographics(t: Catalog) -> DataFrame:
    """Eligible orders and revenue by age group, gender and region."""
    o = eligible_orders(t).select("order_id", "customer_id", "zip", "order_revenue")
    o = dimension_join(o, t.customers.select("customer_id", "age_group", "gender"), "customer_id",
                       keys_in=t.shop_orders)
    o = dimension_join(o, t.geography.select("zip", "region"), "zip")
    o = o.where(F.col("age_group").isNotNull() & F.col("gender").isNotNull() &
                F.col("region").isNotNull())
    out = o.groupBy("age_group", "gender", "region").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("order_revenue").alias("revenue"))
    return out.withColumn("aov", nonzero_ratio("revenue", "n_orders"))


@job
def device_payment_revenue(t: Catalog) -> DataFrame:
    """Revenue of eligible orders by device type and payment method."""
    o = eligible_orders(t).where(F.col("device_type").isNotNull())
    return o.groupBy("device_type", "payment_method").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("order_revenue").alias("revenue"))


@job
def payment_cancel_rate(t: Catalog) -> DataFrame:
    """Cancellation rate (percent) per payment method over all orders."""
    out = distinct_orders(t).groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum((F.col("order_status") == "cancelled").cast("long")).alias("n_cancelled"))
    return out.select("payment_method", "n_orders",
                      F.coalesce("n_cancelled", F.lit(0)).cast("long").alias("n_cancelled"),
                      (100.0 * nonzero_ratio(F.coalesce("n_cancelled", F.lit(0)), "n_orders"))
                      .alias("cancel_rate"))


@job
def channel_funnel(t: Catalog) -> DataFrame:
    """Per order source: eligible orders, customers, revenue, AOV, revenue per customer."""
    out = eligible_orders(t).groupBy("order_source").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.countDistinct("customer_id").alias("n_unique_customers"),
        F.sum("order_revenue").alias("revenue"))
    return out.select("*", nonzero_ratio("revenue", "n_orders").alias("aov"),
                      nonzero_ratio("revenue", "n_unique_customers").alias("revenue_per_customer"))


@job
def traffic_source_summary(t: Catalog, end: str = TRAIN_END) -> DataFrame:
    """Sessions and mean bounce rate per traffic source up to ``end``."""
    w = t.web_traffic.where(F.col("date") <= F.lit(end).cast("date"))
    return w.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("sessions").alias("total_sessions"),
        F.avg("bounce_rate").alias("avg_bounce"))


def _bin_by_edges(c, edges) -> F.Column:
    """1 + number of edges strictly below the value."""
    total = F.lit(1)
    for e in edges:
        total = total + F.when(c > F.lit(e), 1).otherwise(0)
    return total


def rfm_base(t: Catalog) -> DataFrame:
    """Per customer with eligible orders: recency, frequency, monetary."""
    snapshot = distinct_orders(t).agg(F.date_add(F.max("order_date"), 1).alias("snapshot"))
    per_customer = (eligible_orders(t).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(
                        F.max("order_date").alias("last_order"),
                        F.count(F.lit(1)).alias("frequency"),
                        F.sum("order_revenue").alias("monetary")))
    snap = snapshot.collect()[0]["snapshot"]
    return per_customer.select(
        "customer_id",
        F.datediff(F.lit(snap), F.col("last_order")).cast("int").alias("recency"),
        "frequency", "monetary")


def _frequency_cuts(base: DataFrame, n: int) -> list[tuple[int, int]]:
    """For each p, the (frequency, customer_id) pair at rank floor(1 + (n-1)p).

    A customer's rank by (frequency, customer_id) exceeds 1 + (n-1)p exactly
    when its pair is greater than that pair.  The frequency at that rank and
    the customers below it come from the frequency histogram (few distinct
    values); the customer id at the remaining offset among customers with
    that frequency is an exact order statistic of that group.
    """
    import math
    ranks = [math.floor(1 + (n - 1) * p) for p in QUINTILE_PROBS]
    hist = value_histogram(base, "frequency")
    if hist is None:
        freq_at = order_statistics(base, "frequency", ranks)
        below = {r: base.where(F.col("frequency") < int(freq_at[r])).count() for r in ranks}
    else:
        freq_at, below, seen = {}, {}, 0
        for value, count in hist:
            for r in ranks:
                if r not in freq_at and r <= seen + count:
                    freq_at[r], below[r] = value, seen
            seen += count

    def cut(r):
        f = int(freq_at[r])
        group = base.where(F.col("frequency") == f)
        cid = order_statistics(group, "customer_id", [r - below[r]])
        return f, int(cid[r - below[r]])

    return run_concurrently([lambda r=r: cut(r) for r in ranks])


@job
def rfm_segments(t: Catalog) -> DataFrame:
    """Recency, frequency and monetary quintile scores and a named segment.

    The per-customer table is checkpointed to the shared checkpoint folder
    once, because the quantile passes read it several times.
    """
    checkpoint_dir(t.spark)
    base = rfm_base(t).checkpoint(eager=True)
    n = base.count()
    if n == 0:
        empty = base.select("customer_id", "recency", "frequency", "monetary",
                            *[F.lit(None).cast("int").alias(c)
                              for c in ("r_score", "f_score", "m_score", "rfm_total")],
                            F.lit(None).cast("string").alias("segment"))
        return empty
    # the three searches are independent: run their small jobs side by side
    (_, m_edges), (_, r_edges), cuts = run_concurrently([
        lambda: interpolated_quantiles(base, "monetary", QUINTILE_PROBS),
        lambda: interpolated_quantiles(base, "recency", QUINTILE_PROBS),
        lambda: _frequency_cuts(base, n)])
    f_score = F.lit(1)
    for f, cid in cuts:
        above = (F.col("frequency") > f) | ((F.col("frequency") == f) & (F.col("customer_id") > cid))
        f_score = f_score + F.when(above, 1).otherwise(0)
    scored = base.select(
        "*",
        (F.lit(6) - _bin_by_edges(F.col("recency"), r_edges)).cast("int").alias("r_score"),
        f_score.cast("int").alias("f_score"),
        _bin_by_edges(F.col("monetary"), m_edges).cast("int").alias("m_score"))
    scored = scored.withColumn("rfm_total",
                               (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
    seg = None
    for name, rule in SEGMENT_RULES:
        seg = F.when(F.expr(rule), F.lit(name)) if seg is None else seg.when(F.expr(rule), F.lit(name))
    seg = seg.otherwise(F.lit(DEFAULT_SEGMENT))
    return scored.select("customer_id", "recency", "frequency", "monetary", "r_score",
                         "f_score", "m_score", "rfm_total", seg.alias("segment"))


@job
def channel_quality(t: Catalog) -> DataFrame:
    """Per order source: share of Champions, Loyal and At Risk customers and a score.

    A customer's source is their most frequent order source (ties to the
    smallest name), found from (customer, source) counts.
    """
    e = eligible_orders(t).where(F.col("customer_id").isNotNull())
    modal = (e.groupBy("customer_id", "order_source").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("customer_id").agg(
                 F.min_by("order_source", F.struct(-F.col("n"), F.col("order_source")))
                 .alias("order_source")))
    seg = rfm_segments(t).select("customer_id", "segment")
    cust = modal.join(seg, "customer_id", "inner")
    shares = cust.groupBy("order_source").agg(
        F.count(F.lit(1)).alias("n_customers"),
        *[(100.0 * F.avg((F.col("segment") == name).cast("double"))).alias(alias)
          for name, alias in (("Champions", "pct_champions"), ("Loyal", "pct_loyal"),
                              ("At Risk", "pct_at_risk"))])
    rev = eligible_orders(t).groupBy("order_source").agg(
        F.sum("order_revenue").alias("revenue"), F.count(F.lit(1)).alias("_orders"))
    out = shares.join(rev, "order_source", "left")
    return out.select(
        "order_source", "n_customers", "pct_champions", "pct_loyal", "pct_at_risk",
        (2 * F.col("pct_champions") + F.col("pct_loyal")).alias("quality_score"),
        "revenue", nonzero_ratio("revenue", "_orders").alias("aov"))


@job
def aov_by_region(t: Catalog) -> DataFrame:
    """Average order value and order count per region over eligible orders."""
    o = dimension_join(eligible_orders(t).select("zip", "order_revenue"),
                       t.geography.select("zip", "region"), "zip", "inner")
    out = o.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("order_revenue").alias("revenue"))
    return out.withColumn("aov", nonzero_ratio("revenue", "n_orders"))


@job
def cohort_retention(t: Catalog) -> DataFrame:
    """Monthly cohorts by first eligible order: who orders again in each later month, and value so far.

    Orders are summed per customer and month first, so that a customer with
    very many orders is a few rows.
    """
    monthly = (eligible_orders(t).where(F.col("order_date").isNotNull())
               .groupBy("customer_id", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("order_revenue").alias("revenue")))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cells = placed.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_active"), F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since")
    return (cells.withColumn("cohort_size", F.first("n_active").over(so_far))
            .withColumn("value_per_customer", F.sum("revenue").over(so_far) / F.col("cohort_size"))
            .select("cohort_month", "months_since", "cohort_size", "n_active",
                    (F.col("n_active") / F.col("cohort_size")).alias("retention"), "revenue", "value_per_customer"))
