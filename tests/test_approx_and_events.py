"""Sketch-based statistics within their stated error, and event analyses
against pandas."""

import numpy as np
import pandas as pd

from retailspark.plans import approx, events, marts


def test_distinct_customers_within_five_percent(spark, sf001):
    got = approx.approx_distinct_customers_monthly(spark, sf001).toPandas()
    o = pd.read_parquet(f"{sf001}/shop_orders.parquet")
    o["month"] = pd.to_datetime(o.order_date).dt.to_period("M").dt.to_timestamp().dt.date
    exact = o.dropna(subset=["customer_id"]).groupby(["month", "order_source"]).customer_id.nunique()
    merged = got.set_index(["month", "order_source"]).join(exact.rename("exact"), how="outer")
    assert merged.notna().all().all()
    assert (abs(merged.est_customers - merged.exact) <= 0.05 * merged.exact).all()


def test_order_value_quantiles_within_one_percent_rank(spark, sf001):
    got = approx.approx_order_value_quantiles(spark, sf001).toPandas().set_index("region")
    o = pd.read_parquet(f"{sf001}/shop_orders.parquet").drop_duplicates("order_id")
    o = o[o.order_status.isin(["delivered", "returned", "shipped", "paid"])]
    i = pd.read_parquet(f"{sf001}/order_items.parquet")
    i["r"] = i.quantity * i.unit_price - i.discount_amount.fillna(0)
    rev = i.groupby("order_id").r.sum()
    o = o.join(rev, on="order_id")
    o["r"] = o.r.fillna(0)
    g = pd.read_parquet(f"{sf001}/geography.parquet")
    o = o.merge(g[["zip", "region"]], on="zip")
    for region, grp in o.groupby("region"):
        vals = np.sort(grp.r.to_numpy())
        n = len(vals)
        assert got.loc[region, "n_orders"] == n
        for col, p in (("q25", .25), ("q50", .5), ("q75", .75), ("q95", .95)):
            v = got.loc[region, col]
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            target = p * (n - 1)
            assert hi > lo, "reported value is an actual order value"
            assert lo - 0.01 * n <= target <= hi - 1 + 0.01 * n


def test_event_uplift_and_curve(spark, sf001):
    cal = marts.holiday_calendar(spark, sf001).toPandas()
    s = pd.read_parquet(f"{sf001}/daily_sales.parquet").merge(cal, on="date")
    s = s[s.date <= pd.Timestamp("2022-12-31").date()]
    normal = s[(s.is_pre_tet_2w == 0) & (s.is_1111 == 0) & (s.is_1212 == 0) & (s.is_weekend == 0)]
    got = events.event_uplift(spark, sf001).toPandas().set_index("day_class")
    assert got.loc["Normal day", "n_days"] == len(normal)
    assert np.isclose(got.loc["Normal day", "avg_revenue"], normal.revenue.mean())
    wk = s[s.is_weekend == 1].revenue.mean()
    assert np.isclose(got.loc["Weekend", "uplift_pct"], 100 * (wk / normal.revenue.mean() - 1))
    curve = events.lunar_new_year_curve(spark, sf001).toPandas()
    s = s.dropna(subset=["days_to_tet"])
    s["cap"] = s.days_to_tet.clip(upper=30)
    want = s.groupby(["year", "cap"]).revenue.agg(["size", "mean"])
    assert len(curve) == len(want)
    assert curve.n_days.sum() == len(s)
