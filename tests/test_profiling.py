"""Profiles against pandas over the raw tables (the copy with nulls and
repeats makes every counting rule matter)."""

import numpy as np
import pandas as pd
import pytest

from retailspark.plans import profiling
from retailspark.sources.schemas import SHOP_TABLES

TABLES = ["products", "promotions", "customers", "shop_orders", "order_items",
          "product_returns", "inventory", "shipments"]


@pytest.fixture(scope="module")
def frames(odd_dir):
    return {t: pd.read_parquet(f"{odd_dir}/{t}.parquet") for t in SHOP_TABLES}


def by_key(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.to_dict("records")}


def test_missing(spark, odd_dir, frames):
    got = by_key(profiling.profile_missing(spark, odd_dir).toPandas(), ["table_name", "column_name"])
    want = {}
    for t, df in frames.items():
        for c in df.columns:
            n = int(df[c].isna().sum())
            if n:
                want[(t, c)] = n
    assert {k: v["n_missing"] for k, v in got.items()} == want


def test_categorical_and_high_cardinality(spark, odd_dir, frames):
    cat = profiling.profile_categorical(spark, odd_dir).toPandas()
    high = by_key(profiling.profile_high_cardinality(spark, odd_dir).toPandas(),
                  ["table_name", "column_name"])
    for t, df in frames.items():
        for c in df.columns:
            if pd.api.types.infer_dtype(df[c], skipna=True) not in ("string", "empty"):
                continue
            counts = df[c].value_counts(dropna=True)
            if len(counts) <= 50:
                rows = cat[(cat.table_name == t) & (cat.column_name == c)]
                assert rows.n.sum() == len(df), (t, c)
                assert np.isclose(rows.pct.sum(), 100.0)
                assert len(rows) == len(counts) + int(df[c].isna().any())
            else:
                r = high[(t, c)]
                assert r["n_distinct"] == len(counts)
                assert r["n_singletons"] == int((counts == 1).sum())
                ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))
                assert list(r["top_values"]) == [v for v, _ in ordered[:10]]
                rev = sorted(counts.items(), key=lambda kv: (kv[1], kv[0].encode()))
                assert list(r["bottom_values"]) == [v for v, _ in rev[:10]]


def test_numeric(spark, odd_dir, frames):
    got = by_key(profiling.profile_numeric(spark, odd_dir, tables=TABLES).toPandas(),
                 ["table_name", "column_name"])
    for t in TABLES:
        df = frames[t]
        for c in df.columns:
            if not pd.api.types.is_numeric_dtype(df[c]):
                continue
            s = df[c].dropna().astype(float)
            r = got[(t, c)]
            assert r["n"] == len(s)
            if len(s):
                assert np.isclose(r["mean"], s.mean())
                assert np.isclose(r["median"], s.quantile(0.5))
                assert np.isclose(r["q25"], s.quantile(0.25))
                assert np.isclose(r["q75"], s.quantile(0.75))
                assert r["n_zero"] == int((s == 0).sum()) and r["n_negative"] == int((s < 0).sum())
            if len(s) > 1:
                assert np.isclose(r["std"], s.std())


def test_keys_and_duplicates(spark, odd_dir, frames):
    keys = by_key(profiling.profile_keys(spark, odd_dir).toPandas(), ["table_name", "column_name"])
    for t, df in frames.items():
        for c in df.columns:
            if c.endswith("_id") or c == "zip":
                r = keys[(t, c)]
                assert r["n_distinct"] == df[c].nunique()
                assert r["n_dups"] == len(df) - df[c].nunique()
    dups = by_key(profiling.profile_duplicates(spark, odd_dir).toPandas(), ["table_name"])
    for t, df in frames.items():
        assert dups[(t,)]["n_duplicate"] == int(df.duplicated(keep="first").sum()), t


def test_dates(spark, odd_dir, frames):
    got = by_key(profiling.profile_dates(spark, odd_dir).toPandas(), ["table_name", "column_name"])
    for (t, c), r in got.items():
        s = pd.to_datetime(frames[t][c]).dropna()
        assert r["n_distinct"] == s.nunique()
        assert r["n_future"] == int((s > pd.Timestamp("2022-12-31")).sum())
        assert pd.Timestamp(r["min_date"]) == s.min()


def test_rules_fk_cardinality_status(spark, odd_dir, frames):
    rules = by_key(profiling.profile_rules(spark, odd_dir).toPandas(), ["rule_name"])
    p = frames["products"]
    assert rules[("cogs_ge_price",)]["n_violations"] == int((p.cogs >= p.price).sum())
    o = frames["shop_orders"].merge(frames["customers"][["customer_id", "signup_date"]],
                                    on="customer_id", how="left")
    assert rules[("order_before_signup",)]["n_violations"] == int(
        (pd.to_datetime(o.order_date) < pd.to_datetime(o.signup_date)).sum())
    assert len(rules) == 11
    fk = by_key(profiling.profile_fk_orphans(spark, odd_dir).toPandas(),
                ["child_table", "child_column", "parent_table"])
    oi = frames["order_items"]
    orphans = oi.promo_id.notna() & ~oi.promo_id.isin(frames["promotions"].promo_id)
    assert fk[("order_items", "promo_id", "promotions")]["n_orphans"] == int(orphans.sum())
    card = by_key(profiling.profile_cardinality(spark, odd_dir).toPandas(), ["left_table", "right_table"])
    so = frames["shop_orders"]
    assert card[("shop_orders", "order_items")]["max_left"] == so.order_id.value_counts().max()
    m = profiling.profile_status_matrix(spark, odd_dir).toPandas()
    n_orders = so.order_id.nunique()
    grand = m[m.order_status.isna() & m.flag.isna()]
    assert sorted(grand.n_orders.tolist()) == [n_orders, n_orders]
    ship = m[(m.matrix == "shipment") & m.order_status.notna() & m.flag.notna()]
    assert ship.n_orders.sum() == n_orders


def test_numeric_narrowed_quartiles(spark, odd_dir, frames):
    # tiny value-map and histogram limits send every column through the
    # narrowing path, with several rounds
    got = by_key(profiling.profile_numeric(spark, odd_dir, tables=TABLES, max_histogram=8,
                                           max_value_map=2)
                 .toPandas(), ["table_name", "column_name"])
    for name in TABLES:
        df = frames[name]
        for c in df.columns:
            if not pd.api.types.is_numeric_dtype(df[c]):
                continue
            s = df[c].dropna().astype(float)
            if len(s) == 0:
                continue
            r = got[(name, c)]
            for col, p in (("q25", .25), ("median", .5), ("q75", .75)):
                assert np.isclose(r[col], s.quantile(p)), (name, c, col)
