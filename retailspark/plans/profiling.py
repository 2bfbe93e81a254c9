"""Profiling of the raw tables: shape, schema, missing values, value counts,
numeric and date summaries, keys, orphans, relationship cardinality,
duplicates, business-rule violations and status cross-counts.

Column-wise profiles melt a table once into (column_name, value) rows and
run one aggregation for all its columns, instead of one job per column.
Per-column top and bottom lists are picked in hash-split buckets first, so
a column with billions of distinct values never sorts in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailspark.functions.exprs import count_if
from retailspark.operators.joins import dimension_join
from retailspark.operators.ranking import COLLECT_LIMIT, grouped_interpolated_quantiles
from retailspark.plans.common import by_order, distinct_orders, in_parts
from retailspark.session import output_root, run_concurrently
from retailspark.sources.catalog import Catalog, job
from retailspark.sources.schemas import SHOP_TABLES
from retailspark.sources.sinks import write_parquet

LOW_CARDINALITY_MAX = 50
TOP_K = 10
SPLIT_BUCKETS = 64
AS_OF = "2022-12-31"

# Declared relations: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("shop_orders", "zip", "geography", "zip"),
    ("customers", "zip", "geography", "zip"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("payments", "order_id", "shop_orders", "order_id"),
    ("shipments", "order_id", "shop_orders", "order_id"),
    ("product_returns", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("product_returns", "product_id", "products", "product_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("order_items", "promo_id", "promotions", "promo_id"),
)

# Table pairs whose relationship is classified: (left, right, key).
CARDINALITY_PAIRS = (
    ("shop_orders", "payments", "order_id"),
    ("shop_orders", "shipments", "order_id"),
    ("shop_orders", "order_items", "order_id"),
    ("shop_orders", "product_returns", "order_id"),
    ("customers", "shop_orders", "customer_id"),
    ("products", "order_items", "product_id"),
)

# Cross-column business rules: (rule name, table, violation as SQL).
RULES = (
    ("cogs_ge_price", "products", "cogs >= price"),
    ("price_le_0", "products", "price <= 0"),
    ("cogs_lt_0", "products", "cogs < 0"),
    ("delivery_before_ship", "shipments", "delivery_date < ship_date"),
    ("start_after_end", "promotions", "start_date > end_date"),
    ("order_before_signup", "shop_orders", "order_date < signup_date"),
    ("refund_lt_0", "product_returns", "refund_amount < 0"),
    ("refund_eq_0", "product_returns", "refund_amount = 0"),
    ("quantity_le_0", "order_items", "quantity <= 0"),
    ("unit_price_le_0", "order_items", "unit_price <= 0"),
    ("discount_lt_0", "order_items", "discount_amount < 0"),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def _melt(df: DataFrame, table: str, columns: Sequence[str], dtype: str) -> DataFrame:
    """(table_name, column_name, value) rows for the given columns."""
    return df.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast(dtype).alias("value"))
        for c in columns])).alias("m")).select("table_name", "m.column_name", "m.value")


def _tables(t: Catalog, tables: Sequence[str] | None) -> list[str]:
    return list(tables or SHOP_TABLES)


def table_rows(t: Catalog, tables: Sequence[str] | None = None) -> DataFrame:
    return _union([t.table(n).agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(n).alias("table_name"), "n_rows") for n in _tables(t, tables)])


@job
def profile_shape(t: Catalog, tables: Sequence[str] | None = None) -> DataFrame:
    """Rows and columns per table."""
    return _union([t.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(n).alias("table_name"), "n_rows", F.lit(len(t.table(n).columns)).alias("n_columns"))
        for n in _tables(t, tables)])


@job
def profile_schema(t: Catalog, tables: Sequence[str] | None = None) -> DataFrame:
    """Types as the reader reports them, with a warning for date-like text columns."""
    rows = []
    for n in _tables(t, tables):
        for i, f in enumerate(t.table(n).schema.fields, start=1):
            text = isinstance(f.dataType, T.StringType)
            rows.append((n, f.name, i, f.dataType.simpleString(), "date" in f.name.lower() and text))
    return t.spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, inferred_type string, "
              "date_like_text boolean")


@job
def date_text_samples(t: Catalog, tables: Sequence[str] | None = None, n_samples: int = 3) -> DataFrame:
    """First non-null values of each date-like text column, so that a reader
    can see the date layout."""
    rows = []
    for r in profile_schema(t, tables=tables).where("date_like_text").collect():
        column = F.col(r.column_name)
        values = t.table(r.table_name).select(column).where(column.isNotNull()).limit(n_samples).collect()
        rows.append((r.table_name, r.column_name, [v[0] for v in values]))
    return t.spark.createDataFrame(
        rows, "table_name string, column_name string, sample_values array<string>")


@job
def profile_missing(t: Catalog, tables: Sequence[str] | None = None) -> DataFrame:
    """Null count and share per column, columns without nulls left out."""
    parts = []
    for n in _tables(t, tables):
        df = t.table(n)
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.sum(F.col(c).isNull().cast("long")).alias(c) for c in df.columns])
        parts.append(agg.select(F.lit(n).alias("table_name"), "_rows", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_missing"))
            for c in df.columns])).alias("m")).select("table_name", "_rows", "m.*"))
    out = _union(parts).where(F.col("n_missing") > 0)
    return out.select("table_name", "column_name", F.col("n_missing").cast("long"),
                      (100.0 * F.col("n_missing") / F.col("_rows")).alias("pct_missing"))


def _text_counts(t: Catalog, tables: Sequence[str] | None) -> DataFrame:
    parts = []
    for n in _tables(t, tables):
        df = t.table(n)
        cols = _string_columns(df)
        if cols:
            parts.append(_melt(df, n, cols, "string"))
    melted = _union(parts)
    counts = melted.groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    per_col = counts.groupBy("table_name", "column_name").agg(
        F.count("value").alias("n_distinct"))
    return counts.join(per_col, ["table_name", "column_name"])


@job
def profile_categorical(t: Catalog, tables: Sequence[str] | None = None,
                        max_distinct: int = LOW_CARDINALITY_MAX) -> DataFrame:
    """All value counts (nulls included) of text columns with few distinct values."""
    c = _text_counts(t, tables).where(F.col("n_distinct") <= max_distinct)
    c = c.join(table_rows(t, tables), "table_name")
    return c.select("table_name", "column_name", "value", "n",
                    (100.0 * F.col("n") / F.col("n_rows")).alias("pct"))


def _top_values(counts: DataFrame, k: int, descending: bool) -> DataFrame:
    """k values per (table, column) by count (desc or asc), then value ascending.

    Candidates are picked inside hash buckets of the value first, so no
    single task orders all distinct values of a column.
    """
    key = ["table_name", "column_name"]
    order = [F.col("n").desc() if descending else F.col("n").asc(), F.col("value").asc()]
    bucketed = counts.withColumn("_b", F.pmod(F.xxhash64("value"), F.lit(SPLIT_BUCKETS)))
    w = Window.partitionBy(*key, "_b").orderBy(*order)
    cand = bucketed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    sort_key = (-F.col("n")) if descending else F.col("n")
    picked = cand.groupBy(*key).agg(F.sort_array(F.collect_list(
        F.struct(sort_key.alias("k"), F.col("value").alias("v")))).alias("_s"))
    return picked.select(*key, F.transform(F.slice("_s", 1, k), lambda s: s["v"]).alias("vals"))


@job
def profile_high_cardinality(t: Catalog, tables: Sequence[str] | None = None,
                             min_distinct: int = LOW_CARDINALITY_MAX, k: int = TOP_K) -> DataFrame:
    """Distinct values, singletons and top/bottom values of many-valued text columns."""
    c = (_text_counts(t, tables).where(F.col("n_distinct") > min_distinct)
         .where(F.col("value").isNotNull()))
    key = ["table_name", "column_name"]
    summary = c.groupBy(*key).agg(F.count(F.lit(1)).alias("n_distinct"),
                                  count_if(F.col("n") == 1).alias("n_singletons"))
    top = _top_values(c, k, True).withColumnRenamed("vals", "top_values")
    bottom = _top_values(c, k, False).withColumnRenamed("vals", "bottom_values")
    return summary.join(top, key).join(bottom, key).select(
        *key, "n_distinct", "n_singletons", "top_values", "bottom_values")


QUARTILES = (0.25, 0.5, 0.75)
# distinct values one task may hold in an exact percentile's value map
MAX_VALUE_MAP = 1_000_000


def _moments(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Figures of each column that need one pass, without a row for every value."""
    def figures(c):
        v = F.col(c).cast("double")
        return F.struct(
            F.lit(c).alias("column_name"), F.count(v).alias("n"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"),
            count_if(v == 0).alias("n_zero"), count_if(v < 0).alias("n_negative"),
            F.approx_count_distinct(v, 0.05).alias("_distinct"))

    return (df.agg(F.count(F.lit(1)).alias("_rows"), F.array(*[figures(c) for c in columns]).alias("_columns"))
            .where("_rows > 0").select(F.lit(table).alias("table_name"), F.inline("_columns")))


@job
def profile_numeric(t: Catalog, tables: Sequence[str] | None = None,
                    exact: bool = True, max_histogram: int = COLLECT_LIMIT,
                    max_value_map: int = MAX_VALUE_MAP) -> DataFrame:
    """count, mean, std, min, quartiles, max, zeros and negatives per numeric column.

    Quartiles interpolate linearly between order statistics.  A column
    whose distinct-count sketch stays within ``max_value_map`` gets them
    from Spark's exact weighted percentile over its (value, count)
    histogram, which holds at most that many values in one task.  Wider
    columns (ids and money on large tables) find the order statistics by
    distributed narrowing, all of them in the same passes, collecting at
    most ``max_histogram`` values per bracket, so no task or driver ever
    holds all values of such a column.  ``exact=False`` uses a quantile
    sketch instead.
    """
    numeric = {n: cols for n in _tables(t, tables) if (cols := _numeric_columns(t.table(n)))}
    key = ["table_name", "column_name"]
    moments = _union([_moments(t.table(n), n, cols) for n, cols in numeric.items()])
    if exact:
        # one row per column: collected once, so the scan runs once
        # for the moments and the choice of quartile method
        rows = moments.collect()
        q = _exact_quartiles(t, rows, key, max_histogram, max_value_map)
        moments = t.spark.createDataFrame(rows, moments.schema)
    else:
        m = _union([_melt(t.table(n), n, cols, "double") for n, cols in numeric.items()])
        q = m.groupBy(*key).agg(F.percentile_approx("value", list(QUARTILES), 10000).alias("q"))
    out = moments.join(q, key, "left")
    return out.select(*key, "n", "mean", "std", "min", F.col("q")[0].alias("q25"),
                      F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"), "max",
                      F.coalesce("n_zero", F.lit(0)).cast("long").alias("n_zero"),
                      F.coalesce("n_negative", F.lit(0)).cast("long").alias("n_negative"))


def _exact_quartiles(t: Catalog, sizes: list, key: list[str], max_histogram: int,
                     max_value_map: int) -> DataFrame:
    """(table_name, column_name, q) with exact interpolated quartiles.

    ``sizes`` holds one row per column with its count and distinct-count
    sketch.  Columns within the value-map bound run as one grouped
    percentile job; the others are narrowed around the wanted ranks in
    shared grouped passes.  The two sets run side by side, each over a
    melt of only its own columns, so every pass scans just the columns it
    searches.
    """
    by_col = {(r["table_name"], r["column_name"]): r for r in sizes if r["n"]}
    narrow = [c for c, r in by_col.items() if r["_distinct"] > max_value_map // 2]
    mapped = [c for c in by_col if c not in narrow]

    def melt(cols):
        parts = []
        for table in dict.fromkeys(a for a, _ in cols):
            parts.append(_melt(t.table(table), table, [c for a, c in cols if a == table], "double"))
        return _union(parts)

    def by_map(cols):
        if not cols:
            return {}
        hist = melt(cols).where(F.col("value").isNotNull()).groupBy(*key, "value").agg(
            F.count(F.lit(1)).alias("_c"))
        got = hist.groupBy(*key).agg(F.percentile("value", list(QUARTILES), F.col("_c")).alias("q"))
        return {(r["table_name"], r["column_name"]): r["q"] for r in got.collect()}

    def by_narrowing(cols):
        if not cols:
            return {}
        pick = lambda field: {c: by_col[c][field] for c in cols}
        return grouped_interpolated_quantiles(melt(cols), key, "value", QUARTILES, pick("n"),
                                              max_histogram, pick("_distinct"))

    found = {}
    for part in run_concurrently([lambda: by_map(mapped), lambda: by_narrowing(narrow)]):
        found.update(part)
    schema = "table_name string, column_name string, q array<double>"
    return t.spark.createDataFrame([(a, b, v) for (a, b), v in found.items()], schema)


@job
def profile_dates(t: Catalog, tables: Sequence[str] | None = None, as_of: str = AS_OF) -> DataFrame:
    """First, last, distinct, unparsable and future values of every date column."""
    parts = []
    for n in _tables(t, tables):
        df = t.table(n)
        cols = [f for f in df.schema.fields
                if isinstance(f.dataType, T.DateType) or "date" in f.name.lower()]
        for f in cols:
            raw = F.col(f.name)
            if isinstance(f.dataType, T.DateType):
                d, bad = raw, F.lit(False)
            elif isinstance(f.dataType, T.TimestampType):
                d, bad = raw.cast("date"), F.lit(False)
            else:
                d = F.try_to_date(raw.cast("string"))
                bad = raw.isNotNull() & d.isNull()
            parts.append(df.agg(
                F.min(d).alias("min_date"), F.max(d).alias("max_date"),
                F.countDistinct(d).alias("n_distinct"), count_if(bad).alias("n_unparsable"),
                count_if(d > F.lit(as_of).cast("date")).alias("n_future"),
            ).select(F.lit(n).alias("table_name"), F.lit(f.name).alias("column_name"), "*"))
    out = _union(parts)
    return out.select("table_name", "column_name", "min_date", "max_date", "n_distinct",
                      F.coalesce("n_unparsable", F.lit(0)).cast("long").alias("n_unparsable"),
                      F.coalesce("n_future", F.lit(0)).cast("long").alias("n_future"))


@job
def profile_keys(t: Catalog, tables: Sequence[str] | None = None) -> DataFrame:
    """Uniqueness of id-like columns (name ends in _id, or zip)."""
    parts = []
    for n in _tables(t, tables):
        df = t.table(n)
        cols = [c for c in df.columns if c.endswith("_id") or c == "zip"]
        for c in cols:
            parts.append(df.agg(F.count(F.lit(1)).alias("n_rows"),
                                F.countDistinct(c).alias("n_distinct"))
                         .select(F.lit(n).alias("table_name"), F.lit(c).alias("column_name"),
                                 "n_rows", "n_distinct"))
    out = _union(parts).withColumn("n_dups", F.col("n_rows") - F.col("n_distinct"))
    return out.withColumn("is_unique", F.col("n_dups") == 0)


@job
def profile_fk_orphans(t: Catalog, relations=FOREIGN_KEYS) -> DataFrame:
    """Child rows whose non-null key has no parent row, per declared relation.

    Rows are counted per key before the join, so a frequent key travels once."""
    def keys(table, column):
        df = t.table(table).select(column)
        return by_order(t, df) if column == "order_id" else df

    parts = []
    for child, ccol, parent, pcol in relations:
        c = keys(child, ccol).groupBy(F.col(ccol).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        p = (keys(parent, pcol).select(F.col(pcol).alias("k")).where(F.col("k").isNotNull())
             .distinct().withColumn("_parent", F.lit(1)))
        counted = c.join(p, "k", "left").agg(
            F.sum("n").alias("_rows"),
            F.sum(F.when(F.col("k").isNotNull() & F.col("_parent").isNull(), F.col("n"))).alias("n_orphans"))
        parts.append(counted.select(
            F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"),
            F.coalesce("n_orphans", F.lit(0)).cast("long").alias("n_orphans"),
            (100.0 * F.try_divide(F.coalesce("n_orphans", F.lit(0)), F.col("_rows")))
            .alias("pct_orphans")))
    return _union(parts)


def _max_rows_per_key(df: DataFrame, key: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("c"))
            .agg(F.max("c").alias("m")))


@job
def profile_cardinality(t: Catalog, pairs=CARDINALITY_PAIRS) -> DataFrame:
    """1:1, 1:N, N:1 or N:M from the largest number of rows per key on each side."""
    parts = []
    for left, right, key in pairs:
        sides = (_max_rows_per_key(t.table(left), key).select(F.lit("l").alias("side"), "m")
                 .unionByName(_max_rows_per_key(t.table(right), key)
                              .select(F.lit("r").alias("side"), "m")))
        both = sides.agg(
            F.coalesce(F.max(F.when(F.col("side") == "l", F.col("m"))), F.lit(0)).cast("long")
            .alias("max_left"),
            F.coalesce(F.max(F.when(F.col("side") == "r", F.col("m"))), F.lit(0)).cast("long")
            .alias("max_right"))
        side = lambda c: F.when(F.col(c) <= 1, "1").otherwise("N")
        parts.append(both.select(
            F.lit(left).alias("left_table"), F.lit(right).alias("right_table"),
            F.lit(key).alias("key_column"), "max_left", "max_right",
            F.concat(side("max_left"), F.lit(":"), side("max_right")).alias("relation")))
    return _union(parts)


@job
def profile_duplicates(t: Catalog, tables: Sequence[str] | None = None) -> DataFrame:
    """Rows identical in every column, per table."""
    parts = []
    for n in _tables(t, tables):
        df = t.table(n)
        groups = in_parts(t, df, n, *df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(groups.agg(F.sum("_c").alias("n_rows"),
                                F.count(F.lit(1)).alias("n_distinct_rows"))
                     .select(F.lit(n).alias("table_name"),
                             F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                             "n_distinct_rows"))
    out = _union(parts)
    return out.withColumn("n_duplicate", F.col("n_rows") - F.col("n_distinct_rows"))


@job
def profile_rules(t: Catalog, rules=RULES) -> DataFrame:
    """Rows breaking each cross-column business rule (nulls never break a rule)."""
    frames = {}
    for name in {table for _, table, _ in rules}:
        df = t.table(name)
        if name == "shop_orders":
            signup = t.customers.select("customer_id", "signup_date").dropDuplicates(["customer_id"])
            df = dimension_join(df, signup, "customer_id", keys_in=df)
        frames[name] = df
    parts = []
    for table in sorted(frames):
        mine = [(r, cond) for r, tb, cond in rules if tb == table]
        agg = frames[table].agg(F.count(F.lit(1)).alias("_rows"),
                                *[count_if(F.expr(cond)).alias(r) for r, cond in mine])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule_name"), F.lit(table).alias("table_name"),
                     F.coalesce(F.col(r), F.lit(0)).cast("long").alias("n_violations"),
                     F.col("_rows").alias("_rows")) for r, _ in mine])).alias("x")).select("x.*"))
    out = _union(parts)
    return out.select("rule_name", "table_name", "n_violations",
                      (100.0 * F.try_divide(F.col("n_violations"), F.col("_rows")))
                      .alias("pct_violations"))


@job
def profile_status_matrix(t: Catalog) -> DataFrame:
    """order_status x has_shipment and x has_return over distinct orders, with margins."""
    o = distinct_orders(t).select("order_id", "order_status")
    shipped = by_order(t, t.shipments.select("order_id")).distinct().withColumn("has_shipment", F.lit(1))
    returned = by_order(t, t.product_returns.select("order_id")).distinct().withColumn("has_return", F.lit(1))
    flags = (o.join(shipped, "order_id", "left").join(returned, "order_id", "left")
             .select("order_status", F.coalesce("has_shipment", F.lit(0)).alias("has_shipment"),
                     F.coalesce("has_return", F.lit(0)).alias("has_return")))
    parts = []
    for matrix, col in (("shipment", "has_shipment"), ("return", "has_return")):
        parts.append(flags.cube("order_status", col).agg(F.count(F.lit(1)).alias("n_orders"))
                     .select(F.lit(matrix).alias("matrix"), "order_status",
                             F.col(col).cast("int").alias("flag"), "n_orders"))
    return _union(parts)


PROFILES = {
    "profile_shape": profile_shape,
    "profile_schema": profile_schema,
    "profile_missing": profile_missing,
    "profile_categorical": profile_categorical,
    "profile_high_cardinality": profile_high_cardinality,
    "profile_numeric": profile_numeric,
    "profile_dates": profile_dates,
    "profile_keys": profile_keys,
    "profile_fk_orphans": profile_fk_orphans,
    "profile_cardinality": profile_cardinality,
    "profile_duplicates": profile_duplicates,
    "profile_rules": profile_rules,
    "profile_status_matrix": profile_status_matrix,
}


@job
def profile_report(t: Catalog, out_dir: str | None = None) -> DataFrame:
    """Run every profile over the raw tables and publish them as one report.

    Each profile is written as Parquet under ``<out>/profile/<name>``; the
    returned index lists profile name, rows and location.
    """
    root = output_root(t.spark, out_dir)

    def task(name, fn):
        path = f"{root}/profile/{name}"
        return name, write_parquet(fn(t), path), path

    rows = run_concurrently([lambda n=n, f=f: task(n, f) for n, f in PROFILES.items()])
    return t.spark.createDataFrame(rows, "profile_name string, n_rows bigint, path string")
