"""The order mart kept current as batches of new and late rows arrive.

A batch is a set of frames for any of the order tables, with an id that the
caller gives it.  Order lines have no key and repeats count, so only the id
tells a batch delivered again from a new one with equal rows.  Applying it:

1. look up the batch id; an id already applied means a re-delivery: nothing
   changes;
2. store the batch rows under ``input/<table>/batch=<digest of the id>``
   (rewritten, never appended, if a stop interrupted a previous attempt);
3. find the affected orders: every order_id in the batch, plus orders of
   customers and zips whose dimension rows arrived;
4. rebuild the mart rows of just those orders from everything received
   (restricting each fact to the affected orders with a semi-join), and
   upsert them by order_id into a new version of the mart;
5. record the id as applied.

Each step can be repeated after a stop without changing the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.plans.marts import mart_orders
from retailspark.sources.catalog import Catalog
from retailspark.sources.schemas import SCHEMAS
from retailspark.sources.sinks import is_complete, list_subdirs
from retailspark.streaming.versioned import read_latest, upsert

ORDER_TABLES = ("shop_orders", "order_items", "payments", "customers", "geography",
                "shipments", "product_returns")
FACTS_BY_ORDER = ("shop_orders", "order_items", "payments", "shipments", "product_returns")
# Tables with one row per key: a key delivered again in a later batch is a copy.
UNIQUE_KEYS = {"customers": "customer_id", "geography": "zip", "payments": "order_id",
               "shipments": "order_id", "shop_orders": "order_id",
               "product_returns": "return_id"}
MART_COLUMNS = ("order_id", "order_date", "order_status", "n_items", "order_revenue",
                "has_shipment", "n_returns", "total_refund", "flag_status_shipment_mismatch")


def folder_name(batch_id: str | int) -> str:
    """Digest of a batch id, which any id can use as a folder name."""
    return hashlib.sha256(str(batch_id).encode()).hexdigest()[:24]


def _received(spark: SparkSession, store: str, name: str) -> DataFrame:
    path = f"{store}/input/{name}"
    if not list_subdirs(spark, path):
        return spark.createDataFrame([], SCHEMAS[name])
    df = spark.read.schema(SCHEMAS[name]).parquet(path).select(*SCHEMAS[name].fieldNames())
    return df.dropDuplicates([UNIQUE_KEYS[name]]) if name in UNIQUE_KEYS else df


def applied(spark: SparkSession, store: str) -> set[str]:
    return {n.split("=", 1)[1] for n in list_subdirs(spark, f"{store}/applied")
            if is_complete(spark, f"{store}/applied/{n}")}


def apply_batch(spark: SparkSession, store: str, batch: Mapping[str, DataFrame],
                batch_id: str | int) -> bool:
    """Apply one batch; returns False when a batch with this id was applied before.

    A batch delivered again, also after a stop, has to carry the id it had.
    """
    store = store.rstrip("/")
    batch = {k: v.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[k].fields])
             for k, v in batch.items() if k in ORDER_TABLES}
    folder = folder_name(batch_id)
    if folder in applied(spark, store):
        return False
    for name, df in batch.items():
        df.write.mode("overwrite").parquet(f"{store}/input/{name}/batch={folder}")
    ids = [batch[n].select("order_id") for n in FACTS_BY_ORDER if n in batch]
    orders_all = _received(spark, store, "shop_orders")
    if "customers" in batch:
        ids.append(orders_all.join(batch["customers"].select("customer_id"), "customer_id",
                                   "left_semi").select("order_id"))
    if "geography" in batch:
        ids.append(orders_all.join(batch["geography"].select("zip"), "zip", "left_semi")
                   .select("order_id"))
    if not ids:
        return False
    affected = ids[0]
    for d in ids[1:]:
        affected = affected.unionByName(d)
    affected = affected.where(F.col("order_id").isNotNull()).distinct()
    frames = {}
    for name in ORDER_TABLES:
        df = _received(spark, store, name)
        frames[name] = df.join(affected, "order_id", "left_semi") if name in FACTS_BY_ORDER else df
    rows = mart_orders(Catalog.from_frames(spark, frames)).select(*MART_COLUMNS)
    upsert(spark, f"{store}/mart", rows, ["order_id"])
    spark.createDataFrame([(str(batch_id),)], "batch_id string").write.mode("overwrite").parquet(
        f"{store}/applied/batch={folder}")
    return True


def read_mart(spark: SparkSession, store: str) -> DataFrame:
    schema = ("order_id long, order_date date, order_status string, n_items long, "
              "order_revenue double, has_shipment int, n_returns long, total_refund double, "
              "flag_status_shipment_mismatch int")
    return read_latest(spark, f"{store.rstrip('/')}/mart", schema)
