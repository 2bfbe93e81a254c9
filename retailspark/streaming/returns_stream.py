"""Daily return counts and refunds per reason kept current from a stream.

Repeated return_id rows are dropped across batches by streaming
de-duplication (state keyed by return_id); the grouped counts run in
update mode and each batch's changed (date, reason) rows are upserted
into a versioned table.  State and offsets live in the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from retailspark.streaming.versioned import read_latest, upsert

DAILY_SCHEMA = "return_date date, return_reason string, n_returns long, refund double"
KEYS = ["return_date", "return_reason"]


def daily_refunds(returns: DataFrame) -> DataFrame:
    """Distinct returns grouped by day and reason (works on streams and tables)."""
    return returns.dropDuplicates(["return_id"]).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_returns"), F.sum("refund_amount").alias("refund"))


def start_returns_stream(returns: DataFrame, out_dir: str, checkpoint: str,
                         trigger_once: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the upsert reads it twice, which would run the stream's operators twice
        upsert(batch.sparkSession, f"{out_dir}/daily", batch, KEYS, version=batch_id)
        batch.unpersist()

    writer = (daily_refunds(returns).writeStream.outputMode("update").foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()


def read_daily_refunds(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/daily", DAILY_SCHEMA).select(
        "return_date", "return_reason", F.col("n_returns").cast("long"), "refund")
