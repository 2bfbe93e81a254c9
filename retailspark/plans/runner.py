"""End-to-end run: ingest, profile, clean, check keys, build marts, check
quality, answer the questions and forecast.

Each input has a folder of its own, ``<out>/<input>``, which holds its tables and,
under ``stages/<stage>``, the result of every stage.  A restarted run skips
stages whose result is complete (Spark's _SUCCESS marker) and stops at the
first stage that fails.  Stages after ingest read the typed tables the ingest
stage stored.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.plans import clean, marts, profiling, quality, questions
from retailspark.plans.forecast import baseline, residual
from retailspark.session import output_root
from retailspark.sources.catalog import Catalog
from retailspark.sources.sinks import is_complete, write_parquet

log = logging.getLogger(__name__)

QUESTION_STAGES = (
    ("q01_order_gap", questions.order_gap),
    ("q02_segment_margin", questions.segment_margin),
    ("q03_return_reason_category", questions.return_reason_in_category),
    ("q04_bounce_by_source", questions.bounce_by_source),
    ("q05_promo_share", questions.promo_share),
    ("q06_orders_per_customer_age", questions.orders_per_customer_by_age),
    ("q07_region_revenue", questions.region_revenue),
    ("q08_cancel_payment", questions.cancel_payment),
    ("q09_return_rate_size", questions.return_rate_by_size),
    ("q10_installment_value", questions.installment_value),
)


def stages(out: str) -> list[tuple[str, Callable[[Catalog], DataFrame], bool]]:
    """(stage name, job on a catalog, reads the ingested tables?) in run order."""
    plan: list = [("ingest_raw_tables", lambda t: clean.ingest_raw_tables(t, out_dir=out), False)]
    plan += [(name, fn, True) for name, fn in profiling.PROFILES.items()]
    plan += [
        ("clean_all", lambda t: clean.clean_all(t, out_dir=out), True),
        ("dimension_key_check", lambda t: marts.dimension_key_check(t, strict=True, out_dir=f"{out}/checks"), True),
        ("build_all_marts", lambda t: marts.build_all_marts(t, out_dir=out), True),
        ("quality_checks", lambda t: quality.quality_checks(t, marts_dir=f"{out}/marts"), True),
    ]
    plan += [(name, fn, True) for name, fn in QUESTION_STAGES]
    plan += [
        ("baseline_forecast", lambda t: baseline.baseline_forecast(t, out_dir=f"{out}/forecast"), True),
        ("final_forecast", lambda t: residual.final_forecast(t, out_dir=f"{out}/forecast"), True),
    ]
    return plan


def input_identity(spark: SparkSession, data_dir: str) -> str:
    """Short name of the files in a data folder: another folder, or a file with
    another size or time, gives another name."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(data_dir).select("path", "length", "modificationTime"))
    row = files.agg(F.count("*").alias("n"), F.sum(F.xxhash64("*").cast("decimal(38,0)")).alias("total")).first()
    return hashlib.sha256(f"{row.n} {row.total}".encode()).hexdigest()[:16]


def end_to_end_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every stage in order; one row per stage with status done or failed.

    Stages that an earlier run over the same files finished are skipped.  Tables
    and results lie in ``<out_dir>/<input_identity>``, so runs over other inputs
    never mix with them.  A failed stage ends the run, and its error is logged
    and stored beside its result.
    """
    out = f"{output_root(spark, out_dir)}/{input_identity(spark, data_dir)}"
    raw = Catalog(spark, data_dir)
    typed = Catalog(spark, f"{out}/raw", suffix="")
    rows = []
    for i, (name, fn, reads_typed) in enumerate(stages(out), start=1):
        path = f"{out}/stages/{name}"
        if is_complete(spark, path):
            rows.append((i, name, "done"))
            continue
        try:
            write_parquet(fn(typed if reads_typed else raw), path)
            rows.append((i, name, "done"))
        except Exception as error:
            log.exception("stage %s failed", name)
            write_parquet(spark.createDataFrame([(name, str(error))], "stage_name string, error string"), f"{path}_error")
            rows.append((i, name, "failed"))
            break
    return spark.createDataFrame(rows, "stage_order int, stage_name string, status string")
