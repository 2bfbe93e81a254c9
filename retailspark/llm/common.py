"""Helpers that the text operators share."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.session import checkpoint_dir

T = TypeVar("T")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def new_folder(spark: SparkSession, label: str) -> str:
    """An unused path below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/text-operators/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's shared checkpoint folder and read it
    back.  The plan behind it is then cut, and a lost executor costs a reread
    of files, not a recomputation."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Ids that may be sent to every executor (8 MB).
BROADCAST_IDS = 1_000_000


def drop_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Rows of ``docs`` whose id is not among ``ids``.

    The ids are stored and counted first.  Up to a bound they are broadcast, so
    that the texts need not be shuffled; beyond it a shuffle join does the same.
    """
    ids = stored(ids, "dropped")
    small = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, id_col, "left_anti")


#: Bytes of rows that travel to or from a Python worker at a time.
BATCH_BYTES = 4 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def send_small_batches(spark: SparkSession) -> None:
    """Let texts travel to Python workers in small batches, unless the session
    has a limit of its own.

    By default all texts of a task may form one batch, which both the executor
    and its worker then hold several times over."""
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def crc_fold(id_column: Column, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(id_column.cast("string").cast("binary")) % folds


def unit_hash(*columns: Column) -> Column:
    """A repeatable number in [0, 1) for each row, used to pick samples."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


KEPT: dict[str, object] = {}


def kept_in_worker(key: str, make: Callable[[], T]) -> T:
    """An object that the Python worker keeps for its next tasks.

    It keeps one at a time: when another step asks for its own, the memory of the
    step before is freed."""
    if key not in KEPT:
        free_worker()
        KEPT[key] = make()
    return KEPT[key]


def free_worker() -> None:
    """Free what earlier steps left in this Python worker, before a step that
    needs much memory itself, and hand unused memory back to the system."""
    KEPT.clear()
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@contextmanager
def without_cycle_collection() -> Iterator[None]:
    """Pause Python's cycle collector while a batch creates millions of plain
    strings and numbers, which it would scan again and again for nothing."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()
