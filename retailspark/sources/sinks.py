"""Writers: compressed Parquet tables, dated CSV forecasts, JSON reports.

Every writer overwrites its target, so a job restarted after a stop
produces the same files instead of appending a second copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write zstd Parquet (overwrite) and return the number of rows written.

    The count is observed during the write itself, not by a second pass.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
    writer = observed.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["n_rows"])


def write_forecast_csv(df: DataFrame, path: str, date_col: str = "date",
                       value_cols: Sequence[str] = (), key_cols: Sequence[str] = ()) -> None:
    """Write a daily forecast as CSV: yyyy-MM-dd dates, values rounded to 2.

    With ``key_cols`` the file holds several series, one after the other."""
    out = df.select(*key_cols, F.date_format(date_col, "yyyy-MM-dd").alias(date_col),
                    *[F.round(F.col(c), 2).alias(c) for c in value_cols]).orderBy(*key_cols, date_col)
    out.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def write_json_report(df: DataFrame, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").json(path)


def is_complete(spark, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its _SUCCESS marker exists)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_subdirs(spark, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def latest_version(spark, path: str, prefix: str = "version=",
                   before: int | None = None) -> int | None:
    """Highest complete ``version=<n>`` folder below ``path``, only counting
    versions smaller than ``before`` when it is given."""
    done = [int(n[len(prefix):]) for n in list_subdirs(spark, path)
            if n.startswith(prefix) and is_complete(spark, f"{path}/{n}")]
    done = [v for v in done if before is None or v < before]
    return max(done) if done else None
