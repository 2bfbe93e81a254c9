"""Catalog of shop tables and the ``job`` calling convention.

A :class:`Catalog` hands out the raw tables of one data folder as lazy
DataFrames (``{root}/{name}.parquet``; with ``suffix=".csv"`` CSV files
with a header, types inferred, as the profiler reads them), or wraps
DataFrames built elsewhere (tests, streaming micro-batches).  Every job is written as
``fn(catalog, **params)`` and decorated with :func:`job`, which also lets
it be called as ``fn(spark, data_dir, **params)``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from retailspark.sources.schemas import SCHEMAS


class Catalog:
    """Named DataFrames of one data set; derived frames are memoised."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.suffix = suffix
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}
        self._stored_rows: dict[str, int] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Catalog":
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} not given and no data folder set")
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.suffix == ".csv":
                # raw text files: types are whatever the reader infers
                reader = self.spark.read.option("header", True).option("inferSchema", True)
                self._frames[name] = reader.csv(self.path(name))
            else:
                self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]

    __getitem__ = table

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def stored_rows(self, name: str) -> int | None:
        """Rows of a Parquet table in the data folder, told by its footers; None
        where the tables come from elsewhere."""
        if self.root is None or self.suffix == ".csv":
            return None
        if name not in self._stored_rows:
            self._stored_rows[name] = self.spark.read.parquet(self.path(name)).count()
        return self._stored_rows[name]

    def derived(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Build a derived frame once per catalog so plans share one subtree."""
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    def with_frames(self, **frames: DataFrame) -> "Catalog":
        merged = {**self._frames, **frames}
        return Catalog(self.spark, self.root, merged, self.suffix)

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(SCHEMAS)


def as_catalog(source, root: str | None = None) -> Catalog:
    if isinstance(source, Catalog):
        return source
    if isinstance(source, SparkSession):
        return Catalog(source, root)
    raise TypeError(f"expected a Catalog or a SparkSession, got {type(source).__name__}")


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Accept ``(catalog, **params)`` or ``(spark, data_dir, **params)``."""

    @functools.wraps(fn)
    def wrapper(source, root: str | None = None, **params):
        return fn(as_catalog(source, root), **params)

    return wrapper
