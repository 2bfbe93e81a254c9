"""The way from raw CSV files to marts.  The files below are made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

from retailspark.plans import marts
from retailspark.sources.schemas import SHOP_TABLES
from sql_matching import rows_equal


def quoted(value):
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def test_marts_equal_those_built_from_the_tables(spark, sf0001, scratch_dir):
    for name in SHOP_TABLES:
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        kinds = dict(table.dtypes)
        columns = sorted(table.columns, reverse=True)  # another order than declared
        with open(f"{scratch_dir}/{name}.csv", "w", newline="") as file:
            file.write(",".join(columns) + "\n")
            for row in table.orderBy(F.rand(1)).toLocalIterator():
                file.write(",".join(quoted(row[c]) if kinds[c] == "string" else "" if row[c] is None else str(row[c])
                                    for c in columns) + "\n")
    for _ in range(2):  # a rerun overwrites
        report = {r.mart_name: r for r in marts.csv_to_marts(spark, scratch_dir, f"{scratch_dir}/out").collect()}
    for name, (build, _) in marts.MART_BUILDERS.items():
        expected = build(spark, sf0001)
        written = spark.read.parquet(f"{scratch_dir}/out/marts/{name}").select(expected.columns)
        rows_equal(list(map(tuple, written.collect())), list(map(tuple, expected.collect())))
        assert report[name].n_rows == expected.count()
        assert report[name].revenue == pytest.approx(expected.agg(F.sum(marts.MART_REVENUE[name])).first()[0])
