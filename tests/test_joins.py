"""Joins against dimension tables that are too large to broadcast."""

from pyspark.sql import functions as F

from retailspark.operators import joins
from retailspark.operators.joins import SPREAD, dimension_join


def test_rows_of_a_frequent_key_are_spread_over_tasks(spark):
    # Half of the rows have key 7, which the dimension holds twice.
    fact = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") + 100).alias("k"), "id")
    dim = spark.range(100, 15_000).selectExpr("id as k", "id * 2 as v").union(spark.sql("values (7L, 1L), (7L, 2L)"))
    joined = dimension_join(fact, dim, "k", max_rows=10, keys_in=fact)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = joined.where("k = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(tasks) > 1 and SPREAD > 1 and sum(r["count"] for r in tasks) == 20_000
    expected = fact.join(dim, "k", "left")
    assert joined.columns == expected.columns
    assert sorted(joined.collect(), key=str) == sorted(expected.collect(), key=str)


def test_more_rows_make_more_tasks(spark, monkeypatch):
    """No task sorts more rows when the table grows, those without a key included."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 500)
    fact = spark.range(20_000).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("k"), "id")
    dim = spark.range(15_000).selectExpr("id as k", "id * 2 as v")
    joined = dimension_join(fact, dim, "k", max_rows=10, keys_in=fact)
    per_task = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 30 and max(per_task) < 2_000
    assert sorted(joined.collect(), key=str) == sorted(fact.join(dim, "k", "left").collect(), key=str)
