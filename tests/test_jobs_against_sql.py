"""Each job's result equals an independent SQL statement of it, on the
regular tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from retailspark.plans import ( marts,
                                reviews)
from retailspark.plans import sql as reference_sql
from sql_matching import assert_matches_sql


def test_daily_ops_activity_matches_sql(spark, sf001, odd_dir):
    sql = reference_sql.read("daily_ops_activity")
    for d in (sf001, odd_dir):
        ops = marts.mart_daily_ops(spark, d)
        activity = ops.select(*ops.columns[:ops.columns.index("is_train_period") + 1])
        assert_matches_sql(activity, sql, d)
