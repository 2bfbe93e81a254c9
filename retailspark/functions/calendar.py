"""Calendar parts and shopping-event flags as column expressions.

The calendar is a pure function of the date, so it can be added to any
daily table without a join.  ``holiday_calendar`` builds the dimension
itself from a generated day sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.functions.exprs import flag
from retailspark.operators.joins import next_event

# Lunar new year (Tet) dates, 2012 to 2025.
LUNAR_NEW_YEAR = (
    "2012-01-23", "2013-02-10", "2014-01-31", "2015-02-19", "2016-02-08",
    "2017-01-28", "2018-02-16", "2019-02-05", "2020-01-25", "2021-02-12",
    "2022-02-01", "2023-01-22", "2024-02-10", "2025-01-29",
)

# Mega-sale days as (name, month, day): 11.11, 12.12, 9.9, 8.8, 7.7.
MEGA_SALE_DAYS = (("is_1111", 11, 11), ("is_1212", 12, 12), ("is_99", 9, 9),
                  ("is_88", 8, 8), ("is_77", 7, 7))

# Public holidays as (name, month, day): New Year, Reunification Day,
# Labour Day, National Day.
PUBLIC_HOLIDAYS = (("is_new_year", 1, 1), ("is_reunification", 4, 30),
                   ("is_labor_day", 5, 1), ("is_national_day", 9, 2))

CALENDAR_COLUMNS = (
    "year", "quarter", "month", "day", "dayofweek", "dayofyear", "weekofyear",
    "is_weekend", "is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end",
    "is_1111", "is_1212", "is_99", "is_88", "is_77", "is_black_friday", "is_tet",
    "days_to_tet", "is_pre_tet_2w", "is_pre_tet_1w", "days_to_1111", "days_to_1212",
    "is_new_year", "is_reunification", "is_labor_day", "is_national_day",
)


def black_friday(year: Column) -> Column:
    """The day after the fourth Thursday of November of ``year``."""
    first_thursday = F.next_day(F.make_date(year, F.lit(10), F.lit(31)), "Thu")
    return F.date_add(first_thursday, 22)


def days_to_next(d: Column, month: int, day: int) -> Column:
    """Days until the next (month, day), 0 on the day itself."""
    this_year = F.make_date(F.year(d), F.lit(month), F.lit(day))
    next_year = F.make_date(F.year(d) + 1, F.lit(month), F.lit(day))
    return F.datediff(F.when(d <= this_year, this_year).otherwise(next_year), d)


def calendar_columns(date_col: str = "date", lunar_new_year=LUNAR_NEW_YEAR) -> list[Column]:
    """All calendar columns for a date column, in the dimension's order."""
    d = F.col(date_col)
    month, dom = F.month(d), F.dayofmonth(d)
    tet_next = next_event(d, lunar_new_year)
    to_tet = F.datediff(tet_next, d)
    weekday = F.weekday(d)  # Monday = 0
    cols = [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        month.alias("month"),
        dom.alias("day"),
        weekday.alias("dayofweek"),
        F.dayofyear(d).alias("dayofyear"),
        F.weekofyear(d).alias("weekofyear"),
        flag(weekday >= 5).alias("is_weekend"),
        flag(dom == 1).alias("is_month_start"),
        flag(d == F.last_day(d)).alias("is_month_end"),
        flag(d == F.trunc(d, "quarter")).alias("is_quarter_start"),
        flag(d == F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1)).alias("is_quarter_end"),
    ]
    cols += [flag((month == m) & (dom == dd)).alias(name) for name, m, dd in MEGA_SALE_DAYS]
    cols += [
        flag(d == black_friday(F.year(d))).alias("is_black_friday"),
        flag(to_tet == 0).alias("is_tet"),
        to_tet.cast("int").alias("days_to_tet"),
        flag(to_tet.between(0, 14)).alias("is_pre_tet_2w"),
        flag(to_tet.between(0, 7)).alias("is_pre_tet_1w"),
        days_to_next(d, 11, 11).cast("int").alias("days_to_1111"),
        days_to_next(d, 12, 12).cast("int").alias("days_to_1212"),
    ]
    cols += [flag((month == m) & (dom == dd)).alias(name) for name, m, dd in PUBLIC_HOLIDAYS]
    return cols


def with_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.select("*", *calendar_columns(date_col))


def day_sequence(spark: SparkSession, start, end, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive (literals or a 1-row frame)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                             F.expr("interval 1 day"))).alias(name))


def day_span(bounds: DataFrame, start_col: str, end_col: str, name: str = "date") -> DataFrame:
    """Days between the two date columns of a one-row frame, inclusive."""
    return bounds.select(F.explode(F.sequence(F.col(start_col), F.col(end_col),
                                              F.expr("interval 1 day"))).alias(name))
