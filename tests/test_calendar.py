"""Calendar columns against plain Python date arithmetic, day by day."""

import datetime as dt

from retailspark.functions.calendar import LUNAR_NEW_YEAR
from retailspark.plans import marts


def black_friday(year):
    d = dt.date(year, 11, 1)
    thursdays = [d + dt.timedelta(i) for i in range(30) if (d + dt.timedelta(i)).weekday() == 3]
    return thursdays[3] + dt.timedelta(1)


def days_to(d, month, day):
    target = dt.date(d.year, month, day)
    if d > target:
        target = dt.date(d.year + 1, month, day)
    return (target - d).days


def test_calendar_matches_python(spark, sf001):
    rows = marts.holiday_calendar(spark, sf001, start="2012-01-01", end="2025-02-01").collect()
    tets = [dt.date.fromisoformat(s) for s in LUNAR_NEW_YEAR]
    assert len(rows) == (dt.date(2025, 2, 1) - dt.date(2012, 1, 1)).days + 1
    for r in rows:
        d = r.date
        nxt = [x for x in tets if x >= d]
        to_tet = (nxt[0] - d).days if nxt else None
        q_start = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
        q_end_month = q_start.month + 2
        next_month = dt.date(d.year + (q_end_month == 12), q_end_month % 12 + 1, 1)
        expected = {
            "year": d.year, "quarter": (d.month - 1) // 3 + 1, "month": d.month, "day": d.day,
            "dayofweek": d.weekday(), "dayofyear": d.timetuple().tm_yday,
            "weekofyear": d.isocalendar()[1], "is_weekend": int(d.weekday() >= 5),
            "is_month_start": int(d.day == 1),
            "is_month_end": int((d + dt.timedelta(1)).day == 1),
            "is_quarter_start": int(d == q_start),
            "is_quarter_end": int(d == next_month - dt.timedelta(1)),
            "is_1111": int((d.month, d.day) == (11, 11)), "is_1212": int((d.month, d.day) == (12, 12)),
            "is_99": int((d.month, d.day) == (9, 9)), "is_88": int((d.month, d.day) == (8, 8)),
            "is_77": int((d.month, d.day) == (7, 7)),
            "is_black_friday": int(d == black_friday(d.year)),
            "is_tet": int(d in tets), "days_to_tet": to_tet,
            "is_pre_tet_2w": int(to_tet is not None and 0 <= to_tet <= 14),
            "is_pre_tet_1w": int(to_tet is not None and 0 <= to_tet <= 7),
            "days_to_1111": days_to(d, 11, 11), "days_to_1212": days_to(d, 12, 12),
            "is_new_year": int((d.month, d.day) == (1, 1)),
            "is_reunification": int((d.month, d.day) == (4, 30)),
            "is_labor_day": int((d.month, d.day) == (5, 1)),
            "is_national_day": int((d.month, d.day) == (9, 2)),
        }
        got = r.asDict()
        for k, v in expected.items():
            assert got[k] == v, (d, k, got[k], v)


def test_daily_ops_grain(spark, sf001):
    ops = marts.mart_daily_ops(spark, sf001)
    first = spark.read.parquet(f"{sf001}/daily_sales.parquet").agg({"date": "min"}).collect()[0][0]
    n = ops.count()
    assert n == (dt.date(2024, 7, 1) - first).days + 1
    assert ops.select("date").distinct().count() == n
    future = ops.where("date > '2022-12-31'").select("is_train_period", "n_orders").distinct().collect()
    assert all(r.is_train_period == 0 for r in future)
