"""Comparison of a job's rows with a SQL statement over the same tables."""

import math
import os


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_equal(spark_rows, duck_rows, rel=1e-7, abs_tol=1e-6):
    """Compare two lists of tuples regardless of order, floats within tolerance."""
    def key(r):
        return tuple((0, "") if x is None else (1, round(x, 4) if isinstance(x, float) else str(x))
                     for x in r)
    a = sorted([tuple(_norm(x) for x in r) for r in spark_rows], key=key)
    b = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), (ra, rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                if hasattr(x, "isoformat") and not isinstance(y, type(x)):
                    x, y = str(x), str(y)
                assert x == y, (ra, rb)


def assert_matches_sql(df, sql: str, data_dir: str):
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert df.columns == cols, (df.columns, cols)
    rows_equal([tuple(r) for r in df.collect()], expected)
