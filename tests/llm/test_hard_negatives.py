import numpy as np
import pytest
from pyspark.sql import functions as F

from retailspark.llm.hard_negatives import LONGEST, SegmentIndex, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int"


def by_brute_force(rows, least_percent=80):
    """All scores of every anchor, in order."""
    rows = [(i, v, label) for i, v, label in rows if i is not None and label is not None and v is not None
            and all(x is not None and np.isfinite(x) for x in v)]
    width = max(len(v) for _, v, _ in rows)
    whole = np.array([[*np.floor(256 * np.array(v)), *[0] * (width - len(v))] for _, v, _ in rows]).astype(int)
    found = set()
    for (anchor, _, label), vector in zip(rows, whole):
        if anchor % 10:
            continue
        scored = sorted((-int(s), i, other) for s, (i, _, other) in zip(whole @ vector, rows) if i != anchor)
        for high, positive, _ in [x for x in scored if x[2] == label][:5]:
            fits = [x for x in scored if x[2] != label and least_percent * -high <= -100 * x[0] <= -100 * high]
            found |= {(anchor, positive, rank, i, -high, -s) for rank, (s, i, _) in enumerate(fits[:5], 1)}
    return found


@pytest.mark.parametrize("kind", ["spread", "copies", "one label"])
def test_equals_brute_force(spark, kind):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(400, 20))
    if kind == "copies":  # A third of all rows lie in one narrow group, with many ties.
        vectors[:130] = vectors[0] + np.round(random.normal(size=(130, 20)), 0) * 0.004
    labels = random.integers(0, 1 if kind == "one label" else 4, 400)
    rows = [(i, v.tolist(), int(label)) for i, (v, label) in enumerate(zip(vectors, labels))]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    expected = by_brute_force(rows)
    assert bool(expected) == (kind != "one label")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.4], 1), (2, [0.9, 0.4], 2), (3, [0.9], 2), (3, [0.9], 2), (4, [], 2),
            (5, None, 2), (6, [0.9, None], 2), (7, [float("nan"), 1.0], 2), (8, [float("inf"), 1.0], 2),
            (9, [0.9, 0.4], None), (None, [0.9, 0.4], 2), (10, [-1.0, -1.0], 3), (20, [0.0, 0.0], 4)]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("anchor", F.lit("extra")).withColumn("score", F.lit(1))
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == sorted(by_brute_force([*rows[:4], *rows[5:]]))
    too_long = spark.createDataFrame([(0, [LONGEST / 256.0], 1), (1, [1.0], 1)], SCHEMA)
    assert mine_hard_negatives(too_long, F.lit(True)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_index_leaves_out_what_cannot_reach_the_threshold():
    import pandas as pd

    vectors = [np.r_[np.full(16, 100.0), np.full(16, 1.0)], np.r_[np.full(16, 2.0), np.full(16, 1.0)]]
    index = SegmentIndex(pd.DataFrame({"id": [1, 2], "label": [1, 1], "vector": vectors}), 50.0)
    assert [len(listed) for listed, _ in index.lists] == [1, 0]
    rows, scores = index.reaching(vectors[0], 50.0 * np.linalg.norm(vectors[0]))
    assert list(rows) == [0] and scores[0] == vectors[0] @ vectors[0]
