from collections import Counter

from retailspark.llm import ring_sharding
from retailspark.llm.ring_sharding import assign_shards, share_out


def check(rows, shards):
    counts = Counter(r["shard"] for r in rows)
    sizes = [counts.get(s, 0) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(rows)
    for shard in range(shards):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sizes[shard]))


def test_shards_are_equally_full_and_slots_gapless(spark):
    for n, shards in ((0, 5), (3, 5), (1000, 7), (5000, 40)):
        rows = assign_shards(spark.range(n).selectExpr("id * 3 as key", "'x' as shard", "1 as extra"), "key", shards).collect()
        assert len(rows) == n and len({r["key"] for r in rows}) == n
        check(rows, shards)


def test_few_rows_move_when_a_shard_is_added(spark):
    ids = spark.range(20_000)
    before = {r["id"]: r["shard"] for r in assign_shards(ids, "id", 20).collect()}
    after = {r["id"]: r["shard"] for r in assign_shards(ids, "id", 21).collect()}
    assert sum(before[i] != after[i] for i in before) < 0.35 * len(before)


def test_overflow_goes_on_clockwise():
    # Arcs of shards 0, 1, 2, 0 in a row; shard 0 has too many rows.
    stretches = share_out([6, 0, 1, 2], [0, 1, 2, 0], 3)
    assert stretches == [(0, 0, 3, 0, 0), (2, 0, 1, 2, 0), (0, 3, 6, 1, 0), (3, 0, 2, 2, 1)]


def test_odd_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = ring_sharding.shard_documents(spark, odd_dir).collect()
    assert len(rows) == docs.count()
    check(rows, ring_sharding.SHARDS)
    assert {r["size"] for r in rows if r["doc_id"] in {d["doc_id"] for d in docs.where("text is null").collect()}} <= {16}
