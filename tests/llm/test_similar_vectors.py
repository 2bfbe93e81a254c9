import numpy as np

from retailspark.llm import similar_vectors
from retailspark.llm.components import connected_components
from retailspark.llm.similar_vectors import buckets_of, find_similar, unit_rows


def brute_force(vectors, least=0.95):
    """n_links and component of each id."""
    ids = [i for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)]
    known = dict(vectors)
    links = {i: set() for i, _ in vectors}
    for length in {len(known[i]) for i in ids}:
        same = [i for i in ids if len(known[i]) == length]
        cosines = (rows := unit_rows([known[i] for i in same])) @ rows.T
        for a, b in zip(*np.nonzero(cosines >= least)):
            if a != b:
                links[same[a]].add(same[b])
    found = {}
    for i in sorted(links):
        stack = [i]
        while stack:
            node = stack.pop()
            if node not in found:
                found[node] = i
                stack += links[node]
    return {i: (len(links[i]), found[i], found[i] == i) for i in links}


def answers(df):
    return {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in df.collect()}


def test_neighbours_share_a_bucket():
    random = np.random.default_rng(1)
    one = unit_rows(random.normal(size=(20_000, 64)))
    aside = random.normal(size=one.shape)
    aside = unit_rows(aside - (aside * one).sum(axis=1, keepdims=True) * one)
    a, b = buckets_of(one), buckets_of(0.95 * one + np.sqrt(1 - 0.95 ** 2) * aside)
    assert (a[:, :, :, None] == b[:, :, None, :]).any(axis=(1, 2, 3)).mean() > 0.99


def made_up(n=400):
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 24))
    rows = [(1000 - i, (centres[i % 12] + random.normal(size=24) * 0.12 * (i % 5)).tolist()) for i in range(n)]
    rows += [(2000 + i, rows[0][1]) for i in range(9)] + [(2100, [2 * x for x in rows[0][1]])]
    return rows + [(1, None), (2, []), (3, [0.0] * 24), (4, [None] * 24), (5, [float("nan")] * 24), (6, [float("inf")] * 24),
                   (7, [1.0, 0.0]), (8, [1.0, -0.0]), (9, [1e300, 1.0]), (10, [3.0])]


def test_links_against_brute_force(spark, monkeypatch):
    rows = made_up()
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, bucket string")
    expected = brute_force(rows)
    assert answers(find_similar(table)) == expected
    monkeypatch.setattr(similar_vectors, "BLOCK", 8)  # large buckets are split
    assert answers(find_similar(table)) == expected


def test_given_embeddings(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        assert answers(similar_vectors.similar_embeddings(spark, folder)) == brute_force(rows)


def test_no_vectors(spark):
    assert find_similar(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 300)] + [(7, 7), (9, 8), (8, 9)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 7 for i in range(200, 300)}, 7: 7, 8: 8, 9: 8}
