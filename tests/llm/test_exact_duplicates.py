import hashlib
import random
import re

import pytest

from retailspark.llm.exact_duplicates import OwnerTrie, exact_duplicates, find_owners, keep_first_copies


@pytest.mark.parametrize("budget", [40, 300, 1 << 20])
def test_trie_against_a_dictionary(budget):
    pick = random.Random(budget)
    trie, expected = OwnerTrie(budget), {}
    for _ in range(3000):
        text = bytes(pick.choice(b"ab") for _ in range(pick.randrange(12))) + b"tail" * pick.randrange(3)
        owner, copies = pick.randrange(10_000), pick.randrange(1, 4)
        trie.insert(text, owner, copies)
        smallest, n = expected.get(text, (owner, 0))
        expected[text] = min(smallest, owner), n + copies
    assert sorted(trie.owners()) == sorted((t, *v) for t, v in expected.items())


def brute_force(docs):
    texts = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in docs}
    groups = {}
    for i, t in texts.items():
        groups.setdefault(t, []).append(i)
    return {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, hashlib.sha256(t.encode()).hexdigest())
            for i, t in texts.items()}


def answers(df):
    return {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in df.collect()}


@pytest.mark.parametrize("budget", [64, 1 << 20])
def test_small_rows(spark, budget):
    rows = [(9, "a  b"), (3, "a\tb"), (4, "a b "), (7, None), (5, ""), (8, " "), (1, "long " * 30_000), (2, "long  " * 30_000),
            (6, "a b"), (10, "a b"), (11, "\x00"), (12, "é"), (13, "é")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keep_id string")
    assert answers(find_owners(docs, budget=budget)) == brute_force(rows)


def test_odd_documents_and_filter(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    expected = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert answers(exact_duplicates(spark, odd_dir)) == expected
    kept = keep_first_copies(spark, docs, odd_dir)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, v in expected.items() if v[2]}
    assert keep_first_copies(spark, docs.limit(0), odd_dir).count() == 0
