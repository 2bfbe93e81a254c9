import random

import numpy as np
import pytest

from retailspark.llm import near_duplicates
from retailspark.llm.near_duplicates import find_classes, keep_one_of_each_class, signature, word_runs


def similarity(a, b):
    a, b = (set(word_runs(x.lower().split()).tolist()) for x in (a, b))
    return len(a & b) / len(a | b)


def brute_force(rows):
    """Class of each id by comparing all pairs."""
    texts = {i: " ".join((t or "").lower().split()) for i, t in rows}
    classes = {i: i for i in texts}
    runs = {i: set(word_runs(t.split()).tolist()) for i, t in texts.items() if t}
    for i in runs:
        for j in runs:
            if i < j and (both := len(runs[i] & runs[j])) >= near_duplicates.SIMILARITY * (len(runs[i]) + len(runs[j]) - both):
                low, high = sorted((classes[i], classes[j]))
                classes = {k: low if v == high else v for k, v in classes.items()}
    return classes


def answers(df):
    rows = df.collect()
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in rows)
    return {r["doc_id"]: r["class_id"] for r in rows}


def changed(pick, words, n):
    words = list(words)
    for _ in range(n):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10 ** 6)}"
    return words


@pytest.mark.parametrize("repeats", [1, 3])
def test_signatures_estimate_the_weighted_similarity(repeats):
    pick = random.Random(repeats)
    seen, true = [], []
    for n in range(60):
        words = [f"w{pick.randrange(10 ** 6)}" for _ in range(300)] * repeats
        other = changed(pick, words, n % 20)
        a, b = word_runs(words), word_runs(other)
        seen.append((signature(a) == signature(b)).mean())
        true.append(similarity(" ".join(words), " ".join(other)))
    assert abs(np.mean(seen) - np.mean(true)) < 0.02
    assert np.abs(np.array(seen) - true).max() < 0.2


def test_classes_against_brute_force(spark):
    pick = random.Random(4)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "One  two"), (905, "two one"), (906, "word " * 9000),
            (907, "word " * 8999)]
    number = 0
    for size, edits in ((40, 2), (25, 6), (12, 0), (5, 9), (1, 0), (1, 0)):
        words = [f"w{pick.randrange(10 ** 6)}" for _ in range(200)]
        for _ in range(size):
            rows.append(((number * 37) % 211, " ".join(changed(pick, words, edits))))
            number += 1
    chain = [f"c{i}" for i in range(200)]
    for _ in range(12):  # each one resembles the next, the ends don't
        rows.append(((number * 37) % 211, " ".join(chain)))
        chain, number = changed(pick, chain, 3), number + 1
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    assert answers(find_classes(table)) == brute_force(rows)


def test_odd_documents_and_filter(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    expected = brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert answers(near_duplicates.near_duplicates(spark, odd_dir)) == expected
    kept = keep_one_of_each_class(spark, docs, odd_dir)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, c in expected.items() if i == c}
    assert keep_one_of_each_class(spark, docs.limit(0), odd_dir).count() == 0


def test_texts_far_from_the_hub_find_each_other(spark):
    """Most texts differ little from one text; some differ from it by more than
    the limit and resemble only each other, or one in between."""
    pick = random.Random(9)
    base = [f"w{i}" for i in range(150)]
    rows = [" ".join(changed(pick, base, 1)) for _ in range(40)]
    for edits in (3, 4, 4, 5, 6, 8):
        variant = changed(pick, base, edits)
        rows += [" ".join(changed(pick, variant, n)) for n in (0, 1, 2)]
    rows += [" ".join(base[:n]) for n in (100, 110, 118, 125, 140)]
    numbered = list(enumerate(rows))
    pick.shuffle(numbered)
    expected = brute_force(numbered)
    assert len(set(expected.values())) > 3
    assert answers(find_classes(spark.createDataFrame(numbered, "doc_id long, text string"))) == expected


def test_signatures_do_not_depend_on_the_block_size(monkeypatch):
    runs = word_runs([f"w{i % 700}" for i in range(3000)])
    whole = signature(runs)
    monkeypatch.setattr(near_duplicates, "BLOCK", 64)
    assert (signature(runs) == whole).all()
