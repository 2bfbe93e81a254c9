import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailspark.llm.collocations import distinct_runs, find_collocations


def by_brute_force(rows, least_count, top):
    """Count all phrases of (lang, text) rows at once."""
    counts, totals = defaultdict(Counter), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        folded = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            totals[language] += len(words)
            for length in range(1, 5):
                counts[language].update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    found = []
    for language, count in counts.items():
        phrases = [p for p, n in count.items() if n >= least_count and len(p) > 1]
        covered = {p[i:j] for p in phrases for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if j - i < len(p) and 100 * count[p] >= 80 * count[p[i:j]]}
        scored = []
        for phrase in set(phrases) - covered:
            a = count[phrase]
            score, cut = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:cut]], count[phrase[cut:]]))
        found += [(language, rank, text.decode(), -a, left, right, totals[language], -score)
                  for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(3)
    words = ["of", "the", "New", "York", "time's", "É", "a\x1fb", "x", "\xa0", "zé"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\r\n", " \x0b"]
    rows = []
    for language in ("en", "en", "en", "fr", None):
        for _ in range(40):
            picks = random.choice(len(words), 60, p=[0.25, 0.2, 0.15, 0.1, 0.1, 0.06, 0.05, 0.04, 0.03, 0.02])
            rows.append((language, "".join(words[p] + marks[random.integers(len(marks))] for p in picks)))
    # Made up for the test: a passage that most rows share, odd rows and one long text.
    rows += [("en", "it was the best of times")] * 50 + [("en", None), ("en", ""), ("de", " .,!"), ("fr", "Ja ja " * 20_000)]
    return rows


@pytest.mark.parametrize("cell_bits", [24, 3])
def test_equals_brute_force_whatever_the_table_size(spark, texts, cell_bits):
    table = spark.createDataFrame(texts, "lang string, text string").withColumn("phrase", F.lit("extra"))
    found = find_collocations(table.repartition(5), least_count=12, top=40, cell_bits=cell_bits)
    assert sorted(map(tuple, found.collect())) == by_brute_force(texts, 12, 40)


def test_long_runs_of_many_numbers_stay_apart():
    numbers = np.array([5, 1 << 30, 7, 9, 5, 1 << 30, 7, 9, 5, 1 << 30, 7, 8])
    first, counts = distinct_runs(numbers, np.array([0, 4, 8]), 4, 1 << 31)
    assert sorted(zip(first, counts)) == [(0, 2), (8, 1)]


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
