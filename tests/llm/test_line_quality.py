import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailspark.llm import line_quality
from retailspark.llm.line_quality import Chains, chance, learn_model, line_shapes, quality_of


def test_messages_match_sums_over_all_labellings():
    own, stay, sizes = np.array([0.4, -1.2, 2.0, 0.3, -0.7]), 0.9, np.array([1, 3, 0, 1])
    chains = Chains(sizes[sizes > 0])
    forward, backward = chains.messages(own, stay)
    for start, size in ((0, 1), (1, 3), (4, 1)):
        total, good = 0.0, np.zeros(size)
        for labels in itertools.product((0, 1), repeat=size):
            weight = np.exp(own[start:start + size] @ np.array(labels)
                            + stay * sum(a == b for a, b in zip(labels, labels[1:])))
            total, good = total + weight, good + weight * np.array(labels)
        part = slice(start, start + size)
        assert chance((forward + own + backward)[part]) == pytest.approx(good / total)


def test_line_shapes():
    shapes, lengths = line_shapes("One two two.\n \n\nABC 12")
    assert list(lengths) == [12, 6]
    capitals, digits, marks, symbols, word_length, repeats, earlier, ends = shapes[0, 1:]
    assert (capitals, digits, marks, symbols, ends) == pytest.approx((1 / 9, 0, 0.1, 0, 1))
    assert (word_length, repeats, earlier) == pytest.approx((10 / 3, 0, 0))
    assert shapes[1, 1:3] == pytest.approx((1, 0.4))
    assert len(line_shapes(None)[0]) == len(line_shapes(" \n\t")[0]) == 0


@pytest.fixture(scope="module")
def model(spark):
    # Made-up labelled texts: good ones are sentences, bad ones shout or hold symbols.
    good = [(i, f"A quiet sentence with {i} words.\nAnother line follows here.", 1) for i in range(60)]
    bad = [(100 + i, f"BUY {i} NOW!!! $$$ ###\n*** CLICK %%% HERE &&&", 0) for i in range(40)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    return learn_model(table.select("doc_id", "text"), table.select("doc_id", "quality"))


def test_lines_count_by_their_length(model):
    sentence, noise = "Some plain words stand in this line.", "$$$ CALL ### US %%% &&& NOW !!!"
    clean, mixed, dirty = model.score([sentence, "\n".join([sentence] * 3 + [noise]), noise])
    assert clean > 0.9 and dirty < 0.3 and dirty < mixed <= clean
    assert list(model.score([None, "", " \n"])) == pytest.approx([0.6] * 3)


def test_very_long_texts_are_scored_whole(model):
    sentence, noise = "Some plain words stand in this line.\n", "$$$ CALL ### US %%% &&& NOW !!!\n"
    assert model.score([sentence * 100 + noise * 30_000])[0] < 0.3


def test_held_out_labels(spark, sf001):
    scored = line_quality.score_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    right = scored.where("held_out").agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0]
    assert right > 0.95


def test_odd_and_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = line_quality.score_quality(spark, odd_dir)
    assert rows.count() == docs.count()
    assert rows.where("score is null or score < 0 or score > 1").count() == 0
    labels = spark.read.parquet(f"{odd_dir}/labels.parquet")
    untrained = learn_model(docs.limit(0), labels.limit(0))
    assert docs.limit(5).select(quality_of(untrained, F.col("text"))).distinct().count() == 1
