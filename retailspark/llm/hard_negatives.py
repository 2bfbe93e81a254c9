"""Hard negatives: rows of other labels that score almost as high as a positive.

Scores are inner products of whole-numbered vectors.  All searches are threshold
joins of anchors with an inverted index.  The rows are dealt into segments, and
every anchor visits each of them.  A segment's index lists rows by dimension, the
heaviest dimensions first, and leaves out the last dimensions of a row once what is
left of its length cannot reach the threshold with any anchor.  An anchor adds up
partial scores along the lists and drops a row as soon as the rest of both lengths
can't lift it to the threshold.  Rows that remain are scored exactly.

A search first asks for scores near the top of its window.  Where too few rows
reach that threshold it is lowered, until the window's places are filled or its lower
end is reached, so a result never depends on the thresholds.  Segments pass on
only the first rows of each window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.llm.common import stored

#: Components are multiplied by this and rounded down.
SCALE = 256
#: Whole-numbered vectors from this length on take no part: their scores could
#: not be added up exactly.
LONGEST = 1 << 26
#: Neighbouring dimensions that share a list.
BAND = 16
#: Rows of a segment at most, on average.  Smaller tables have smaller segments,
#: so that rows per segment and copies of anchors grow alike.
SEGMENT_ROWS = 1 << 17
#: Thresholds of the searches for positives and negatives, as shares of the
#: highest score that can occur.  The lower end of the window comes last.
POSITIVE_STEPS = (0.5, 0.25)
NEGATIVE_STEPS = (0.97,)


class SegmentIndex:
    """Lists of a segment's rows by dimension.

    ``least`` is the smallest threshold of any anchor, divided by its length."""

    def __init__(self, rows: pd.DataFrame, least: float) -> None:
        self.ids, self.labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        self.width = max(map(len, rows["vector"]))
        vectors = padded(rows["vector"], self.width)
        self.order = np.argsort(-np.square(vectors).sum(axis=0), kind="stable")
        self.vectors = vectors[:, self.order]
        self.rest = rest_lengths(self.vectors)
        self.lists = []
        for band in range(self.rest.shape[1] - 1):
            listed = np.flatnonzero(self.rest[:, band] >= least)
            self.lists.append((listed, self.vectors[listed, band * BAND:(band + 1) * BAND]))

    def reaching(self, anchor: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows that score at least ``threshold`` with an anchor, and their scores."""
        anchor = padded([anchor], self.width)[0, self.order]
        rest = rest_lengths(anchor[None])[0]
        # A little more than the bound, so that rounding drops no row.
        alive = self.rest[:, 0] * rest[0] + 1 >= threshold
        partial = np.zeros(len(alive))
        for band, (listed, values) in enumerate(self.lists):
            kept = alive[listed]
            rows = listed[kept]
            partial[rows] += values[kept] @ anchor[band * BAND:(band + 1) * BAND]
            alive[rows] = partial[rows] + self.rest[rows, band + 1] * rest[band + 1] + 1 >= threshold
        rows = np.flatnonzero(alive)
        scores = self.vectors[rows] @ anchor
        enough = scores >= threshold
        return rows[enough], scores[enough]


def padded(vectors, width: int) -> np.ndarray:
    """Vectors as rows of one matrix, cut or filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector[:width]
    return rows


def rest_lengths(vectors: np.ndarray) -> np.ndarray:
    """Length of each row from every band on, and 0 after the last one."""
    squares = np.add.reduceat(np.square(vectors), np.arange(0, max(1, vectors.shape[1]), BAND), axis=1)
    return np.sqrt(np.hstack([np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1))]))


def first_places(ids: np.ndarray, scores: np.ndarray, places: int) -> np.ndarray:
    """The rows with the highest scores, then the smallest ids."""
    chosen = np.arange(len(ids))
    if len(ids) > places:
        chosen = np.flatnonzero(scores >= np.partition(scores, -places)[-places])
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))][:places]


def join_segments(rows: DataFrame, searches: DataFrame, same_label: bool, places: int, least: float) -> DataFrame:
    """First rows of every search in every segment: anchor, number, id, score.

    ``searches`` has one row per anchor and segment, with the arrays numbers,
    thresholds and highs of its windows."""
    kind = dict(rows.dtypes)["id"]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segment, parts, index = None, [], None
        for batch in batches:
            for (number, is_anchor), group in batch.groupby(["segment", "is_anchor"]):
                if number != segment:
                    segment, parts, index = number, [], None
                if not is_anchor:
                    parts.append(group[["id", "label", "vector"]])
                    continue
                if index is None and parts:
                    index, parts = SegmentIndex(pd.concat(parts), least), []
                if index is not None:
                    yield from answers(index, group)

    def answers(index: SegmentIndex, anchors: pd.DataFrame) -> Iterator[pd.DataFrame]:
        asked, chosen, scored = [], [], []
        for a in anchors.itertuples():
            rows, scores = index.reaching(a.vector, a.thresholds.min())
            fits = ((index.labels[rows] == a.label) == same_label) & (index.ids[rows] != a.id)
            rows, scores = rows[fits], scores[fits]
            for number, threshold, high in zip(a.numbers, a.thresholds, a.highs):
                inside = np.flatnonzero((scores >= threshold) & (scores <= high))
                inside = inside[first_places(index.ids[rows[inside]], scores[inside], places)]
                asked += [(a.id, number)] * len(inside)
                chosen.append(rows[inside])
                scored.append(scores[inside])
        if asked:
            anchor, number = zip(*asked)
            yield pd.DataFrame({"anchor": anchor, "number": number, "id": index.ids[np.concatenate(chosen)],
                                "score": np.concatenate(scored).astype(np.int64)})

    nothing = F.lit(None).cast("array<long>")
    columns = ["segment", "is_anchor", "id", "label", "vector", "numbers", "thresholds", "highs"]
    both = (rows.select("segment", F.lit(False).alias("is_anchor"), "id", "label", "vector",
                        nothing.alias("numbers"), nothing.alias("thresholds"), nothing.alias("highs"))
            .unionByName(searches.withColumn("is_anchor", F.lit(True)).select(columns)))
    return (both.repartition("segment").sortWithinPartitions("segment", "is_anchor")
            .mapInPandas(join, f"anchor {kind}, number long, id {kind}, score long"))


def fill_windows(rows: DataFrame, segments: int, anchors: DataFrame, windows: DataFrame, same_label: bool,
                 places: int, steps: tuple[float, ...]) -> DataFrame:
    """First ``places`` rows of each window: anchor, number, id, score, rank.

    ``windows`` has anchor, number, low and high.  Each round searches the windows
    that are not filled yet, from a lower threshold."""
    best = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id")
    results, open_windows = [], windows.where("low <= high")
    for step in (*steps, None):
        threshold = F.col("low") if step is None else F.greatest("low", F.ceil(F.col("high") * step))
        asked = open_windows.groupBy(F.col("anchor").alias("id")).agg(
            F.collect_list(F.struct("number", "low", "high", threshold.alias("threshold"))).alias("windows"))
        searches = stored(anchors.join(asked, "id"), "searches")
        least = searches.agg(F.min(F.array_min("windows.threshold") / F.greatest("length", F.lit(1.0)))).first()[0]
        if least is None:
            break
        everywhere = searches.select(
            F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"), "id", "label", "vector",
            *(F.col(f"windows.{part}").alias(f"{part}s") for part in ("number", "threshold", "high")))
        found = stored(join_segments(rows, everywhere, same_label, places, least)
                       .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= places), "found")
        asked = searches.select(F.col("id").alias("anchor"), F.inline("windows"))
        full = found.where(F.col("rank") == places).select("anchor", "number")
        done = asked.where("threshold <= low").select("anchor", "number").union(full).distinct()
        results.append(found.join(done, ["anchor", "number"], "left_semi"))
        open_windows = asked.drop("threshold").join(done, ["anchor", "number"], "left_anti")
    if not results:
        kind = dict(rows.dtypes)["id"]
        return rows.sparkSession.createDataFrame([], f"anchor {kind}, number long, id {kind}, score long, rank int")
    return reduce(DataFrame.unionByName, results)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """Hard negatives for each anchor and positive.

    A row's score is the inner product of its vector with the anchor's, after
    each component x became floor(256 x).  Higher scores come first, ties by
    smaller id.  An anchor's positives are its first ``positives`` other rows of the
    same label.  The negatives of a positive are the first ``negatives`` rows of
    other labels that score between ``least_percent`` percent of its score and its
    score.  One row each: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score, negative_score.

    Rows take no part if their id, label or vector is null, a component is null, NaN
    or infinite, or the vector is 262,144 long or longer.  Shorter vectors count as
    if they ended in zeros.  Of rows that repeat an id, the one with the smallest
    label and vector counts.  Ids are numbers.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LONGEST / SCALE))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                           F.transform(vector_col, lambda x: x.cast("double")).alias("vector"), is_anchor.alias("is_anchor"))
            .where("id is not null and label is not null").where(finite)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * SCALE)))
            .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda sum, x: sum + x.cast("double") * x.cast("double"))))
            .where(F.col("length") < LONGEST)
            .groupBy("id").agg(F.min(F.struct("label", "vector", "length", "is_anchor")).alias("row")).select("id", "row.*"))
    rows = stored(rows, "vectors")
    count, longest = rows.agg(F.count("*"), F.max("length")).first()
    segments = math.ceil(max(math.sqrt(count) / 8, count / SEGMENT_ROWS, 1))
    rows = rows.withColumn("segment", F.pmod(F.xxhash64("id"), F.lit(segments)).cast("int"))
    anchors = rows.where("is_anchor").drop("segment")

    highest = F.ceil(F.col("length") * (longest or 0.0) + 1)
    nearest = fill_windows(
        rows, segments, anchors,
        anchors.select(F.col("id").alias("anchor"), F.lit(0).cast("long").alias("number"), (-highest).alias("low"), highest.alias("high")),
        True, positives, POSITIVE_STEPS)
    # The positive's place among its anchor's positives numbers its window.
    nearest = stored(nearest.select("anchor", F.col("rank").cast("long").alias("number"), F.col("id").alias("positive_id"),
                                    F.col("score").alias("positive_score")), "positives")
    low = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    hard = fill_windows(rows, segments, anchors,
                        nearest.select("anchor", "number", low.alias("low"), F.col("positive_score").alias("high")),
                        False, negatives, NEGATIVE_STEPS)
    return nearest.join(hard, ["anchor", "number"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
