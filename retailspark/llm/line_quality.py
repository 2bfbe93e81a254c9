"""Quality of texts, judged line by line with a linear-chain conditional random field.

Each line is good or bad.  What speaks for either are the shape of the line
itself and of the lines next to it (capitals, digits, symbols, repeated words),
and whether its neighbours are good.  Forward and backward messages give the
chance that a line is good given the whole text.  A text's quality is the mean of
these chances, each weighted by the line's length.

Labels exist for whole texts only, so all lines of a labelled text carry its
label in training.  Lines without visible characters don't count.  Texts that are
null or have no other lines score the share of good texts among the labelled ones.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.common import crc_fold, read_table, unit_hash

THRESHOLD = 0.7
#: Labelled texts of each kind that the model is fitted on, on average.
TEXTS_PER_LABEL = 1500
#: Steps of the fit, their size, and the pull of all weights towards 0.
STEPS, STEP_SIZE, SHRINKAGE = 200, 0.1, 0.001
#: Score when no labelled text tells how many are good.
UNKNOWN = 0.5

LETTER, CAPITAL, DIGIT, SPACE, MARK, SYMBOL = range(6)
#: Marks that belong to ordinary sentences.
SENTENCE_MARKS = ".,;:?'\"()-–—’‘“”«»¿¡„"
#: Shape of a line: logarithm of its length, shares of capitals, digits, sentence
#: marks and symbols, mean length of its words, shares of words that repeat the one
#: before and that occurred earlier in the line, and whether it ends a sentence.
SHAPES = 9


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point."""
    table = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    for code in range(sys.maxunicode + 1):
        kind = unicodedata.category(chr(code))
        if kind[0] in "LM":
            table[code] = CAPITAL if kind in ("Lu", "Lt") else LETTER
        elif kind[0] == "N":
            table[code] = DIGIT
        elif chr(code).isspace():
            table[code] = SPACE
    table[[ord(mark) for mark in SENTENCE_MARKS]] = MARK
    return table


def line_shapes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Shapes of a text's lines that are not blank, and their lengths."""
    lines = [line for line in (text or "").split("\n") if line and not line.isspace()]
    if not lines:
        return np.empty((0, SHAPES)), np.empty(0)
    lengths = np.array([len(line) for line in lines])
    kinds = character_classes()[np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")]
    places = np.repeat(np.arange(len(lines)) * 6, lengths) + kinds
    counts = np.bincount(places, minlength=6 * len(lines)).reshape(-1, 6)
    visible = lengths - counts[:, SPACE]
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    shapes = np.empty((len(lines), SHAPES))
    shapes[:, 0] = np.log(lengths)
    shapes[:, 1] = counts[:, CAPITAL] / np.maximum(1, counts[:, CAPITAL] + counts[:, LETTER])
    shapes[:, 2:5] = counts[:, [DIGIT, MARK, SYMBOL]] / visible[:, None]
    shapes[:, 5] = np.minimum(visible / n_words, 50)
    shapes[:, 6] = np.array([sum(map(str.__eq__, w, w[1:])) for w in words]) / n_words
    shapes[:, 7] = 1 - np.array([len(set(w)) for w in words]) / n_words
    shapes[:, 8] = [line.rstrip()[-1] in ".?!:\"”»" for line in lines]
    return shapes, lengths


def with_neighbours(shapes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A constant, each line's shape and the shapes of the lines before and after
    it in its text, which are 0 at the ends of the text."""
    before, after = np.zeros_like(shapes), np.zeros_like(shapes)
    before[1:], after[:-1] = shapes[:-1], shapes[1:]
    before[starts], after[np.r_[starts[1:], len(shapes)] - 1] = 0, 0
    return np.hstack([np.ones((len(shapes), 1)), shapes, before, after])


class Chains:
    """Lines of several texts, one after the other, for messages along each text.

    All texts advance together: step t handles line t of every text that has one."""

    def __init__(self, sizes: np.ndarray) -> None:
        self.starts = np.cumsum(sizes) - sizes
        longest_first = np.argsort(-sizes, kind="stable")
        begin, size = self.starts[longest_first], sizes[longest_first]
        running = np.searchsorted(-size, -np.arange(1, size.max(initial=0) + 1), side="right")
        self.steps = [begin[:n] + t for t, n in enumerate(running)]

    def messages(self, own: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of good that reach each line from before and from after it.

        ``own`` has the log-odds of the lines themselves, ``stay`` is the weight
        of two neighbours being alike."""
        pass_on = lambda odds: np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)
        forward, backward = np.zeros_like(own), np.zeros_like(own)
        for here in self.steps[1:]:
            forward[here] = pass_on(forward[here - 1] + own[here - 1])
        for here in reversed(self.steps[1:]):
            backward[here - 1] = pass_on(backward[here] + own[here])
        return forward, backward


def chance(odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(odds / 2))


@dataclass
class LineModel:
    """Weights of the features, scaled by ``mean`` and ``spread``, and of alike neighbours."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    stay: float
    good_share: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Quality of each text, from 0 to 1."""
        scores = np.full(len(texts), self.good_share)
        shapes, lengths = zip(*map(line_shapes, texts)) if texts else ((), ())
        sizes = np.array([len(x) for x in lengths], int)
        filled = np.flatnonzero(sizes)
        if not len(filled) or not len(self.weights):
            return scores
        chains = Chains(sizes[filled])
        own = with_neighbours((np.vstack(shapes) - self.mean) / self.spread, chains.starts) @ self.weights
        forward, backward = chains.messages(own, self.stay)
        length = np.concatenate(lengths)
        good = np.add.reduceat(chance(forward + own + backward) * length, chains.starts)
        scores[filled] = np.clip(good / np.add.reduceat(length, chains.starts), 0, 1)
        return scores


def fit(shapes: np.ndarray, sizes: np.ndarray, good: np.ndarray,
        good_share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Raise the likelihood of the labels by gradient steps of adaptive size (Adam).

    ``sizes`` and ``good`` tell the number of lines and the label of each text.
    The labels weigh as much as their share among all labelled texts, however many
    of each were sampled."""
    mean, spread = shapes.mean(axis=0), shapes.std(axis=0) + 1e-3
    chains = Chains(sizes)
    features = with_neighbours((shapes - mean) / spread, chains.starts)
    label = np.repeat(good, sizes).astype(float)
    # Long texts have many lines that say the same.
    weight = np.repeat(1 / np.sqrt(sizes), sizes)
    for kind, share in ((0.0, 1 - good_share), (1.0, good_share)):
        weight[label == kind] *= share / weight[label == kind].sum()
    later = np.setdiff1d(np.arange(len(label)), chains.starts)
    parameters = np.zeros(features.shape[1] + 1)
    slope, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, STEPS + 1):
        stay = parameters[-1]
        own = features @ parameters[:-1]
        forward, backward = chains.messages(own, stay)
        ahead, behind = (forward + own)[later - 1], (own + backward)[later]
        alike = np.logaddexp(ahead + behind, 0) + stay
        alike = np.exp(alike - np.logaddexp(alike, np.logaddexp(ahead, behind)))
        gradient = np.r_[features.T @ (weight * (label - chance(forward + own + backward))),
                         weight[later] @ (1 - alike)] - SHRINKAGE * parameters
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        parameters += STEP_SIZE * (slope / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return mean, spread, parameters[:-1], float(parameters[-1])


def learn_model(documents: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                label_col: str = "quality", texts_per_label: int = TEXTS_PER_LABEL) -> LineModel:
    """Fit the model to a hash sample of labelled texts.

    Each label gives ``texts_per_label`` texts on average, or all it has; rows
    without a label are left out.  Line shapes are measured where the texts lie.
    One task fits the model to them, and only its weights reach the driver.
    """
    marked = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("good")).where("good is not null")
    counts = {r["good"]: r["count"] for r in marked.groupBy("good").count().collect()}
    good_share = counts.get(True, 0) / sum(counts.values()) if counts else UNKNOWN
    untrained = LineModel(np.empty(0), np.empty(0), np.empty(0), 0.0, good_share)
    if len(counts) < 2:
        return untrained
    share = {good: min(1.0, texts_per_label / n) for good, n in counts.items()}
    sample = marked.where(unit_hash(F.col("id")) < F.when(F.col("good"), share[True]).otherwise(share[False]))
    texts = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(sample), "id").select("id", "good", "text"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shapes = [line_shapes(text)[0].ravel() for text in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "good": batch["good"], "shapes": shapes})

    def fitted(sampled: pd.DataFrame) -> pd.DataFrame:
        sampled = sampled[sampled["shapes"].map(len) > 0].sort_values(["id", "good"])
        if sampled["good"].nunique() < 2:
            return pd.DataFrame({"mean": [], "spread": [], "weights": [], "stay": []})
        shapes = np.concatenate(list(sampled["shapes"])).reshape(-1, SHAPES)
        sizes = sampled["shapes"].map(len).to_numpy() // SHAPES
        mean, spread, weights, stay = fit(shapes, sizes, sampled["good"].to_numpy(bool), good_share)
        return pd.DataFrame({"mean": [mean], "spread": [spread], "weights": [weights], "stay": [stay]})

    kind = dict(texts.dtypes)["id"]
    rows = (texts.mapInPandas(measure, f"id {kind}, good boolean, shapes array<double>").groupBy()
            .applyInPandas(fitted, "mean array<double>, spread array<double>, weights array<double>, stay double")
            .collect())
    if not rows:
        return untrained
    return LineModel(*(np.array(rows[0][part]) for part in ("mean", "spread", "weights")), rows[0]["stay"], good_share)


#: Texts whose lines are judged together.
TEXTS_AT_A_TIME = 500


def quality_of(model: LineModel, text: Column) -> Column:
    """Quality of a whole text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        parts = [model.score(rows[i:i + TEXTS_AT_A_TIME]) for i in range(0, len(rows), TEXTS_AT_A_TIME)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(text)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents of three folds in four.

    One row per document: doc_id, held_out (its fold took no part in learning),
    score, predicted (1 from the threshold on).
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(crc_fold(F.col("doc_id"), 4) != 2)
    model = learn_model(documents, labels)
    return (documents.select("doc_id", (crc_fold(F.col("doc_id"), 4) == 2).alias("held_out"),
                             quality_of(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
