"""Near-duplicate texts by DartMinHash.

A text is a weighted set of its runs of five words.  Every run owns a region of
unit height for each time that it occurs, and hashing throws darts at random
times into each region, the same ones for every text that has it.  Each dart
also names one of the signature's coordinates, and the earliest dart of each
coordinate is kept.  Two texts agree in a coordinate with a chance equal to
their weighted Jaccard similarity, at a cost near the text's length plus the
signature's, not their product.

Texts that agree in a band of coordinates meet in a bucket.  There, every text
is compared with the bucket's hub, the text that meets most others.  Two texts
that this leaves apart can only be similar if they differ from the hub in the
same runs, so those that share enough such differences are compared too.  All
comparisons use the whole sets, and no pair of a bucket is left undecided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.common import drop_ids, free_worker, read_table, send_small_batches, stored
from retailspark.llm.components import connected_components

WORDS = 5
SIMILARITY = 0.8
BANDS = 26
COORDINATES_PER_BAND = 5
COORDINATES = BANDS * COORDINATES_PER_BAND
#: Darts thrown per text at first; a coordinate rarely stays empty.
DARTS = int(COORDINATES * (np.log(COORDINATES) + 3))
#: Runs of a text that darts are thrown at together.
BLOCK = 8192
#: Sketches that a Python worker holds before it hands them on.
SKETCHES = 500
#: Similar sets differ in at most this part of their sizes' sum.
APART = (1 - SIMILARITY) / (1 + SIMILARITY)
#: Bounds on whole numbers are widened by this against rounding.
SLACK = 1e-6

MIX_A, MIX_B, STEP = (np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


def word_runs(words: list[str]) -> np.ndarray:
    """Hash of each run of five words and its how-manieth occurrence, so that
    the sets' plain similarity is the weighted one.  Shorter texts are one run."""
    from xxhash import xxh64_intdigest

    codes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    length = min(WORDS, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for place in range(length):
        runs = mixed(runs + STEP) + codes[place:place + len(runs)]
    runs = np.sort(mixed(runs))
    first = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
    if len(first) == len(runs):
        return runs
    nth = np.arange(len(runs)) - np.repeat(first, np.diff(np.r_[first, len(runs)]))
    return np.where(nth > 0, mixed(runs + nth.astype(np.uint64) * STEP), runs)


def early_darts(runs: np.ndarray, until: float) -> tuple[np.ndarray, np.ndarray]:
    """Darts thrown into the runs' regions before a time, and their times."""
    thrown = int(until + 4 * np.sqrt(until) + 5)
    while True:
        darts = mixed(runs[:, None] + np.arange(1, thrown + 1, dtype=np.uint64) * STEP)
        times = np.cumsum(-np.log(((darts >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53), axis=1)
        if times[:, -1].min() >= until:
            early = times < until
            return mixed(darts[early]), times[early]
        thrown *= 2


def signature(runs: np.ndarray) -> np.ndarray:
    """Earliest dart of each coordinate.  Long texts take their runs in blocks,
    as only about as many darts stay as for short ones."""
    until = DARTS / len(runs)
    while True:
        blocks = [early_darts(runs[start:start + BLOCK], until) for start in range(0, len(runs), BLOCK)]
        darts, times = (np.concatenate(parts) for parts in zip(*blocks))
        latest_first = np.argsort(-times)
        darts = darts[latest_first]
        found, filled = np.zeros(COORDINATES, np.uint64), np.zeros(COORDINATES, bool)
        coordinate = (darts % np.uint64(COORDINATES)).astype(np.int64)
        found[coordinate], filled[coordinate] = darts, True  # the earliest is written last
        if filled.all():
            return found
        until *= 2


def band_keys(found: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for part in found.reshape(BANDS, COORDINATES_PER_BAND).T:
        keys = mixed(keys * STEP + part)
    return keys.view(np.int64)


def sketch(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Sketches of whole texts: id, words_key (equal for equal words), bands
    and runs (32-bit hashes).  All are null for texts without words."""

    def sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from xxhash import xxh128_digest

        free_worker()
        for batch in batches:
            for start in range(0, len(batch), SKETCHES):
                part, rows = batch.iloc[start:start + SKETCHES], []
                for text in part["text"]:
                    words = (text or "").lower().split()
                    if words:
                        runs = word_runs(words)
                        rows.append((xxh128_digest(" ".join(words)), band_keys(signature(runs)),
                                     np.unique((runs >> np.uint64(32)).astype(np.uint32)).view(np.int32)))
                    else:
                        rows.append((None, None, None))
                out = pd.DataFrame(rows, columns=["words_key", "bands", "runs"])
                out.insert(0, "id", part["id"].to_numpy())
                yield out

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(sketches, f"id {dict(texts.dtypes)['id']}, words_key binary, bands array<long>, runs array<int>")


def similar_pairs(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Pairs (a, b) whose whole sets are similar enough."""
    both = (pairs.join(runs.toDF("b", "runs_b"), "b").join(runs.toDF("a", "runs_a"), "a")
            .withColumn("shared", F.size(F.array_intersect("runs_a", "runs_b"))))
    return both.where(F.col("shared") >= SIMILARITY * (F.size("runs_a") + F.size("runs_b") - F.col("shared"))).select("a", "b")


def ordered(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Each pair once, the smaller id first."""
    return pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Leave out pairs that are in one class already."""
    return (pairs.join(classes.toDF("a", "class_a"), "a", "left").join(classes.toDF("b", "class_b"), "b", "left")
            .where(F.coalesce("class_a", "a") != F.coalesce("class_b", "b")).select("a", "b"))


def sharing_differences(stars: DataFrame, runs: DataFrame) -> DataFrame:
    """Pairs (a, b) around one hub that may be similar though one isn't similar to the hub.

    Sets x and y differ in |dx| + |dy| - 2 |dx & dy| runs, where dx and dy are
    their differences from the hub.  Similar ones must therefore share many of
    these.  With each text's differences in order, those rarest around the hub
    first, the first shared one stands early in both, and enough others follow
    it.  Joining on early differences finds every such pair, and the count of
    those that follow rules out nearly all others.
    """
    both = stars.join(runs.toDF("hub", "hub_runs"), "hub").join(runs, "id")
    differing = stored(both.select(
        "hub", "id", F.size("runs").alias("size"), F.size("hub_runs").alias("hub_size"),
        F.concat(F.array_except("runs", "hub_runs"), F.array_except("hub_runs", "runs")).alias("runs")), "differences")
    single = differing.select("hub", "id", "size", F.size("runs").alias("n"),
                              (F.size("runs") > APART * (F.col("size") + F.col("hub_size")) - SLACK).alias("loose"),
                              F.explode("runs").alias("run"))
    common = single.groupBy("hub", "run").count().where("count > 1")
    # Differences that no other text has come first and need no row.
    early = (single.join(common, ["hub", "run"]).groupBy("hub", "id", "size", "n", "loose")
             .agg(F.sort_array(F.collect_list(F.struct("count", "run"))).alias("shared"))
             .select("hub", "id", "size", "n", "loose", F.size("shared").alias("n_shared"), F.posexplode("shared").alias("place", "at"))
             .select("hub", "id", "size", "n", "loose", F.col("at.run").alias("run"), (F.col("n_shared") - F.col("place")).alias("rest"))
             .withColumn("before", F.col("n") - F.col("rest")))
    of_loose = F.col("loose") & (F.col("before") <= (1 / SIMILARITY - 1) * F.col("size") + SLACK)
    of_any = F.col("before") < (1 + APART) / 2 * F.col("n") + SLACK
    early = stored(early.where(of_loose | of_any), "early")
    x, y = early.where(of_loose).alias("x"), early.where(of_any).alias("y")
    enough = (2 * F.least("x.rest", "y.rest") >=
              F.col("x.n") + F.col("y.n") - APART * (F.col("x.size") + F.col("y.size")) - SLACK)
    same = (F.col("x.hub") == F.col("y.hub")) & (F.col("x.run") == F.col("y.run")) & (F.col("x.id") != F.col("y.id"))
    return ordered(x.join(y, same & enough), "x.id", "y.id")


def find_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class of near-duplicates of each document.

    One row per document: id, class_id (smallest id of its class) and kept
    (whether it is that one).  A class holds texts linked by a similarity of 0.8
    or more, directly or through others.  Texts without words are alone.  Ids
    must be unique and not null.
    """
    sketches = stored(sketch(documents, id_col, text_col), "sketches")
    # Equal word sequences are compared once.
    texts = stored(sketches.where("words_key is not null").groupBy("words_key").agg(F.min("id").alias("id")), "texts")
    entries = (sketches.select("id", F.explode("bands").alias("bucket")).join(texts.select("id"), "id", "left_semi"))
    shared = entries.groupBy("bucket").count().where("count > 1")
    entries = stored(entries.join(shared, "bucket"), "buckets")
    meetings = entries.groupBy("id").agg(F.sum("count").alias("meetings"))
    hubs = (entries.join(meetings, "id").groupBy("bucket").agg(F.max(F.struct("meetings", "id")).alias("hub"))
            .select("bucket", F.col("hub.id").alias("hub")))
    met = stored(entries.select("bucket", "id").join(hubs, "bucket").where("id != hub"), "met")
    runs = sketches.select("id", "runs")
    classes = connected_components(similar_pairs(ordered(met, "id", "hub"), runs))
    # Go on with buckets whose other texts are in several classes.
    placed = met.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    undecided = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    stars = met.join(undecided, "bucket", "left_semi").select("hub", "id").distinct()
    more = similar_pairs(apart(sharing_differences(stars, runs), classes), runs)
    classes = connected_components(more.union(classes))
    known = (texts.join(classes.withColumnRenamed("node", "id"), "id", "left")
             .select("words_key", F.coalesce("component", "id").alias("class_id")))
    return (sketches.select("id", "words_key").join(known, "words_key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
            .withColumn("kept", F.col(id_col) == F.col("class_id")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return find_classes(read_table(spark, data_dir, "documents"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that resemble one with a smaller doc_id."""
    send_small_batches(spark)
    return drop_ids(docs, find_classes(docs).where("not kept").select("doc_id"), "doc_id")
