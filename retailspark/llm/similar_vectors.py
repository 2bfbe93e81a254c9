"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms, three times
over.  Its hash is the axis, with sign, that the result lies closest to, and
several such hashes name a bucket.  Each vector enters its own bucket and the
next likely ones of every table.  Within a bucket all cosines are computed, so
only true links count.

Equal vectors are compared once.  Buckets above a fixed size are split into
blocks that meet pairwise, each pair of blocks in a task's reach.  A bucket
passes on each vector's number of links and one edge, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.common import read_table, stored
from retailspark.llm.components import connected_components

LEAST_COSINE = 0.95
TABLES = 10
#: Hashes that name a bucket together.
HASHES = 3
#: Buckets per table that a vector enters.
PROBES = 3
#: Vectors of a bucket that are compared at a time.
BLOCK = 2048


@lru_cache(maxsize=8)
def random_signs(width: int) -> np.ndarray:
    """Signs of every rotation: table, hash, turn, component."""
    return np.random.default_rng(11).choice([-1.0, 1.0], (TABLES, HASHES, 3, width))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, whose length is a power of 2."""
    n, width, step = *rows.shape, 1
    while step < width:
        pairs = rows.reshape(n, width // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


def buckets_of(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers of unit vectors: row, table, probe.

    The first probe takes the closest axis of every hash.  The others replace it
    by the second closest where that costs least."""
    n, length = vectors.shape
    width = 1 << max(1, (length - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :length] = vectors
    found = np.empty((n, TABLES, PROBES), np.int64)
    signs = random_signs(width)
    for table in range(TABLES):
        best, second, loss = (np.empty((n, HASHES), kind) for kind in (np.int64, np.int64, float))
        for place in range(HASHES):
            turned = padded
            for turn in range(3):
                turned = hadamard(turned * signs[table, place, turn])
            size = np.abs(turned)
            top = np.argpartition(-size, 1, axis=1)[:, :2]
            values = np.take_along_axis(size, top, axis=1)
            order = np.argsort(-values, axis=1, kind="stable")
            top, values = np.take_along_axis(top, order, 1), np.take_along_axis(values, order, 1)
            axes = 2 * top + (np.take_along_axis(turned, top, 1) < 0)
            best[:, place], second[:, place], loss[:, place] = axes[:, 0], axes[:, 1], values[:, 0] - values[:, 1]
        cheapest = np.argsort(loss, axis=1, kind="stable")
        for probe in range(PROBES):
            axes = best.copy()
            if probe:
                changed = cheapest[:, probe - 1:probe]
                np.put_along_axis(axes, changed, np.take_along_axis(second, changed, 1), 1)
            number = np.full(n, (length * TABLES + table), np.int64)
            for place in range(HASHES):
                number = number * (2 * width) + axes[:, place]
            found[:, table, probe] = number
    return found


def unit_rows(vectors) -> np.ndarray:
    rows = np.stack(list(vectors)).astype(float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare(ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, entered: pd.Series, block: np.ndarray,
            bucket: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of the vectors that met in a bucket: for each, the copies it is
    linked to, and a vector it is connected to.

    A pair that shares several buckets counts in the smallest one.  If two
    blocks meet, only pairs across them count."""
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    if (block != block[0]).any():
        linked &= block[:, None] != block[None, :]
    roots = np.arange(len(ids))
    if not linked.any():
        return np.zeros(len(ids), np.int64), ids
    while True:
        lower = np.minimum(roots, np.where(linked, roots[None, :], len(ids)).min(axis=1))
        lower = lower[lower]
        if (lower == roots).all():
            break
        roots = lower
    numbers = np.stack(list(entered))
    earlier = np.zeros_like(linked)
    tables = [numbers[:, i:i + PROBES] for i in range(0, numbers.shape[1], PROBES)]
    for table in (t for t in tables if (t < bucket).any()):
        # Numbers from this bucket on can't be met by any other.
        own = np.where(table < bucket, table, -1)
        for one in own.T:
            for other in own.T:
                earlier |= (one[:, None] == other[None, :]) & (one >= 0)[:, None]
    return (linked & ~earlier) @ copies, ids[roots]


def bucket_links(entries: DataFrame, least: float) -> DataFrame:
    """Compare the vectors of each bucket (and pair of blocks): id, links, root.

    Rows of a bucket must lie together; a task holds one bucket's at a time."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[["bucket", "pair"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            rest = rows.iloc[starts[-1]:]
            yield from met(rows, starts)
        if rest is not None:
            yield from met(rest, np.array([0, len(rest)]))

    def met(rows: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        """Compare all groups but the one that begins at the last start."""
        found = []
        ids, copies, block, bucket = (rows[c].to_numpy() for c in ("id", "copies", "block", "bucket"))
        for a, b in zip(starts, starts[1:]):
            if b - a > 1:
                n, roots = compare(ids[a:b], copies[a:b], unit_rows(rows["vector"].iloc[a:b]),
                                   rows["buckets"].iloc[a:b], block[a:b], bucket[a], least)
                keep = (n > 0) | (roots != ids[a:b])
                found.append(pd.DataFrame({"id": ids[a:b][keep], "links": n[keep], "root": roots[keep]}))
        if found:
            yield pd.concat(found)

    kind = dict(entries.dtypes)["id"]
    return entries.mapInPandas(links, f"id {kind}, links long, root {kind}")


def find_similar(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least: float = LEAST_COSINE) -> DataFrame:
    """Links and component of every vector.

    One row per vector: id, n_links (other vectors with a cosine of ``least`` or
    more), component_id (smallest id reachable by links) and kept (whether it is
    that one).  Vectors that are null, empty or zero, or hold null, NaN or
    infinite components, link with nothing, and neither do vectors of different
    lengths.  Ids must be unique and not null.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x + 0.0).alias("vector"))
    sound = (F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    @F.pandas_udf("array<long>")
    def buckets(batch: pd.Series) -> pd.Series:
        found = pd.Series([None] * len(batch), dtype=object)
        lengths = batch.map(len).to_numpy()
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            for i in range(0, len(places), BLOCK):
                part = places[i:i + BLOCK]
                for place, numbers in zip(part, buckets_of(unit_rows(batch.iloc[part])).reshape(len(part), -1)):
                    found.iat[place] = numbers
        return found

    groups = stored(rows.where(sound).groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                    .withColumn("buckets", buckets("vector")), "vectors")
    entries = groups.select("id", F.explode(F.array_distinct("buckets")).alias("bucket"))
    shared = entries.groupBy("bucket").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    met = (entries.join(shared, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), blocks))
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
           .select("id", "bucket", "block", (F.least("block", "other") * blocks + F.greatest("block", "other")).alias("pair")))
    dealt = met.join(groups, "id").repartition("bucket", "pair").sortWithinPartitions("bucket", "pair")
    links = stored(bucket_links(dealt, least), "links")

    # Equal vectors link with each other, and share all other links.
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links.where("id != root").select("id", "root"))
    known = (groups.join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.join(known, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return find_similar(read_table(spark, data_dir, "embeddings"))
