"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Every shard has many points on a ring of hash values, and a row belongs to the
next point clockwise from the hash of its id.  A shard takes rows up to its
capacity.  What a full shard can't take goes on clockwise to the next point of
a shard with room.  Capacities add up to the number of rows and differ by one
at most, so the shards end up equally full, and most rows stay with their first
choice when a shard is added.

The points and a fixed number of cell borders cut the ring into arcs.  Only the
number of rows on each arc reaches the driver, as many numbers as there are
arcs.  A row finds its shard by its place on the arc.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailspark.llm.common import read_table

SHARDS = 40
POINTS_PER_SHARD = 64
#: Bytes that a row takes besides its text.
ROW_BYTES = 16
RING = 1 << 32
#: Width of the cells by which rows look their arc up.
CELL = RING >> 12


@dataclass(frozen=True)
class Arc:
    """Hash values from ``low`` to ``high`` inclusive, owned by the shard of
    the next point clockwise.  No arc crosses the border of a cell."""

    low: int
    high: int
    shard: int


def ring_arcs(spark: SparkSession, shards: int, points_per_shard: int = POINTS_PER_SHARD) -> list[Arc]:
    """The whole ring in clockwise order."""
    points = (spark.range(shards * points_per_shard)
              .select((F.col("id") % shards).alias("shard"), F.floor(F.col("id") / shards).alias("copy"))
              .select(F.pmod(F.xxhash64(F.lit("point"), "shard", "copy"), F.lit(RING)).alias("place"), "shard"))
    owners = dict(sorted((r["place"], r["shard"]) for r in points.collect()))
    places = list(owners)
    ends = sorted({*places, *range(CELL - 1, RING, CELL)})
    return [Arc(before + 1, end, owners[places[bisect_left(places, end) % len(places)]])
            for before, end in zip([-1, *ends], ends)]


def share_out(rows: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Decide which rows of each arc go to which shard.

    ``rows`` counts the rows of the arcs, ``owners`` names their shards, both
    clockwise.  Returns stretches (arc, first, end, shard, slot): the arc's rows
    first to end - 1 go to the shard and take its slots from ``slot`` on.
    """
    total = sum(rows)
    capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    room, stretches, overflow = list(capacity), [], []

    def give(arc: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard])
        if taken:
            stretches.append((arc, first, first + taken, shard, capacity[shard] - room[shard]))
            room[shard] -= taken
        return first + taken

    for arc, (count, shard) in enumerate(zip(rows, owners)):
        first = give(arc, 0, count, shard)
        if first < count:
            overflow.append((arc, first, count))
    arcs_of = defaultdict(list)
    for arc, shard in enumerate(owners):
        arcs_of[shard].append(arc)

    def steps_to(shard: int, arc: int) -> int:
        """Arcs from here to the shard's next one, clockwise; the last resort
        is a shard that owns none."""
        own = arcs_of[shard]
        return (own[bisect_right(own, arc) % len(own)] - arc) % len(owners) if own else len(owners)

    for arc, first, end in overflow:
        while first < end:
            shard = min((s for s in range(shards) if room[s]), key=lambda s: (steps_to(s, arc), s))
            first = give(arc, first, end, shard)
    return stretches


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table from the driver's few rows, as one literal of the plan."""
    names = [part.split()[0] for part in schema.split(",")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':')}>>")))


def assign_shards(rows: DataFrame, id_col: str, shards: int = SHARDS,
                  points_per_shard: int = POINTS_PER_SHARD) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Row counts of shards differ by one at most.  Ids must be unique and not
    null.  Columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    arcs = ring_arcs(spark, shards, points_per_shard)
    table = F.broadcast(small_table(spark, [(i, a.low // CELL, a.low, a.high) for i, a in enumerate(arcs)],
                                    "_arc int,_cell int,_low long,_high long"))

    def on_ring(df: DataFrame) -> DataFrame:
        placed = df.withColumn("_place", F.pmod(F.xxhash64(id_col), F.lit(RING)))
        here = (F.floor(placed["_place"] / CELL) == table["_cell"]) & placed["_place"].between(table["_low"], table["_high"])
        return placed.join(table, here)

    counts = {r["_arc"]: r["count"] for r in on_ring(rows.select(id_col)).groupBy("_arc").count().collect()}
    stretches = share_out([counts.get(i, 0) for i in range(len(arcs))], [a.shard for a in arcs], shards)
    shares = F.broadcast(small_table(spark, stretches, "_own int,_first long,_end long,_shard int,_slot long"))
    in_arc = Window.partitionBy("_arc").orderBy("_place", id_col)
    ranked = on_ring(rows.drop("shard", "slot")).withColumn("_nth", F.row_number().over(in_arc) - 1)
    mine = (F.col("_arc") == F.col("_own")) & (F.col("_nth") >= F.col("_first")) & (F.col("_nth") < F.col("_end"))
    return (ranked.join(shares, mine)
            .select(*[c for c in rows.columns if c not in ("shard", "slot")], F.col("_shard").alias("shard"),
                    (F.col("_slot") + F.col("_nth") - F.col("_first")).alias("slot")))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Deal all documents out to shards with equal row counts.

    One row per document: doc_id, size (bytes of its text and row), text_crc32
    (null text: that of an empty one), law (``rows``: counts differ by one at
    most), shard, slot, and grown_shard, which stays null under this law.
    """
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return assign_shards(documents, "doc_id", shards).withColumn("grown_shard", F.lit(None).cast("int"))
