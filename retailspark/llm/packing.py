"""Best-fit packing of documents into sequences, by merging residuals.

Documents become pieces of at most one sequence.  In each round the items (at
first the pieces) are dealt out to tasks, and every task packs its own, longest
first, each into the fullest bin with room.  Bins that are nearly full are
done.  The others go into the next round as items, with all that they hold, and
meet those of other tasks.  Fewer items need fewer tasks, until one is left or a
round no longer saves bins.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.common import free_worker, read_table, send_small_batches, stored
from retailspark.llm.vocabulary import piece_encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Free tokens with which a bin counts as full.
SLACK = 8
#: Items that one task packs.
ITEMS_PER_TASK = 60_000
#: Rounds go on while they save at least this share of the bins.
LEAST_SAVING = 0.001
#: Rounds at most; each one that saves bins needs fewer tasks than the last.
MOST_ROUNDS = 32
#: What a bin knows of each of its pieces.
MEMBERS = ["doc_ids", "pieces", "lengths", "crcs", "offsets"]


def cut_documents(documents: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of each document: doc_id, piece (from 0), length, ids_crc32.

    A document is its text's token ids and ``end_id``; null counts as empty.
    All pieces but the last have ``capacity`` tokens.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end, step = piece_encoder(definition), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = encoder.encode_text(text) + end
                rows += [(doc, n, len(part) // 4, zlib.crc32(part))
                         for n, part in enumerate(ids[i:i + step] for i in range(0, len(ids), step))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "length", "ids_crc32"])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInPandas(cut, f"doc_id {dict(texts.dtypes)['id']}, piece int, length int, ids_crc32 long")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack items, given longest first, each into the fullest bin with room.

    Returns the items' places by bin.  Bit n of ``rooms`` tells whether a bin
    with room for n more exists."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for item, length in enumerate(lengths):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[place].append(item)
        else:
            room, place = capacity, len(bins)
            bins.append([item])
        by_room[room - length].append(place)
        rooms |= 1 << (room - length)
    return bins


def pack_items(items: DataFrame, capacity: int) -> DataFrame:
    """Pack each partition's items (fill and members) into bins."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free_worker()
        rows = [row for batch in batches for row in batch.itertuples(index=False, name=None)]
        # One order for the same items, however they arrive.
        rows.sort(key=lambda row: (-row[0], row[1][0], row[2][0]))
        bins = []
        for places in best_fit([row[0] for row in rows], capacity):
            fills, *members, offsets = zip(*(rows[i] for i in places))
            starts = np.cumsum([0, *fills])
            bins.append((int(starts[-1]), *(np.concatenate(m) for m in members),
                         np.concatenate([own + start for own, start in zip(offsets, starts)])))
        if bins:
            yield pd.DataFrame(bins, columns=["fill", *MEMBERS])

    return items.mapInPandas(pack, items.schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Place pieces (doc_id, piece, length, ids_crc32): adds sequence_id and
    offset.  Sequences have no gaps and hold at most ``capacity`` tokens."""
    items = pieces.select(F.col("length").alias("fill"), F.array("doc_id").alias("doc_ids"), F.array("piece").alias("pieces"),
                          F.array("length").alias("lengths"), F.array("ids_crc32").alias("crcs"),
                          F.array(F.lit(0)).alias("offsets"))
    done, left = [], items.count()
    for turn in count():
        tasks = max(1, math.ceil(left / items_per_task))
        dealt = items.repartition(tasks, F.xxhash64(F.lit(turn), F.col("doc_ids")[0], F.col("pieces")[0]))
        bins = stored(pack_items(dealt, capacity)
                      .withColumn("sequence_id", F.monotonically_increasing_id() * MOST_ROUNDS + turn), "sequences")
        items = bins.where(F.col("fill") < capacity - SLACK).drop("sequence_id")
        before, left = left, items.count()
        if tasks == 1 or turn == MOST_ROUNDS - 1 or (turn and left > before * (1 - LEAST_SAVING)):
            done.append(bins)
            break
        done.append(bins.where(F.col("fill") >= capacity - SLACK))
    members = F.explode(F.arrays_zip(*MEMBERS)).alias("m")
    return reduce(DataFrame.unionByName, done).select("sequence_id", members).select(
        F.col("m.doc_ids").alias("doc_id"), F.col("m.pieces").alias("piece"), F.col("m.lengths").alias("length"),
        F.col("m.crcs").alias("ids_crc32"), "sequence_id", F.col("m.offsets").alias("offset"))


def packed(documents: DataFrame, definition: str) -> DataFrame:
    """Pack whole documents: doc_id, piece, start (tokens of its document
    before it), length, ids_crc32, sequence_id, offset."""
    pieces = stored(cut_documents(documents, definition), "pieces")
    placed = pack_pieces(pieces)
    return placed.select("doc_id", "piece", (F.col("piece").cast("long") * SEQUENCE_TOKENS).alias("start"),
                         F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id",
                         F.col("offset").cast("long").alias("offset"))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packed(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def pack_rest(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents that earlier steps kept."""
    send_small_batches(spark)
    return packed(docs, tokenizer_file("word_bpe_49k.json"))
