"""Collocations: phrases whose words occur together more often than apart.

Phrases are counted by dynamic itemset counting.  The texts, as numbers of their
words, lie in a few shards, which are scanned one after the other and over again.  Words are counted from the
first scan on.  A longer phrase joins in as soon as both phrases that it consists
of without its last and without its first word have occurred often enough so far,
so scans count several lengths side by side.  A phrase leaves when it has seen every
shard once; then its count covers all texts.

Which phrases take part is looked up in a table of fixed size, by a hash of the
phrase.  It tells from which scan on a phrase may be built upon.  Phrases that share
a cell share the answer.  Some are then counted for nothing, but all of them still
for exactly one cycle, so no count depends on the table's size.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailspark.llm.common import new_folder, read_table, stored, without_cycle_collection

UNDETERMINED = "und"
LEAST_COUNT = 30
MOST_WORDS = 4
#: A phrase goes if a longer one that holds it has this share of its occurrences.
COVERED_PERCENT = 80
SHARDS = 2
#: The table has 2 to this power cells, of one byte each.  Mark of a cell without a phrase.
CELL_BITS, NEVER = 22, 255
#: Words that are counted together.  A task reads a file's blocks at once, so files hold few.
WORDS_AT_A_TIME, BLOCKS_PER_FILE = 1_000_000, 16
BLOCKS = "lang string, words array<string>, hashes binary, numbers binary, shard int"
#: Parts of a language that are ranked apart before its final ranking.
RANKED_PARTS = 64

#: Ends a piece of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10)
MIXER = np.uint64(0x9E3779B97F4A7C15)


class WordNumbers(dict):
    """Numbers of the words of one language in one block; 0 ends a piece."""

    def __init__(self) -> None:
        super().__init__({BREAK: 0})
        self.texts = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def add(self, text: str | None) -> int:
        """Take in a text; returns its number of words and breaks."""
        words = (text or "").encode().translate(FOLDED).replace(BREAK, b" \xff ").split()
        words.append(BREAK)
        self.texts.append(np.fromiter(map(self.__getitem__, words), np.int32, len(words)))
        return len(words)


def number_words(texts: DataFrame) -> DataFrame:
    """Split the texts into words once, for all scans.

    A row is a block of texts of one language: its distinct words, their hashes, and
    the texts as a run of numbers of these words.  A task deals its blocks to all
    shards in turn."""

    def block_rows(blocks: dict[str, WordNumbers], shard: int) -> pa.RecordBatch:
        hashes = [np.fromiter((zlib.crc32(word, zlib.crc32(language.encode())) for word in block), np.uint32, len(block))
                  for language, block in blocks.items()]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(blocks)), pa.array([[b"", *list(block)[1:]] for block in blocks.values()], pa.list_(pa.binary()))
             .cast(pa.list_(pa.string())),
             pa.array([h.tobytes() for h in hashes]),
             pa.array([np.concatenate(block.texts).tobytes() for block in blocks.values()]),
             pa.array(np.full(len(blocks), shard % SHARDS, np.int32))], ["lang", "words", "hashes", "numbers", "shard"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, size, shard = defaultdict(WordNumbers), 0, TaskContext.get().partitionId()
        with without_cycle_collection():
            for batch in batches:
                for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                    size += blocks[language].add(text)
                    if size >= WORDS_AT_A_TIME:
                        yield block_rows(blocks, shard)
                        blocks, size, shard = defaultdict(WordNumbers), 0, shard + 1
            if blocks:
                yield block_rows(blocks, shard)

    return texts.mapInArrow(number, BLOCKS)


def distinct_runs(numbers: np.ndarray, places: np.ndarray, length: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct run of ``length`` numbers below ``limit`` that
    starts at one of the places, and how many start like it."""
    codes, size = numbers[places], limit
    for later in range(1, length):
        if size * limit >= 1 << 63:
            known, codes = np.unique(codes, return_inverse=True)
            size = len(known)
        codes, size = codes * limit + numbers[places + later], size * limit
    _, first, counts = np.unique(codes, return_index=True, return_counts=True)
    return places[first], counts


def count_phrases(words: pa.Array, hashes: np.ndarray, numbers: np.ndarray, table: np.ndarray,
                  scan: int) -> Iterator[tuple[pa.Array, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Count the phrases of a block that take part in a scan: phrases, their number of
    words, cells, the scans they joined in, and n.

    A phrase joins in once all cells that it depends on are set.  Each cell tells
    since when it is, so every scan finds the same answer."""
    shift = np.uint64(65 - len(table).bit_length())
    mixed = hashes * MIXER
    cells = (mixed >> shift).astype(np.int32)
    if scan < SHARDS:
        n = np.bincount(numbers, minlength=len(words))[1:]
        yield words[1:], 1, cells[1:], np.zeros(len(n), np.int32), n
    ready = table[cells]
    ready[0] = NEVER
    places, ready, mixed = np.arange(len(numbers)), ready[numbers], mixed[numbers]
    for length in range(2, MOST_WORDS + 1):
        begun = np.flatnonzero(ready != NEVER)
        places, ready, mixed = places[begun], ready[begun], mixed[begun]
        follows = np.flatnonzero(places[1:] == places[:-1] + 1)
        places, mixed, joined = places[follows], mixed[follows], np.maximum(ready[follows], ready[follows + 1])
        mixed = (mixed ^ hashes[numbers[places + length - 1]]) * MIXER
        cells = (mixed >> shift).astype(np.int32)
        due = np.flatnonzero(scan - joined.astype(int) < SHARDS)
        if len(due):
            first, n = distinct_runs(numbers, places[due], length, len(words))
            one = np.searchsorted(places, first)
            phrases = pc.binary_join_element_wise(*(words.take(pa.array(numbers[first + i])) for i in range(length)), " ")
            yield phrases, length, cells[one], joined[one].astype(np.int32), n
        ready = np.maximum(joined, table[cells])


def scan_shard(blocks: DataFrame, shared: Broadcast, scan: int) -> DataFrame:
    """Counts of one shard by the shared table, summed within each block."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                language, words = batch["lang"][row], batch["words"][row].values
                hashes = np.frombuffer(batch["hashes"][row].as_buffer(), np.uint32).astype(np.uint64)
                numbers = np.frombuffer(batch["numbers"][row].as_buffer(), np.int32).astype(np.int64)
                for phrases, length, cells, joined, n in count_phrases(words, hashes, numbers, shared.value, scan):
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(language, len(n)), phrases, pa.array(np.full(len(n), length, np.int32)),
                         pa.array(cells), pa.array(joined), pa.array(n.astype(np.int64))],
                        ["lang", "phrase", "words", "cell", "joined", "n"])

    return blocks.mapInArrow(count, "lang string, phrase string, words int, cell int, joined int, n long")


def mark_ready(table: np.ndarray, counts: DataFrame, scan: int, least_count: int) -> bool:
    """Enter phrases that occurred often enough so far; tells whether any cell is new.

    The cells arrive as bitmaps, together no larger than an eighth of the table."""
    cell = F.col("cell") + 1
    bitmaps = (counts.where((F.col("n") >= least_count) & (F.col("words") < MOST_WORDS))
               .groupBy(F.bitmap_bucket_number(cell).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits")).collect())
    new = False
    for row in bitmaps:
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(bool)
        cells = table[(row["bucket"] - 1) * len(bits):row["bucket"] * len(bits)]
        fresh = bits[:len(cells)] & (cells == NEVER)
        cells[fresh] = scan + 1
        new |= bool(fresh.any())
    return new


def frequent_phrases(texts: DataFrame, least_count: int = LEAST_COUNT,
                     cell_bits: int = CELL_BITS) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to four words that occur ``least_count``
    times or more, and the number of all words per language.

    ``texts`` has lang and text.  Returns (lang, phrase, words, n) and (lang, n).
    """
    spark = texts.sparkSession
    folder = new_folder(spark, "text-shards")
    (number_words(texts).write.partitionBy("shard").option("maxRecordsPerFile", BLOCKS_PER_FILE)
     .option("compression", "zstd").option("parquet.enable.dictionary", "false").parquet(folder))
    shards = spark.read.schema(BLOCKS).parquet(folder)
    table = np.full(1 << cell_bits, NEVER, np.uint8)
    counts, scan, last_new = None, 0, 0
    while scan < last_new + SHARDS:
        shared = spark.sparkContext.broadcast(table)
        found = scan_shard(shards.where(F.col("shard") == scan % SHARDS).drop("shard"), shared, scan)
        if counts is not None:
            # Phrases that have seen every shard and stayed rare can go.
            found = found.unionByName(counts.where((F.col("n") >= least_count) | (F.col("joined") + SHARDS > scan)))
        counts = stored(found.groupBy("lang", "phrase", "words", "cell", "joined").agg(F.sum("n").alias("n")), "phrases")
        shared.destroy()
        if scan == SHARDS - 1:
            totals = stored(counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n")), "words")
        scan += 1
        if mark_ready(table, counts, scan - 1, least_count):
            last_new = scan
    return counts.where(F.col("n") >= least_count).select("lang", "phrase", "words", "n"), totals


def find_collocations(documents: DataFrame, text_col: str = "text", language_col: str = "lang",
                      least_count: int = LEAST_COUNT, top: int = 2000, cell_bits: int = CELL_BITS) -> DataFrame:
    """The most strongly bound phrases of two to four words in each language.

    Texts are lower-cased (A to Z), cut at sentence marks and line ends, and split at
    spaces and tabs; phrases lie within one piece.  A phrase that occurs a times is
    cut in two where 2,000,000 a / (l + r) is lowest, with l and r the counts of its
    parts; that is its score, rounded down.  Phrases that occur mostly as part of a
    longer one are dropped.

    One row each: lang, rank, phrase, a, l, r, n (all words of the language), score.
    Null texts count as empty, a null language as ``und``.  Repeated rows count
    each time.
    """
    texts = documents.select(F.coalesce(F.col(language_col).cast("string"), F.lit(UNDETERMINED)).alias("lang"),
                             F.col(text_col).alias("text"))
    frequent, totals = frequent_phrases(texts, least_count, cell_bits)
    part = lambda start, length: F.array_join(F.slice("split", start, length), " ")
    phrases = frequent.where("words > 1").withColumn("split", F.split("phrase", " "))
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    count_of = lambda side, name: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = (cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
              .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("cut"))
              .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score"))
    inner = (phrases.where("words > 2").withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
             .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("n").alias("longer")))
    covered = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * COVERED_PERCENT
    free = scored.join(inner, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))
    # A language may hold most phrases, so its parts are ranked first.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    spread = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    best = free.withColumn("place", F.row_number().over(spread)).where(F.col("place") <= top)
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of each language in all documents."""
    return find_collocations(read_table(spark, data_dir, "documents"))
