"""Token ids in Parquet files that can be read in part.

Each file holds a stretch of documents in ascending id order, one row per
document with its token ids as a list column.  Ids of a 50k vocabulary repeat,
so the list is dictionary-encoded and takes two bytes a token; the counts and
starts beside it are delta-encoded.  Row groups and pages are small and carry
the writer's page index, so a reader of a few documents skips the other pages,
and a reader of the counts never touches the tokens.

A file's rows count their tokens from the file's start.  A second, tiny table
tells how many tokens come before each file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailspark.llm.common import new_folder, read_table
from retailspark.llm.vocabulary import piece_encoder, tokenizer_file

END_ID = 2
#: Documents that are encoded and passed on at a time.
ROWS_PER_BATCH = 500
#: The writer's settings: row groups and pages that selective reads can skip,
#: and dictionaries that hold a whole 50k vocabulary.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#file_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#doc_id": "false",
}


def write_tokens(documents: DataFrame, path: str, definition: str, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to ``path`` in ascending id order.

    Writes ``path``/tokens (doc_id, file, file_start, n_tokens, tokens) and
    ``path``/files (file, tokens_before).  Every document ends with ``end_id``,
    null texts have nothing else.  Ids must be unique and not null.
    """
    in_order = (documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, start = piece_encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(first, ROWS_PER_BATCH)
                ids = [data + end for data in encoder.encode(part["text"].to_pylist())]
                ends = np.cumsum([0, *(len(data) // 4 for data in ids)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.full(len(ids), file, np.int32)), pa.array(start + ends[:-1]),
                     pa.array(np.diff(ends)), tokens], ["doc_id", "file", "file_start", "n_tokens", "tokens"])
                start += int(ends[-1])

    kind = dict(in_order.dtypes)["doc_id"]
    (in_order.mapInArrow(encode, f"doc_id {kind}, file int, file_start long, n_tokens long, tokens array<int>")
     .write.options(**PARQUET_OPTIONS).parquet(f"{path}/tokens"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    (documents.sparkSession.read.parquet(f"{path}/tokens").groupBy("file").agg(F.sum("n_tokens").alias("n"))
     .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("tokens_before"))
     .write.parquet(f"{path}/files"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (tokens of all documents before
    it), n_tokens and tokens.  Columns that are not asked for are not read."""
    files = spark.read.parquet(f"{path}/files")  # one row per file
    return (spark.read.parquet(f"{path}/tokens").join(F.broadcast(files), "file")
            .select("doc_id", (F.col("tokens_before") + F.col("file_start")).alias("start"), "n_tokens", "tokens"))


def with_checksums(documents: DataFrame) -> DataFrame:
    """Replace ``tokens`` by their number and the CRC-32 of their bytes, as
    little-endian unsigned 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch["tokens"]
            data = memoryview(tokens.values.to_numpy().astype("<i4", copy=False)).cast("B")
            ends = tokens.offsets.to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start"], pa.array(np.diff(ends).astype(np.int64)),
                 pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends, ends[1:])], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    kind = dict(documents.dtypes)["doc_id"]
    return (documents.select("doc_id", "start", "tokens")
            .mapInArrow(checksums, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long"))


def written_and_read_back(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          path: str | None = None) -> DataFrame:
    """Write the token ids of all documents and describe what the files hold.

    One row per document: doc_id, start, n_tokens, ids_crc32.
    """
    path = path or new_folder(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return with_checksums(read_tokens(spark, path))
