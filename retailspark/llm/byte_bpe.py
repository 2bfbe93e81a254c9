"""Byte-level BPE encoding and decoding in overlapping chunks.

A long text is cut into chunks that overlap.  Tasks split the chunks into
pre-tokens side by side.  Two neighbouring chunks may disagree where the later
one begins inside a pre-token, but once both see a pre-token begin at the same
place they agree from there on: that place is their joint.  The text between
two joints is a piece, and the pieces are encoded side by side again.  Texts
no longer than a chunk are one piece from the start.

If two neighbours find no joint in their overlap (a pre-token longer than the
overlap), the text is put together again and encoded as one piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailspark.llm.common import read_table

#: Split pattern of the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
#: Characters before the end of a cut text whose pre-tokens could change with
#: what follows: the last one, and the one the pattern looks ahead to.
LOOK_AHEAD = 2


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Contents of a file of token ranks, sent along with the job."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def encoding_of(ranks: bytes):
    """The encoder of a rank file, one per Python worker."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def cut(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Chunks of long texts: id, chunk, start, body (with the overlap), last."""

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                starts = range(0, len(text), chunk)
                for place, start in enumerate(starts):
                    yield pd.DataFrame({"id": [doc], "chunk": [place], "start": [start],
                                        "body": [text[start:start + chunk + overlap]],
                                        "last": [place == len(starts) - 1]})

    kind = dict(texts.dtypes)["id"]
    return texts.mapInPandas(chunks, f"id {kind}, chunk int, start long, body string, last boolean")


def pre_token_starts(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Add where pre-tokens begin in the overlap with the chunk before
    (``head``) and with the chunk after (``tail``), as places in the text."""

    @F.pandas_udf("head array<long>, tail array<long>")
    def starts(begin: pd.Series, body: pd.Series) -> pd.DataFrame:
        import regex

        pattern, rows = regex.compile(SPLIT_PATTERN), []
        for offset, text in zip(begin, body):
            found = [m.start() for m in pattern.finditer(text)]
            sure = len(text) - LOOK_AHEAD
            rows.append(([offset + p for p in found if p < overlap],
                         [offset + p for p in found if chunk <= p <= sure]))
        return pd.DataFrame(rows, columns=["head", "tail"])

    return (chunks.withColumn("found", starts("start", "body"))
            .select("id", "chunk", "start", "body", "last", "found.head", "found.tail"))


def stitch(chunks: DataFrame) -> DataFrame:
    """Cut each text anew at the joints of its chunks: id, chunk, piece."""
    in_order = Window.partitionBy("id").orderBy("chunk")
    whole = Window.partitionBy("id")
    shared = F.array_min(F.array_intersect(F.lag("tail").over(in_order), F.col("head")))
    joined = (chunks.withColumn("from", F.when(F.col("chunk") == 0, F.lit(0)).otherwise(shared))
              .drop("head", "tail")
              .withColumn("to", F.lead("from").over(in_order))
              .withColumn("next_start", F.lead("start").over(in_order))
              .withColumn("joints", F.count("from").over(whole) == F.count("*").over(whole)))
    # Where a joint is missing, a chunk gives its text up to the next chunk.
    begin = F.when(F.col("joints"), F.col("from")).otherwise(F.col("start"))
    end = F.when(F.col("joints"), F.col("to")).otherwise(F.col("next_start"))
    piece = F.when(F.col("last"), F.expr("substring(body, int(begin - start + 1))")).otherwise(
        F.expr("substring(body, int(begin - start + 1), int(end - begin))"))
    pieces = joined.withColumns({"begin": begin, "end": end}).withColumn("piece", piece)
    return (pieces.groupBy("id", F.when(F.col("joints"), F.col("chunk")).otherwise(0).alias("place"))
            .agg(F.sort_array(F.collect_list(F.struct("chunk", "piece"))).alias("parts"))
            .select("id", F.col("place").alias("chunk"), F.concat_ws("", "parts.piece").alias("piece")))


def encode_pieces(piece: Column, ranks: bytes) -> Column:
    """Token ids of a piece of text, as an array."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        encoding = encoding_of(ranks)
        return pd.Series([encoding.encode_to_numpy(t, disallowed_special=()).view(np.int32) for t in texts],
                         dtype=object)

    return encode(piece)


def encode_texts(documents: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Token ids of whole texts: one row per text with its id and ``ids``.

    Null and empty texts have no ids.  Row ids must be unique and not null.
    """
    if overlap >= chunk:
        raise ValueError("chunks must be longer than their overlap")
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    short = texts.where(F.length("text") <= chunk).select("id", encode_pieces(F.col("text"), ranks).alias("ids"))
    chunks = cut(texts.where(F.length("text") > chunk), chunk, overlap).repartition("id", "chunk")
    pieces = stitch(pre_token_starts(chunks, chunk, overlap)).repartition("id", "chunk")
    long = (pieces.select("id", "chunk", encode_pieces(F.col("piece"), ranks).alias("ids"))
            .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
            .select("id", F.flatten("parts.ids").alias("ids")))
    return short.unionByName(long).withColumnRenamed("id", id_col)


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The raw bytes that token ids stand for.  A token may end inside a
    character, so bytes, not strings, are put together."""

    @F.pandas_udf("binary")
    def decode(tokens: pd.Series) -> pd.Series:
        decode_bytes = encoding_of(ranks).decode_bytes
        return pd.Series([decode_bytes(t.tolist()) for t in tokens], dtype=object)

    return decode(ids)


def round_trip_digest(ids: Column, ranks: bytes) -> Column:
    """What token ids and the bytes they stand for look like: n_tokens,
    ids_sha256 (of the decimal ids joined by spaces) and decoded_sha256.

    Applied to freshly encoded ids, it runs where they were made, and only the
    digests leave the task."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(tokens: pd.Series) -> pd.DataFrame:
        decode_bytes, rows = encoding_of(ranks).decode_bytes, []
        for own in tokens:
            own = own.tolist()
            rows.append((len(own), sha256(" ".join(map(str, own)).encode()).hexdigest(), sha256(decode_bytes(own)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(ids)


def round_trip_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document, and describe both results.

    One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    ranks = rank_file(tokenizer_dir)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), ranks)
    return encoded.select("doc_id", round_trip_digest(F.col("ids"), ranks).alias("found")).select("doc_id", "found.*")
