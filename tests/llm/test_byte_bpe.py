import hashlib

from retailspark.llm import byte_bpe

#: Made-up texts: runs without any boundary, odd characters, look-alikes of special tokens.
TEXTS = {1: None, 2: "", 3: "a", 4: "plain words, and more words. " * 30, 5: "x" * 500,
         6: "mixed " + "y" * 70 + "   \n\n  tail  ", 7: "don't we'll 12,345   éèê 日本語 🎉🎉 " * 12,
         8: " " * 333 + "end", 9: "<|endoftext|> " * 20, 10: "plain words, and more words. " * 30,
         11: "ab'll " * 60 + "\x00\x1c " * 40}


def encoded(spark, chunk, overlap):
    ranks = byte_bpe.rank_file()
    docs = spark.createDataFrame([(k, v, "extra", 1) for k, v in TEXTS.items()],
                                 "doc_id long, text string, ids string, chunk int")
    return ranks, byte_bpe.encode_texts(docs, ranks, chunk=chunk, overlap=overlap)


def test_chunked_encoding_equals_encoding_whole_texts(spark, tokenizer_dir):
    for chunk, overlap in ((20, 19), (64, 24), (100_000, 100)):
        ranks, rows = encoded(spark, chunk, overlap)
        expected = {k: byte_bpe.encoding_of(ranks).encode_ordinary(v or "") for k, v in TEXTS.items()}
        assert {r["doc_id"]: r["ids"] for r in rows.collect()} == expected


def test_decoding_gives_back_the_bytes(spark, tokenizer_dir):
    ranks, rows = encoded(spark, 64, 24)
    got = rows.select("doc_id", byte_bpe.decode_ids(rows["ids"], ranks).alias("back")).collect()
    assert {r["doc_id"]: bytes(r["back"]).decode() for r in got} == {k: v or "" for k, v in TEXTS.items()}


def test_digests_of_the_odd_tables(spark, odd_dir, tokenizer_dir):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = byte_bpe.round_trip_digests(spark, odd_dir).collect()
    assert len(rows) == len(docs)
    encoding = byte_bpe.encoding_of(byte_bpe.rank_file())
    for r in rows:
        ids = encoding.encode_ordinary(docs[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(docs[r["doc_id"]].encode()).hexdigest()


def test_empty_table(spark, tokenizer_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_texts(none, byte_bpe.rank_file()).count() == 0
