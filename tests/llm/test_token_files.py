import glob
import zlib

import numpy as np
import pyarrow.parquet as pq

from retailspark.llm import token_files
from retailspark.llm.vocabulary import PieceEncoder, tokenizer_file

NAME = "byte_bpe_50k.json"
#: Made-up texts that the fast path may not cut at spaces.
HARD = ["", " ", "a  b", "a\n b c ", "don't we'll x's 's", "İstanbul ΣΑΣ é", "<|endoftext|> x<|endoftext|>", "\x1ca b\x1f",
        "3rd 12,5 a,b. ...", "日本 語 x y", "a.\n b", "x ??!' s", "Word, WORD. word!!", "é ́", "$$$ ### a*** |"]


def test_piecewise_encoding_equals_the_librarys():
    for name in (NAME, "word_bpe_49k.json"):
        encoder = PieceEncoder(tokenizer_file(name))
        for text in [*HARD, " ".join(HARD), "word " * 20_000]:
            assert encoder.encode_text(text) == encoder.whole(text), (name, text[:50])


def test_words_around_line_breaks_are_looked_up_apart(tokenizer_dir):
    encoder = PieceEncoder(tokenizer_file(NAME))
    for text in ["see word.\nNext, word", "see été\nà b\nc.\nD!! e", "see a\n\nb", "see a\n", "see a\n's b", "see a\n.b", "see a \nb",
                 "see a\r\nb", "see a\n!", "see a\tb\nc"]:
        assert encoder.encode_text(text) == encoder.whole(text), text
    assert {"word.", "word", "été", "à"} - encoder.known.keys() == {"à"}


def test_files_hold_what_was_encoded(spark, odd_dir, scratch_dir, tokenizer_dir):
    docs = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = {r["doc_id"]: r for r in token_files.written_and_read_back(spark, odd_dir, path=f"{scratch_dir}/out").collect()}
    encoder, start = PieceEncoder(tokenizer_file(NAME)), 0
    assert rows.keys() == docs.keys()
    for doc in sorted(docs):
        ids = encoder.whole(docs[doc]) + np.array([token_files.END_ID], "<u4").tobytes()
        assert (rows[doc]["start"], rows[doc]["n_tokens"], rows[doc]["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_layout_lets_readers_skip(spark, odd_dir, scratch_dir, tokenizer_dir):
    token_files.written_and_read_back(spark, odd_dir, path=f"{scratch_dir}/out")
    meta = pq.ParquetFile(sorted(glob.glob(f"{scratch_dir}/out/tokens/*.parquet"))[0]).metadata.row_group(0)
    columns = {meta.column(i).path_in_schema.split(".")[0]: meta.column(i) for i in range(meta.num_columns)}
    assert columns["tokens"].has_dictionary_page and columns["tokens"].has_offset_index
    assert "DELTA_BINARY_PACKED" in columns["n_tokens"].encodings
    counts = token_files.read_tokens(spark, f"{scratch_dir}/out").select("doc_id", "n_tokens")
    assert "tokens:array" not in counts._jdf.queryExecution().executedPlan().toString()


def test_no_documents(spark, scratch_dir, tokenizer_dir):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(none, f"{scratch_dir}/none", tokenizer_file(NAME))
    assert token_files.with_checksums(token_files.read_tokens(spark, f"{scratch_dir}/none")).count() == 0
