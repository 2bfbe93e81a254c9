import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from retailspark.llm import packing
from retailspark.llm.packing import best_fit, pack_documents, pack_pieces
from retailspark.llm.vocabulary import piece_encoder, tokenizer_file


def test_best_fit_against_a_search():
    pick = random.Random(3)
    lengths = sorted((pick.randrange(1, 51) for _ in range(400)), reverse=True)
    rooms = []
    for length in lengths:
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else 50) - length)
    bins = best_fit(lengths, 50)
    assert sorted(i for b in bins for i in b) == list(range(400))
    assert sorted(50 - sum(lengths[i] for i in b) for b in bins) == sorted(rooms)


def check(rows, capacity):
    """Sequences hold their pieces without gaps; returns their number."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("per_task", [30, 100_000])
def test_rounds_place_every_piece_in_few_sequences(spark, per_task):
    pick = random.Random(5)
    rows = [(i // 3, i % 3, pick.choice([1, 7, 100, pick.randrange(1, 101)]), i) for i in range(900)]
    placed = pack_pieces(spark.createDataFrame(rows, "doc_id long, piece int, length int, ids_crc32 long"), 100, per_task).collect()
    assert sorted((r["doc_id"], r["piece"], r["length"], r["ids_crc32"]) for r in placed) == sorted(rows)
    least = math.ceil(sum(r[2] for r in rows) / 100)
    assert check(placed, 100) <= least * 1.12


def test_odd_documents(spark, odd_dir, tokenizer_dir):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = pack_documents(spark, odd_dir).collect()
    check(rows, packing.SEQUENCE_TOKENS)
    encoder, pieces = piece_encoder(tokenizer_file("word_bpe_49k.json")), defaultdict(dict)
    for r in rows:
        pieces[r["doc_id"]][r["piece"]] = (r["start"], r["length"], r["ids_crc32"])
    assert pieces.keys() == docs.keys()
    for doc, text in docs.items():
        ids = np.append(np.frombuffer(encoder.whole(text or ""), "<u4"), np.uint32(packing.END_ID)).astype("<u4")
        cuts = range(0, len(ids), packing.SEQUENCE_TOKENS)
        parts = [ids[i:i + packing.SEQUENCE_TOKENS] for i in cuts]
        assert pieces[doc] == {n: (i, len(p), zlib.crc32(p.tobytes())) for n, (i, p) in enumerate(zip(cuts, parts))}


def test_no_documents(spark, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.packed(docs, tokenizer_file("word_bpe_49k.json")).count() == 0
