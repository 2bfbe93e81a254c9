"""Language identification with hyperdimensional profiles.

Every letter owns a random vector of +1 and -1.  A letter n-gram is the
element-wise product of its letters' vectors, each rotated by its place in the
n-gram, so that "abc" and "cba" differ.  The sum of a text's n-gram vectors is
its profile, the sum of the profiles of a language's texts is that language's
prototype, and a text gets the language whose prototype has the largest cosine
with its profile.

Texts that are null or hold no letter get the language ``und`` and score 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.llm.common import crc_fold, kept_in_worker, read_table, send_small_batches, unit_hash

UNDETERMINED = "und"
DIMENSIONS = 512
#: Symbols: 0 for all that is no letter, one for each Latin letter in use, and
#: a range that the letters of other scripts share.
SYMBOLS = 128
#: Texts per language that the prototypes are learned from, on average.
TEXTS_PER_LANGUAGE = 3000
#: N-gram vectors kept at a time in a Python worker (2 KB each).
KEPT_VECTORS = 30_000


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """Symbol of every code point."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    latin = [c for c in (*range(0x61, 0x7B), *range(0xDF, 0x180)) if chr(c).isalpha() and chr(c).islower()]
    for code in range(sys.maxunicode + 1):
        if chr(code).isalpha():
            table[code] = 100 + code % (SYMBOLS - 100)
    for symbol, code in enumerate(latin[:99], start=1):
        table[code] = symbol
    return table


class NgramVectors:
    """Vectors of letter trigrams, made when first seen."""

    def __init__(self) -> None:
        letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
        self.first, self.second, self.third = (np.roll(letters, shift, axis=1) for shift in (2, 1, 0))
        self.forget()

    def forget(self) -> None:
        self.row = np.full(SYMBOLS ** 3, -1, np.int32)
        self.vectors = np.empty((1024, DIMENSIONS), np.float32)
        self.filled = 0

    def of(self, codes: np.ndarray) -> np.ndarray:
        """Vectors of distinct trigram codes, one row each."""
        new = codes[self.row[codes] < 0]
        if self.filled + len(new) > KEPT_VECTORS and self.filled:
            self.forget()
            new = codes
        if len(new):
            needed = self.filled + len(new)
            if needed > len(self.vectors):
                self.vectors = np.concatenate([self.vectors, np.empty((needed, DIMENSIONS), np.float32)])
            a, b, c = new // SYMBOLS ** 2, new // SYMBOLS % SYMBOLS, new % SYMBOLS
            self.vectors[self.filled:needed] = self.first[a] * self.second[b] * self.third[c]
            self.row[new] = np.arange(self.filled, needed)
            self.filled = needed
        return self.vectors[self.row[codes]]


def ngram_vectors() -> NgramVectors:
    return kept_in_worker("letter trigrams", NgramVectors)


def profile(text: str | None) -> np.ndarray | None:
    """Unit-length profile of a whole text; None if it has no letter."""
    symbols = symbol_table()[np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)]
    if not symbols.any():
        return None
    symbols = np.concatenate([[0], symbols, [0]]).astype(np.int32)
    symbols = symbols[(symbols > 0) | np.append(symbols[1:] > 0, True)]  # one mark between words
    codes, counts = np.unique((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], return_counts=True)
    bundle = counts.astype(np.float32) @ ngram_vectors().of(codes)
    length = np.linalg.norm(bundle)
    return bundle / length if length else None


@dataclass(frozen=True)
class LanguageProfiles:
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        own = profile(text)
        if own is None or not self.languages:
            return UNDETERMINED, 0.0
        cosines = self.prototypes @ own
        best = int(np.argmax(cosines))
        return self.languages[best], float(min(1.0, max(0.0, cosines[best])))


def learn_profiles(documents: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   id_col: str = "doc_id", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageProfiles:
    """Learn one prototype per language from a hash sample of labelled rows.

    A language with more rows than ``texts_per_language`` contributes that many
    on average, the others all of theirs.  Rows without a language are left
    out.  Only the prototypes come to the driver.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                            F.col(lang_col).alias("lang")).where("lang is not null")
    shares = rows.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("share"))
    sample = rows.join(F.broadcast(shares), "lang").where(unit_hash(F.col("id")) < F.col("share"))

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                if (own := profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + own.astype(np.float64)
        for lang, total in sums.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": total})

    sums = (sample.select("lang", "text").mapInPandas(partial_sums, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector"))
            .orderBy("lang").collect())
    prototypes = np.array([[x["value"] for x in row["vector"]] for row in sums]).reshape(len(sums), DIMENSIONS)
    lengths = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles([row["lang"] for row in sums], (prototypes / np.maximum(lengths, 1e-12)).astype(np.float32))


def language_of(profiles: LanguageProfiles, text: Column) -> Column:
    """Struct column (lang, score) with the predicted language of a text."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds.

    One row per document: doc_id, held_out (its fold took no part in
    learning), lang_pred, score (cosine with the language's prototype).
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = crc_fold(F.col("doc_id"), 4) == 2
    profiles = learn_profiles(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), language_of(profiles, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language: only texts without any letter are rejected.

    A text in a language that no labelled row has counts as the nearest labelled
    one and stays.  Without labelled rows, every text with a letter stays.
    """
    send_small_batches(spark)
    profiles = learn_profiles(docs.where(crc_fold(F.col("doc_id"), 4) != 2))
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(profiles, F.col("text"))["lang"] != UNDETERMINED)
