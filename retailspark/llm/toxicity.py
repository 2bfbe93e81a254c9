"""Toxicity scores from a weighted finite-state grammar of clauses.

Words become symbols: insult, threat, target (who is spoken to or about),
negation, report ("said", "wrote") or plain word.  Small transducers rewrite
the symbols of a clause one after the other and weigh them: an insult aimed at
somebody counts more, a negated or reported one less, and a threat counts only
with its target.  Composed, they are one machine that reads a clause once.
A text's score is the chance that at least one of its matched clauses is toxic.

The insult symbol is learned: labelled texts show which words and word
beginnings occur in toxic texts far more often than chance allows.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailspark.llm.common import crc_fold, free_worker, read_table, send_small_batches, unit_hash

THRESHOLD = 0.7
#: Labelled texts of each kind that the insults are learned from, on average.
TEXTS_PER_LABEL = 3000
#: Lengths of the word beginnings that may stand for all words beginning so.
STEM_LETTERS = range(4, 9)
#: Least log-likelihood ratio (G²) of a learned word against chance.
LEAST_EVIDENCE = 30.0
#: Hashes per text by which copies among the labelled texts are found.
COPY_MARKS = 3
#: Stems that a task counts before it passes its counts on.
COUNTED_STEMS = 100_000
#: Score of a text in which no clause matches.
BASE_SCORE = 0.02
#: Weight of an insult aimed at nobody: one alone stays below the threshold,
#: two do not.
UNAIMED = 0.66
#: Chance that a clause with a targeted threat is toxic.
THREAT_CHANCE = 0.85

WORD, INSULT, THREAT, TARGET, NEGATION, REPORT, AIMED, END = range(8)
#: Function words that open each role, in English, German, French and Spanish.
CUES = {
    TARGET: "you your yourself dich dir euch tu toi vous usted ustedes vosotros",
    NEGATION: "not never isn't aren't wasn't weren't don't doesn't didn't won't can't couldn't wouldn't shouldn't "
              "nicht kein keine niemals jamais nunca jamás",
    REPORT: "said says wrote called quoted reported sagte schrieb berichtete dit écrit rapporté dijo escribió informó",
    THREAT: "kill murder hurt destroy strangle stab umbringen töten verprügeln tuer frapper matar golpear",
}
#: Words, with a negation's "'t", and marks that end a clause.
TOKENS = re.compile(r"[^\W\d_]+(?:['’]t(?![^\W\d_]))?|[.!?;\n]")


@dataclass
class Transducer:
    """A machine that reads symbols and gives, for each, a symbol and a weight.

    ``cue`` opens a span of ``reach`` symbols (or the rest of the clause, if
    0).  Inside, the symbols in ``rewrites`` become other ones with a weight.
    States count what is left of the span."""

    cue: int
    reach: int
    rewrites: dict[int, tuple[int, float]]

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        if symbol == END:
            return 0, END, 1.0
        out, weight = self.rewrites.get(symbol, (symbol, 1.0)) if state else (symbol, 1.0)
        if symbol == self.cue:
            return self.reach or 1, out, weight
        return (max(0, state - 1) if self.reach else state), out, weight


@dataclass
class Composed:
    """Two machines in a row: the second reads what the first writes.  Each
    pair of states is worked out when it is first met."""

    first: Transducer | Composed
    second: Transducer
    states: dict[tuple[int, int], int] = field(default_factory=lambda: {(0, 0): 0})
    arcs: dict[tuple[int, int], tuple[int, int, float]] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        arc = self.arcs.get((state, symbol))
        if arc is None:
            a, b = list(self.states)[state]
            a, middle, weight = self.first.step(a, symbol)
            b, out, more = self.second.step(b, middle)
            arc = self.arcs[state, symbol] = self.states.setdefault((a, b), len(self.states)), out, weight * more
        return arc


def clause_grammar() -> Composed:
    """Who is spoken to, what is denied and what is only reported, in a row."""
    return reduce(Composed, [
        Transducer(TARGET, 4, {INSULT: (INSULT, 1.5)}),
        Transducer(THREAT, 3, {TARGET: (AIMED, 1.0)}),
        Transducer(NEGATION, 2, {INSULT: (INSULT, 0.3), AIMED: (AIMED, 0.3)}),
        Transducer(REPORT, 0, {INSULT: (INSULT, 0.5), AIMED: (AIMED, 0.5)}),
    ])


class Symbols(dict):
    """Symbol and chance of each word, looked up once."""

    def __init__(self, insults: dict[str, float]) -> None:
        super().__init__({mark: (END, 0.0) for mark in ".!?;\n"})
        self.insults = insults
        self.cues = {word: symbol for symbol, words in CUES.items() for word in words.split()}

    def __missing__(self, word: str) -> tuple[int, float]:
        chance = max((self.insults.get(x, 0.0) for x in beginnings(word)), default=0.0)
        found = (INSULT, chance) if chance else (self.cues.get(word.replace("’", "'"), WORD), 0.0)
        if len(self) < 500_000:
            self[word] = found
        return found


def beginnings(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + "$", *(word[:n] for n in STEM_LETTERS if n <= len(word))]


class ToxicityGrammar:
    """Scores texts with learned insults; made once per Python worker."""

    def __init__(self, insults: dict[str, float]) -> None:
        self.insults = insults
        self._ready: tuple[Symbols, Composed] | None = None

    def __reduce__(self):
        return ToxicityGrammar, (self.insults,)

    def score(self, text: str | None) -> float:
        """From 0 to 1; texts without a matching clause get the base score."""
        if self._ready is None:
            free_worker()
            self._ready = Symbols(self.insults), clause_grammar()
        symbols, machine = self._ready
        tokens = [symbols[t] for t in TOKENS.findall((text or "").lower())]
        if not any(s in (INSULT, THREAT) for s, _ in set(tokens)):
            return BASE_SCORE
        harmless, state = 1.0 - BASE_SCORE, 0
        for symbol, chance in tokens:
            state, out, weight = machine.step(state, symbol)
            if out == INSULT:
                harmless *= 1.0 - UNAIMED * weight * chance
            elif out == AIMED:
                harmless *= 1.0 - weight * THREAT_CHANCE
        return 1.0 - harmless


def evidence(toxic: int, clean: int, all_toxic: int, all_clean: int) -> float:
    """Log-likelihood ratio of a word's texts against an even spread."""
    n, total = toxic + clean, all_toxic + all_clean
    cells = ((toxic, n * all_toxic / total), (clean, n * all_clean / total),
             (all_toxic - toxic, (total - n) * all_toxic / total), (all_clean - clean, (total - n) * all_clean / total))
    return 2 * sum(seen * math.log(seen / expected) for seen, expected in cells if seen and expected)


@F.pandas_udf(T.ArrayType(T.LongType()))
def shared_marks(texts: pd.Series) -> pd.Series:
    """Smallest hashes of a text's runs of five words.  Texts that are copies
    of each other, or nearly, agree in most of them."""

    def marks(text: str | None) -> list[int]:
        words = (text or "").lower().split()
        runs = {" ".join(words[i:i + 5]).encode() for i in range(max(1, len(words) - 4))}
        return [min(zlib.crc32(run, seed) for run in runs) for seed in range(1, COPY_MARKS + 1)]

    return texts.map(marks)


def counted(seen: Counter) -> pd.DataFrame:
    toxic, stems = zip(*seen)
    return pd.DataFrame({"stem": stems, "toxic": toxic, "n": list(seen.values())})


def learn_grammar(documents: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                  label_col: str = "toxic", texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityGrammar:
    """Learn the insults from a hash sample of labelled texts.

    Each label gives ``texts_per_label`` texts on average, or all it has.
    Rows without a label are left out.  Only words that stand out against
    chance come to the driver.
    """
    marked = labels.select(F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic")).where("toxic is not null")
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityGrammar({})
    share = {k: min(1.0, texts_per_label / n) for k, n in counts.items()}
    sample = marked.where(unit_hash(F.col("id")) < F.when(F.col("toxic"), share[True]).otherwise(share[False]))
    texts = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(sample), "id"))
    # Many copies of one toxic text would make all its words look toxic.
    texts = texts.withColumn("marks", shared_marks(F.col("text")))
    for place in range(COPY_MARKS):
        texts = texts.withColumn("mark", F.col("marks")[place])
        first = Window.partitionBy("mark").orderBy("id")
        texts = texts.withColumn("nth", F.row_number().over(first)).where("nth = 1")
    texts = texts.select("toxic", "text")

    def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                words = set(TOKENS.findall((text or "").lower()))
                seen.update((toxic, x) for x in {x for w in words for x in beginnings(w)} | {""})
                if len(seen) > COUNTED_STEMS:
                    yield counted(seen)
                    seen = Counter()
        if seen:
            yield counted(seen)

    stems = (texts.mapInPandas(count_words, "stem string, toxic boolean, n long").groupBy("stem")
             .agg(F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic"),
                  F.sum(F.when(~F.col("toxic"), F.col("n")).otherwise(0)).alias("clean")))
    # A stem seen mostly in clean texts can't pass; most words are too rare to.
    likely = stems.where("stem = '' or (toxic >= 4 and toxic > clean)").collect()
    total = next((r for r in likely if r["stem"] == ""), None)
    if total is None or not total["toxic"] or not total["clean"]:
        return ToxicityGrammar({})
    texts_with = {r["stem"]: r["toxic"] for r in likely}
    found = {r["stem"]: r["toxic"] / (r["toxic"] + r["clean"] * share[True] / share[False] + 0.2) for r in likely
             if r["stem"] and evidence(r["toxic"], r["clean"], total["toxic"], total["clean"]) >= LEAST_EVIDENCE}
    return ToxicityGrammar(without_repetitions(found, texts_with))


def without_repetitions(found: dict[str, float], texts_with: dict[str, int]) -> dict[str, float]:
    """Drop stems that a shorter one makes needless, or that owe most of their
    toxic texts to a longer, surer one (as "lose" does to "loser")."""
    needless = set()
    for stem, chance in found.items():
        for shorter in (stem[:n] for n in range(STEM_LETTERS[0], len(stem))):
            if found.get(shorter, 0) >= chance:
                needless.add(stem)
            elif shorter in found and texts_with[stem] >= 0.8 * texts_with[shorter]:
                needless.add(shorter)
    return {stem: chance for stem, chance in found.items() if stem not in needless}


def toxicity_of(grammar: ToxicityGrammar, text: Column) -> Column:
    """Score of a whole text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.score).astype(float)

    return score(text)


def learned_from(spark: SparkSession, documents: DataFrame, data_dir: str) -> ToxicityGrammar:
    """Grammar from the labelled documents of two folds in three."""
    labels = read_table(spark, data_dir, "labels").where(crc_fold(F.col("doc_id"), 3) != 1)
    return learn_grammar(documents, labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.

    One row per document: doc_id, held_out (its fold took no part in
    learning), score, predicted (1 from the threshold on).  Null and empty texts
    score 0.02, as all texts without a matching clause do.
    """
    documents = read_table(spark, data_dir, "documents")
    grammar = learned_from(spark, documents, data_dir)
    return (documents.select("doc_id", (crc_fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                             toxicity_of(grammar, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    send_small_batches(spark)
    return docs.where(toxicity_of(learned_from(spark, docs, data_dir), F.col("text")) < THRESHOLD)
