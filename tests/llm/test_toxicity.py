import random

import pytest
from pyspark.sql import functions as F

from retailspark.llm import toxicity
from retailspark.llm.toxicity import ToxicityGrammar, learn_grammar

GRAMMAR = ToxicityGrammar({"idio": 0.99, "loser$": 0.95})


def test_clauses_weigh_insults_by_their_context():
    plain = GRAMMAR.score("what an idiot")
    assert GRAMMAR.score("you are an idiot") > toxicity.THRESHOLD > plain
    assert GRAMMAR.score("idiots and a loser") > toxicity.THRESHOLD
    assert GRAMMAR.score("he is not an idiot") < plain
    assert GRAMMAR.score("somebody said that he met an idiot") < plain
    assert GRAMMAR.score("somebody said so. What an idiot") == plain


def test_threats_need_a_target():
    assert GRAMMAR.score("I will kill you") > toxicity.THRESHOLD
    assert GRAMMAR.score("frost can kill. You know") == pytest.approx(toxicity.BASE_SCORE)


@pytest.mark.parametrize("negation", ["isn't", "aren't", "won’t", "not", "never"])
def test_negations_weigh_less(negation):
    assert GRAMMAR.score(f"you {negation} an idiot") < toxicity.THRESHOLD < GRAMMAR.score("you are an idiot")
    assert GRAMMAR.score(f"I {negation} kill you") < toxicity.THRESHOLD < GRAMMAR.score("I will kill you")


def test_threats_need_their_target_close_behind():
    assert GRAMMAR.score("kill the weeds before you plant") == pytest.approx(toxicity.BASE_SCORE)
    assert GRAMMAR.score("you can kill the weeds") == pytest.approx(toxicity.BASE_SCORE)
    assert GRAMMAR.score("I will murder all of you") > toxicity.THRESHOLD


def test_grammar_equals_looking_back_from_every_word():
    # Made-up word salads: what a word weighs follows from the words before it in its clause.
    words = {"idiots": toxicity.INSULT, "loser": toxicity.INSULT, "kill": toxicity.THREAT, "you": toxicity.TARGET,
             "never": toxicity.NEGATION, "said": toxicity.REPORT, "rain": toxicity.WORD, "and": toxicity.WORD}
    chances, pick = {"idiots": 0.99, "loser": 0.95}, random.Random(4)
    for _ in range(500):
        clauses, harmless = [pick.choices(list(words), k=pick.randrange(9)) for _ in range(3)], 1 - toxicity.BASE_SCORE
        for clause in clauses:
            for i, word in enumerate(clause):
                within = lambda kind, reach: kind in [words[w] for w in clause[max(0, i - reach):i]]
                less = (0.3 if within(toxicity.NEGATION, 2) else 1) * (0.5 if within(toxicity.REPORT, i) else 1)
                if word in chances:
                    harmless *= 1 - toxicity.UNAIMED * chances[word] * (1.5 if within(toxicity.TARGET, 4) else 1) * less
                elif word == "you" and within(toxicity.THREAT, 3):
                    harmless *= 1 - toxicity.THREAT_CHANCE * less
        if any(words[w] in (toxicity.INSULT, toxicity.THREAT) for clause in clauses for w in clause):
            assert GRAMMAR.score(". ".join(map(" ".join, clauses))) == pytest.approx(1 - harmless)


@pytest.mark.parametrize("text", [None, "", "\n\n", "12 !!", "losers and rain " * 5000])
def test_texts_without_a_match_get_the_base_score(text):
    assert GRAMMAR.score(text) == pytest.approx(toxicity.BASE_SCORE)


def test_insults_are_learned_from_varied_texts_not_from_copies(spark):
    # Made-up labelled texts: "zorgle" marks toxic ones, one toxic text has 60 copies.
    filler = [f"w{i}a w{i}b w{i}c w{i}d w{i}e" for i in range(200)]
    rows = [(i, f"{filler[i]} zorglest common words", 1) for i in range(60)]
    rows += [(100 + i, f"{filler[100 + i]} common words", 0) for i in range(60)]
    rows += [(300 + i, "harmless sentence copied many times over again", 1) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    learned = learn_grammar(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert set(learned.insults) == {"zorg"}


def test_held_out_labels(spark, sf001):
    scored = toxicity.score_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    rows = {(r["toxic"], r["predicted"]): r["count"]
            for r in scored.where("held_out").groupBy("toxic", "predicted").count().collect()}
    assert rows[1, 1] >= 3 * rows.get((1, 0), 0)
    assert rows.get((0, 1), 0) <= 0.02 * rows[0, 0]


def test_odd_and_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    rows = toxicity.score_toxicity(spark, odd_dir)
    assert rows.count() == docs.count()
    assert rows.where("score is null or score < 0 or score > 1").count() == 0
    kept = toxicity.keep_civil(spark, docs.withColumn("marks", F.lit("extra")), odd_dir)
    assert kept.columns == [*docs.columns, "marks"] and 0 < kept.count() <= docs.count()
    assert toxicity.keep_civil(spark, docs.limit(0), odd_dir).count() == 0
