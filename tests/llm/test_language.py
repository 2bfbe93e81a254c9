from pyspark.sql import functions as F

from retailspark.llm import language

#: Made-up labelled texts.
ROWS = [(i, t, lang) for i, (t, lang) in enumerate([
    ("the cat and the dog went to the house with the children", "en"),
    ("this is what they thought about when the weather was nice", "en"),
    ("der hund und die katze gehen in das haus mit den kindern", "de"),
    ("das ist nicht was sie dachten als das wetter schön war", "de"),
    ("no language here", None), (None, "en"), ("", "de"), ("12 34 !!", "en")])]


def test_learned_profiles_tell_languages_apart(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    assert profiles.languages == ["de", "en"]
    assert profiles.predict("the weather and the house")[0] == "en"
    assert profiles.predict("das wetter und das haus")[0] == "de"
    for nothing in (None, "", "12 !! 34"):
        assert profiles.predict(nothing) == ("und", 0.0)
    assert 0 <= profiles.predict("日本語 " * 10_000)[1] <= 1


def test_held_out_accuracy(spark, sf001):
    found = language.predict_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    row = found.join(docs, "doc_id").where("held_out").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"), F.count("*").alias("n")).first()
    assert row["n"] > 100 and row["right"] > 0.97


def test_odd_and_empty_tables(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert language.predict_languages(spark, odd_dir).count() == docs.count()
    kept = language.keep_known_languages(spark, docs.withColumn("found", F.lit(1)), odd_dir)
    assert kept.columns == [*docs.columns, "found"]
    lettered = docs.where(F.col("text").rlike(r"\p{L}")).count()
    assert kept.count() == lettered
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.keep_known_languages(spark, nothing, odd_dir).count() == 0
