import os

from pyspark.sql import functions as F

from fundlake.llm.languages import fit_language_filters, identify_languages, predicted_languages

SCHEMA = "doc_id long, text string, lang string, lang_pred int"


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = predicted_languages(spark, folder).join(truth, "doc_id")
    row = got.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert row[1] > 100 and row[0] >= 0.97
    assert got.where("score < 0 or score > 1").count() == 0


def test_odd_texts(spark):
    english, german = "the other thing was there with them", "durch nicht sich schon über eine"
    rows = [(i, [english, german][i % 2], ["en", "de"][i % 2], 0) for i in range(20)] + [(90, None, "en", 0), (91, "x", None, 0)]
    filters = fit_language_filters(spark.createDataFrame(rows, SCHEMA))
    assert filters.languages == ["de", "en"]
    texts = [None, "", " 12 !", "💩 — 5", "é", "漢字", english * 3000, "ÜBER, EINE", "a", "other thing"]
    df = spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in identify_languages(df, filters).collect()}
    assert [got[i].lang_pred for i in range(4)] == ["und"] * 4 and got[0].lang_score == 0
    assert {got[i].lang_pred for i in (4, 5, 8)} <= {"de", "en"}
    assert [got[i].lang_pred for i in (6, 7, 9)] == ["en", "de", "en"]


def test_without_labels_nothing_is_determined(spark):
    filters = fit_language_filters(spark.createDataFrame([], SCHEMA))
    df = spark.createDataFrame([(1, "some text", None, 1)], SCHEMA)
    assert identify_languages(df, filters).first().lang_pred == "und"
    assert identify_languages(df.where("false"), filters).count() == 0


def test_many_languages_and_a_rare_one(spark):
    words = {f"l{i:03}": " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{a}{a}" for a in "bcdfghjk") for i in range(150)}
    rows = [(i, text, lang, 0) for i, (lang, text) in enumerate(words.items())]
    rows += [(1000 + i, words["l000"], "l000", 0) for i in range(3000)]
    filters = fit_language_filters(spark.createDataFrame(rows, SCHEMA), sample=50)
    assert filters.languages == sorted(words)
    got = identify_languages(spark.createDataFrame(rows[:150], SCHEMA), filters).collect()
    assert all(r.lang_pred == r.lang for r in got)
