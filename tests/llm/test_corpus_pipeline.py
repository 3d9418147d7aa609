import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from fundlake.llm.storage import read_documents


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = before = read_documents(spark, folder)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == before.dtypes, name
        docs = corpus_pipeline.written(kept, name)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.count() == docs.count() > 0.5 * before.count()
    assert tokens.where(F.size("token_ids") == 0).count() == docs.where("trim(text) = ''").count()


def test_odd_tables(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "the same text " * 40, "en", None, 5), (4, "the same text " * 40, None, "s", 5)]
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        empty = docs.isEmpty()
        for name, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.written(stage(spark, docs, ""), name)
        assert {r.doc_id for r in docs.collect()} <= ({3} if not empty else set())


def test_unlabelled_texts_are_kept(spark):
    texts = [None, "", " 12 !", "some words", "漢字"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert {(r.doc_id, r.text, r.lang) for r in kept} == {(3, "some words", None), (4, "漢字", None)}


def test_repeated_and_missing_ids_and_clashing_names(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, copies int, _copy string, kept int, row int"
    text = {i: " ".join(f"w{i}x{j}" for j in range(80)) for i in range(8)}
    rows = [(i, t, "en", "s", 1, 7, "x", 8, 9) for i, t in text.items()]
    rows += [(3, text[3], "en", "s", 1, 7, "x", 8, 9)] * 2 + [(4, "short", "en", "s", 1, 7, "x", 8, 9)]
    rows += [(None, f"{text[0]} more {i}", "en", "s", 1, 7, "x", 8, 9) for i in range(2)]
    docs = spark.createDataFrame(rows, schema)
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        got = stage(spark, docs, "").collect()
        assert all((r.copies, r._copy, r.kept, r.row) == (7, "x", 8, 9) for r in got), name
        assert sorted(r.text for r in got if r.doc_id is None) == [f"{text[0]} more {i}" for i in range(2)], name
        found = Counter((r.doc_id, r.text) for r in got if r.doc_id is not None)
        if name == "source_mix":
            assert set(found) <= set(text.items()) and max(found.values()) <= 2
        else:
            assert found == Counter(text.items()), name


def test_a_text_in_an_unknown_script_gets_no_language(spark):
    rows = [(i, "the other thing was there", "en") for i in range(9)] + [(9, "漢字", None), (10, "other thing", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert len(kept) == 11 and kept[9] is None and kept[10] == "en"
