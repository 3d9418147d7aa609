import os
import re

import pytest
from pyspark.sql import functions as F

from fundlake.llm import source_mix
from fundlake.llm.source_mix import mixed_document_report, mixed_documents, source_targets

SCHEMA = "doc_id long, text string, source string, size string, copies int"


def test_targets_are_dealt_by_weight_up_to_twice_a_source():
    assert source_targets({"a": 100, "b": 100, None: 100}) == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    assert source_targets({"a": 0, "b": 10}) == {"a": 0.0, "b": 15.0}
    assert source_targets({}) == {}


def check(rows, texts):
    by_source = {}
    for r in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id][0] or ""))
        assert r.size == size and 0 <= r.taken <= 2 * size
        by_source.setdefault(texts[r.doc_id][1], []).append(r)
    targets = source_targets({s: sum(r.size for r in own) for s, own in by_source.items()})
    for s, own in by_source.items():
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert all(r.target == pytest.approx(targets[s]) for r in own)
        smallest = min([r.size for r in own if r.size] or [0])
        assert abs(sum(r.taken for r in own) - targets[s]) <= max(smallest, 1e-3 * targets[s] + 1)


def test_documents_meet_the_targets(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: (r.text, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = mixed_document_report(spark, folder).collect()
    assert len(got) == len(texts)
    check(got, texts)
    again = mixed_document_report(spark, folder).collect()
    assert {(r.doc_id, r.taken) for r in got} == {(r.doc_id, r.taken) for r in again}


def test_odd_rows_and_large_groups_of_equal_size(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "PART", 10)
    texts = [(None, "a"), ("", "a"), ("x y", None), ("z", ""), ("word " * 5000, "b"), (" \n", "c"), ("one", "d")]
    texts += [("same size here", "e")] * 500 + [("a b", "f")] * 300 + [("a b c d", "f")] * 41
    texts = dict(enumerate(texts))
    df = spark.createDataFrame([(i, t, s, "x", 1) for i, (t, s) in texts.items()], SCHEMA)
    check(mixed_documents(df).collect(), texts)
    assert mixed_documents(df.where("false")).count() == 0
    assert mixed_documents(df.where(F.col("source") == "c")).first().taken == 0
