import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.llm import quality_model
from fundlake.llm.quality_model import CHUNK, FILTERS, STEP, QualityModel, fit_quality, quality_scores, score_quality

SCHEMA = "doc_id long, text string, quality int, quality_score int"


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    got = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("predicted").cast("double")), F.count("*")
    )
    good = {r[0]: r[1] for r in got.collect()}
    assert good[1] >= 0.97 and good[0] <= 0.2


@pytest.mark.parametrize("block", [1, 3, quality_model.BLOCK])
def test_scores_equal_a_plain_loop_over_chunks(monkeypatch, block):
    monkeypatch.setattr(quality_model, "BLOCK", block)
    model = QualityModel.new(3)
    texts = [b"", b"a", b"x" * 124, b"ab c" * 31 + b"d", b"some words " * 40, b"", b"z" * CHUNK * 5]
    offsets = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
    got = model.scores(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets)
    half = CHUNK // 2
    for text, score in zip(texts, got, strict=True):
        count = (len(text) + STEP) // half + 1
        data = np.frombuffer(text.ljust(count * half + STEP, b"\0"), dtype=np.uint8)
        windows = [model.letters[data[i : i + 2 * STEP]].ravel() @ model.filters for i in range(0, count * half, STEP)]
        spans = [(i * half, (i + 2) * half) for i in range(count - 1)] or [(0, half)]
        pooled = [np.maximum(np.max(windows[a // STEP : b // STEP], axis=0) + model.bias, 0) for a, b in spans]
        assert np.mean(pooled, axis=0).shape == (FILTERS,)
        want = 1 / (1 + np.exp(-(np.mean(pooled, axis=0) @ model.weights + model.offset)))
        assert abs(score - want) < 1e-4


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, None, 5), (2, "", None, 5), (3, "word " * 90000, None, 5)], SCHEMA)
    scores = {r.doc_id: r.quality_score for r in score_quality(df, fit_quality(df)).collect()}
    assert scores == {1: 0.5, 2: 0.5, 3: 0.5}
    assert score_quality(df.where("false"), QualityModel.new()).count() == 0


def test_memory_does_not_grow_with_many_times_the_text():
    data = np.frombuffer(b"some words " * 2_000_000, dtype=np.uint8)
    tracemalloc.start()
    QualityModel.new().scores(data, np.array([0, len(data)]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(data)
