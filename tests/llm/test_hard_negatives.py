import math
import random

from fundlake.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score long, low long, rank string"


def brute_force(rows, every):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    out = []
    for a, (anchor, label) in whole.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(anchor, v)), i) for i, (v, _) in whole.items() if i != a)
        for p, positive in [x for x in ranked if whole[x[1]][1] == label][:5]:
            fits = [x for x in ranked if whole[x[1]][1] != label and 30 * -p <= 100 * -x[0] <= 90 * -p][:10]
            out += [(a, positive, n, i, -p, -s) for n, (s, i) in enumerate(fits, 1)]
    return sorted(out)


def mined(spark, rows, every):
    df = spark.createDataFrame([(i, v, label, 1, 2, "r") for i, v, label in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in hn.hard_negatives(df, f"vec_id % {every} = 0").collect())


def test_matches_brute_force_with_copies_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(hn, "ROWS", 64)
    monkeypatch.setattr(hn, "ANCHORS", 3)
    rng = random.Random(4)
    for size in (6, 70):
        rows = [(i, [rng.gauss(0, 1) for _ in range(size)], rng.randrange(4)) for i in range(500)]
        rows += [(i, [0.5] * size, i % 3) for i in range(500, 700)] + [(700, [0.0] * size, 1), (710, [0.0] * size, 9)]
        rows = [(i, [round(x * 16) / 16 for x in v], label) for i, v, label in rows]
        good = [1.0] * size
        odd = [(None, 1), ([], 1), (good, None), (good[1:], 1), ([None] + good[1:], 1), ([float("nan")] + good[1:], 1), ([float("inf")] + good[1:], 1)]
        got = mined(spark, rows + [(1000 + 10 * i, v, label) for i, (v, label) in enumerate(odd)], 10)
        assert got and got == brute_force(rows, 10)


def test_few_or_no_rows(spark):
    assert mined(spark, [], 1) == mined(spark, [(0, None, 1)], 1) == mined(spark, [(0, [1.0, 2.0], 1)], 1) == []
    rows = [(0, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [0.5, 0.5], 2)]
    assert mined(spark, rows, 2) == brute_force(rows, 2) == [(0, 1, 1, 2, 131072, 65536)]
