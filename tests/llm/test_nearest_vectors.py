import os

import numpy as np

from fundlake.llm import nearest_vectors as nv

SCHEMA = "vec_id long, embedding array<float>, label int, score double, rank int"


def brute_force(rows, every, k=10):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    out = {}
    for q in np.flatnonzero(ids % every == 0):
        d = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        out[int(ids[q])] = [(int(ids[j]), d[j]) for j in np.lexsort((ids, d)) if j != q][:k]
    return out


def compare(got, want, least):
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found.keys() == want.keys()
    hits = sum(len({i for i, _ in found[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= least * sum(map(len, want.values()))
    for q in want:
        assert [s for _, s in found[q]] == sorted(s for _, s in found[q]) and len(found[q]) == len(want[q])
        true = dict(want[q])
        assert all(abs(s - true.get(i, s)) < 1e-12 for i, s in found[q])


def test_recall_on_embeddings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    table = nv.usable(spark.read.parquet(f"{folder}/embeddings.parquet")).collect()
    compare(nv.nearest_embeddings(spark, folder).collect(), brute_force([(r.vec_id, r.embedding) for r in table], 100), 0.99)


def test_copies_ties_odd_vectors_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(nv, "QUERY_BLOCK", 7)
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 6)]) for i in range(300)]
    rows = [(i, v) for i, v in rows if any(v)] + [(i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(300, 700)]
    odd = [None, [], [0.0] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    table = rows + [(1000 + 20 * i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(i, v, 0, 1.0, 2) for i, v in table], SCHEMA)
    got = nv.nearest_vectors(df, "vec_id % 20 = 0").collect()
    want = brute_force(rows, 20)
    compare(got, want, 1.0)
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 320] == [i for i, _ in want[320]]
    assert nv.nearest_vectors(df.where("false"), "true").count() == 0
    assert nv.nearest_vectors(df.where("vec_id = 300"), "true").count() == 0
