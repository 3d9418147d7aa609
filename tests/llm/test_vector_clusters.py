import hashlib
import math
import random

from fundlake.llm import vector_clusters as vc

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, distance int, vector int"


def brute_force(rows, clusters, rounds):
    """The same clustering, one vector at a time."""
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    order = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [whole[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in whole.values():
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = {i: nearest(v) for i, v in whole.items()}
    inertia = [sum(d for d, n in found.values() if n == c) for c in range(len(centroids))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, inertia[n], sum(inertia), digest[n]) for i, (d, n) in found.items()}


def clustered(spark, rows, **options):
    df = spark.createDataFrame([(i, v, 1, "c", 2, 3) for i, v in rows], SCHEMA).repartition(3)
    got = vc.vector_clusters(df, **options).collect()
    assert len(got) == len({r.vec_id for r in got})
    return {r.vec_id: (r.cluster, r.distance, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in got}


def test_matches_one_at_a_time_with_copies_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vc, "RUN", 50)
    rng = random.Random(2)
    for components in (5, 64):
        rows = [(i, [rng.randrange(-8, 9) / 16 for _ in range(components)]) for i in range(400)]
        rows += [(i, [0.25] * components) for i in range(400, 600)]
        good = [1.0] * components
        odd = [None, [], good[1:], good + [1.0], [None] + good[1:], [float("nan")] + good[1:], [float("-inf")] + good[1:]]
        got = clustered(spark, rows + [(1000 + i, v) for i, v in enumerate(odd)], components=components)
        assert got == brute_force(rows, 16, 3)


def test_fewer_vectors_than_clusters_huge_components_and_no_vectors(spark):
    rows = [(i, [i / 2, -1.0]) for i in range(5)]
    assert clustered(spark, rows, components=2) == brute_force(rows, 16, 3)
    assert len(clustered(spark, [(1, [3e38, -3e38]), (2, [0.0, 0.0])], components=2)) == 2
    assert clustered(spark, [(1, None)], components=2) == clustered(spark, [], components=2) == {}
