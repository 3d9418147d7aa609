"""Centroid clustering of integer vectors through dictionaries of subvectors.

Vectors are cut into blocks of a few components. Every run of vectors keeps a dictionary of
the distinct subvectors in each block, and codes that point into it: nothing is lost. In each
round a distinct subvector is compared with the centroids once, and the distance of a vector
is the sum of what its codes point to. All arithmetic is on whole numbers, so results do not
depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.storage import written

#: Components of a subvector. Longer ones repeat less often.
BLOCK = 2
#: Vectors that share dictionaries.
RUN = 4096
#: Components are held within this, so that a distance fits 64 bits.
LARGEST = 1 << 26

_CODED = "vec_id array<long>, codes binary, sizes array<int>, entries binary"


def whole_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with each component ``x`` as ``floor(scale * x)``.

    Leaves out vectors of another length and those with a null or non-finite component.
    """
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
        .where((F.size("vector") == components) & fine)
        .select("vec_id", F.transform("vector", lambda x: F.floor(held(x)).cast("int")).alias("vector"))
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches joined and cut into runs of ``RUN`` rows; the last one may be shorter."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for i in range(0, batch.num_rows, RUN):
            held.append(batch.slice(i, RUN))
            if sum(b.num_rows for b in held) >= RUN:
                whole = pa.Table.from_batches(held)
                yield whole.slice(0, RUN)
                held = whole.slice(RUN).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in _runs(batches):
        vectors = run.column("vector").combine_chunks().flatten().to_numpy().reshape(run.num_rows, -1)
        codes, entries = [], []
        for b in range(0, vectors.shape[1], BLOCK):
            distinct, code = np.unique(vectors[:, b : b + BLOCK], axis=0, return_inverse=True)
            entries.append(distinct.astype(np.int32))
            codes.append(code.ravel().astype(np.uint16))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([run.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([np.stack(codes).tobytes()], pa.binary()),
                pa.array([[len(e) for e in entries]], pa.list_(pa.int32())),
                pa.array([b"".join(e.tobytes() for e in entries)], pa.binary()),
            ],
            names=["vec_id", "codes", "sizes", "entries"],
        )


def _assign(run: dict, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Cluster and distance of each vector in a run, and the run's codes and dictionaries."""
    codes = np.frombuffer(run["codes"], np.uint16).reshape(len(run["sizes"]), -1)
    flat = np.frombuffer(run["entries"], np.int32).astype(np.int64)
    total = np.zeros((codes.shape[1], len(centroids)), dtype=np.int64)
    entries, at = [], 0
    for i, size in enumerate(run["sizes"]):
        part = centroids[:, i * BLOCK : (i + 1) * BLOCK]
        own = flat[at : at + size * part.shape[1]].reshape(size, -1)
        at += own.size
        total += ((own[:, None] - part) ** 2).sum(axis=2)[codes[i]]
        entries.append(own)
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster], codes, entries


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def _sums(coded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Number of vectors and sum of each component, by cluster."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, d = centroids.shape
        count, total = np.zeros(k, np.int64), np.zeros((k, d), np.int64)
        for row in _rows(batches):
            cluster, _, codes, entries = _assign(row, centroids)
            count += np.bincount(cluster, minlength=k)
            for i, own in enumerate(entries):
                times = np.bincount(cluster * len(own) + codes[i], minlength=k * len(own)).reshape(k, -1)
                total[:, i * BLOCK : (i + 1) * BLOCK] += times @ own
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), d)), pa.array(np.tile(np.arange(d), k)), pa.array(np.repeat(count, d)), pa.array(total.ravel())],
            names=["cluster", "component", "count", "total"],
        )

    parts = coded.mapInArrow(run, "cluster long, component long, count long, total long")
    return parts.groupBy("cluster", "component").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))


def _members(coded: DataFrame, centroids: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            cluster, distance, _, _ = _assign(row, centroids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["vec_id"], pa.int64()), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    return coded.mapInArrow(run, "vec_id long, cluster int, distance long")


def vector_clusters(vectors: DataFrame, clusters: int = 16, rounds: int = 3, components: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Clusters after ``rounds`` rounds of moving centroids to the floor of their members' mean.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored. Components ``x``
    count as ``floor(scale * x)``, held within 2^26. Null vectors, those without exactly
    ``components`` components and those with a null or non-finite one are left out. Repeated
    rows count each. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:vec_id``; with fewer vectors there are fewer. A vector goes to the nearest centroid,
    at equal distance to the one with the smaller number; a centroid without vectors stays.

    One row per vector: ``vec_id, cluster, distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (sums of distances over the cluster and over all; null beyond 64 bits) and
    ``centroid_sha256`` (of the centroid's components, joined by commas).
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, components, scale)
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id")), 256)
    first = whole.orderBy(order, "vector").limit(clusters).select("vector").collect()
    if not first:
        return whole.selectExpr(
            "vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256"
        )
    centroids = np.array([r["vector"] for r in first], dtype=np.int64)
    coded = written(whole.mapInArrow(_encode, _CODED), "coded-vectors")
    for _ in range(rounds):
        for r in _sums(coded, centroids).where("count > 0").collect():
            centroids[r["cluster"], r["component"]] = r["total"] // r["count"]
    members = written(_members(coded, centroids), "cluster-members")
    inertia = {r["cluster"]: int(r["s"]) for r in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = [(c, fits(s), fits(sum(inertia.values())), digest(centroids[c])) for c, s in inertia.items()]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(about), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings in 16 clusters."""
    return vector_clusters(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
