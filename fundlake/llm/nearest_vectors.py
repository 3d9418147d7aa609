"""Nearest vectors by one-bit codes with error bounds.

Vectors are centred, scaled to length one and turned by a random rotation; a code keeps
the sign of each coordinate. Two numbers per vector, its distance from the centre and how
well the code points its way, turn the product of a code and a query into an estimate of
the true inner product, with a bound on the error. Only vectors that may be among the
nearest within this bound are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundlake.llm.sampling import bounded_sample
from fundlake.llm.storage import written

CENTRE_SAMPLE = 10_000
#: Standard errors of an estimate that its bound allows for.
CERTAINTY = 4.0
#: Queries sent to all tasks at once; more are answered in further passes.
QUERY_BLOCK = 16_384
ROWS = 2_048

_FOUND = "query_id long, vec_id long, score double"


@dataclass
class Codes:
    centre: np.ndarray
    turn: np.ndarray

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Turned unit vectors from the centre, and the distances from it."""
        away = vectors - self.centre
        length = np.sqrt((away * away).sum(axis=1))
        return (away / np.maximum(length, 1e-300)[:, None]) @ self.turn, length

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Packed signs, distance from the centre, and inner product of each vector with its code."""
        unit, length = self.directions(vectors)
        return np.packbits(unit >= 0, axis=1), length, np.abs(unit).sum(axis=1) / np.sqrt(unit.shape[1])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, not zero, has finite components only and the most common length."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector).isNotNull() & F.coalesce(fine, F.lit(False)) & F.exists(vector, lambda x: x != 0))
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size(vector) == (common["n"] if common else 0))


def _index(rows: DataFrame, codes: Codes) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits, length, fit = codes.encode(_matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(length), pa.array(fit)],
                    names=["vec_id", "embedding", "code", "length", "fit"],
                )

    return rows.mapInArrow(run, "vec_id long, embedding array<double>, code binary, length double, fit double")


def _fewest_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows without those that have ``most`` equal vectors with smaller ids: they are never among the nearest."""
    _, group = np.unique(vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel(), return_inverse=True)
    order = np.lexsort((ids, group))
    begin = np.flatnonzero(np.diff(group[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(begin, np.diff(np.append(begin, len(order))))
    return order[rank < most]


def _search(index: DataFrame, codes: Codes, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query within every task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, far = codes.directions(queries)
        d = queries.shape[1]
        best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in query_ids]
        limit = np.full(len(query_ids), np.inf)
        for whole in batches:
            for i in range(0, whole.num_rows, ROWS):
                batch = whole.slice(i, ROWS)
                ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"))
                keep = _fewest_copies(ids, vectors, k + 1)
                ids, vectors = ids[keep], vectors[keep]
                length, fit = (batch.column(c).to_numpy()[keep] for c in ("length", "fit"))
                packed = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(batch.num_rows, -1)[keep]
                signs = np.unpackbits(packed, axis=1, count=d).astype(np.float32) * 2 - 1
                fit = np.maximum(fit, 1e-9)
                error = CERTAINTY * np.sqrt(np.maximum(1 - fit**2, 0) / fit**2 / max(d - 1, 1))
                for a in range(0, len(query_ids), 512):
                    part = slice(a, a + 512)
                    inner = (unit[part].astype(np.float32) @ signs.T) / np.sqrt(d) / fit
                    square = far[part, None] ** 2 + length**2
                    nearest = square - 2 * far[part, None] * length * np.minimum(inner + error, 1)
                    if len(ids) > k:  # k others (the query itself may be one) are surely within this
                        surely = square - 2 * far[part, None] * length * np.maximum(inner - error, -1)
                        limit[part] = np.minimum(limit[part], np.partition(surely, k, axis=1)[:, k])
                    for q, row in enumerate(nearest <= limit[part, None] * (1 + 1e-9) + 1e-12, start=a):
                        at = np.flatnonzero(row & (ids != query_ids[q]))
                        if len(at):
                            score = np.sqrt(((vectors[at] - queries[q]) ** 2).sum(axis=1))
                            score, own = np.concatenate((best[q][0], score)), np.concatenate((best[q][1], ids[at]))
                            order = np.lexsort((own, score))[:k]
                            best[q] = score[order], own[order]
                            if len(order) == k:
                                limit[q] = min(limit[q], best[q][0][-1] ** 2)
        count = [len(s) for s, _ in best]
        if sum(count):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(query_ids, count)),
                    pa.array(np.concatenate([i for _, i in best])),
                    pa.array(np.concatenate([s for s, _ in best])),
                ],
                names=["query_id", "vec_id", "score"],
            )

    return index.mapInArrow(run, _FOUND)


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id, rank, vec_id, score``.

    ``vectors`` needs ``vec_id`` (unique) and ``embedding``; ``is_query`` is the condition that
    picks the queries among them. ``score`` is the Euclidean distance in double precision;
    ties go to the smaller id. Vectors that are null or zero, hold null or non-finite
    components or differ in length from most take no part.
    """
    rows = usable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")))
    sample = bounded_sample(rows, CENTRE_SAMPLE, "vec_id").select("embedding").toArrow().column(0).combine_chunks()
    if not len(sample):
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    centre = _matrix(sample).mean(axis=0)
    turn, _ = np.linalg.qr(np.random.default_rng(11).standard_normal((len(centre), len(centre))))
    codes = Codes(centre, turn)
    index = written(_index(rows, codes), "vector-codes")
    queries = index.where(is_query)
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    found = None
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "embedding").toArrow()
        if own.num_rows:
            ids = own.column("vec_id").to_numpy()
            some = written(_search(index, codes, ids, _matrix(own.column("embedding").combine_chunks()), k), "nearest")
            found = some if found is None else found.unionByName(some)
    if found is None:
        found = index.where("false").select(F.col("vec_id").alias("query_id"), "vec_id", F.lit(0.0).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "vec_id % 100 = 0")
