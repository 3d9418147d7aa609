"""Hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Closeness is the inner product of whole-number vectors. Each vector is turned by a random
rotation and stood for by the signs of its coordinates and by how well these point its way;
what the signs leave over is turned and coded again, a few times. Counting the bits that the
codes share with an anchor gives an estimate of the inner product. By the Cauchy-Schwarz
inequality the error is at most the length of the anchor times that of what no code covers.
This interval is certain, so leaving out vectors that lie outside loses nothing; the others
are scored in whole numbers.

Anchors are sent to the tasks in blocks; each task scans its own vectors and returns the best
of them for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.storage import written

#: Times that a vector, or what is left of it, is coded by one bit a coordinate.
LEVELS = 4
#: Bits that a coordinate of an anchor is rounded to.
PLANES = 8
#: Anchors sent to all tasks at once, and anchors and vectors compared at once.
ANCHOR_BLOCK = 16_384
ANCHORS, ROWS = 64, 1024
#: Components are held within this, so that inner products fit 64 bits.
LARGEST = 1 << 21

_INDEXED = "vec_id long, label long, vector array<int>, code binary, fit array<double>, length double, rest double"
_BEST = "anchor_id long, low long, high long, vec_id long, score long"


class BitCodes:
    """One-bit codes of vectors with ``size`` components, at several levels."""

    def __init__(self, size: int) -> None:
        self.size = -(-size // 64) * 64
        rng = np.random.default_rng(13)
        self.turns = [np.linalg.qr(rng.standard_normal((self.size, self.size)))[0] for _ in range(LEVELS)]

    def _padded(self, vectors: np.ndarray) -> np.ndarray:
        return np.pad(vectors.astype(np.float64), ((0, 0), (0, self.size - vectors.shape[1])))

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Codes ``[vector, level, word]``, the inner product of each with its vector, and the length left over."""
        rest, codes, fits = self._padded(vectors), [], []
        for turn in self.turns:
            rest = rest @ turn
            signs = np.where(rest >= 0, 1.0, -1.0) / np.sqrt(self.size)
            fit = np.abs(rest).sum(axis=1) / np.sqrt(self.size)
            codes.append(np.packbits(signs > 0, axis=1).view(np.uint64))
            fits.append(fit)
            rest = rest - fit[:, None] * signs
        return np.stack(codes, axis=1), np.stack(fits, axis=1), np.sqrt((rest**2).sum(axis=1))


class Anchors:
    """Anchors of one label, turned and cut into bit planes, with the best vectors found for each request.

    A request asks for the ``k`` highest scores from ``low`` to ``high``. Those of one anchor follow
    each other, and ``owner`` names the anchor of each.
    """

    def __init__(self, codes: BitCodes, ids: np.ndarray, vectors: np.ndarray, owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        self.ids, self.vectors, self.owner, self.low, self.high = ids, vectors, owner, low, high
        self.first = np.searchsorted(owner, np.arange(len(ids) + 1))
        self.length = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.least = low.copy()
        self.best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        turned = codes._padded(vectors)
        self.levels = []
        for turn in codes.turns:
            turned = turned @ turn
            lowest = turned.min(axis=1, keepdims=True)
            step = np.maximum(turned.max(axis=1, keepdims=True) - lowest, 1e-9) / ((1 << PLANES) - 1)
            level = np.rint((turned - lowest) / step).astype(np.int64)
            planes = [np.packbits((level >> p) & 1 == 1, axis=1).view(np.uint64) for p in range(PLANES)]
            rounded = lowest + step * level
            self.levels.append((planes, lowest, step, rounded.sum(axis=1, keepdims=True), np.abs(turned - rounded).sum(axis=1, keepdims=True)))

    def interval(self, code: np.ndarray, fit: np.ndarray, length: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner product of each anchor with each vector, and the most that it can be off."""
        root = np.sqrt(code.shape[2] * 64)
        estimate = np.zeros((len(self.ids), len(code)))
        error = self.length[:, None] * (rest + 1e-9 * length)
        for i, (planes, lowest, step, total, rounding) in enumerate(self.levels):
            shared = np.zeros(estimate.shape)
            for p, plane in enumerate(planes):
                for w in range(code.shape[2]):
                    shared += np.bitwise_count(plane[:, w, None] & code[:, i, w]) * float(1 << p)
            ones = np.bitwise_count(code[:, i]).sum(axis=1)
            estimate += (2 * (shared * step + ones * lowest) - total) * (fit[:, i] / root)
            error = error + rounding * (fit[:, i] / root)
        return estimate, error

    def compare(self, ids: np.ndarray, vectors: np.ndarray, codes: tuple[np.ndarray, ...], k: int) -> None:
        """Score the vectors that may be among the best of a request, and keep those that are."""
        estimate, error = self.interval(*codes)
        need = np.minimum.reduceat(self.least, self.first[:-1])
        most = np.maximum.reduceat(self.high, self.first[:-1])
        a, v = np.nonzero((estimate + error >= need[:, None]) & (estimate - error <= most[:, None]))
        other = self.ids[a] != ids[v]
        a, v = a[other], v[other]
        score = np.einsum("ij,ij->i", self.vectors[a], vectors[v])
        count = np.diff(self.first)[a]
        request = np.repeat(self.first[a] - np.cumsum(count) + count, count) + np.arange(count.sum())
        score, found = np.repeat(score, count), np.repeat(ids[v], count)
        good = (score >= self.least[request]) & (score <= self.high[request])
        if good.any():
            request, score, found = (np.concatenate(x) for x in zip(self.best, (request[good], score[good], found[good])))
            order = np.lexsort((found, -score, request))
            request, score, found = request[order], score[order], found[order]
            begin = np.searchsorted(request, request)
            rank = np.arange(len(request)) - begin
            last = rank == k - 1
            self.least[request[last]] = score[last]
            self.best = request[rank < k], score[rank < k], found[rank < k]


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _index(rows: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = BitCodes(size)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column("vector"))
                code, fit, rest = codes.encode(vectors)
                steps = pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * LEVELS)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns,
                        pa.array([c.tobytes() for c in code], pa.binary()),
                        pa.ListArray.from_arrays(steps, pa.array(fit.ravel())),
                        pa.array(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))),
                        pa.array(rest),
                    ],
                    names=["vec_id", "label", "vector", "code", "fit", "length", "rest"],
                )

    return rows.mapInArrow(run, _INDEXED)


def _best(index: DataFrame, anchors: pa.Table, requests: dict[int, list[tuple[int, int]]], k: int, same_label: bool) -> DataFrame:
    """The ``k`` highest scores from ``low`` to ``high`` within each task, for each request ``anchor_id: [(low, high)]``.

    Only vectors with the anchor's label are scored if ``same_label``, else only those with another one.
    """
    ids, labels, vectors = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(), _matrix(anchors.column("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = BitCodes(vectors.shape[1])
        groups: list[tuple[int, Anchors]] = []
        wanted = np.array([i in requests for i in ids.tolist()])
        for label in np.unique(labels[wanted]):
            own = np.flatnonzero(wanted & (labels == label))
            for i in range(0, len(own), ANCHORS):
                part = own[i : i + ANCHORS]
                asked = [(n, low, high) for n, at in enumerate(part) for low, high in requests[int(ids[at])]]
                groups.append((label, Anchors(codes, ids[part], vectors[part], *np.array(asked, dtype=np.int64).T)))
        for whole in batches:
            for i in range(0, whole.num_rows, ROWS):
                batch = whole.slice(i, ROWS)
                some, label = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
                rows = _matrix(batch.column("vector"))
                code = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint64).reshape(len(rows), LEVELS, -1)
                fit = batch.column("fit").flatten().to_numpy().reshape(len(rows), LEVELS)
                length, rest = batch.column("length").to_numpy(), batch.column("rest").to_numpy()
                at = {}
                for own, group in groups:
                    if own not in at:
                        at = {own: np.flatnonzero((label == own) == same_label)}
                    if len(s := at[own]):
                        group.compare(some[s], rows[s], (code[s], fit[s], length[s], rest[s]), k)
        for _, group in groups:
            request, score, found = group.best
            if len(request):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (group.ids[group.owner[request]], group.low[request], group.high[request], found, score)],
                    names=["anchor_id", "low", "high", "vec_id", "score"],
                )

    return index.mapInArrow(run, _BEST)


def _first(found: DataFrame, k: int, *request: str) -> DataFrame:
    """The first ``k`` rows of each request: higher scores first, then smaller ids."""
    order = Window.partitionBy(*request).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    held = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), vector.alias("vector"))
    rows = rows.where(F.col("label").isNotNull() & (F.size("vector") > 0) & fine)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0)).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(held(x)).cast("int"))
    )


def hard_negatives(
    vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """Hard negatives of each anchor and positive:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` needs ``vec_id`` (unique), ``label`` and ``embedding``; other columns are ignored.
    ``is_anchor`` is the condition on ``vec_id`` that picks the anchors. Components ``x`` count as
    ``floor(scale * x)``, held within 2^21; a score is the inner product with the anchor. Higher
    scores come first, then smaller ids. An anchor's positives are the first other rows of its
    label. Their negatives are the first rows of other labels that score from ``share[0]`` to
    ``share[1]`` percent of the positive; there are none if the positive scores below zero.
    Rows without a label, null or empty vectors, those with a null or non-finite component and
    those that differ in length from most take no part.
    """
    rows = _usable(vectors, scale)
    one = rows.select(F.size("vector").alias("n")).first()
    if one is None:
        return rows.selectExpr(
            "vec_id anchor_id", "vec_id positive_id", "0 rank", "vec_id negative_id", "0L positive_score", "0L negative_score"
        )
    index = written(_index(rows, one["n"]), "bit-codes")
    anchors = index.where(is_anchor).select("vec_id", "label", "vector")
    blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))
    everything = [(-(1 << 62), 1 << 62)]
    out = None
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        near = _best(index, own, {i: everything for i in own.column("vec_id").to_pylist()}, positives, True)
        near = _first(near, positives, "anchor_id").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
        bounds = {"low": f"({share[0]} * positive_score + 99) div 100", "high": f"{share[1]} * positive_score div 100"}
        near = written(near.where("positive_score >= 0").withColumns({c: F.expr(e) for c, e in bounds.items()}), "positives")
        requests: dict[int, list[tuple[int, int]]] = {}
        for r in near.select("anchor_id", "low", "high").distinct().collect():
            requests.setdefault(r["anchor_id"], []).append((r["low"], r["high"]))
        far = _first(_best(index, own, requests, negatives, False), negatives, "anchor_id", "low", "high")
        some = near.join(far, ["anchor_id", "low", "high"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        some = written(some, "hard-negatives")
        out = some if out is None else out.unionByName(some)
    return out
