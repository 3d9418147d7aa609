"""Quality of a text from its bytes, by a small convolutional network in numpy.

Each byte has a learned vector. Learned filters of ``WIDTH`` bytes move over the text in
steps of ``STEP``. Their strongest responses are taken in chunks of ``CHUNK`` bytes that
overlap by half and cover the whole text; the mean over the chunks, so that one odd line
does not decide a long text, goes through a logistic unit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.sampling import bounded_sample
from fundlake.llm.storage import read_documents
from fundlake.llm.words import chunks, text_bytes

STEP = 4
WIDTH = 2 * STEP
CHUNK = 256
DEPTH = 4
FILTERS = 32

SAMPLE_DOCUMENTS = 4_000
SAMPLE_CHUNKS = 6
EPOCHS = 10
BATCH = 64

_HALF = CHUNK // 2
_STEPS = _HALF // STEP
#: Half chunks whose responses are held at a time.
BLOCK = (1 << 20) // _HALF


@dataclass
class QualityModel:
    letters: np.ndarray  # (256, DEPTH)
    filters: np.ndarray  # (WIDTH * DEPTH, FILTERS)
    bias: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (FILTERS,)
    offset: float

    @classmethod
    def new(cls, seed: int = 0) -> QualityModel:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        letters = draw(256, DEPTH, scale=0.5)
        letters[0] = 0
        return cls(letters, draw(WIDTH * DEPTH, FILTERS, scale=0.3), np.zeros(FILTERS, np.float32), draw(FILTERS, scale=0.1), 0.0)

    def responses(self, data: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Response of every filter at every step of ``data``. Texts begin at the steps ``begin``."""
        blocks = self.letters[data].reshape(-1, STEP * DEPTH)
        half = STEP * DEPTH
        out = blocks @ self.filters[:half]
        ahead = blocks @ self.filters[half:]
        ahead[begin] = 0  # the text before ends in padding
        out[:-1] += ahead[1:]
        return out

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality of each text that ``offsets`` cut out of ``data``."""
        n = len(offsets) - 1
        length = np.diff(offsets)
        halves = (length + STEP) // _HALF + 1  # at least one step of padding after each text
        first = np.concatenate(([0], np.cumsum(halves)))
        padded = np.zeros(first[-1] * _HALF + STEP, dtype=np.uint8)
        for a, b, at in zip(offsets[:-1], offsets[1:], first[:-1] * _HALF):
            padded[at : at + b - a] = data[a:b]
        top = np.empty((first[-1], FILTERS), dtype=np.float32)
        for i in range(0, len(top), BLOCK):  # so that memory does not grow with the text
            j = min(i + BLOCK, len(top))
            begin = first[(first > i) & (first <= j)] - i
            block = self.responses(padded[i * _HALF : j * _HALF + STEP], begin * _STEPS)
            top[i:j] = block[:-1].reshape(-1, _STEPS, FILTERS).max(axis=1)
        pair = np.maximum(top[:-1], top[1:])
        ends = np.zeros(len(top), dtype=bool)
        ends[first[1:] - 1] = True
        single = halves == 1
        chunk = np.concatenate((pair, top[-1:]))
        keep = ~ends
        keep[first[:-1][single]] = True
        chunk[first[:-1][single]] = top[first[:-1][single]]
        pooled = np.maximum(chunk + self.bias, 0) * keep[:, None]
        mean = np.add.reduceat(pooled, first[:-1], axis=0) / np.maximum(halves - 1, 1)[:, None] if n else pooled[:0]
        return 1 / (1 + np.exp(-np.clip(mean @ self.weights + self.offset, -30, 30).astype(np.float64)))


def _train_step(model: QualityModel, data: np.ndarray, real: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients of the log loss over texts given as ``data (texts, chunks, CHUNK + STEP)``."""
    texts, many, size = data.shape
    steps = CHUNK // STEP
    half = STEP * DEPTH
    blocks = model.letters[data].reshape(texts * many, size // STEP, half)
    out = blocks[:, :steps] @ model.filters[:half] + blocks[:, 1 : steps + 1] @ model.filters[half:]
    best = out.argmax(axis=1)  # (texts * many, FILTERS)
    top = np.take_along_axis(out, best[:, None], axis=1)[:, 0] + model.bias
    share = (real / np.maximum(real.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    pooled = (np.maximum(top, 0).reshape(texts, many, FILTERS) * share[..., None]).sum(axis=1)
    p = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.offset, -30, 30)))
    error = ((p - label) / texts).astype(np.float32)
    back = (error[:, None, None] * share[..., None] * model.weights).reshape(-1, FILTERS) * (top > 0)
    row = np.arange(texts * many)[:, None]
    window = np.concatenate((blocks[row, best], blocks[row, best + 1]), axis=2)  # (rows, FILTERS, WIDTH * DEPTH)
    g_filters = np.einsum("rf,rfw->wf", back, window, optimize=True)
    at = best[..., None] * STEP + np.arange(WIDTH)
    codes = np.take_along_axis(data.reshape(texts * many, 1, size), at, axis=2)
    to_letters = (back[..., None] * model.filters.T).reshape(-1, DEPTH)
    g_letters = np.stack([np.bincount(codes.ravel(), to_letters[:, d], minlength=256) for d in range(DEPTH)], axis=1)
    g_letters[0] = 0
    return g_letters, g_filters, back.sum(axis=0), error @ pooled, error.sum()


def train(data: np.ndarray, real: np.ndarray, label: np.ndarray, seed: int = 0) -> QualityModel:
    """Fit by Adam. ``real`` marks the chunks that a text has; the rest of ``data`` is padding."""
    model, rng = QualityModel.new(seed), np.random.default_rng(seed)
    names = ("letters", "filters", "bias", "weights", "offset")
    moments = [(np.zeros_like(np.asarray(getattr(model, k), dtype=np.float64)),) * 2 for k in names]
    model.offset = float(np.log((label.sum() + 1) / (len(label) - label.sum() + 1)))
    step = 0
    for epoch in range(EPOCHS):
        rate = 0.01 * (1 - epoch / EPOCHS) + 0.0005
        order = rng.permutation(len(label))
        for i in range(0, len(order), BATCH):
            rows = order[i : i + BATCH]
            step += 1
            for k, (name, g) in enumerate(zip(names, _train_step(model, data[rows], real[rows], label[rows]))):
                m, v = moments[k]
                moments[k] = m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * np.square(g)
                change = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                value = getattr(model, name) - change
                setattr(model, name, float(value) if name == "offset" else value.astype(np.float32))
    return model


def _sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Up to ``SAMPLE_CHUNKS`` chunks of each text, spread evenly over it."""
    size = CHUNK + STEP
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        rows = []
        for a, b in zip(offsets[:-1], offsets[1:]):
            count = int(min(SAMPLE_CHUNKS, max(1, -(-(b - a) // _HALF))))
            starts = np.linspace(a, max(a, b - CHUNK), count).astype(np.int64)
            rows.append(b"".join(data[s : min(s + size, b)].tobytes().ljust(size, b"\0") for s in starts))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column("quality")], names=["chunks", "quality"])


def fit_quality(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Model from ``labelled (doc_id, text, quality)``, with quality 0 or 1.

    Learns from a sample of about ``sample`` texts and at most ``SAMPLE_CHUNKS`` chunks of
    each. Rows with a null label are ignored. Without any, every text scores a half.
    """
    rows = bounded_sample(labelled.where("quality is not null"), sample).select("text", F.col("quality").cast("int"))
    got = sorted((bytes(r.chunks), r.quality) for r in rows.mapInArrow(_sample_chunks, "chunks binary, quality int").collect())
    if not got:
        model = QualityModel.new()
        model.weights[:] = 0
        return model
    size = CHUNK + STEP
    data = np.zeros((len(got), SAMPLE_CHUNKS, size), dtype=np.uint8)
    real = np.zeros((len(got), SAMPLE_CHUNKS), dtype=np.float32)
    for i, (text, _) in enumerate(got):
        own = np.frombuffer(text, dtype=np.uint8).reshape(-1, size)
        data[i, : len(own)], real[i, : len(own)] = own, 1
    return train(data, real, np.array([q for _, q in got], dtype=np.float32))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1, higher is better), from the whole of column ``text``.

    A null text scores as an empty one. A column already called so is replaced.
    """
    docs = docs.drop("quality_score")
    schema = docs.withColumn("quality_score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in chunks(batch.column("text"), 1 << 20):
                part = batch.slice(i, j - i)
                scores = pa.array(model.scores(data, offsets))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], names=schema.names)

    return docs.mapInArrow(run, schema)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; a quarter of them, chosen by id, is held out from learning."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_quality(docs.where(~held_out).join(labels.where("quality is not null"), "doc_id"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )
