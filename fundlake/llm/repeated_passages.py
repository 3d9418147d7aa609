"""Passages that repeat across a corpus: every window of ``PASSAGE`` words with an earlier copy.

Windows are not all compared, only those around places that may repeat. Of every ``SPREAD``
places in a row, the one whose next few words have the lowest hash is kept. Equal windows
choose equal places, so two copies of a window share a place whose next ``PREFIX`` words lie
in both.

1. Places are sorted by these words and then by their surroundings, which are all windows
   around the place. Where the surroundings as a whole have an earlier copy, so has each of
   their windows.
2. Of places with the same next words, the first with each surroundings is left. All windows
   around these are hashed and sorted, and each that equals the one before it is a repeat.

Rows are dealt out by ranges of the whole sort key, so that a passage in very many
documents spreads over many tasks, and each row is compared with its neighbours only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.storage import read_documents, written
from fundlake.llm.words import Words, chunks, find_words, mix, powers, text_bytes

PASSAGE = 50
SPREAD = 25
PREFIX = PASSAGE - SPREAD + 1
GRAM = 4

_PLACES = "code long, around long, doc_id long, start int, end int"
_SPANS = "doc_id long, start int, end int, copy_of long"
_NEIGHBOURS = "kind string, part int, code long, doc_id long, at int, copy_of long, copy_at int"
_PASSAGES = "doc_id long, start int, end int, n_words int, copy_of long"


def _codes(code: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hash of the words from each ``start`` up to its ``end``."""
    n = len(code)
    power, inverse = powers(n + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(code * power[:n])))
    return mix((total[end] - total[start]) * inverse[start])


def _span_codes(code: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` words in a row."""
    n = len(code)
    return _codes(code, slice(0, n - size + 1), slice(size, n + 1)) if n >= size else np.zeros(0, dtype=np.uint64)


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every ``size`` values in a row."""
    width, out = 1, values
    while 2 * width <= size:
        out = pick(out[:-width], out[width:])
        width *= 2
    return pick(out[: len(values) - size + 1], out[size - width :]) if width < size else out


def _places(words: Words) -> tuple[np.ndarray, ...]:
    """Minimisers: hashes of the next ``PREFIX`` words and of the surroundings, text, and edges of the surroundings.

    The surroundings are all windows of ``PASSAGE`` words that hold the next ``PREFIX`` words.
    """
    code = words.code
    if len(code) < PASSAGE:
        return (np.zeros(0, dtype=np.int64),) * 5
    gram = _span_codes(code, GRAM)
    lowest = _sliding(gram, SPREAD, np.minimum)
    edge = np.zeros(SPREAD - 1, dtype=np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate((edge, lowest, edge)), SPREAD, np.maximum) == gram)
    text = np.searchsorted(words.first, chosen, side="right") - 1
    start = np.maximum(chosen - (PASSAGE - PREFIX), words.first[text])
    end = np.minimum(chosen + PASSAGE, words.first[text + 1])
    fits = (chosen + PREFIX <= end) & (end - start >= PASSAGE)
    chosen, text, start, end = chosen[fits], text[fits], start[fits], end[fits]
    first = words.first[text]
    return _codes(code, chosen, chosen + PREFIX).view(np.int64), _codes(code, start, end).view(np.int64), text, start - first, end - first


def _all_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for i, _, data, offsets in chunks(batch.column("text")):
            code, around, text, start, end = _places(find_words(data, offsets))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(code), pa.array(around), ids.take(pa.array(text + i)),
                    pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                ],
                names=["code", "around", "doc_id", "start", "end"],
            )


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings with an earlier copy, and without ``copy_of`` those whose windows are to be compared.

    The latter are the first of their kind where others share the ``PREFIX`` words. The first
    and last of a sorted part are always among them, since the parts beside it are not seen.
    """

    def rows(own: np.ndarray, copy_of: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(own[2]), pa.array(own[3].astype(np.int32)), pa.array(own[4].astype(np.int32)), copy_of],
            names=["doc_id", "start", "end", "copy_of"],
        )

    def to_compare(own: np.ndarray) -> pa.RecordBatch:
        return rows(own, pa.nulls(own.shape[1], pa.int64()))

    last = kind = None
    shared = True
    for batch in batches:
        own = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("code", "around", "doc_id", "start", "end")])
        if not own.shape[1]:
            continue
        if last is None:
            last = kind = own[:, :1]
        before = np.concatenate((last, own[:, :-1]), axis=1)
        new = (own[:2] != before[:2]).any(axis=0)
        copied = ~new & (own[2:4] != before[2:4]).any(axis=0)
        yield rows(own[:, copied], pa.array(before[2, copied]))
        kinds = np.concatenate((kind, own[:, new]), axis=1)
        alike = kinds[0, 1:] == kinds[0, :-1]
        wanted = np.concatenate(([shared], alike)) | np.concatenate((alike, [False]))
        yield to_compare(kinds[:, :-1][:, wanted[:-1]])
        last, kind, shared = own[:, -1:], kinds[:, -1:], bool(wanted[-1])
    if kind is not None:
        yield to_compare(kind)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of ``PASSAGE`` words within the given surroundings, once."""
    for batch in batches:
        ids, around = batch.column("doc_id"), batch.column("around")
        for i, j, data, offsets in chunks(batch.column("text")):
            words = find_words(data, offsets)
            own = around.slice(i, j - i)
            first = np.repeat(words.first[:-1], own.value_lengths().to_numpy())
            start, end = (own.flatten().field(k).to_numpy() + first for k in ("start", "end"))
            n = len(words.code) + 1
            inside = np.cumsum(np.bincount(start, minlength=n) - np.bincount(end - PASSAGE + 1, minlength=n))
            at = np.flatnonzero(inside)
            text = np.searchsorted(words.first, at, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_codes(words.code, at, at + PASSAGE).view(np.int64)), ids.take(pa.array(text + i)),
                    pa.array((at - words.first[text]).astype(np.int32)),
                ],
                names=["code", "doc_id", "at"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows equal to the one before them, and the first and last window of this sorted part."""
    part, last = TaskContext.get().partitionId(), None

    def rows(kind: str, own: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
        n = own.shape[1]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([kind] * n, pa.string()), pa.array(np.full(n, part, np.int32)), pa.array(own[0]), pa.array(own[1]),
                pa.array(own[2].astype(np.int32)), pa.array(before[1]), pa.array(before[2].astype(np.int32)),
            ],
            names=["kind", "part", "code", "doc_id", "at", "copy_of", "copy_at"],
        )

    for batch in batches:
        own = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("code", "doc_id", "at")])
        if not own.shape[1]:
            continue
        if last is None:
            yield rows("first", own[:, :1], own[:, :1])
            last = own[:, :1]
        before = np.concatenate((last, own[:, :-1]), axis=1)
        same = (own[0] == before[0]) & ((own[1] != before[1]) | (own[2] != before[2]))
        yield rows("repeat", own[:, same], before[:, same])
        last = own[:, -1:]
    if last is not None:
        yield rows("last", last, last)


def _repeats(windows: DataFrame) -> DataFrame:
    """Windows with an earlier copy, and where that is."""
    order = ["code", "doc_id", "at"]
    found = written(
        windows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, _NEIGHBOURS), "neighbours"
    )
    # The first window of a part has its neighbour at the end of the part before it.
    ends = found.where("kind = 'last'").select("code", F.struct("part", "doc_id", "at").alias("e"))
    across = (
        found.where("kind = 'first'")
        .join(ends, "code")
        .where("e.part < part")
        .groupBy("doc_id", "at")
        .agg(F.max("e").alias("e"))
        .select("doc_id", "at", F.col("e.doc_id").alias("copy_of"), F.col("e.at").alias("copy_at"))
    )
    return found.where("kind = 'repeat'").select("doc_id", "at", "copy_of", "copy_at").unionByName(across)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the spans of each document that touch or overlap."""
    for batch in batches:
        spans = batch.column("spans")
        row = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy())
        start, end, copy_of = (spans.flatten().field(k).to_numpy().astype(np.int64) for k in ("start", "end", "copy_of"))
        order = np.lexsort((copy_of, start, row))
        row, start, end, copy_of = row[order], start[order], end[order], copy_of[order]
        reach = np.maximum.accumulate((row << 32) + end)
        begin = np.flatnonzero(np.concatenate(([True], (row[1:] << 32) + start[1:] > reach[:-1]))[: len(row)])
        start = start[begin]
        end = reach[np.append(begin[1:], len(row))[: len(begin)] - 1] - (row[begin] << 32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").take(pa.array(row[begin])), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                pa.array((end - start).astype(np.int32)), pa.array(copy_of[begin]),
            ],
            names=["doc_id", "start", "end", "n_words", "copy_of"],
        )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs (doc_id, text)`` that also stand earlier in the corpus.

    One row for each: ``doc_id, start, end`` (word numbers, the end not included),
    ``n_words`` and ``copy_of``, a document that has an earlier copy of its first
    ``PASSAGE`` words (possibly the same one). Documents are ordered by ``doc_id``, so the
    first copy of a passage is never listed. A word is in a passage exactly if it lies in
    ``PASSAGE`` words in a row that occur earlier; passages that touch or overlap make one.
    Null and short texts have none, and rows without an id are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    places = written(docs.mapInArrow(_all_places, _PLACES), "places")
    order = ["code", "around", "doc_id", "start"]
    around = written(
        places.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_surroundings, _SPANS), "surroundings"
    )
    compared = around.where("copy_of is null").groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("around"))
    windows = written(docs.join(compared, "doc_id").mapInArrow(_windows, "code long, doc_id long, at int"), "windows")
    repeats = _repeats(windows).select("doc_id", F.col("at").alias("start"), (F.col("at") + PASSAGE).alias("end"), "copy_of")
    return (
        around.where("copy_of is not null")
        .unionByName(repeats)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end", "copy_of")).alias("spans"))
        .mapInArrow(_merged, _PASSAGES)
    )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column, out = batch.column("text"), []
        for row in range(batch.num_rows):
            spans = batch.column("_spans")[row].as_py()
            if not spans:
                out.append(column[row].as_py())
                continue
            words = find_words(*text_bytes(column.slice(row, 1)))
            text, kept, at = words.data.tobytes(), [], 0
            for span in sorted(spans, key=lambda s: s["start"]):
                kept.append(text[at : words.start[span["start"]]])
                at = words.start[span["end"]] if span["end"] < len(words.start) else len(text)
            out.append(b"".join([*kept, text[at:]]).decode())
        columns = [pa.array(out, pa.string()) if n == "text" else batch.column(n) for n in batch.schema.names if n != "_spans"]
        yield pa.RecordBatch.from_arrays(columns, names=[n for n in batch.schema.names if n != "_spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with every repeated passage cut out of ``text`` but for its first copy.

    Keeps all rows and columns; a text that only repeats others becomes empty. Other
    columns are left as they are.
    """
    spans = repeated_passages(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    return docs.join(spans, "doc_id", "left").select(*docs.columns, "_spans").mapInArrow(_cut, docs.schema)


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated passages of all documents."""
    return repeated_passages(read_documents(spark, source_dir))
