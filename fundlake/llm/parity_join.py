"""Similar documents by parity sketches of their word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity
of at least 0.8. A sketch is a row of bits in which every shingle flips one: shingles that
two sets share cancel out, so two sketches differ in at most as many places as the sets
have shingles of their own. The similarity and the two set sizes limit that number.

The limit is used twice:

1. Sketches as wide as the hash space are cut into parts, more parts than a linked pair can
   differ in. Such a pair has equal parts, and meets where documents with an equal part
   are brought together. A part is stood for by the exclusive or of its shingles' codes.
   The number of parts depends on the set size, by bands from one power of two to the next;
   a document near the upper end of its band also enters the next one.
2. Sketches of 1,024 bits rule out most of the pairs that met. The rest are confirmed on the
   full sets.

Of its parts, each document may leave out the most common ones, as long as it enters one
more than it can differ in. This skips what very many documents share. Documents with the
same part are never paired all with all: first each meets the most typical one, then only
those outside the largest group that has formed meet the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.storage import read_documents, with_ids, written
from fundlake.llm.words import chunks, find_words, mix, shingles

SHINGLE_WORDS = 5
#: Least similarity, as a fraction of two whole numbers.
SHARE, WHOLE = 80, 100
SKETCH_BITS = 1024

_SIGNED = "doc_id long, n_shingles long, set_key binary, member long, sketch array<long>, skip array<int>"


class _Sets:
    """Distinct shingle codes of a run of texts, sorted within each text, one text after the other."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        codes, begin = shingles(find_words(data, offsets, lower=True), SHINGLE_WORDS)
        sets = [np.unique(codes[a:b]) for a, b in zip(begin[:-1], begin[1:])]
        self.size = np.array([len(s) for s in sets], dtype=np.int64)
        self.codes = np.concatenate(sets)
        self.full = np.flatnonzero(self.size)
        self.begin = np.cumsum(self.size) - self.size
        self.key = np.zeros((len(sets), 2), dtype=np.uint64)
        if len(self.full):
            for c in range(2):
                self.key[self.full, c] = np.add.reduceat(mix(self.codes + np.uint64(c + 1)), self.begin[self.full])

    def sketches(self) -> np.ndarray:
        """Parity of the shingles at each of the ``SKETCH_BITS`` places, 64 to a number."""
        n = len(self.size)
        place = np.repeat(np.arange(n) * SKETCH_BITS, self.size) + (self.codes % np.uint64(SKETCH_BITS)).astype(np.int64)
        odd = np.bincount(place, minlength=n * SKETCH_BITS).astype(np.uint8) & 1
        return np.packbits(odd).view(np.int64)


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Most shingles in which linked sets of ``a`` and ``b`` shingles differ."""
    return (a + b) * (WHOLE - SHARE) // (WHOLE + SHARE)


def _bands(size: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For a document's own band and the next: the band, its number of parts, and the most that
    the document differs in from a linked one there (0 where it has nobody to meet)."""
    own = np.frexp(np.maximum(size, 1))[1].astype(np.int64) - 1
    partner = size * WHOLE // SHARE
    yield own, (1 << own) // 2 + 8, _differ(size, np.minimum(partner, (2 << own) - 1))
    yield own + 1, (2 << own) // 2 + 8, np.where(partner >= 2 << own, _differ(size, partner), 0)


def _parts(sets: _Sets, band: np.ndarray, n_parts: np.ndarray, differ: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the parts that each text enters, the texts they belong to, and how many each may leave out.

    Codes are sorted, so a part, which is a range of codes, is a run of them. Empty parts count
    only for the very few texts that have too few others.
    """
    used = np.where(differ > 0, sets.size, 0)
    text = np.repeat(np.arange(len(used)), used)
    codes = sets.codes[np.repeat(differ > 0, sets.size)]
    part = ((codes >> np.uint64(32)) * n_parts[text].astype(np.uint64)) >> np.uint64(32)
    start = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(part.astype(np.int64), prepend=-1) != 0))
    value = np.bitwise_xor.reduceat(mix(codes), start) if len(start) else np.zeros(0, np.uint64)
    owner, part = text[start], part[start].astype(np.int64)
    filled = np.bincount(owner, minlength=len(used))
    for t in np.flatnonzero((differ > 0) & (filled <= differ)):
        empty = np.setdiff1d(np.arange(n_parts[t]), part[owner == t])
        owner, part = np.append(owner, np.full(len(empty), t)), np.append(part, empty)
        value = np.append(value, np.zeros(len(empty), np.uint64))
        filled[t] = n_parts[t]
    key = mix(value ^ mix((part * 64 + band[owner] + 1).astype(np.uint64))) & ~np.uint64(63) | band[owner].astype(np.uint64)
    return key.view(np.int64), owner, np.maximum(filled - differ - 1, 0)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, data, offsets in chunks(batch.column("text")):
            sets = _Sets(data, offsets)
            steps = np.arange(j - i + 1, dtype=np.int32)
            skip = np.stack([_parts(sets, *band)[2] for band in _bands(sets.size)], axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(i, j - i),
                    pa.array(sets.size),
                    pa.array([k.tobytes() for k in sets.key], pa.binary()),
                    pa.array(sets.key[:, 0].view(np.int64)),
                    pa.ListArray.from_arrays(steps * (SKETCH_BITS // 64), pa.array(sets.sketches())),
                    pa.ListArray.from_arrays(steps * 2, pa.array(skip.ravel().astype(np.int32))),
                ],
                names=["doc_id", "n_shingles", "set_key", "member", "sketch", "skip"],
            )


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part that occurs in a run of texts, with the sets that have it: ``member`` and ``more``."""
    for batch in batches:
        for _, _, data, offsets in chunks(batch.column("text")):
            sets = _Sets(data, offsets)
            _, first = np.unique(sets.key[:, 0], return_index=True)
            once = np.zeros(len(sets.size), dtype=bool)
            once[first] = True  # equal sets enter once
            found = [_parts(sets, band, n, np.where(once, differ, 0))[:2] for band, n, differ in _bands(sets.size)]
            key, owner = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(key, kind="stable")
            key, member = key[order], sets.key[owner[order], 0].view(np.int64)
            start = np.flatnonzero(np.diff(key, prepend=key[:1] - 1)) if len(key) else np.zeros(0, np.int64)
            rest = np.ones(len(key), dtype=bool)
            rest[start] = False
            count = np.diff(np.append(start, len(key))) - 1
            steps = np.concatenate(([0], np.cumsum(count))).astype(np.int32)
            more = pa.ListArray.from_arrays(pa.array(steps), pa.array(member[rest]), mask=pa.array(count == 0))
            yield pa.RecordBatch.from_arrays([pa.array(key[start]), pa.array(member[start]), more], names=["key", "member", "more"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, data, offsets in chunks(batch.column("text")):
            sets = _Sets(data, offsets)
            steps = np.append(sets.begin, len(sets.codes)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(i, j - i), pa.ListArray.from_arrays(pa.array(steps), pa.array(sets.codes.view(np.int64)))],
                names=["doc_id", "shingles"],
            )


def _shared_parts(docs: DataFrame) -> DataFrame:
    """``(member, key, length)`` for each part that different sets have in common."""
    same = Window.partitionBy("key")
    return (
        docs.select("text")
        .mapInArrow(_enter, "key long, member long, more array<long>")
        .select(
            "*",
            F.sum(F.coalesce(F.size("more"), F.lit(0)) + 1).over(same).alias("length"),
            F.min("member").over(same).alias("low"),
            F.max("member").over(same).alias("high"),
        )
        .where("low < high or more is not null")
        .select("key", "length", F.explode(F.concat(F.array("member"), F.coalesce("more", F.array().cast("array<long>")))).alias("member"))
    )


def _entries(shared: DataFrame, classes: DataFrame) -> DataFrame:
    """``(key, doc_id, n_shingles, common)``: the parts that each class enters, without the most common ones.

    ``common`` tells how typical a class is: how many others have its parts, in all.
    """
    lists = shared.groupBy("member", F.expr("key & 63").alias("band")).agg(F.sort_array(F.collect_set(F.struct("length", "key"))).alias("lists"))
    left_out = F.expr("skip[int(band) - length(bin(n_shingles)) + 1]")
    return (
        lists.join(classes.select("doc_id", "member", "n_shingles", "skip"), "member")
        .withColumn("places", F.greatest(F.size("lists") - left_out, F.lit(0)))
        .select(
            "doc_id",
            "n_shingles",
            F.expr("aggregate(lists, 0L, (s, x) -> s + x.length)").alias("common"),
            F.explode(F.expr("slice(lists, 1, places)")).alias("x"),
        )
        .select("x.key", "doc_id", "n_shingles", "common")
    )


def _may_link(n_a: str, n_b: str, sketch_a: str, sketch_b: str) -> str:
    """Whether two sketches differ in no more places than those of linked sets can."""
    apart = " + ".join(f"bit_count({sketch_a}[{i}] ^ {sketch_b}[{i}])" for i in range(SKETCH_BITS // 64))
    return f"({apart}) * {WHOLE + SHARE} <= ({n_a} + {n_b}) * {WHOLE - SHARE}"


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(both * (WHOLE + SHARE) >= (F.size("set_a") + F.size("set_b")) * SHARE)
        .select("a", "b")
    )


def _size_fits(a: str, b: str) -> str:
    return f"{WHOLE} * least({a}, {b}) >= {SHARE} * greatest({a}, {b})"


def _pairs_with_typical(entries: DataFrame, sketches: DataFrame) -> DataFrame:
    """Each class with the most typical one of every part that it has entered, if they may be linked."""
    typical = entries.groupBy("key").agg(F.max(F.struct("common", "doc_id", "n_shingles")).alias("t"), F.count("*").alias("n"))
    typical = written(typical.where("n > 1").select("key", "t"), "typical-members")
    pairs = (
        entries.join(typical, "key")
        .where(f"doc_id <> t.doc_id and {_size_fits('n_shingles', 't.n_shingles')}")
        .select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("t.doc_id").alias("b"), F.col("t.n_shingles").alias("n_b"))
        .distinct()
    )
    return (
        written(pairs, "typical-pairs")
        .join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .where(_may_link("n_a", "n_b", "sketch_a", "sketch_b"))
        .select("a", "b")
    )


def _pairs_across(entries: DataFrame, groups: DataFrame, sketches: DataFrame) -> DataFrame:
    """Classes of different groups that still have a part in common and may be linked.

    Sketches are compared where the classes meet, so that only likely pairs leave the join.
    """
    grouped = entries.join(groups, "doc_id", "left").select("key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    grouped = written(grouped, "grouped-entries")
    largest = (
        grouped.groupBy("key", "component")
        .agg(F.count("*").alias("members"))
        .groupBy("key")
        .agg(F.max(F.struct("members", "component")).alias("t"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("key", F.col("t.component").alias("largest"))
    )
    mixed = grouped.join(written(largest, "largest-groups"), "key").join(sketches, "doc_id")
    mixed = written(mixed.select("key", "doc_id", "n_shingles", "component", "largest", "sketch"), "mixed-entries")
    outside = mixed.where("component <> largest").select(
        "key", F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("component").alias("of_a"), F.col("sketch").alias("sketch_a")
    )
    return (
        outside.join(mixed, "key")
        .where("component <> of_a and (component = largest or a < doc_id)")
        .where(f"{_size_fits('n_shingles', 'n_a')} and {_may_link('n_shingles', 'n_a', 'sketch', 'sketch_a')}")
        .select("a", F.col("doc_id").alias("b"))
        .distinct()
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Words are compared without regard to the case of A to Z. A text of fewer than five words
    has one shingle, its whole sequence. Null, empty and blank texts have no shingles and are
    linked with nothing, not even with each other. ``component_id`` is the smallest id that
    links lead to.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(docs.mapInArrow(_sign, _SIGNED), "parity-sketches")
    full = signed.where("n_shingles > 0")
    same = written(full.groupBy("set_key").agg(F.min("doc_id").alias("class_id")), "equal-sets")
    classes = full.join(same.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    classes = written(classes.select("doc_id", "member", "n_shingles", "skip", "sketch"), "set-classes")
    entries = written(_entries(written(_shared_parts(docs), "shared-parts"), classes), "part-entries")
    sets = with_ids(docs, entries.select("doc_id").distinct()).mapInArrow(_shingle_sets, "doc_id long, shingles array<long>")
    sets = written(sets, "shingle-sets")
    sketches = classes.select("doc_id", "sketch")
    near = written(_pairs_with_typical(entries, sketches), "likely-pairs")
    groups = written(connected_components(written(_linked(near, sets), "typical-links")).withColumnRenamed("node", "doc_id"), "groups")
    across = written(_pairs_across(entries, groups, sketches), "pairs-across")
    links = groups.select(F.col("doc_id").alias("a"), F.col("component").alias("b")).unionByName(_linked(across, sets))
    components = connected_components(links).withColumnRenamed("node", "class_id")
    of_class = written(
        same.join(components, "class_id", "left").select("set_key", F.coalesce("component", "class_id").alias("component_id")), "class-components"
    )
    return signed.join(of_class, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(read_documents(spark, source_dir))
