"""Near-duplicate documents by MinHash signatures and exact checks.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least 0.75. Each signature coordinate and its value form a posting
list of documents. Linked documents agree in at least ``MATCHES`` of the
``COORDINATES`` coordinates (but for about two pairs in a million at the threshold),
so they meet in one of the ``COORDINATES - MATCHES + 1`` shortest lists of each; the
longer lists, such as those of a passage that very many documents share, are skipped.

Lists are never expanded into all pairs:

1. Documents with equal sets are one class, represented by its smallest id.
2. In each list, every class meets only the list's most typical one. Pairs that agree
   in enough coordinates are checked on the full sets. This joins large groups of
   copies with as many checks as they have members.
3. Where a list still holds more than one group, its classes are compared by their
   rarest shingles: classes that are linked share one of the first quarter. In each
   shingle's list, only members outside the largest group meet the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.components import connected_components
from fundlake.llm.storage import read_documents, with_ids, written
from fundlake.llm.words import chunks, find_words, mix, shingles

SHINGLE_WORDS = 5
SIMILARITY = (75, 100)
COORDINATES = 64
MATCHES = 31

_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SIGNED = "doc_id long, n_shingles long, set_key binary, signature array<int>"


def _distinct_shingles(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of each text, by runs of texts."""
    for i, _, data, offsets in chunks(column):
        codes, begin = shingles(find_words(data, offsets, lower=True), SHINGLE_WORDS)
        yield i, [np.unique(codes[a:b]) for a, b in zip(begin[:-1], begin[1:])]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for i, sets in _distinct_shingles(batch.column("text")):
            size = np.array([len(s) for s in sets])
            full = np.flatnonzero(size)
            signature = np.zeros((len(sets), COORDINATES), dtype=np.int32)
            key = np.zeros((len(sets), 2), dtype=np.uint64)
            if len(full):
                codes = np.concatenate([sets[k] for k in full])
                begin = np.concatenate(([0], np.cumsum(size[full])))[:-1]
                for c in range(COORDINATES):
                    low = np.minimum.reduceat(((codes * _FACTORS[c]) >> np.uint64(32)).astype(np.uint32), begin)
                    signature[full, c] = low.view(np.int32)
                for c in range(2):
                    key[full, c] = np.add.reduceat(mix(codes + np.uint64(c + 1)), begin)
            flat = pa.array(signature.ravel())
            steps = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(i, len(sets)),
                    pa.array(size.astype(np.int64)),
                    pa.array([k.tobytes() for k in key], pa.binary()),
                    pa.ListArray.from_arrays(steps, flat),
                ],
                names=["doc_id", "n_shingles", "set_key", "signature"],
            )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id")
        for i, sets in _distinct_shingles(batch.column("text")):
            steps = np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int32)
            flat = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(i, len(sets)), pa.ListArray.from_arrays(pa.array(steps), flat)], names=["doc_id", "shingles"]
            )


def _similar(overlap: str, a: str, b: str) -> str:
    share, whole = SIMILARITY
    return f"{whole} * {overlap} >= {share} * ({a} + {b} - {overlap})"


def _size_fits(a: str, b: str) -> str:
    share, whole = SIMILARITY
    return f"{whole} * least({a}, {b}) >= {share} * greatest({a}, {b})"


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough. ``b`` may occur in very many pairs."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("overlap", F.size(F.array_intersect("set_a", "set_b")))
        .where(_similar("overlap", "size(set_a)", "size(set_b)"))
        .select("a", "b")
    )


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Shingle sets of the documents in ``ids (doc_id)``."""
    return with_ids(docs, ids).mapInArrow(_shingle_sets, "doc_id long, shingles array<long>")


def _short_lists(classes: DataFrame) -> DataFrame:
    """Postings of each class in its shortest lists, of those that hold more than one class.

    ``common`` tells how typical a class is: the total length of its lists.
    """
    # There are very many postings, so a row holds two numbers only: coordinate and value make one list number.
    posted = classes.select("doc_id", F.posexplode("signature").alias("coordinate", "value")).select(
        "doc_id", F.expr("coordinate * 4294967296L + value").alias("list")
    )
    shared = posted.groupBy("list").agg(F.count("*").alias("length")).where("length > 1")
    per_class = (
        posted.join(shared, "list")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("length", "list"))).alias("lists"))
        .join(classes.select("doc_id", "n_shingles"), "doc_id")
    )
    # Lists of the class alone are its shortest: they take up places, but lead nowhere.
    places = f"greatest(0, {COORDINATES - MATCHES + 1} - ({COORDINATES} - size(lists)))"
    return per_class.select(
        "doc_id",
        "n_shingles",
        F.expr("aggregate(lists, 0L, (s, x) -> s + x.length)").alias("common"),
        F.explode(F.expr(f"slice(lists, 1, {places})")).alias("x"),
    ).select("doc_id", "n_shingles", "common", "x.list")


def _links_to_typical(postings: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between the members of each list and its most typical class."""
    typical = postings.groupBy("list").agg(
        F.max(F.struct("common", "doc_id", "n_shingles")).alias("t")
    )
    pairs = (
        postings.join(typical, "list")
        .where(f"doc_id <> t.doc_id and {_size_fits('n_shingles', 't.n_shingles')}")
        .select(F.col("doc_id").alias("a"), F.col("t.doc_id").alias("b"))
        .distinct()
    )
    left = classes.select(F.col("doc_id").alias("a"), F.col("signature").alias("sig_a"))
    right = classes.select(F.col("doc_id").alias("b"), F.col("signature").alias("sig_b"))
    agreeing = F.expr("aggregate(zip_with(sig_a, sig_b, (x, y) -> int(x = y)), 0, (s, x) -> s + x)")
    pairs = written(
        pairs.join(left, "a").join(right, "b").where(agreeing >= MATCHES).select("a", "b"), "typical-pairs"
    )
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return _confirmed(pairs, written(_sets_of(docs, ids), "typical-sets"))


def _links_across(postings: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between different groups that still share a list."""
    grouped = postings.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = (
        grouped.groupBy("list")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
    )
    ids = postings.join(mixed, "list", "left_semi").select("doc_id").distinct()
    sets = written(_sets_of(docs, ids), "mixed-sets")
    posted = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    lengths = posted.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1")
    share, whole = SIMILARITY
    n = sets.select("doc_id", F.size("shingles").cast("long").alias("n"))
    rare = (
        posted.join(lengths, "shingle")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("length", "shingle"))).alias("lists"))
        .join(n, "doc_id")
        .withColumn("places", F.expr(f"int(n - ceil(n * {share} / {whole}) + 1 - (n - size(lists)))"))
        .where("places > 0")
        .select("doc_id", "n", "lists", F.posexplode(F.expr("slice(lists, 1, places)")).alias("i", "x"))
        .select("doc_id", "n", "x.shingle", F.expr("size(lists) - i").alias("rest"))
        .join(groups, "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    rare = written(rare, "rare-shingles")
    largest = (
        rare.groupBy("shingle", "component")
        .agg(F.count("*").alias("members"))
        .groupBy("shingle")
        .agg(F.max(F.struct("members", "component")).alias("t"), F.count("*").alias("groups"))
        .where("groups > 1")
        .select("shingle", F.col("t.component").alias("largest"))
    )
    rare = rare.join(largest, "shingle")
    outside = rare.where("component <> largest").select(
        "shingle",
        F.col("doc_id").alias("a"),
        F.col("n").alias("n_a"),
        F.col("component").alias("of_a"),
        F.col("rest").alias("rest_a"),
    )
    # At the first shingle that two sets share, the rest of each is long enough if they are similar.
    long_enough = f"{share + whole} * least(rest, rest_a) >= {share} * (n + n_a)"
    pairs = (
        outside.join(rare, "shingle")
        .where(f"component <> of_a and (component = largest or a < doc_id) and {long_enough}")
        .select("a", F.col("doc_id").alias("b"))
        .distinct()
    )
    return _confirmed(pairs, sets)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Words are compared without regard to the case of A to Z. A text of fewer than five
    words has one shingle, its whole sequence. Null, empty and blank texts have no
    shingles and are linked with nothing, not even with each other. ``component_id``
    is the smallest id that links lead to, and the document with that id is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(docs.mapInArrow(_sign, _SIGNED), "signatures")
    full = signed.where("n_shingles > 0")
    same = full.groupBy("set_key").agg(F.min("doc_id").alias("class_id"))
    member = written(full.select("doc_id", "set_key").join(same, "set_key").select("doc_id", "class_id"), "classes")
    classes = signed.join(member.where("doc_id = class_id"), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", "signature"
    )
    postings = written(_short_lists(classes), "postings")
    links = written(_links_to_typical(postings, classes, docs), "typical-links")
    groups = written(connected_components(links).withColumnRenamed("node", "doc_id"), "groups")
    across = _links_across(postings, groups, docs)
    links = groups.select(F.col("doc_id").alias("a"), F.col("component").alias("b")).unionByName(across)
    components = connected_components(links).withColumnRenamed("node", "class_id")
    return (
        signed.select("doc_id", "n_shingles")
        .join(member, "doc_id", "left")
        .join(components, "class_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_documents(spark, source_dir))
