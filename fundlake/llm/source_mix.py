"""Mix documents of several sources so that each source gives a target number of words.

Every document gets a rate: how often the mix takes it, from 0 to ``MOST``. Of all rates
that meet the targets, those nearest to taking each document once are wanted (in relative
entropy). Their odds ``rate / (MOST - rate)`` tilt exponentially with document size, with one
multiplier per source, which solves a convex dual problem by Newton's method. Only the counts of documents per source and size enter, summed up by Spark in each iteration.
Rates are then rounded to whole copies, and what rounding adds or takes away at one size is
made up for at the next smaller one, so that a source misses its target by a few words only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundlake.llm.storage import read_documents, written
from fundlake.llm.words import chunks, count_words

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2
NEWTON_STEPS = 60
TOLERANCE = 1e-6
#: Documents of one source and size are ranked in parts of about so many.
PART = 4096


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = [count_words(data, offsets) for _, _, data, offsets in chunks(batch.column("text"))]
        column = pa.array(np.concatenate(size) if size else np.zeros(0, np.int64), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), column], names=["doc_id", "source", "size"])


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> dict[str | None, float]:
    """Words wanted of each source: ``share`` of all words, dealt out by weight.

    Sources take the weights in turn, by code point, null last. No source gives more than
    ``MOST`` times its words; what it cannot give goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, target = share * sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > MOST * sizes[s]}
        for s in full or free:
            target[s] = float(MOST * sizes[s]) if full else unit * weight[s]
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    return target


def _key(source: str = "source") -> Column:
    """The source as a string that is never null."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _rate(multiplier: Column, size: Column | str = "x") -> Column:
    return MOST / (1 + F.exp(-F.greatest(F.lit(-700.0), F.least(F.lit(700.0), multiplier * F.col(size)))))


def _multipliers(counts: DataFrame, words: dict[str, int], targets: dict[str, float], mean: dict[str, float]) -> dict[str, float]:
    """Solve the dual: the multiplier of each source that makes its expected words equal its target.

    Newton steps that leave the interval known to hold the solution are replaced by its middle.
    """
    open_ = {s for s in words if 0 < targets[s] < MOST * words[s]}
    value = {s: (0.0 if s in open_ else math.copysign(math.inf, targets[s] - words[s])) for s in words}
    for s in open_:
        value[s] = math.log(targets[s] / (MOST * words[s] - targets[s]))
    low, high = dict.fromkeys(open_, -math.inf), dict.fromkeys(open_, math.inf)
    for _ in range(NEWTON_STEPS):
        if not open_:
            break
        entries = [F.lit(x) for s in sorted(open_) for x in (s, value[s])]
        scale = F.create_map(*[F.lit(x) for s in sorted(open_) for x in (s, mean[s])])
        part = counts.where(F.col("key").isin(sorted(open_))).withColumn("x", F.col("size") / scale[F.col("key")])
        rate = _rate(F.create_map(*entries)[F.col("key")])
        tokens = F.col("docs") * F.col("size")
        sums = part.groupBy("key").agg(
            F.sum(tokens * rate).alias("words"), F.sum(tokens * F.col("x") * rate * (1 - rate / MOST)).alias("slope")
        )
        for row in sums.collect():
            s, miss = row.key, row.words - targets[row.key]
            if abs(miss) <= TOLERANCE * targets[s]:
                open_.discard(s)
                continue
            (high if miss > 0 else low)[s] = value[s]
            step = value[s] - miss / row.slope if row.slope > 0 else math.nan
            if not low[s] < step < high[s]:
                known = [b for b in (low[s], high[s]) if math.isfinite(b)]
                step = sum(known) / 2 if len(known) == 2 else known[0] + math.copysign(1 + abs(known[0]), -miss)
            value[s] = step
    return value


def _round_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each size of one source, carrying the rounding error to the next smaller size."""
    group = group.sort_values("size", ascending=False)
    carry, copies = 0.0, []
    for size, docs, rate in zip(group["size"], group["docs"], group["rate"]):
        wanted = docs * rate * size + carry
        whole = min(max(round(wanted / size), 0), MOST * docs) if size else docs
        copies.append(whole)
        carry = wanted - whole * size
    return group.assign(copies=copies)[["key", "size", "docs", "copies"]]


def mix(sized: DataFrame, targets: dict[str | None, float], words: dict[str | None, int]) -> DataFrame:
    """``sized (doc_id, source, size)`` with ``copies``, from 0 to ``MOST``, to meet the targets.

    Documents without words are taken once. Which of equally large documents get one copy
    more depends on their ids only, so that reruns agree.
    """
    name = lambda s: "" if s is None else f"={s}"
    sized = sized.withColumn("key", _key())
    counts = written(sized.groupBy("key", "size").agg(F.count("*").alias("docs")), "size-counts")
    total = {name(s): n for s, n in words.items()}
    wanted = {name(s): t for s, t in targets.items()}
    squares = counts.groupBy("key").agg(F.sum(F.col("docs") * F.col("size").cast("double") * F.col("size")).alias("q"))
    mean = {r.key: max(r.q / max(total[r.key], 1), 1.0) for r in squares.collect()}
    value = _multipliers(counts, total, wanted, mean)
    if not value:
        return sized.drop("key").withColumn("copies", F.lit(0).cast("long"))
    of = lambda d: F.create_map(*[F.lit(x) for s in sorted(d) for x in (s, float(d[s]))])[F.col("key")]
    rates = counts.withColumn("x", F.greatest("size", F.lit(1)) / of(mean)).withColumn("rate", _rate(of(value)))
    plan = written(
        rates.select("key", "size", "docs", "rate")
        .groupBy("key")
        .applyInPandas(_round_copies, "key string, size long, docs long, copies long"),
        "copies",
    )
    # Rank equal sizes part by part: the rank in the part, after the documents of the parts before.
    order = F.xxhash64("doc_id", F.lit("mix"))
    parted = sized.join(plan, ["key", "size"]).withColumn("part", F.pmod(order, F.ceil(F.col("docs") / PART)))
    before = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parted.where(F.col("docs") > PART)
        .groupBy("key", "size", "part")
        .agg(F.count("*").alias("n"))
        .select("key", "size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    rank = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy(order, "doc_id"))
    return (
        parted.withColumn("rank", rank)
        .join(offsets, ["key", "size", "part"], "left")
        .withColumn("more", (F.col("rank") + F.coalesce("offset", F.lit(0)) <= F.col("copies") % F.col("docs")).cast("long"))
        .select("doc_id", "source", "size", (F.floor(F.col("copies") / F.col("docs")) + F.col("more")).alias("copies"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``size`` counts the words of the text
    (null: none), ``source_size`` those of its source, ``target`` the words wanted of the
    source and ``taken`` those that the mix takes of the document, repeats counted.
    """
    sized = written(docs.select("doc_id", "text", "source").mapInArrow(_sizes, "doc_id long, source string, size long"), "sizes")
    words = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    targets = source_targets(words)
    by_source = lambda d: (
        F.create_map(*[F.lit(x) for s in d for x in ("" if s is None else f"={s}", d[s])])[_key()] if d else F.lit(None)
    )
    return mix(sized, targets, words).select(
        "doc_id",
        "size",
        by_source(words).cast("long").alias("source_size"),
        by_source(targets).cast("double").alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
    )


def mixed_document_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixed_documents(read_documents(spark, source_dir))
