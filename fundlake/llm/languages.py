"""Language of a text from n-gram filters that hold a bit per language.

A Bloom filter of byte n-grams is kept for every language, all with the same hash
functions, and stored slot by slot: one slot holds the bits of all languages. Reading
the slots of an n-gram and joining them with AND gives every language that contains it.
The hits of each language, less those that its filter gives by chance, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.sampling import sample_of_each
from fundlake.llm.storage import read_documents
from fundlake.llm.words import chunks

UNDETERMINED = "und"
GRAM = 4
SLOTS = 1 << 20
#: Documents to learn each language from.
SAMPLE_DOCUMENTS = 5_000
#: An n-gram belongs to a language if this share of its documents holds it.
LEAST_SHARE = 0.01

_HASHES = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)
_SHIFT = np.uint32(32 - 20)
_FOLD = np.full(256, 0x20, dtype=np.uint8)
_FOLD[0x61:0x7B] = np.arange(0x61, 0x7B)
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of letters, with at most one space at one end, and the text that each is in."""
    n = len(offsets) - 1
    # A space on either side of each text, so that its first and last letters count as word ends.
    folded = np.full(len(data) + 2 * n + GRAM, 0x20, dtype=np.uint8)
    text = np.repeat(np.arange(n), np.diff(offsets))
    own = _FOLD[data]
    own[1:][(data[:-1] == 0xC3) & (own[1:] >= 0x80) & (own[1:] <= 0x9E)] += 0x20  # À to Þ
    folded[np.arange(len(data)) + 2 * text + 1] = own
    letter = folded != 0x20
    end = len(folded) - GRAM + 1
    good = letter[1:end + 1] & letter[2:end + 2] & (letter[:end] | letter[3:end + 3])
    at = np.flatnonzero(good)
    code = np.zeros(len(at), dtype=np.uint32)
    for j in range(GRAM):
        code |= folded[at + j].astype(np.uint32) << np.uint32(8 * j)
    return code, np.searchsorted(offsets[1:] + 2 * np.arange(1, n + 1), at, side="right")


def _slots(code: np.ndarray) -> Iterator[np.ndarray]:
    for factor in _HASHES:
        x = code * factor
        yield (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> _SHIFT


@dataclass
class LanguageFilters:
    """``masks[i // 64][slot]`` has bit ``i % 64`` set if the filter of ``languages[i]`` has that slot."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def empty(cls, languages: list[str]) -> LanguageFilters:
        return cls(languages, np.zeros((-(-len(languages) // 64), SLOTS), dtype=np.uint64))

    def add(self, i: int, code: np.ndarray) -> None:
        """Put n-grams into the filter of ``languages[i]``."""
        for slot in _slots(code):
            self.masks[i // 64][slot] |= np.uint64(1 << i % 64)

    @cached_property
    def chance(self) -> np.ndarray:
        """Share of unknown n-grams that each language's filter lets through."""
        fill = [np.count_nonzero(self.masks[i // 64] & np.uint64(1 << i % 64)) / SLOTS for i in range(len(self.languages))]
        return np.array(fill) ** len(_HASHES)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Share of each text's n-grams that each language contains, corrected for chance hits."""
        code, text = _grams(data, offsets)
        slots = list(_slots(code))
        n = len(offsets) - 1
        total = np.maximum(np.bincount(text, minlength=n), 1)
        out = np.empty((n, len(self.languages)))
        for word, masks in enumerate(self.masks):
            mask = np.bitwise_and.reduce([masks[slot] for slot in slots])
            for i in range(64 * word, min(64 * word + 64, len(self.languages))):
                hits = np.bincount(text[(mask >> np.uint64(i % 64)) & np.uint64(1) != 0], minlength=n)
                out[:, i] = np.clip((hits / total - self.chance[i]) / (1 - self.chance[i]), 0, 1)
        return out


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each document, counted by language within a run of texts."""
    for batch in batches:
        lang = batch.column("lang").dictionary_encode()
        names, of = lang.dictionary, lang.indices.to_numpy()
        for i, j, data, offsets in chunks(batch.column("text")):
            code, text = _grams(data, offsets)
            pairs = np.unique(text.astype(np.uint64) << np.uint64(32) | code)
            language = of[i:j][(pairs >> np.uint64(32)).astype(np.int64)].astype(np.uint64)
            keys, count = np.unique(language << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    names.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
                    pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                    pa.array(count),
                ],
                names=["lang", "gram", "docs"],
            )


def fit_language_filters(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageFilters:
    """Filters for every language in ``labelled (doc_id, text, lang)``.

    Learns each from about ``sample`` of its documents, or all if there are fewer, so that a
    rare language is learned beside very common ones. Rows without a language are ignored.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = sample_of_each(rows, "lang", sample).select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    filters = LanguageFilters.empty(sorted(sizes))
    if sizes:
        least = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, LEAST_SHARE * n)])
        common = (
            rows.mapInArrow(_gram_rows, "lang string, gram long, docs long")
            .groupBy("lang", "gram")
            .agg(F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least[F.col("lang")])
            .toPandas()
        )
        for language, own in common.groupby("lang"):
            filters.add(filters.languages.index(language), own["gram"].to_numpy().astype(np.uint32))
    return filters


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1), from column ``text`` alone.

    The language is ``und``, with score 0, for a text that is null or has no letter, and
    for every text if no language was learned. Texts whose n-grams are all unknown get
    the first language with score 0. Columns already called so are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    schema = docs.withColumn("lang_pred", F.lit("")).withColumn("lang_score", F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = batch.column("text")
            for i, j, data, offsets in chunks(texts):
                if filters.languages:
                    share = filters.shares(data, offsets)
                    best = share.argmax(axis=1)
                    score = share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-9)
                else:
                    best, score = np.zeros(j - i, dtype=np.int64), np.zeros(j - i)
                ascii_letters = np.concatenate(([0], np.cumsum(((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A))))
                for k in np.flatnonzero(ascii_letters[offsets[1:]] == ascii_letters[offsets[:-1]]):
                    if not any(map(str.isalpha, texts[i + int(k)].as_py() or "")):
                        best[k], score[k] = len(filters.languages), 0.0
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(names[best], pa.string()), pa.array(score)], names=schema.names
                )

    return docs.mapInArrow(run, schema)


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a fifth of them, chosen by id, is held out from learning."""
    docs = read_documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    filters = fit_language_filters(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
