"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's ``docs``. All but the last keep the columns of
``documents``.

Stages that compare documents tell them apart by ``doc_id``. Of rows with the same id they keep
the one with the longest text. Rows without an id pass through them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.bpe import encode, tokenizer_path
from fundlake.llm.languages import UNDETERMINED, fit_language_filters, identify_languages
from fundlake.llm.near_duplicates import near_duplicates
from fundlake.llm.repeated_passages import without_repeats
from fundlake.llm.source_mix import mixed_documents
from fundlake.llm.storage import one_row_per_id, read_documents, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts without a language, and fill in ``lang`` where it is missing.

    If no text is labelled, there is nothing to learn languages from: all texts with a letter
    are kept, and ``lang`` stays null. So it does for texts unlike those of every language learned.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, filters).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", F.when(F.col("lang_score") > 0, F.col("lang_pred")))).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    docs = one_row_per_id(docs)
    copies = near_duplicates(docs.where("doc_id is not null")).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut out passages that an earlier document already has."""
    return without_repeats(one_row_per_id(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and leave out documents so that each source has its share of the words."""
    docs = one_row_per_id(docs)
    copies = mixed_documents(docs.where("doc_id is not null")).select("doc_id", F.col("copies").cast("int").alias("_copies"))
    mixed = docs.select("doc_id", F.struct(*docs.columns).alias("_row")).join(copies, "doc_id", "left")
    times = F.array_repeat("_row", F.coalesce("_copies", F.lit(1)))
    return mixed.select(F.explode(times).alias("_row")).select("_row.*")


def to_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they stand for."""
    return encode(docs.select("doc_id", "lang", "source", "text"), tokenizer_path(), decoded="decoded").drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
