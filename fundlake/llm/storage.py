"""Documents to read, and intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.session import checkpoint_root

FILTER_BITS = 1 << 26


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table under ``spark.checkpoint.dir``, read back.

    The written table ends the lineage: a lost executor costs only the tasks that
    read it, and later steps never repeat the work before it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/fundlake/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each ``doc_id``, that with the longest text; rows without an id all stay."""
    again = written(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("doc_id is not null and n > 1").select("doc_id"), "repeated-ids")
    order = F.struct(F.length("text"), F.xxhash64(*docs.columns))
    first = docs.join(again, "doc_id", "left_semi").groupBy("doc_id").agg(F.max_by(F.struct(*docs.columns), order).alias("row"))
    return docs.join(again, "doc_id", "left_anti").select(*docs.columns).unionByName(first.select("row.*"))


def _likely_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents in ``ids (doc_id)`` and few others, chosen where they are read.

    A bitmap of hashed ids is broadcast. It takes 8 MB at most, however many ids there are;
    the more there are, the more other documents stay.
    """
    place = F.expr(f"pmod(xxhash64(doc_id), {FILTER_BITS}L) + 1")
    block, bit = F.bitmap_bucket_number(place).alias("block"), F.bitmap_bit_position(place).alias("bit")
    marks = (
        ids.select(block, bit).repartition("block").groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    byte = "int(conv(hex(substring(bits, int(bit div 8) + 1, 1)), 16, 10))"
    return (
        docs.select("*", block, bit)
        .join(F.broadcast(marks), "block")
        .where(f"getbit({byte}, int(bit % 8)) = 1")
        .select(*docs.columns)
    )


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents in ``ids (doc_id)``, which has each id once; both ids are of type long.

    Texts are by far the largest column, so most of those not asked for are left out before the join shuffles them.
    """
    # Spark would move a semi join below the filter, and shuffle every text.
    return _likely_in(docs, ids).join(ids, "doc_id")
