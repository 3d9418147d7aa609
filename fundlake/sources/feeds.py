"""Flattening the JSON feed documents into rows.

A market document holds one day's ``indices`` array; a ratings document holds
one vendor's monthly ``ratings`` array. The same functions run on batch and on
streaming DataFrames (they are row-wise, with no aggregation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKET_FIELDS = ("index_name", "ticker", "value", "change_percent", "note")
RATING_FIELDS = (
    "fund_code",
    "fund_name",
    "overall_rating",
    "risk_score",
    "return_score",
    "expense_score",
    "category_rank",
    "analyst_outlook",
)


def _load_time(docs: DataFrame, load_ts):
    if load_ts is not None:
        return F.lit(str(load_ts)).cast("timestamp")
    if "load_timestamp" in docs.columns:
        return F.col("load_timestamp").cast("timestamp")
    return F.col("file_modified_at")


def flatten_market(docs: DataFrame, load_ts=None) -> DataFrame:
    """One row per element of ``indices``; the element's ``error`` text is dropped.

    An empty or null array gives no row. ``load_timestamp`` is the given load
    time, or the document's arrival time.
    """
    load = _load_time(docs, load_ts)
    e = docs.select(
        "date",
        F.posexplode("indices").alias("element_position", "e"),
        "file_name",
        "file_modified_at",
        load.alias("load_timestamp"),
    )
    return e.select(
        "date",
        *[F.col(f"e.{f}").alias(f) for f in MARKET_FIELDS],
        F.col("file_name").alias("source_file_name"),
        F.col("file_modified_at").alias("file_last_modified_timestamp"),
        "load_timestamp",
        (F.col("element_position") + 1).cast("bigint").alias("element_position"),
    )


def flatten_ratings(docs: DataFrame, load_ts=None) -> DataFrame:
    """One row per element of ``ratings``, repeating report date, vendor and lineage."""
    load = _load_time(docs, load_ts)
    e = docs.select(
        "report_date",
        "vendor",
        F.posexplode("ratings").alias("element_position", "e"),
        "file_name",
        "file_modified_at",
        load.alias("load_timestamp"),
    )
    return e.select(
        "report_date",
        "vendor",
        *[F.col(f"e.{f}").alias(f) for f in RATING_FIELDS],
        F.col("file_name").alias("source_file_name"),
        F.col("file_modified_at").alias("file_last_modified_timestamp"),
        "load_timestamp",
        (F.col("element_position") + 1).cast("bigint").alias("element_position"),
    )


# Landing layouts of the JSON documents: market indices keyed by index name, ratings as an array.
MARKET_JSON_SCHEMA = (
    "date DATE, indices MAP<STRING, STRUCT<ticker: STRING, value: DECIMAL(18,4), change_percent: DECIMAL(6,2), "
    "note: STRING, error: STRING>>"
)
RATINGS_JSON_SCHEMA = (
    "report_date DATE, vendor STRING, ratings ARRAY<STRUCT<fund_code: STRING, fund_name: STRING, "
    "overall_rating: INT, risk_score: DECIMAL(5,2), return_score: DECIMAL(5,2), expense_score: DECIMAL(5,2), "
    "category_rank: INT, analyst_outlook: STRING>>"
)


def market_documents(raw: DataFrame) -> DataFrame:
    """Market documents read with ``MARKET_JSON_SCHEMA`` in the array form that ``flatten_market`` takes."""
    entries = F.transform(
        F.map_entries("indices"),
        lambda e: F.struct(
            e["key"].alias("index_name"),
            e["value"]["ticker"].alias("ticker"),
            e["value"]["value"].alias("value"),
            e["value"]["change_percent"].alias("change_percent"),
            e["value"]["note"].alias("note"),
            e["value"]["error"].alias("error"),
        ),
    )
    return raw.select("date", entries.alias("indices"), *[c for c in raw.columns if c not in ("date", "indices")])


def read_json_documents(spark, path: str, schema: str, stream: bool = False) -> DataFrame:
    """Whole JSON documents (one per file, possibly indented) with their file name and arrival time."""
    reader = (spark.readStream if stream else spark.read).schema(schema).option("multiLine", True)
    reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json")
    df = reader.json(path)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified_at"),
    )
