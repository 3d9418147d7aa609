"""Landed source tables.

Seven tables are extract logs of the transactional database: every extracted
version of a row, appended by ``extract_date``. Four are file feeds: NAV and
fund-metadata CSV records and market and ratings JSON documents, each with the
file it came in (``file_name``, ``file_row``, ``file_modified_at``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Extract tables and their source keys, in the order the source database declares them.
EXTRACT_KEYS = {
    "investors": "investor_id",
    "fund_managers": "manager_id",
    "funds": "fund_id",
    "accounts": "account_id",
    "fund_holdings": "holding_id",
    "fund_transactions": "transaction_id",
    "account_balances": "balance_id",
}
EXTRACT_TABLES = tuple(EXTRACT_KEYS)
FEED_TABLES = ("nav_data", "fund_metadata", "market_feed", "ratings_feed")
ALL_TABLES = EXTRACT_TABLES + FEED_TABLES

LINEAGE_COLUMNS = (
    "source_file_name",
    "source_file_row_number",
    "file_content_key",
    "file_last_modified_timestamp",
    "load_timestamp",
    "load_source",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed table read with its fixed schema (nothing is inferred).

    Filters and projections applied later reach the Parquet scan.
    """
    from fundlake.schemas import LANDED_SCHEMAS

    schema = LANDED_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(source_dir, name))


def with_extract_load_time(df: DataFrame) -> DataFrame:
    """Stamp extract-log rows with the time their partition landed (its extract date)."""
    if "load_timestamp" in df.columns:
        return df
    return df.withColumn("load_timestamp", F.col("extract_date").cast("timestamp_ntz"))


def with_feed_lineage(df: DataFrame, row_col: str | None = "file_row") -> DataFrame:
    """Lineage columns of a feed row from the file it came in.

    The content key identifies a file version (path and arrival time); the load
    time is the arrival time, which is when an event-driven load picks it up.
    """
    row = F.col(row_col).cast("bigint") if row_col else F.lit(1).cast("bigint")
    return df.select(
        *[c for c in df.columns if c not in ("file_name", "file_row", "file_modified_at")],
        F.col("file_name").alias("source_file_name"),
        row.alias("source_file_row_number"),
        F.md5(F.concat_ws("@", F.col("file_name"), F.unix_micros("file_modified_at").cast("string"))).alias(
            "file_content_key"
        ),
        F.col("file_modified_at").alias("file_last_modified_timestamp"),
        F.col("file_modified_at").cast("timestamp_ntz").alias("load_timestamp"),
        F.lit("PIPE").alias("load_source"),
    )


def register_landing_views(spark: SparkSession, source_dir: str, prefix: str = "vw_") -> list[str]:
    """Publish the eleven landed tables unchanged as temporary views ``vw_<table>``."""
    names = []
    for t in ALL_TABLES:
        read_table(spark, source_dir, t).createOrReplaceTempView(f"{prefix}{t}")
        names.append(f"{prefix}{t}")
    return names
