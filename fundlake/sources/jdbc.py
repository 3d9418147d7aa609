"""Reading source tables from the transactional database over JDBC.

The read is split on the id column into ``num_partitions`` ranges so that
executors read in parallel. A watermark filter applied to the result, as
``sources.extract.incremental_extract`` does, reaches the database as a
WHERE clause through Spark's JDBC filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_source_table(
    spark: SparkSession,
    url: str,
    table: str,
    columns: list[str],
    id_column: str,
    lower_id: int,
    upper_id: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Named columns of a source table (names match case-insensitively), split on ``id_column``."""
    df = spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=num_partitions,
        properties=dict(properties or {}),
    )
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[c.lower()]).alias(c) for c in columns])
