"""Loading extract files whose later versions add columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_evolving(spark: SparkSession, path: str, leading_columns: list[str] | None = None) -> DataFrame:
    """Every row of every Parquet file under ``path`` with the union of their columns.

    Columns are matched by name (``mergeSchema``), so their order inside a file
    does not matter; a column a file lacks is null for its rows.
    ``leading_columns`` fixes the order of the known columns; added ones follow.
    """
    df = spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(path)
    if not leading_columns:
        return df
    rest = [c for c in df.columns if c not in leading_columns]
    return df.select(*[F.col(c) for c in leading_columns], *[F.col(c) for c in rest])
