"""Row versions in an append-only extract log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str | Column], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() == 1`` is planned as a WindowGroupLimit, so each task keeps
    only its local leader per key before the shuffle on the key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_rows(df: DataFrame, key: str, version_col: str = "updated_at") -> DataFrame:
    """One row per source key: the version with the greatest ``updated_at``.

    Versions with equal key and ``updated_at`` are identical copies, so the
    choice among them does not matter and exact repeats count once.
    """
    return latest_per_key(df, [key], [F.col(version_col).desc_nulls_last()])
