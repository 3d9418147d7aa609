"""Bounded samples of labelled rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _draw(key: str) -> Column:
    """A number from 0 to 1 that depends on the key alone."""
    return F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(1 << 30)


def bounded_sample(rows: DataFrame, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` of the rows, or all if there are fewer; the same ones on every run."""
    count = rows.count()
    return rows if count <= size else rows.where(_draw(key) < size / count)


def sample_of_each(rows: DataFrame, by: str, size: int, key: str = "doc_id") -> DataFrame:
    """About ``size`` rows of each value of ``by``, or all if there are fewer. There must be few values."""
    large = {r[by]: size / r["count"] for r in rows.groupBy(by).count().where(F.col("count") > size).collect()}
    if not large:
        return rows
    share = F.create_map(*[F.lit(x) for value in sorted(large) for x in (value, large[value])])[F.col(by)]
    return rows.where(_draw(key) < F.coalesce(share, F.lit(1.0)))
