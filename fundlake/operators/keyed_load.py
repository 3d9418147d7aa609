"""Loading source rows into tables that keep the source's foreign and unique keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.operators.quality import CONSTRAINTS, PARENT_KEYS, Constraint

ACCEPTED, ORPHAN, DUPLICATE = "accepted", "orphan", "duplicate"


class KeyedTables:
    """Tables under ``root`` whose rows all have their parents and no unique value twice.

    ``<root>/<table>`` holds the rows of one load by ``status``; ``accepted`` reads those that
    keep the keys. ``<root>/quarantine`` has the table, id and broken key of every other row.
    """

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, str], constraints: list[Constraint] = CONSTRAINTS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.foreign = {t: [k for k in constraints if k.table == t and k.kind == "foreign_key"] for t in keys}
        self.unique = {t: [k for k in constraints if k.table == t and k.kind == "unique"] for t in keys}
        self._written: dict[str, DataFrame] = {}

    def accepted(self, table: str) -> DataFrame:
        return self._written[table].where(F.col("status") == ACCEPTED).drop("status", "broken_key")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/quarantine")

    def _checked(self, table: str, rows: DataFrame) -> DataFrame:
        """``rows`` with ``status`` and ``broken_key``. Parents must have been loaded before."""
        c = F.col
        columns = rows.columns
        missing = []
        for i, k in enumerate(self.foreign[table]):
            parents = self.accepted(k.parent).select(c(PARENT_KEYS[k.parent]).alias(f"_parent{i}"))
            rows = rows.join(parents, c(k.columns[0]) == c(f"_parent{i}"), "left")
            missing.append(F.when(c(k.columns[0]).isNotNull() & c(f"_parent{i}").isNull(), F.lit(k.columns[0])))
        orphan = F.nullif(F.concat_ws(", ", *missing), F.lit("")) if missing else F.lit(None).cast("string")
        rows = rows.select(*columns, orphan.alias("_orphan"))
        taken = []
        for i, k in enumerate(self.unique[table]):
            # Rows that cannot clash are spread over the tasks by their id.
            free = c("_orphan").isNotNull() | reduce(lambda a, b: a | b, [c(x).isNull() for x in k.columns])
            same = Window.partitionBy(*k.columns, F.when(free, c(self.keys[table]))).orderBy(self.keys[table])
            rows = rows.withColumn(f"_taken{i}", ~free & (F.row_number().over(same) > 1))
            taken.append(F.when(c(f"_taken{i}"), F.lit(", ".join(k.columns))))
        duplicate = F.nullif(F.concat_ws("; ", *taken), F.lit("")) if taken else F.lit(None).cast("string")
        return rows.select(
            *columns,
            F.coalesce("_orphan", duplicate).alias("broken_key"),
            F.when(c("_orphan").isNotNull(), ORPHAN).when(duplicate.isNotNull(), DUPLICATE).otherwise(ACCEPTED).alias("status"),
        )

    def load(self, current: dict[str, DataFrame]) -> DataFrame:
        """Load the current rows of every table, parents first; returns the counts per table.

        A row whose non-null reference finds no accepted row is an orphan, so a rejected parent
        rejects its children, and theirs in turn. Of the others, those that share a non-null
        unique value are duplicates but for the one with the smallest id. Text compares exactly.
        """
        c = F.col
        for table, rows in current.items():
            checked = self._checked(table, rows)
            path = f"{self.root}/{table}"
            checked.write.partitionBy("status").parquet(path)
            self._written[table] = self.spark.read.schema(checked.schema).parquet(path)
        rejects = [
            df.where(c("status") != ACCEPTED).select(F.lit(t).alias("table_name"), c(self.keys[t]).alias("id"), "broken_key")
            for t, df in self._written.items()
        ]
        reduce(DataFrame.unionByName, rejects).write.parquet(f"{self.root}/quarantine")
        counts = [
            df.agg(
                F.lit(t).alias("table_name"),
                F.count(F.lit(1)).alias("rows_in"),
                *[F.count_if(c("status") == s).alias(n) for s, n in ((ACCEPTED, "accepted"), (ORPHAN, "orphans"), (DUPLICATE, "duplicates"))],
            )
            for t, df in self._written.items()
        ]
        return reduce(DataFrame.unionByName, counts)
