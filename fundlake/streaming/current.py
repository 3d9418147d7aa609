"""Keyed rows maintained from small batches of changes.

A ``KeyedLog`` replaces all rows of some keys by adding a folder with the new ones; readers merge
the folders. A ``CurrentRowsStore`` keeps the current version of every row of an extract table
this way, so that neither a batch nor the models need to collapse the whole extract log
(``FundModels(current_tables=...)``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from fundlake.operators.versions import current_rows
from fundlake.session import ensure_checkpoint_dir
from fundlake.sources.pointer import Pointer


class KeyedLog:
    """Rows under ``path`` that are replaced key by key; a key may have several rows, or none.

    Every change writes one folder, and a pointer names the folders that count, oldest first. A
    row counts unless a later folder has its key. Once the later folders together hold as many
    rows as the one before them, they become one with it. So what a change writes grows with its
    own size, each row is written again a few times at most as the table grows, and readers merge
    a handful of folders. Folders that no longer count are left for readers that still use them.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType, sort_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.sort_by = sort_by or key
        self.columns = [f.name for f in schema.fields]
        self.stored = StructType([StructField(f.name, f.dataType) for f in schema.fields] + [StructField("_gone", BooleanType())])
        self.pointer = Pointer(spark, path)

    def _folder(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.stored).parquet(f"{self.path}/{name}")

    def _merged(self, folders: list[dict]) -> DataFrame:
        parts, newer = [], None
        for folder in reversed(folders):
            rows = self._folder(folder["name"])
            keys = rows.select(self.key)
            parts.append(rows if newer is None else rows.join(newer, self.key, "left_anti").select(*self.stored.names))
            newer = keys if newer is None else newer.unionByName(keys)
        return reduce(DataFrame.unionByName, parts)

    def read(self) -> DataFrame:
        """The rows that count."""
        folders = self.pointer.read()[1]
        if not folders:
            return self.spark.createDataFrame([], self.stored).select(*self.columns)
        return self._merged(folders).where("not _gone").select(*self.columns)

    def _write(self, rows: DataFrame, name: str) -> int:
        written = Observation()
        rows = rows.observe(written, F.count(F.lit(1)).alias("rows"))
        # Sorted rows let readers skip parts of a file.
        rows.sortWithinPartitions(self.sort_by).write.mode("append").parquet(f"{self.path}/{name}")
        return written.get["rows"]

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> None:
        """Put ``rows`` in place of all rows with their keys, and drop the rows of ``keys`` that have none."""
        number, folders = self.pointer.read()
        new = {"name": f"rows-{uuid.uuid4().hex}"}
        new["rows"] = self._write(rows.select(*self.columns, F.lit(False).alias("_gone")), new["name"])
        if keys is not None:
            left = keys.select(self.key).distinct().join(self._folder(new["name"]).select(self.key), self.key, "left_anti")
            gone = [F.col(f.name) if f.name == self.key else F.lit(f.name == "_gone" or None).cast(f.dataType).alias(f.name) for f in self.stored]
            new["rows"] += self._write(left.select(*gone), new["name"])
        folders = [*(folders or []), new]
        at, total = len(folders) - 1, new["rows"]
        while at and folders[at - 1]["rows"] <= total:
            at -= 1
            total += folders[at]["rows"]
        if at < len(folders) - 1:
            whole = self._merged(folders[at:])
            one = {"name": f"rows-{uuid.uuid4().hex}"}
            one["rows"] = self._write(whole if at else whole.where("not _gone"), one["name"])
            folders = [*folders[:at], one]
        self.pointer.publish(folders, number)


class CurrentRowsStore:
    """Current rows per ``key`` of a table whose row versions arrive in batches, in any order."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType, version_col: str = "updated_at"):
        self.spark = spark
        ensure_checkpoint_dir(spark)
        self.key = key
        self.version_col = version_col
        self.log = KeyedLog(spark, path, key, schema)

    def read(self) -> DataFrame:
        """The current rows."""
        return self.log.read()

    def apply(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Fold new row versions into the store.

        Returns the changed keys' new current rows and their previous current
        rows (both materialized). A version that is not newer than the stored
        one changes nothing, so replaying a batch is harmless.
        """
        changed, previous, save = self.prepare(batch)
        save()
        return changed, previous

    def prepare(self, batch: DataFrame) -> tuple[DataFrame, DataFrame, Callable[[], None]]:
        """What ``apply`` returns, and a function that saves the new state.

        A caller that derives other tables from the changes writes those first and
        saves last: if it breaks off in between, a replay finds the same changes.
        """
        c = F.col
        incoming = current_rows(batch.select(*self.log.columns), self.key, self.version_col).checkpoint(eager=True)
        old = self.read().join(incoming.select(self.key), self.key, "left_semi").select(*self.log.columns).checkpoint(eager=True)
        stored = old.select(c(self.key).alias("_k"), c(self.version_col).alias("_v"))
        no_newer = (c(self.key) == c("_k")) & (c(self.version_col) <= c("_v"))
        changed = incoming.join(stored, no_newer, "left_anti").checkpoint(eager=True)
        previous = old.join(changed.select(self.key), self.key, "left_semi").select(*self.log.columns)
        return changed, previous, lambda: self.log.replace(changed) if not changed.isEmpty() else None

    def stream(self, changes: DataFrame, checkpoint: str):
        """A streaming writer that folds each micro-batch of appended rows into the store."""

        def each(batch: DataFrame, batch_id: int):
            self.apply(batch)

        return changes.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
