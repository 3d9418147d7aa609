"""Builds of many tables that readers see as one release, never as a mixture of two."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from fundlake.plans.models import MODEL_LAYERS, FundModels
from fundlake.sources.pointer import Pointer


class Releases:
    """Releases under ``root``, one folder each, behind one pointer.

    A build writes to a new folder and is published when it is complete. If it breaks off, readers
    keep the release before. Nothing is overwritten: going back moves the pointer, and the folder
    of a replaced release stays for readers that still use it. ``to_clean`` names those that have
    been out of use for some days; deleting them is left to whoever runs the warehouse.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pointer = Pointer(spark, root)

    def _state(self) -> tuple[int, dict]:
        number, state = self.pointer.read()
        return number, state or {"current": None, "releases": {}, "replaced": []}

    def new_folder(self, name: str) -> str:
        return f"{self.root}/releases/{name}-{uuid.uuid4().hex[:12]}"

    def publish(self, name: str, folder: str) -> None:
        """Make the complete build in ``folder`` the current release; it replaces one of the same name."""
        number, state = self._state()
        if name in state["releases"]:
            state["replaced"].append({"folder": state["releases"][name], "at": time.time()})
        state["releases"][name] = folder
        state["current"] = name
        self.pointer.publish(state, number)

    def use(self, name: str) -> None:
        """Return readers to a release that was published earlier."""
        number, state = self._state()
        if name not in state["releases"]:
            raise ValueError(f"no release {name}; there are {', '.join(state['releases'])}")
        state["current"] = name
        self.pointer.publish(state, number)

    def names(self) -> tuple[list[str], str | None]:
        """All releases, and the current one."""
        state = self._state()[1]
        return list(state["releases"]), state["current"]

    def path(self, table: str, name: str | None = None) -> str:
        """Where a table lies, as ``<schema>/<table>``, in the current or a named release."""
        state = self._state()[1]
        return f"{state['releases'][name or state['current']]}/{table}"

    def read(self, table: str, name: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self.path(table, name))

    def to_clean(self, days: float = 3) -> list[str]:
        """Folders of releases that were replaced more than ``days`` ago."""
        return [r["folder"] for r in self._state()[1]["replaced"] if r["at"] < time.time() - days * 86_400]


# These large tables are read by one fact each and are no part of a published release.
READ_ONCE = ("int_transaction_enriched", "int_account_daily_balances")


def write_models(
    models: FundModels, folder: str, schemas: tuple[str, ...] = tuple(MODEL_LAYERS), in_place: tuple[str, ...] = ()
):
    """Write the models of some schemas in dependency order; yields schema, model, rows and seconds of each.

    Later models read the written tables, so a model that many share is computed once.
    Models named ``in_place`` are not written, but computed within those that read them.
    """
    for schema in schemas:
        for name in MODEL_LAYERS[schema]:
            if name in in_place:
                continue
            began = time.time()
            getattr(models, name).write.parquet(f"{folder}/{schema}/{name}")
            written = models.spark.read.parquet(f"{folder}/{schema}/{name}")
            models.__dict__[name] = written  # the slot of the cached property
            yield schema, name, written.count(), time.time() - began


def publish_day(spark: SparkSession, source_dir: str, releases: Releases, day: str) -> None:
    """Build the star schema and reports from what had arrived by the end of ``day``, and publish them."""
    models = FundModels(spark, source_dir, day, f"{day} 02:00:00", arrived_by=day)
    folder = releases.new_folder(day)
    for _ in write_models(models, folder, ("intermediate", "analytics"), READ_ONCE):
        pass
    releases.publish(day, folder)
