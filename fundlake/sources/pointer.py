"""Tables made of folders that readers see whole.

New data always goes to new folders. A numbered pointer file then names the folders that count,
and appears in one step. Whatever breaks off before leaves readers with the previous state.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from fundlake.sources import files


class Pointer:
    """The latest of the numbered files under ``<root>/_pointer``, each holding one JSON value."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/_pointer"

    def numbers(self) -> list[int]:
        return sorted(int(name.removesuffix(".json")) for name in files.list_files(self.spark, self.folder, ".json"))

    def read(self, number: int | None = None) -> tuple[int, Any]:
        """Number and value of the latest file, or of the given one; ``(0, None)`` before the first."""
        if number is None:
            number = max(self.numbers(), default=0)
        text = files.read_text(self.spark, f"{self.folder}/{number:012d}.json") if number else None
        return number, json.loads(text) if text else None

    def publish(self, value: Any, after: int) -> int:
        """Make ``value`` the latest, if number ``after`` still is; else somebody else has published since."""
        if not files.write_new(self.spark, f"{self.folder}/{after + 1:012d}.json", json.dumps(value)):
            raise RuntimeError(f"{self.folder} has changed since number {after} was read")
        return after + 1
