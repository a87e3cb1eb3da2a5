"""The current version of a stored dataset, named by one small file.

Data folders are written first, each under a new name.  Publishing writes one
numbered file that says which folders count from now on, so readers see either
all of a change or none of it, and a run that stops before leaves nothing
behind that anyone reads.  No folder is renamed, which object stores would
carry out as a copy.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from quarry.sources.tables import list_files, read_text_file, write_text_file


class Versions:
    """Numbered states of the dataset under ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/_versions"

    def _latest(self) -> int:
        names = [n for n in list_files(self.spark, self.folder) if n.endswith(".json")]
        return max((int(n.removesuffix(".json")) for n in names), default=0)

    def current(self) -> dict:
        """The published state, empty before the first."""
        number = self._latest()
        return json.loads(read_text_file(self.spark, f"{self.folder}/{number:08d}.json")) if number else {}

    def publish(self, state: dict) -> None:
        """Make ``state`` the current one; fails if another writer was faster."""
        write_text_file(self.spark, f"{self.folder}/{self._latest() + 1:08d}.json", json.dumps(state, sort_keys=True))
