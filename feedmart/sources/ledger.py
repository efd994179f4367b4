"""A durable metadata log for tracking job progress."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedmart.sources import files


@dataclass(frozen=True)
class Ledger:
    """A directory of numbered, immutable JSON records, each written atomically."""

    spark: SparkSession
    folder: str

    def numbers(self) -> list[int]:
        """Return the record ids in ascending order."""
        return sorted(
            int(name.removesuffix(".json"))
            for name in files.list_visible_names(self.spark, self.folder)
        )

    def has(self, record_id: int) -> bool:
        return files.exists(self.spark, self._path(record_id))

    def read(self, record_id: int) -> dict:
        return json.loads(files.read_text(self.spark, self._path(record_id)))

    def write(self, record_id: int, record: dict) -> None:
        """Write a new record. Fail if ``record_id`` already exists."""
        files.write_text(self.spark, self._path(record_id), json.dumps(record))

    def _path(self, record_id: int) -> str:
        return files.join(self.folder, f"{record_id}.json")
