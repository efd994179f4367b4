"""Access to a dataset folder that stores each feed table as ``<name>.parquet``."""

import datetime
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.ingest.feed import LandedFeed
from feedmart.plans.build import StoredModel
from feedmart.scratch import new_scratch_path
from feedmart.sources import files
from feedmart.sources.tables import AppendTable, scan

TABLES = {
    "raw_comics": schemas.RAW,
    "feed_responses": schemas.RESPONSES,
    "head_polls": schemas.POLLS,
    "load_rows": schemas.UNTYPED_ROWS,
    "stored_dim": schemas.DIMENSION,
    "stored_fact": schemas.FACT,
}

# Feed URLs for the latest document, a comic's document and a comic's page.
HEAD_URL = "https://feed.example/doc.json"
DOCUMENT_URL = "https://feed.example/{id}/doc.json"
PAGE_URL = "https://feed.example/{id}/"


@dataclass(frozen=True)
class Dataset:
    """Reads the tables with their declared schemas and provides scratch paths for job output."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return scan(self.spark, TABLES[name], self._path(name))

    @property
    def raw(self) -> DataFrame:
        return self.read("raw_comics")

    def raw_split_at(self, cutoff: datetime.datetime) -> tuple[DataFrame, DataFrame]:
        """Split the raw rows into those with ``fetched_at`` null or before ``cutoff``, and the rest."""
        is_new = F.col("fetched_at") >= cutoff
        return self.raw.filter(~is_new | F.col("fetched_at").isNull()), self.raw.filter(
            is_new
        )

    @property
    def responses(self) -> DataFrame:
        return self.read("feed_responses")

    @property
    def polls(self) -> DataFrame:
        return self.read("head_polls")

    @property
    def untyped_rows(self) -> DataFrame:
        return self.read("load_rows")

    @property
    def dim(self) -> DataFrame:
        return self.read("stored_dim")

    @property
    def fact(self) -> DataFrame:
        return self.read("stored_fact")

    @property
    def star(self) -> tuple[DataFrame, DataFrame]:
        """The stored dimension and fact tables."""
        return self.dim, self.fact

    @cached_property
    def feed(self) -> LandedFeed:
        return LandedFeed(self.responses, self.polls)

    def output(self, name: str) -> str:
        """Return the scratch path for the named job output."""
        return files.join(self._output_folder, name)

    def working_raw(self, empty: bool = False) -> AppendTable:
        """Return a writable raw table, seeded with the dataset's raw rows unless ``empty`` is set."""
        base_path = None if empty else self._path("raw_comics")
        return AppendTable(self.spark, self.output("raw"), schemas.RAW, base_path)

    def working_model(self, ids_per_block: int | None = None) -> StoredModel:
        """Return a handle to a model in the scratch folder, without building it."""
        return StoredModel(
            self.spark, self.output("model"), ids_per_block=ids_per_block
        )

    @cached_property
    def _output_folder(self) -> str:
        return new_scratch_path(self.spark, "query")

    def _path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")
