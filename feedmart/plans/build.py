"""Build the stored model from the raw table, with a full rebuild or an incremental merge."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmart import schemas
from feedmart.concurrency import run_concurrently
from feedmart.model import star
from feedmart.model.star import FETCH_ORDER, KEY, LETTER_RULES, ModelRules
from feedmart.operators.joins import lookup_join
from feedmart.plans.checks import CHECK_REPORT_SCHEMA, CheckReport, check_model
from feedmart.scratch import materialize
from feedmart.sources import files
from feedmart.sources.catalog import BucketedTable
from feedmart.sources.tables import Table, publish_view
from feedmart.sources.upserts import UNCHANGED, UpsertTable

STAGING_VIEW = "staged_comics"
DIM_TABLE = "dim_comic"
FACT_TABLE = "fact_comic_metrics"


@dataclass(frozen=True)
class StoredModel:
    """The dimension table, fact table and check report, stored under one folder.

    The dimension and fact tables default to plain Parquet. With ``database``, they are bucketed
    tables in that catalog database, so reports can join them without a shuffle. With
    ``ids_per_block``, they support upserts and a third table tracks each comic's latest fetch.
    ``merge`` requires the ``ids_per_block`` layout.
    """

    spark: SparkSession
    folder: str
    rules: ModelRules = LETTER_RULES
    ids_per_block: int | None = None
    database: str | None = None

    def __post_init__(self) -> None:
        if self.ids_per_block and self.database:
            raise ValueError(
                "a model is stored either in blocks of ids or in a database, not both"
            )

    @property
    def dim(self) -> Table | UpsertTable:
        return self._table(DIM_TABLE, schemas.DIMENSION)

    @property
    def fact(self) -> Table | UpsertTable:
        return self._table(FACT_TABLE, schemas.FACT)

    @property
    def check_report(self) -> Table:
        return Table(
            self.spark, files.join(self.folder, "check_report"), CHECK_REPORT_SCHEMA
        )

    def overview(self) -> DataFrame:
        """Join each comic's title and date to its measures, including the row with a null ID."""
        return lookup_join(self.dim.read(), self.fact.read(), [KEY], "inner").select(
            *schemas.COMIC_OVERVIEW.names
        )

    def refresh_staging(self, raw: DataFrame) -> DataFrame:
        """Register the staging view over the raw rows. The view is evaluated lazily."""
        return publish_view(star.staging(raw, self.rules), STAGING_VIEW)

    def refresh_dim(self, raw: DataFrame) -> DataFrame:
        """Register the staging view, overwrite the dimension from it, and return the written table."""
        jobs = [lambda: self.dim.replace(star.to_dimension(self.refresh_staging(raw)))]
        if self.ids_per_block:
            jobs.append(lambda: self._latest_fetch.replace(star.latest_fetches(raw)))
        return run_concurrently(self.spark, *jobs)[0]

    def refresh_fact(self) -> DataFrame:
        """Overwrite the fact table from two columns of the stored dimension, avoiding a raw table scan."""
        return self.fact.replace(star.fact(self.dim.read(), self.rules))

    def check(self) -> CheckReport:
        """Run the twelve quality checks on the stored tables and overwrite the check report."""
        return check_model(self.dim.read(), self.fact.read(), self.check_report.path)

    def build(self, raw: DataFrame) -> None:
        """Rebuild the staging view and the dimension and fact tables."""
        self.refresh_dim(raw)
        self.refresh_fact()

    def rebuild(self, raw: DataFrame) -> CheckReport:
        """Rebuild the model, then run the quality checks. Failed checks do not roll back the build."""
        self.build(raw)
        return self.check()

    def merge(self, new_fetches: DataFrame) -> DataFrame:
        """Upsert fetches and return the changed IDs. The result matches a rebuild, regardless of arrival order."""
        return self.merge_latest(materialize(star.latest_fetches(new_fetches)))

    def merge_latest(self, latest: DataFrame) -> DataFrame:
        """Like ``merge``, for fetches that are already materialized and deduplicated by comic.

        Each table detects its own changes, so a merge interrupted between tables is safe to retry.
        """
        dim_rows = star.to_dimension(
            star.clean_fetches(
                self._latest_fetch.upsert(latest, FETCH_ORDER), self.rules
            )
        )
        fact_rows = star.fact(dim_rows, self.rules)
        result, _ = run_concurrently(
            self.spark,
            lambda: self.dim.upsert(dim_rows),
            lambda: self.fact.upsert(fact_rows),
        )
        return result.filter(result["action"] != UNCHANGED).select(KEY, "action")

    def compact(self) -> None:
        """Compact the changes accumulated by merges into the base tables."""
        run_concurrently(
            self.spark, self._latest_fetch.compact, self.dim.compact, self.fact.compact
        )

    @property
    def _latest_fetch(self) -> UpsertTable:
        if self.ids_per_block is None:
            raise ValueError(
                "only a model that is stored in blocks of ids takes merges"
            )
        return self._table("latest_fetch", schemas.LATEST_FETCH)

    def _table(self, name: str, schema: StructType) -> Table | UpsertTable:
        path = files.join(self.folder, name)
        if self.database:
            return BucketedTable(
                self.spark, path, schema, f"{self.database}.{name}", KEY
            )
        if self.ids_per_block:
            return UpsertTable(self.spark, path, schema, KEY, self.ids_per_block)
        return Table(self.spark, path, schema)
