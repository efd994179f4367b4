"""Register the model as named views and catalog tables for SQL queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.functions.fingerprint import register_fingerprint
from feedmart.model.star import LETTER_RULES, ModelRules, staging_view_sql
from feedmart.plans.build import DIM_TABLE, FACT_TABLE, STAGING_VIEW, StoredModel
from feedmart.sources import catalog, files
from feedmart.sources.ledger import Ledger
from feedmart.sources.tables import AppendTable, Load, publish_view, scan

RAW_TABLE = "raw_comics"


def register_sql_objects(model: StoredModel, raw: DataFrame | None = None) -> None:
    """Publish ``dim_comic``, ``fact_comic_metrics`` and the function ``farm_fingerprint``.

    With the raw rows, ``raw_comics`` and the staging view are published too.
    """
    publish_view(model.dim.read(), DIM_TABLE)
    publish_view(model.fact.read(), FACT_TABLE)
    register_fingerprint(model.spark, "farm_fingerprint")
    if raw is not None:
        model.refresh_staging(publish_view(raw, RAW_TABLE))


@dataclass(frozen=True)
class CatalogModel:
    """The raw, dimension and fact tables and the staging view, registered in a catalog database.

    Their definitions are persisted in the model's folder, so they outlive an in-memory catalog.
    The view is not materialized and reflects every load; the dimension and fact reflect their last build.
    """

    spark: SparkSession
    folder: str
    database: str

    def publish(self, raw_path: str, rules: ModelRules = LETTER_RULES) -> None:
        """Register an existing raw table, define the staging view on it, and build the dimension and fact."""
        self._tables(rules).build(scan(self.spark, schemas.RAW, raw_path))
        definition = {
            "raw": files.qualify_path(self.spark, raw_path),
            "staging": staging_view_sql("{raw}", rules),
        }
        self._definitions.write(len(self._definitions.numbers()), definition)
        self.open()

    def open(self) -> None:
        """Register all four objects in this session's catalog, over the currently stored data."""
        for table in (self._tables().dim, self._tables().fact):
            table.read()
        raw_name = self.name_of(RAW_TABLE)
        view_name = catalog.quote_identifier(self.name_of(STAGING_VIEW))
        catalog.register(
            self.spark,
            raw_name,
            self._definition["raw"],
            schemas.RAW,
            "OPTIONS (recursiveFileLookup true)",
        )
        query = self._definition["staging"].format(
            raw=catalog.quote_identifier(raw_name)
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def name_of(self, object_name: str) -> str:
        return f"{self.database}.{object_name}"

    def append(self, df: DataFrame) -> Load:
        """Atomically append a load to the registered raw table. The model must be open."""
        load = AppendTable(self.spark, self._definition["raw"], schemas.RAW).append(df)
        self.spark.catalog.refreshTable(self.name_of(RAW_TABLE))
        return load

    def close(self) -> None:
        """Unregister all four objects from the catalog, leaving their files intact. ``open`` restores them."""
        self.spark.sql(
            f"DROP VIEW IF EXISTS {catalog.quote_identifier(self.name_of(STAGING_VIEW))}"
        )
        for table in (RAW_TABLE, DIM_TABLE, FACT_TABLE):
            catalog.unregister(self.spark, self.name_of(table))

    @property
    def is_published(self) -> bool:
        return self._definitions.has(0)

    @property
    def _definitions(self) -> Ledger:
        return Ledger(self.spark, files.join(self.folder, "definitions"))

    @property
    def _definition(self) -> dict[str, str]:
        return self._definitions.read(max(self._definitions.numbers(), default=0))

    def _tables(self, rules: ModelRules = LETTER_RULES) -> StoredModel:
        return StoredModel(self.spark, self.folder, rules, database=self.database)
