"""Tables registered in the Spark catalog.

The catalog does not need to be persistent. All table metadata is stored alongside the data files, and
missing or stale catalog entries are recreated.
"""

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmart.operators.copies import get_shuffle_partitions
from feedmart.sources import files
from feedmart.sources.tables import Table

_BUCKET_COUNT = "_buckets"


def quote_identifier(name: str) -> str:
    """Quote a multipart identifier such as ``database.table`` for SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(
    spark: SparkSession, name: str, path: str, schema: StructType, layout_ddl: str
) -> None:
    """Register or refresh ``database.table`` over the Parquet files at ``path``. ``layout_ddl`` is a SQL clause."""
    definition = f"USING parquet {layout_ddl} LOCATION {quote_literal(files.qualify_path(spark, path))}"
    if (
        not spark.catalog.tableExists(name)
        or spark.catalog.getTable(name).description != definition
    ):
        _create_database(spark, name, path)
        unregister(spark, name)
        spark.sql(
            f"CREATE TABLE {quote_identifier(name)} ({schema.toDDL()}) {definition} COMMENT {quote_literal(definition)}"
        )
    spark.catalog.refreshTable(name)


def unregister(spark: SparkSession, name: str) -> None:
    """Drop an external table from the catalog without deleting its files."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(
                f"{name} is a view or a table that the catalog owns, so it may not be replaced"
            )
        spark.sql(f"DROP TABLE {quote_identifier(name)}")


@dataclass(frozen=True)
class BucketedTable(Table):
    """A table stored at ``path``, registered in the catalog as ``name`` and bucketed by ``key``.

    Joins and aggregations on the bucket key avoid a shuffle. There is one bucket per shuffle
    partition, so rows already partitioned by the key are written without another shuffle.
    The key should be unique to avoid skew, because each bucket is read by a single task.
    """

    name: str
    key: str

    def read(self) -> DataFrame:
        layout_ddl = f"CLUSTERED BY ({self.key}) INTO {self._buckets} BUCKETS"
        register(
            self.spark,
            self.name,
            files.resolve_read_path(self.spark, self.path),
            self.schema,
            layout_ddl,
        )
        return self.spark.table(self.name)

    def write_to(self, df: DataFrame, new_path: str) -> None:
        num_buckets = get_shuffle_partitions(df)
        staging_table = f"{self.name}_{uuid.uuid4().hex}"
        _create_database(self.spark, self.name, self.path)
        writer = (
            df.select(*self.schema.names)
            .repartition(num_buckets, self.key)
            .write.bucketBy(num_buckets, self.key)
        )
        writer.saveAsTable(
            staging_table,
            format="parquet",
            path=files.qualify_path(self.spark, new_path),
        )
        unregister(self.spark, staging_table)
        files.write_text(
            self.spark, files.join(new_path, _BUCKET_COUNT), str(num_buckets)
        )
        if (
            files.exists(self.spark, files.join(self.path, _BUCKET_COUNT))
            and self._buckets != num_buckets
        ):
            # Clients must never read the new files with the old bucket count, even if this process crashes now.
            unregister(self.spark, self.name)

    @property
    def _buckets(self) -> int:
        return int(
            files.read_text(
                self.spark,
                files.join(
                    files.resolve_read_path(self.spark, self.path), _BUCKET_COUNT
                ),
            )
        )


def _create_database(spark: SparkSession, table_name: str, table_path: str) -> None:
    """Create the table's database if it does not exist, in a dedicated directory next to the table."""
    database = table_name.rpartition(".")[0]
    if not spark.catalog.databaseExists(database):
        location = files.qualify_path(
            spark, files.join(posixpath.dirname(table_path), "_database")
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {quote_literal(location)}"
        )
