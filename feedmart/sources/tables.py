"""Parquet tables with explicit schemas. Each table assumes a single writer at a time."""

import logging
import re
import threading
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.scratch import create_local_df
from feedmart.sources import files

log = logging.getLogger(__name__)

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Entries allowed in a replaceable table: Spark data files or partition directories of an integer column.
_REPLACEABLE = re.compile(
    rf"part-.*\.parquet|(?!load=)\w+=(-?[0-9]+|{_NULL_PARTITION})"
)

# Ensures that concurrent jobs sharing a session each get back the view they registered.
_VIEW_LOCK = threading.Lock()


def scan(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Recursively read the Parquet files under ``paths``. Fail if a path does not exist."""
    if not paths:
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view and return it as a DataFrame."""
    with _VIEW_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Create or replace the table at ``path`` with the data and schema of ``df``, and read it back."""
    return Table(df.sparkSession, path, df.schema).replace(df)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` has unexpected entries, so a mistyped path cannot overwrite a raw table or other files."""
    for name in files.list_visible_names(spark, path):
        if not _REPLACEABLE.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name}, so it is not a table that may be replaced"
            )


@dataclass(frozen=True)
class Table:
    """A table with atomic full overwrites. After a failure, it contains either all old rows or all new rows."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        return files.exists(self.spark, files.resolve_read_path(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the current rows. Fail if the table does not exist."""
        location = files.resolve_read_path(self.spark, self.path)
        return (
            self.spark.read.schema(self.schema)
            .parquet(location)
            .select(*self.schema.names)
        )

    def read_or_empty(self) -> DataFrame:
        return self.read() if self.exists() else scan(self.spark, self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        check_replaceable(self.spark, self.path)
        with files.replacement_for(self.spark, self.path) as staging_path:
            self.write_to(df, staging_path)
        return self.read()

    def write_to(self, df: DataFrame, new_path: str) -> None:
        """Write ``df`` in this table's layout to a path that does not exist yet."""
        df.select(*self.schema.names).write.parquet(new_path)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table with one directory per load.

    Each load is written to a staging path and committed with an atomic rename.
    Named loads are idempotent: a second load with the same name is skipped.

    ``base`` is the path of another table that provides the initial rows. It is read in place
    and never modified, so a job can be tested against a large table without copying it.
    """

    spark: SparkSession
    path: str
    schema: StructType
    base: str | None = None

    def read(self) -> DataFrame:
        """Read a snapshot of all committed loads. Later loads are not visible in the returned DataFrame."""
        paths = [self.base] if self.base else []
        if files.exists(self.spark, self.path):
            paths.append(self.path)
        return scan(self.spark, self.schema, *paths)

    def create(self) -> None:
        """Write a schema-only load so that other tools can open the empty table."""
        scan(self.spark, self.schema).write.mode("ignore").parquet(
            self._load_path("schema")
        )

    def has_load(self, name: str) -> bool:
        return files.exists(self.spark, self._load_path(name))

    def read_load(self, name: str) -> DataFrame:
        """Read the named load, or return an empty DataFrame if it does not exist."""
        paths = [self._load_path(name)] if self.has_load(name) else []
        return scan(self.spark, self.schema, *paths)

    def read_loads(self, prefix: str) -> DataFrame:
        """Read all loads whose names start with ``prefix``."""
        paths = (
            files.join(self.path, name)
            for name in files.list_visible_names(self.spark, self.path)
        )
        return scan(
            self.spark,
            self.schema,
            *(path for path in paths if path.startswith(self._load_path(prefix))),
        )

    def append(self, df: DataFrame, name: str | None = None) -> "Load":
        """Atomically append ``df`` as a new load. No load is committed if it is empty."""
        name = name or uuid.uuid4().hex
        if self.has_load(name):
            return Load(self, name, self.read_load(name).count())
        observation = Observation()
        observed_df = (
            df.select(*self.schema.names)
            .to(self.schema)
            .observe(observation, F.count("*").alias("rows"))
        )
        with files.draft_for(self.spark, self._load_path(name)) as staging_path:
            observed_df.write.parquet(staging_path)
            row_count = observation.get["rows"]
            if row_count:
                files.rename(self.spark, staging_path, self._load_path(name))
        log.info("appended %d rows to %s", row_count, self.path)
        return Load(self, name, row_count)

    def _load_path(self, name: str) -> str:
        return files.join(self.path, f"load={files.escape_file_name(name)}")


@dataclass(frozen=True)
class Load:
    """The result of a single append to a table."""

    table: AppendTable
    name: str
    row_count: int

    def read(self) -> DataFrame:
        return self.table.read_load(self.name)


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by an integer column, with support for partition-level overwrites."""

    partition_by: str

    def folders_of(self, values: Iterable[int | None]) -> list[str]:
        """Return the existing directories for the given partition values."""
        dir_names = {self._folder_name(value) for value in values}
        return [
            files.join(self.path, name)
            for name in files.list_visible_names(self.spark, self.path)
            if name in dir_names
        ]

    def read_partitions(self, values: Iterable[int | None]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        partition_paths = self.folders_of(values)
        if not partition_paths:
            return scan(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def write_to(self, df: DataFrame, new_path: str) -> None:
        self._clustered(df).write.partitionBy(self.partition_by).parquet(new_path)

    def count_files(self, value: int | None) -> int:
        """Return the number of data files in a partition."""
        return len(
            files.list_visible_names(
                self.spark, files.join(self.path, self._folder_name(value))
            )
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` by staging its files and moving them into their partitions one at a time.

        Spark's append mode would also commit uncommitted files that a killed job left in the table.
        """
        with files.draft_for(self.spark, self.path) as staging_path:
            self.write_to(df, staging_path)
            for partition in files.list_visible_names(self.spark, staging_path):
                for name in files.list_visible_names(
                    self.spark, files.join(staging_path, partition)
                ):
                    files.rename(
                        self.spark,
                        files.join(staging_path, partition, name),
                        files.join(self.path, partition, name),
                    )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which must not be derived from this table."""
        self._writer(self._clustered(df), "dynamic").parquet(self.path)

    def rewrite_partitions(self, df: DataFrame, values: Iterable[int | None]) -> None:
        """Overwrite the given partitions with ``df``, which may be derived from this table.

        Spark swaps partitions one at a time, so a crash midway could lose data. The new rows are
        therefore staged first. Call ``recover`` before reading the partitions to be rewritten.
        """
        self._writer(self._clustered(df), "static").parquet(self._saved_rows)
        files.write_text(
            self.spark,
            self._marker("_PENDING"),
            "\n".join(map(self._folder_name, values)),
        )
        self.recover()

    def recover(self) -> None:
        """Complete a pending rewrite whose rows are staged but may not be fully applied."""
        files.finalize_swap(self.spark, self.path)
        pending_marker = self._marker("_PENDING")
        if not files.exists(self.spark, pending_marker):
            return
        self._writer(
            Table(self.spark, self._saved_rows, self.schema).read(), "dynamic"
        ).parquet(self.path)
        # Dynamic partition overwrite skips partitions that receive no rows, so truncate those explicitly.
        target_partitions = set(files.read_text(self.spark, pending_marker).split())
        for empty_partition in target_partitions.difference(
            files.list_visible_names(self.spark, self._saved_rows)
        ):
            replace_table(
                scan(self.spark, self.schema).drop(self.partition_by),
                files.join(self.path, empty_partition),
            )
        files.rename(self.spark, pending_marker, self._marker("_APPLIED"))

    @property
    def _saved_rows(self) -> str:
        return files.join(self.path, "_rewrite", "rows")

    def _marker(self, name: str) -> str:
        return files.join(self._saved_rows, name)

    def _folder_name(self, value: int | None) -> str:
        return f"{self.partition_by}={_NULL_PARTITION if value is None else value}"

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. Unlike ``repartition``, the hint splits skewed partitions."""
        return df.select(*self.schema.names).hint("rebalance", self.partition_by)

    def _writer(self, df: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        return writer.partitionBy(self.partition_by)
