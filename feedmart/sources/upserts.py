"""Merge-on-read tables with one row per id, whose upserts write only the changed rows.

The ``version=0`` directory holds the base snapshot from the last full write, and each upsert adds a delta
version. The current row for an id comes from its highest version. Every version is partitioned into blocks
of ids, so an upsert reads only the affected blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.joins import lookup_join, semi_join, anti_join
from feedmart.operators.per_key import latest_per_key
from feedmart.schemas import LONG, columns_of, schema_of
from feedmart.scratch import materialize
from feedmart.sources import files
from feedmart.sources.blocks import IDS_PER_BLOCK, BlockLayout, BlockTable
from feedmart.sources.tables import check_replaceable, scan

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def get_stored_block_size(spark: SparkSession, path: str) -> int | None:
    """Return the ``ids_per_block`` needed to open the table at ``path``, or None if it is not an ``UpsertTable``."""
    root = files.resolve_read_path(spark, path)
    version_dirs = [
        files.join(root, name)
        for name in files.list_visible_names(spark, root)
        if name.startswith("version=")
    ]
    columns = (
        name.partition("=")[0]
        for version_dir in version_dirs
        for name in files.list_visible_names(spark, version_dir)
    )
    return (
        next((int(column.rpartition("_")[2]) for column in columns), IDS_PER_BLOCK)
        if version_dirs
        else None
    )


@dataclass(frozen=True)
class UpsertTable(BlockLayout):
    """A versioned table with atomic writes and null-safe key matching.

    Deltas are compacted once the version count exceeds ``max_versions``, to bound read overhead in streaming jobs.
    """

    max_versions: int = 50

    def read(self, blocks: list[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``blocks``. The result is empty before the first write."""
        versions = self._versions()
        df = self._scan(versions[:1], blocks)
        if versions[1:]:
            delta_df = self._scan(versions[1:], blocks)
            df = anti_join(df, delta_df.select(self.key)).union(self._latest(delta_df))
        return df.select(*self.schema.names)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        check_replaceable(self.spark, self.path)
        with files.replacement_for(self.spark, self.path) as staging_path:
            self._version(0).write_to(df, files.join(staging_path, "version=0"))
        return self.read()

    def compact(self) -> None:
        """Compact all versions into one, so reads need no shuffle regardless of how many rows had changed."""
        if len(self._versions()) > 1:
            self.replace(self.read())

    def upsert(self, df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Upsert ``df``, which must have unique ids, and return its rows with an ``action`` column.

        Stale rows, which sort before the stored row on ``order_by`` (nulls first), are dropped. Repeating
        an upsert writes nothing. ``df`` is evaluated more than once, and its extra columns are passed through.
        """
        files.finalize_swap(self.spark, self.path)
        if len(versions := self._versions()) > self.max_versions:
            self._fold(versions)
            versions = self._versions()
        result_df = (
            self._compared(df, versions, order_by)
            if versions
            else df.withColumn("action", F.lit(INSERTED))
        )
        changed_df = result_df.filter(F.col("action") != UNCHANGED)
        if not changed_df.isEmpty():
            self._version(max(versions, default=-1) + 1).create(changed_df)
        return result_df

    def _fold(self, versions: list[int]) -> None:
        """Merge the deltas into one version, or run a full compaction once they reach the base's row count."""
        delta_df = self._scan(versions[1:], None)
        if delta_df.count() >= self._scan(versions[:1], None).count():
            self.compact()
            return
        self._version(versions[-1] + 1).create(self._latest(delta_df))
        for version in versions[1:]:
            files.archive_folder(self.spark, self._version(version).path)

    def _compared(
        self, df: DataFrame, versions: list[int], order_by: Sequence[str]
    ) -> DataFrame:
        row_struct = F.struct(*self.schema.names)
        stored = F.col("stored")
        existing_df = semi_join(
            self._scan(versions, self.blocks_of(df)), df.select(self.key)
        )
        joined_df = lookup_join(
            df,
            self._latest(existing_df).select(self.key, row_struct.alias("stored")),
            [self.key],
        )
        if order_by:
            joined_df = joined_df.filter(
                F.struct(*order_by)
                >= F.struct(*(stored[name].alias(name) for name in order_by))
            )
        action = (
            F.when(stored.isNull(), INSERTED)
            .when(row_struct == stored, UNCHANGED)
            .otherwise(UPDATED)
        )
        return materialize(joined_df.withColumn("action", action).drop("stored"))

    def _latest(self, versioned_df: DataFrame) -> DataFrame:
        return latest_per_key(versioned_df, [self.key], ["version"])

    def _versions(self) -> list[int]:
        return sorted(
            self._values(files.resolve_read_path(self.spark, self.path), "version")
        )

    def _version(self, version: int) -> BlockTable:
        path = files.join(self.path, f"version={version}")
        return BlockTable(self.spark, path, self.schema, self.key, self.ids_per_block)

    def _scan(self, versions: list[int], blocks: list[int] | None) -> DataFrame:
        """Read the given versions and blocks with a ``version`` column, without listing other blocks' files."""
        root = files.resolve_read_path(self.spark, self.path)
        partition_paths = []
        for version_dir in (
            files.join(root, f"version={version}") for version in versions
        ):
            existing_blocks = self._values(version_dir, self.block_column)
            selected_blocks = (
                existing_blocks
                if blocks is None
                else existing_blocks.intersection(blocks)
            )
            partition_paths += [
                files.join(version_dir, f"{self.block_column}={block}")
                for block in selected_blocks
            ]
        schema = schema_of(
            **columns_of(self.schema), version=LONG, **{self.block_column: LONG}
        )
        if not partition_paths:
            return scan(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*partition_paths)
        )

    def _values(self, directory: str, column: str) -> set[int]:
        """Return the partition values of ``column`` found in ``directory``."""
        partitions = [
            name.partition("=")
            for name in files.list_visible_names(self.spark, directory)
        ]
        if any(name != column for name, _, _ in partitions):
            raise ValueError(
                f"{self.path} is not stored in versions and blocks of {self.ids_per_block} ids"
            )
        return {int(value) for _, _, value in partitions}
