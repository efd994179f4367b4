"""Tables that are range-partitioned into blocks of consecutive ids.

Ids are sequential, so new rows fall into a few blocks, and a writer only reads and appends to those.
The tables can be read by any Parquet reader.
"""

from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.functions.arithmetic import integer_divide
from feedmart.operators.joins import lookup_join, union_all
from feedmart.operators.per_key import earliest_per_key
from feedmart.schemas import LONG, columns_of, schema_of
from feedmart.sources import files
from feedmart.sources.tables import PartitionedTable

# For tables with more than a few billion ids, use a larger block size so that block numbers do not wrap around.
IDS_PER_BLOCK = 100_000

# Block numbers wrap around at this value, which bounds the partition count and the size of any block list.
MAX_BLOCKS = 65_536


@dataclass(frozen=True)
class BlockLayout:
    """Range partitioning scheme on the integer column ``key``. Null ids are assigned to block 0."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    ids_per_block: int = IDS_PER_BLOCK

    @property
    def block_column(self) -> str:
        """The partition column name, which includes the block size so that layout mismatches are detected."""
        return f"block_of_{self.ids_per_block}"

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add the partition column containing each row's block number."""
        block_number = integer_divide(
            F.coalesce(self.key, F.lit(0)), self.ids_per_block
        )
        return df.withColumn(self.block_column, F.pmod(block_number, F.lit(MAX_BLOCKS)))

    def blocks_of(self, df: DataFrame) -> list[int]:
        """Collect the distinct block numbers of the ids in ``df`` (at most ``MAX_BLOCKS``)."""
        return [
            row[0]
            for row in self.with_block(df)
            .select(self.block_column)
            .distinct()
            .collect()
        ]


@dataclass(frozen=True)
class BlockTable(BlockLayout):
    """An append-oriented table for state that is merged per block.

    A block is compacted only once it has more than ``max_files`` files, which bounds small-file read overhead.
    """

    max_files: int = 50

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        return self._stored.read_or_empty().drop(self.block_column)

    def recover(self) -> None:
        """Validate the partition layout and complete any interrupted rewrite. The writer calls this before reading."""
        for name in files.list_visible_names(self.spark, self.path):
            if not name.startswith(f"{self.block_column}="):
                raise ValueError(
                    f"{self.path} is not stored in blocks of {self.ids_per_block} ids"
                )
        self._stored.recover()

    def read_blocks(self, blocks: list[int]) -> DataFrame:
        """Run recovery and read the given blocks. Intended for the table's writer."""
        self.recover()
        return self._stored.read_partitions(blocks).drop(self.block_column)

    def read_run(self, first_id: int, incoming: DataFrame) -> DataFrame:
        """Read the stored blocks that a contiguous id sequence starting at ``first_id`` could span.

        The sequence may include both stored and ``incoming`` rows, but stops at the first block with neither.
        """
        self.recover()
        populated_blocks = {
            int(name.partition("=")[2])
            for name in files.list_visible_names(self.spark, self.path)
        }
        populated_blocks.update(self.blocks_of(incoming))
        first_block = abs(first_id) // self.ids_per_block * (-1 if first_id < 0 else 1)
        candidate_blocks = (
            block % MAX_BLOCKS for block in range(first_block, first_block + MAX_BLOCKS)
        )
        return self.read_blocks(
            list(takewhile(populated_blocks.__contains__, candidate_blocks))
        )

    def replace_blocks(self, df: DataFrame) -> None:
        """Overwrite the blocks present in ``df``, which must not be derived from this table."""
        self._stored.replace_partitions(self.with_block(df))

    def create(self, df: DataFrame) -> None:
        """Create the table atomically if it does not exist."""
        if not self._stored.exists():
            with files.draft_for(self.spark, self.path) as staging_path:
                self.write_to(df, staging_path)
                files.rename(self.spark, staging_path, self.path)

    def write_to(self, df: DataFrame, new_path: str) -> None:
        """Write ``df`` with this table's partition layout to a path that does not exist yet."""
        self._stored.write_to(self.with_block(df), new_path)

    def append(self, df: DataFrame) -> None:
        """Append rows to their blocks as new files. A crash can leave a partial write. ``df`` is read twice."""
        self.recover()
        self._append(df, self.blocks_of(df))

    def add_distinct(self, incoming: DataFrame) -> DataFrame:
        """Append the distinct rows not already in the table, and return all rows of the affected blocks.

        Idempotent, so it is safe to retry after a crash. ``incoming`` is read more than once.
        """
        incoming = incoming.select(*self.schema.names)
        blocks = self.blocks_of(incoming)
        self._append(
            lookup_join(
                incoming.distinct(),
                self.read_blocks(blocks),
                self.schema.names,
                "left_anti",
            ),
            blocks,
        )
        return self.read_blocks(blocks)

    def add_unseen(self, incoming: DataFrame, dedup_key: str) -> DataFrame:
        """Append one row per ``dedup_key`` value not already in the affected blocks, and return all their rows.

        Null keys are treated as equal. Safe to retry after a crash. ``incoming`` is read twice.
        """
        blocks = self.blocks_of(incoming)
        existing_keys = self.read_blocks(blocks).select(
            dedup_key, F.lit(False).alias("_new")
        )
        combined = union_all([incoming.withColumn("_new", F.lit(True)), existing_keys])
        self._append(
            earliest_per_key(combined, [dedup_key], ["_new"]).filter("_new"), blocks
        )
        return self.read_blocks(blocks)

    def _append(self, df: DataFrame, blocks: list[int]) -> None:
        if not blocks:
            return
        self._stored.append(self.with_block(df))
        if blocks_to_compact := [
            block
            for block in blocks
            if self._stored.count_files(block) > self.max_files
        ]:
            self._stored.rewrite_partitions(
                self._stored.read_partitions(blocks_to_compact), blocks_to_compact
            )

    @property
    def _stored(self) -> PartitionedTable:
        schema = schema_of(**columns_of(self.schema), **{self.block_column: LONG})
        return PartitionedTable(self.spark, self.path, schema, self.block_column)
