"""Shared utilities for streaming jobs: file source, checkpointing and query startup."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedmart.scratch import is_local
from feedmart.sources import files
from feedmart.sources.blocks import IDS_PER_BLOCK, BlockTable
from feedmart.sources.ledger import Ledger
from feedmart.sources.tables import scan

# State grows with the number of IDs, so store it off-heap in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from a directory, optionally limiting the micro-batch size."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # Spark would otherwise skip newly arrived files whose modification time is more than a week old.
    reader = reader.option("maxFileAge", "36500d")
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamCheckpoint:
    """A streaming job's trigger settings and the directory holding all state needed to resume it.

    With an ``interval``, such as ``"30 minutes"``, the job runs until it is stopped. Without one
    it processes all available data and terminates, which suits scheduled runs.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    ids_per_block: int = IDS_PER_BLOCK

    def table(self, name: str, schema: StructType, key: str) -> BlockTable:
        """Return a state table for this job, partitioned into blocks by ``key``."""
        return BlockTable(
            self.spark, files.join(self.folder, name), schema, key, self.ids_per_block
        )

    def ledger(self, name: str) -> Ledger:
        """Return a ledger for this job's small metadata records."""
        return Ledger(self.spark, files.join(self.folder, name))

    def load_name(self, batch_id: int) -> str:
        """Return a load name for this batch's append that is unique across streams."""
        return f"stream-{self._stream_id}-{batch_id}"

    def start(
        self,
        stream_df: DataFrame,
        on_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
        reduce: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Start or resume the streaming query.

        Each micro-batch is transformed by ``reduce``, materialized and passed to ``on_batch``. The callback can read
        it repeatedly and with adaptive query execution, which Spark disables in a stateful stream's session.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with files.draft_for(self.spark, files.join(self.folder, "batch")) as path:
                reduced_df = reduce(batch_df)
                reduced_df.write.parquet(path)
                on_batch(scan(self.spark, reduced_df.schema, path), batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", files.join(self.folder, "checkpoint"))
            .trigger(**trigger)
        )
        with _state_defaults(self.spark):
            return writer.start()

    @cached_property
    def _stream_id(self) -> str:
        identity_ledger = self.ledger("identity")
        if not identity_ledger.has(0):
            identity_ledger.write(0, {"stream_id": uuid.uuid4().hex})
        return identity_ledger.read(0)["stream_id"]


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query retains the config it started with."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
