"""Streaming monitors for feed health. Input rows may be out of order or duplicated."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart.functions.arithmetic import integer_divide
from feedmart.ingest import polling
from feedmart.ingest.feed_health import (
    compute_daily_health,
    classify_responses,
    merge_daily_health,
)
from feedmart.schemas import BOOLEAN, DATE, LONG, TIMESTAMP, schema_of
from feedmart.sources.blocks import BlockTable
from feedmart.sources.tables import Table
from feedmart.streaming.runner import StreamCheckpoint

DAILY_HEALTH = schema_of(
    fetch_day=DATE,
    responses=LONG,
    valid=LONG,
    failed=LONG,
    malformed=LONG,
    newest_comic_id=LONG,
)
WAITS = schema_of(
    run_id=LONG,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    idle_polls=LONG,
    timed_out=BOOLEAN,
)
LAGS = schema_of(
    poll_id=LONG,
    announced_id=LONG,
    polled_at=TIMESTAMP,
    response_id=LONG,
    lag_seconds=LONG,
)

# Block numbers wrap at this limit so that non-sequential response IDs, such as hashes, create few directories.
RESPONSE_BLOCKS = 256


@dataclass(frozen=True)
class FetchHealth:
    """Count valid, failed and malformed responses per day.

    The first classification of each response is stored, partitioned into blocks by response ID. Each micro-batch
    recomputes the counts for its affected blocks, and the report aggregates the counts across all blocks.
    """

    path: str
    progress: StreamCheckpoint

    @property
    def table(self) -> Table:
        return Table(self.progress.spark, self.path, DAILY_HEALTH)

    def start(self, responses: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of responses."""
        block_size = self.progress.ids_per_block
        block = F.pmod(
            integer_divide(F.col("response_id"), block_size), F.lit(RESPONSE_BLOCKS)
        )
        classified_df = (
            classify_responses(responses)
            .drop("requested_id")
            .withColumn("block_start", block * block_size)
        )
        return self.progress.start(classified_df, self._update)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_df = self.progress.table(
            "verdicts", batch_df.schema, "block_start"
        ).add_unseen(batch_df, "response_id")
        block_counts_df = compute_daily_health(affected_df, "block_start")
        counts_table = self.progress.table(
            "counts", block_counts_df.schema, "block_start"
        )
        counts_table.replace_blocks(block_counts_df)
        self.table.replace(merge_daily_health(counts_table.read()))


@dataclass(frozen=True)
class PollWaits:
    """Report each interval in which a run polled without finding a new comic.

    A late-arriving poll can merge two wait intervals, so waits are recomputed for the affected run ID blocks.
    """

    path: str
    progress: StreamCheckpoint

    @property
    def table(self) -> BlockTable:
        return BlockTable(
            self.progress.spark, self.path, WAITS, "run_id", self.progress.ids_per_block
        )

    def start(self, polls: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of polls."""
        return self.progress.start(polling.idle_polls(polls), self._update)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_df = self.progress.table(
            "idle_polls", batch_df.schema, "run_id"
        ).add_distinct(batch_df)
        self.table.replace_blocks(polling.waits(affected_df))


@dataclass(frozen=True)
class FetchLag:
    """Match each poll that detected a new comic to the fetch that retrieved it.

    Either side can arrive late, so matches are recomputed for the affected comic ID blocks. A
    stream-stream join would need a watermark to emit unmatched polls.
    """

    path: str
    progress: StreamCheckpoint

    @property
    def table(self) -> BlockTable:
        return BlockTable(
            self.progress.spark,
            self.path,
            LAGS,
            "announced_id",
            self.progress.ids_per_block,
        )

    def start(self, polls: DataFrame, responses: DataFrame) -> StreamingQuery:
        """Start or resume the job on the poll and response streams."""
        return self.progress.start(
            polling.build_poll_and_response_events(polls, responses), self._update
        )

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_df = self.progress.table(
            "events", batch_df.schema, "comic_id"
        ).add_distinct(batch_df)
        self.table.replace_blocks(polling.compute_fetch_lags(affected_df))
