"""Streaming ingestion of responses into the raw table. Each id's responses must arrive in chronological order."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart import schemas
from feedmart.concurrency import run_concurrently
from feedmart.ingest.documents import is_valid, parse_responses, to_raw_rows
from feedmart.ingest.feed import RESPONSE_ORDER, get_earliest_responses
from feedmart.ingest.position import get_max_loaded_id
from feedmart.operators.gaps import find_last_contiguous_id
from feedmart.operators.joins import distinct_keys, lookup_join, anti_join
from feedmart.operators.per_key import earliest_per_key
from feedmart.schemas import LONG, STRING, columns_of, schema_of
from feedmart.scratch import materialize
from feedmart.sources.blocks import BlockTable
from feedmart.sources.ledger import Ledger
from feedmart.sources.tables import AppendTable
from feedmart.streaming.runner import StreamCheckpoint

log = logging.getLogger(__name__)

_PENDING = schema_of(requested_id=LONG, response_id=LONG, **columns_of(schemas.RAW))
_PROCESSED = schema_of(
    requested_id=LONG,
    response_id=LONG,
    reason=STRING,
    **columns_of(schemas.RAW, "comic_id", "title", "published_date"),
)


@dataclass(frozen=True)
class OrderedIngest:
    """Append the first valid response for each new id exactly once, stopping at the first gap in the ids.

    Valid documents are buffered in a state table until all lower ids are loaded; blocks below the high-water
    mark are not read again. Ledger record n holds the high-water mark (last loaded id) at the start of batch n.
    """

    raw: AppendTable
    progress: StreamCheckpoint

    def start(self, responses_df: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of responses. The first start sets the initial high-water mark."""
        if not self._positions.has(0):
            self._positions.write(0, {"mark": get_max_loaded_id(self.raw.read())})
        new_df = responses_df.filter(
            F.col("requested_id") > self._positions.read(0)["mark"]
        )
        return self.progress.start(
            parse_responses(new_df).filter(is_valid()).select(*_PENDING.names),
            self._load,
        )

    def blocking_id(self) -> int:
        """Return the id blocking ingestion: the smallest new id that has no valid response yet."""
        return self._positions.read(self._positions.numbers()[-1])["mark"] + 1

    @property
    def _positions(self) -> Ledger:
        return self.progress.ledger("positions")

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._positions.has(batch_id + 1):
            return
        last_id = self._positions.read(batch_id)["mark"]
        pending_table = self.progress.table("waiting", _PENDING, "requested_id")
        available_df = (
            pending_table.read_run(last_id + 1, batch_df)
            .union(batch_df)
            .filter(F.col("requested_id") > last_id)
        )
        new_last_id = find_last_contiguous_id(
            distinct_keys(available_df, "requested_id"), "requested_id", after=last_id
        )
        is_blocked = F.col("requested_id") > new_last_id
        if new_last_id > last_id:
            self.raw.append(
                get_earliest_responses(available_df.filter(~is_blocked)),
                self.progress.load_name(batch_id),
            )
        # A replayed batch buffers its documents again, but only the earliest one per id is ever loaded.
        pending_table.append(get_earliest_responses(batch_df.filter(is_blocked)))
        self._positions.write(batch_id + 1, {"mark": new_last_id})
        log.info(
            "batch %d loaded %d comics; the load waits for id %d",
            batch_id,
            new_last_id - last_id,
            new_last_id + 1,
        )


@dataclass(frozen=True)
class ContinuousBackfill:
    """Backfill each id missing from the raw table on the first start, as soon as a valid response arrives.

    Every distinct invalid response for these ids is written to ``quarantine``, which has the ``REJECTS`` schema.
    """

    raw: AppendTable
    quarantine: AppendTable
    progress: StreamCheckpoint

    def start(self, responses_df: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of responses."""
        self._known.create(
            distinct_keys(self.raw.read(), "comic_id").toDF("requested_id")
        )
        return self.progress.start(
            responses_df.filter(F.col("requested_id") >= 1), self._load
        )

    def outcomes(self) -> DataFrame:
        """Return the loaded comic, if any, and the quarantine count for each backfill id that has a response."""
        detail_columns = ("response_id", "comic_id", "title", "published_date")
        return (
            self._handled.read()
            .groupBy("requested_id")
            .agg(
                F.bool_or(is_valid()).alias("loaded"),
                *(
                    F.max(F.when(is_valid(), F.col(name))).alias(name)
                    for name in detail_columns
                ),
                F.count("reason").alias("quarantined"),
            )
        )

    @property
    def _known(self) -> BlockTable:
        return self.progress.table(
            "known", schema_of(requested_id=LONG), "requested_id"
        )

    @property
    def _handled(self) -> BlockTable:
        return self.progress.table("handled", _PROCESSED, "requested_id")

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        blocks = self._handled.blocks_of(batch_df)
        backfill_df = anti_join(batch_df, self._known.read_blocks(blocks))
        unprocessed_df = materialize(
            _filter_unprocessed(
                parse_responses(backfill_df), self._handled.read_blocks(blocks)
            )
        )
        load_name = self.progress.load_name(batch_id)
        run_concurrently(
            self.progress.spark,
            lambda: self.raw.append(to_raw_rows(unprocessed_df), load_name),
            lambda: self.quarantine.append(
                unprocessed_df.filter(~is_valid()), load_name
            ),
        )
        # Update the state last, so a batch that fails before this point replays the same unprocessed responses.
        self._handled.append(unprocessed_df)


def _filter_unprocessed(parsed_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Keep each id's first valid response and its distinct invalid ones, excluding those already processed."""
    invalid_response_id = F.when(~is_valid(), F.col("response_id"))
    dedup_keys = ["requested_id", "slot"]
    deduped_df = earliest_per_key(
        parsed_df.withColumn("slot", invalid_response_id), dedup_keys, RESPONSE_ORDER
    )
    return lookup_join(
        deduped_df,
        processed_df.select("requested_id", invalid_response_id.alias("slot")),
        dedup_keys,
        "left_anti",
    )
