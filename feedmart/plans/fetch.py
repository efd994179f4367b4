"""Fetch from the live feed and write its responses to landing tables for downstream loads."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.errors import JobFailure
from feedmart.functions.arithmetic import integer_divide
from feedmart.ingest.documents import with_announced_id
from feedmart.ingest.feed import LandedFeed, build_document_url
from feedmart.ingest.polling import MAX_ATTEMPTS, POLL_SECONDS
from feedmart.ingest.position import (
    find_missing_ids,
    get_max_loaded_id,
    find_pending_ids,
)
from feedmart.operators.joins import distinct_keys
from feedmart.plans.loads import LoadSummary, load_pending
from feedmart.scratch import create_local_df, get_shared_folder
from feedmart.sources import files, http
from feedmart.sources.tables import AppendTable, scan


@dataclass(frozen=True)
class LiveFeed:
    """A feed's URLs and the landing tables for its responses.

    Concurrent requests are capped at ``tasks`` times ``connections``, regardless of cluster size.
    A fetch writes batches of about ``ids_per_load`` responses and returns all responses for its run.
    Reusing the ``run_id`` of an interrupted fetch resumes it, skipping IDs that have already landed.
    """

    head_url: str
    url_template: str
    polls: AppendTable
    responses: AppendTable
    tasks: int = 8
    connections: int = 4
    ids_per_load: int = 100_000
    client: http.Client = http.Client()

    def fetch_absent(self, raw: DataFrame, run_id: str | None = None) -> DataFrame:
        """Poll for the latest ID, then fetch every ID up to it that is missing from the raw table."""
        return self.fetch(
            find_missing_ids(raw, self.poll(get_max_loaded_id(raw))), run_id
        )

    def fetch_pending(
        self,
        raw: DataFrame,
        attempts: int = 1,
        pause_seconds: float = POLL_SECONDS,
        run_id: str | None = None,
    ) -> DataFrame:
        """Poll for a new comic, then fetch every ID above the maximum loaded ID.

        Raises ``JobFailure`` if no new comic appears within ``attempts`` polls.
        """
        max_loaded_id = get_max_loaded_id(raw)
        head_id = self.poll(max_loaded_id, attempts, pause_seconds)
        if head_id <= max_loaded_id:
            raise JobFailure(
                f"the feed has no comic above {max_loaded_id} at attempt {attempts}, the last of this run"
            )
        return self.fetch(find_pending_ids(raw, head_id), run_id)

    def fetch_loaded(self, raw: DataFrame, run_id: str | None = None) -> DataFrame:
        """Refetch every loaded ID so that changes at the source can be detected."""
        return self.fetch(
            distinct_keys(raw.filter(F.col("comic_id") >= 1), "comic_id").toDF(
                "requested_id"
            ),
            run_id,
        )

    def poll_and_load(
        self,
        raw: AppendTable,
        attempts: int = MAX_ATTEMPTS,
        pause_seconds: float = POLL_SECONDS,
    ) -> LoadSummary:
        """Run the full polling task: ``fetch_pending``, then an all-or-nothing load of its responses."""
        responses = self.fetch_pending(raw.read(), attempts, pause_seconds)
        return load_pending(LandedFeed(responses, self.polls.read()), raw)

    def poll(
        self, known_id: int, attempts: int = 1, pause_seconds: float = POLL_SECONDS
    ) -> int:
        """Poll for the latest ID until it exceeds ``known_id`` or the attempts are exhausted.

        Every poll is recorded, including one that returns no ID and therefore raises ``JobFailure``.
        """
        run_id = _get_max_value(self.polls, "run_id") + 1
        last_poll_id = _get_max_value(self.polls, "poll_id")
        head_id = known_id
        for attempt in range(1, attempts + 1):
            if attempt > 1:
                sleep(pause_seconds)
            response = self.client.request(self.head_url)
            row = (
                last_poll_id + attempt,
                run_id,
                attempt,
                response.fetched_at,
                known_id,
                response.body,
                response.error,
            )
            poll_load = self.polls.append(
                create_local_df(self.polls.spark, [row], schemas.POLLS)
            )
            head_id = with_announced_id(poll_load.read()).first()["announced_id"]
            if head_id is None:
                raise JobFailure(
                    f"{self.head_url}: {response.error or 'the answer announces no id'}"
                )
            if head_id > known_id:
                break
        return head_id

    def fetch(self, ids: DataFrame, run_id: str | None = None) -> DataFrame:
        """Request each distinct, positive ``requested_id`` and store one response for it.

        A retried task repeats its requests, but only one attempt's output is committed.
        """
        run_prefix = f"fetch/{files.escape_file_name(run_id or uuid.uuid4().hex)}/"
        id_col = F.col("requested_id")
        with _materialize_sorted_ids(
            ids.join(self.responses.read_loads(run_prefix), "requested_id", "left_anti")
        ) as remaining:
            requests = remaining.withColumns(
                {
                    "response_id": id_col
                    + _get_max_value(self.responses, "response_id"),
                    "source_url": build_document_url(self.url_template, id_col),
                }
            )
            for first_id, last_id in _id_ranges(remaining, self.ids_per_load):
                batch = requests.filter(id_col.between(first_id, last_id))
                responses = http.request_all(
                    batch, self.tasks, self.connections, self.client, "requested_id"
                )
                self.responses.append(responses, f"{run_prefix}{first_id}-{last_id}")
        return self.responses.read_loads(run_prefix)


@contextmanager
def _materialize_sorted_ids(ids: DataFrame) -> Iterator[DataFrame]:
    """Materialize the IDs as sorted Parquet files, so range filters avoid a full scan."""
    spark = ids.sparkSession
    sorted_ids = ids.select("requested_id").orderBy("requested_id")
    with files.own_folder(spark, get_shared_folder(spark)) as folder:
        path = files.join(folder, "ids")
        sorted_ids.write.parquet(path)
        yield scan(spark, sorted_ids.schema, path)


def _id_ranges(ids: DataFrame, batch_size: int) -> Iterator[tuple[int, int]]:
    """Yield ascending, inclusive ranges covering the IDs, each with fewer than ``2 * batch_size`` of them."""
    id_col = F.col("requested_id")
    blocks = ids.groupBy(integer_divide(id_col, batch_size)).agg(
        F.min(id_col), F.max(id_col), F.count("*")
    )
    ids_in_batch = 0
    for _, block_min_id, last_id, count in sorted(blocks.collect()):
        if not ids_in_batch:
            first_id = block_min_id
        ids_in_batch += count
        if ids_in_batch >= batch_size:
            yield first_id, last_id
            ids_in_batch = 0
    if ids_in_batch:
        yield first_id, last_id


def _get_max_value(table: AppendTable, column: str) -> int:
    return table.read().agg(F.max(column)).first()[0] or 0
