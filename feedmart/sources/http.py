"""HTTP client for the live feed. Request failures are returned as results rather than raised."""

import datetime
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from time import sleep
from typing import Any, NamedTuple
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from feedmart.schemas import RESPONSES, columns_of, schema_of

# Limits how many response bodies a task holds in memory at a time.
_REQUESTS_PER_BATCH = 1_000

# HTTP status codes indicating that a retry may succeed.
_TRANSIENT_STATUSES = (408, 425, 429, 500, 502, 503, 504)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FetchResult(NamedTuple):
    """The result of a single request. ``error`` is None on success."""

    fetched_at: datetime.datetime
    http_status: int | None
    body: str | None
    error: str | None


@dataclass(frozen=True)
class Client:
    """An HTTP client that retries transient failures with exponential backoff.

    ``opener`` overrides ``urlopen`` for feeds that require a proxy or credentials.
    """

    timeout_seconds: float = 30.0
    retries: int = 2
    pause_seconds: float = 1.0
    opener: Callable[..., Any] | None = None

    def request(self, url: str) -> FetchResult:
        """Fetch a URL. ``file:`` URLs are also supported, for reading a mirror of the feed."""
        for attempt in range(self.retries):
            result, is_transient = self._attempt(url)
            if not is_transient:
                return result
            sleep(self.pause_seconds * 2**attempt)
        return self._attempt(url)[0]

    def _attempt(self, url: str) -> tuple[FetchResult, bool]:
        status = None
        body = None
        error = None
        is_transient = False
        try:
            with (self.opener or urlopen)(
                url, timeout=self.timeout_seconds
            ) as response:
                status = response.status
                body = response.read().decode("utf-8-sig")
        except HTTPError as exc:
            status, error, is_transient = (
                exc.code,
                f"status {exc.code}",
                exc.code in _TRANSIENT_STATUSES,
            )
        except (OSError, HTTPException, UnicodeDecodeError) as failure:
            cause = failure.reason if isinstance(failure, URLError) else failure
            error = str(failure) or type(failure).__name__
            is_transient = isinstance(
                cause, TimeoutError | ConnectionError | HTTPException
            )
        return (
            FetchResult(datetime.datetime.now(datetime.UTC), status, body, error),
            is_transient,
        )


def request_all(
    addresses: DataFrame,
    tasks: int,
    connections: int,
    client: Client,
    order: str = "source_url",
) -> DataFrame:
    """Fetch each ``source_url`` and append the ``FetchResult`` columns, using ``connections`` threads per task.

    The input is range-partitioned and sorted by the ``order`` column, so a feed that stores
    adjacent documents together does not have to load them repeatedly.
    Every action on the result reissues the requests, so write it to storage before using it.
    """
    result_columns = columns_of(RESPONSES, *FetchResult._fields)
    result_fields = to_arrow_schema(schema_of(**result_columns))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(connections) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                    chunk = batch.slice(offset, _REQUESTS_PER_BATCH)
                    results = pool.map(client.request, chunk["source_url"].to_pylist())
                    for field, values in zip(
                        result_fields, zip(*results, strict=True), strict=True
                    ):
                        chunk = chunk.append_column(field, pa.array(values, field.type))
                    yield chunk

    schema = schema_of(**columns_of(addresses.schema), **result_columns)
    return (
        addresses.repartitionByRange(tasks, order)
        .sortWithinPartitions(order)
        .mapInArrow(fetch_partition, schema)
    )
