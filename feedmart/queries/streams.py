"""Queries that replay the dataset's tables through the streaming jobs.

Each job stops after an input batch and restarts from its checkpoint for the next one.
"""

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.queries import shared_sql as sql
from feedmart.queries.dataset import Dataset
from feedmart.sources.blocks import IDS_PER_BLOCK
from feedmart.sources.tables import AppendTable
from feedmart.streaming.checks import StreamingFactChecks
from feedmart.streaming.loads import ContinuousBackfill, OrderedIngest
from feedmart.streaming.model import (
    REPORT_INPUT,
    StreamingModel,
    StreamingTopByCost,
    StreamingYearlyTrend,
)
from feedmart.streaming.monitors import FetchHealth, FetchLag, PollWaits
from feedmart.streaming.replay import split_by_hash, split_by_time, replay
from feedmart.streaming.runner import StreamCheckpoint

_FIRST_VALID_SQL = f"""{sql.PARSED_CTE},
first_valid AS (
    FROM parsed WHERE reason IS NULL QUALIFY from_first = min(from_first) OVER (PARTITION BY requested_id))"""


def _create_progress_tracker(data: Dataset) -> StreamCheckpoint:
    return StreamCheckpoint(data.spark, data.output("progress"))


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the newly ingested comics, stopping at the first id without a valid response."""
    data = Dataset(spark, folder)
    job = OrderedIngest(data.working_raw(), _create_progress_tracker(data))
    replay(job.start, split_by_time(data.responses, "fetched_at"))
    return data.working_raw(empty=True).read()


STREAM_INGEST_SQL = f"""
WITH {_FIRST_VALID_SQL}
SELECT {sql.RAW_COLUMNS} FROM first_valid WHERE requested_id > {sql.mark_of("raw_comics")}
QUALIFY requested_id - row_number() OVER (ORDER BY requested_id) = {sql.mark_of("raw_comics")}"""


def stream_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Return the backfilled row and quarantined response count for each missing id that has a response."""
    data = Dataset(spark, folder)
    quarantine = AppendTable(spark, data.output("quarantine"), schemas.REJECTS)
    job = ContinuousBackfill(
        data.working_raw(), quarantine, _create_progress_tracker(data)
    )
    replay(job.start, split_by_time(data.responses, "fetched_at"))
    return job.outcomes()


STREAM_BACKFILL_SQL = f"""
WITH {_FIRST_VALID_SQL},
wanted AS (
    SELECT requested_id, count(reason) AS quarantined
    FROM parsed ANTI JOIN raw_comics ON requested_id = raw_comics.comic_id
    WHERE requested_id >= 1 GROUP BY requested_id)
SELECT requested_id, response_id IS NOT NULL AS loaded, response_id, comic_id, title, published_date, quarantined
FROM wanted LEFT JOIN first_valid USING (requested_id)"""


def stream_model_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model after upserting raw rows that arrive out of order."""
    data = Dataset(spark, folder)
    job = StreamingModel(
        data.working_model(IDS_PER_BLOCK), _create_progress_tracker(data)
    )
    replay(job.start, split_by_hash(data.raw))
    return job.model.overview()


STREAM_MODEL_UPSERT_SQL = f"WITH {sql.MODEL_CTES} {sql.OVERVIEW_SELECT}"


def stream_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the comic count and total cost per year."""
    data = Dataset(spark, folder)
    job = StreamingYearlyTrend(data.output("trend"), _create_progress_tracker(data))
    replay(job.start, split_by_hash(data.raw.select(*REPORT_INPUT)))
    return job.table.read_or_empty()


STREAM_YEARLY_TREND_SQL = f"""
WITH {sql.STAGING_CTE}
SELECT year AS publish_year, count(*) AS total_comics, sum(5 * title_letter_count)::DOUBLE AS total_cost_eur
FROM staging WHERE comic_id IS NOT NULL GROUP BY year"""


def stream_top_by_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the top ten comics by cost."""
    data = Dataset(spark, folder)
    job = StreamingTopByCost(data.output("ranking"), _create_progress_tracker(data))
    replay(job.start, split_by_hash(data.raw.select(*REPORT_INPUT)))
    return job.table.read_or_empty()


STREAM_TOP_BY_COST_SQL = f"""
WITH {sql.STAGING_CTE}
SELECT (row_number() OVER (ORDER BY title_letter_count DESC, comic_id))::INTEGER AS position,
    comic_id, title, title_letter_count, 5 * title_letter_count AS cost_eur
FROM staging WHERE comic_id IS NOT NULL QUALIFY position <= 10"""


def stream_fact_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fact table and referential integrity checks incrementally as fact rows arrive."""
    data = Dataset(spark, folder)
    job = StreamingFactChecks(
        data.dim, data.output("check_report"), _create_progress_tracker(data)
    )
    replay(job.start, split_by_hash(data.fact))
    return job.table.read()


STREAM_FACT_CHECKS_SQL = f"""
WITH {sql.checks_cte("stored_dim", "stored_fact")}
SELECT check_name, failed_records FROM checks WHERE suite <> 'dim'"""


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute daily counts of valid, failed and malformed responses."""
    data = Dataset(spark, folder)
    job = FetchHealth(data.output("health"), _create_progress_tracker(data))
    replay(job.start, split_by_hash(data.responses))
    return job.table.read_or_empty()


STREAM_FETCH_HEALTH_SQL = f"""
WITH {sql.PARSED_CTE}
SELECT {sql.utc_date("fetched_at")} AS fetch_day, count(*) AS responses, count(*) - count(reason) AS valid,
    count(*) FILTER (reason = 'fetch_failed') AS failed, count(reason) - failed AS malformed,
    max(comic_id) AS newest_comic_id
FROM parsed GROUP BY 1"""


def stream_poll_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize polls that found no new comic, and flag the sessions that timed out."""
    data = Dataset(spark, folder)
    job = PollWaits(data.output("waits"), _create_progress_tracker(data))
    replay(job.start, split_by_hash(data.polls))
    return job.table.read()


STREAM_POLL_WAITS_SQL = f"""
WITH {sql.POLLS_CTE},
idle AS (
    SELECT *, epoch_us(polled_at) - epoch_us(lag(polled_at) OVER (PARTITION BY run_id ORDER BY polled_at)) AS silence
    FROM polls WHERE announced_id <= known_id),
numbered AS (
    SELECT *, count(*) FILTER (silence >= 3600000000) OVER (PARTITION BY run_id ORDER BY polled_at) AS wait FROM idle)
SELECT run_id, min(polled_at) AS started_at, max(polled_at) AS ended_at, count(*) AS idle_polls,
    count(*) >= 24 AS timed_out
FROM numbered GROUP BY run_id, wait"""


def stream_fetch_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each poll that found a new comic to that comic's first valid fetch within a day."""
    data = Dataset(spark, folder)
    job = FetchLag(data.output("lags"), _create_progress_tracker(data))
    replay(job.start, split_by_hash(data.polls), split_by_hash(data.responses))
    return job.table.read()


STREAM_FETCH_LAG_SQL = f"""
WITH {sql.POLLS_CTE}, {sql.PARSED_CTE}
SELECT poll_id, announced_id, polled_at, response_id,
    (epoch_us(fetched_at) - epoch_us(polled_at)) // 1000000 AS lag_seconds
FROM (FROM polls WHERE announced_id > known_id) LEFT JOIN (FROM parsed WHERE reason IS NULL)
    ON requested_id = announced_id AND epoch_us(fetched_at) - epoch_us(polled_at) BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY poll_id ORDER BY fetched_at, response_id) = 1"""
