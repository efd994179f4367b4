"""CLI commands for streaming jobs. Without --interval, a job processes the available data and stops."""

from typing import Annotated

from pyspark.sql import SparkSession

from feedmart import schemas
from feedmart.cli.options import (
    ModelOptions,
    OutputPath,
    PollsPath,
    RawPath,
    RejectsPath,
    ResponsesPath,
    StreamOptions,
    get_raw_table,
    summarise,
)
from feedmart.sources.tables import AppendTable
from feedmart.streaming.checks import StreamingFactChecks
from feedmart.streaming.loads import ContinuousBackfill, OrderedIngest
from feedmart.streaming.model import (
    StreamingModel,
    StreamingTopByCost,
    StreamingYearlyTrend,
)
from feedmart.streaming.monitors import FetchHealth, FetchLag, PollWaits

Landing = Annotated[str, "the folder in which files land"]


def stream_ingest(
    spark: SparkSession, landing: Landing, raw: RawPath, stream: StreamOptions
) -> None:
    """Append new comics as their responses arrive, without skipping any ids."""
    job = OrderedIngest(get_raw_table(spark, raw), stream.kept_progress)
    job.start(stream.read(landing, schemas.RESPONSES)).awaitTermination()
    summarise(blocking_id=job.blocking_id())


def stream_backfill(
    spark: SparkSession,
    landing: Landing,
    raw: RawPath,
    rejects: RejectsPath,
    stream: StreamOptions,
) -> None:
    """Backfill missing ids as responses arrive and quarantine invalid responses."""
    quarantine_table = AppendTable(spark, rejects, schemas.REJECTS)
    job = ContinuousBackfill(
        get_raw_table(spark, raw), quarantine_table, stream.kept_progress
    )
    job.start(stream.read(landing, schemas.RESPONSES)).awaitTermination()
    summarise(responses_quarantined=quarantine_table.read().count())


def stream_model(raw: RawPath, model: ModelOptions, stream: StreamOptions) -> None:
    """Upsert into the dimension and fact tables as rows are appended to the raw table."""
    StreamingModel(model.mergeable, stream.kept_progress).start(
        stream.read(raw, schemas.RAW)
    ).awaitTermination()
    summarise(written=model.model)


def stream_trend(raw: RawPath, output: OutputPath, stream: StreamOptions) -> None:
    """Maintain the count and cost of comics per year."""
    StreamingYearlyTrend(output, stream.kept_progress).start(
        stream.read(raw, schemas.RAW)
    ).awaitTermination()
    summarise(written=output)


def stream_top_by_cost(raw: RawPath, output: OutputPath, stream: StreamOptions) -> None:
    """Maintain a table of the ten most expensive comics."""
    StreamingTopByCost(output, stream.kept_progress).start(
        stream.read(raw, schemas.RAW)
    ).awaitTermination()
    summarise(written=output)


def stream_checks(
    landing: Landing, model: ModelOptions, output: OutputPath, stream: StreamOptions
) -> None:
    """Validate incoming fact rows against a model's dimension table."""
    job = StreamingFactChecks(model.stored.dim.read(), output, stream.kept_progress)
    job.start(stream.read(landing, schemas.FACT)).awaitTermination()
    summarise(**dict(job.table.read().collect()))


def stream_health(
    responses: ResponsesPath, output: OutputPath, stream: StreamOptions
) -> None:
    """Maintain daily counts of valid, failed and malformed responses."""
    FetchHealth(output, stream.kept_progress).start(
        stream.read(responses, schemas.RESPONSES)
    ).awaitTermination()
    summarise(written=output)


def stream_waits(polls: PollsPath, output: OutputPath, stream: StreamOptions) -> None:
    """Maintain a table of the intervals in which polling found no new comics."""
    PollWaits(output, stream.kept_progress).start(
        stream.read(polls, schemas.POLLS)
    ).awaitTermination()
    summarise(written=output)


def stream_lag(
    polls: PollsPath,
    responses: ResponsesPath,
    output: OutputPath,
    stream: StreamOptions,
) -> None:
    """Maintain a table of the poll-to-fetch latency of each new comic."""
    job = FetchLag(output, stream.kept_progress)
    job.start(
        stream.read(polls, schemas.POLLS), stream.read(responses, schemas.RESPONSES)
    ).awaitTermination()
    summarise(written=output)


COMMANDS = (
    stream_ingest,
    stream_backfill,
    stream_model,
    stream_trend,
    stream_top_by_cost,
    stream_checks,
    stream_health,
    stream_waits,
    stream_lag,
)
