"""Shared CLI options and helpers for accessing the tables they refer to."""

import json
from dataclasses import dataclass, replace
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedmart import schemas
from feedmart.ingest.feed import LandedFeed
from feedmart.model.star import CHARACTER_RULES, LETTER_RULES
from feedmart.plans.build import DIM_TABLE, StoredModel
from feedmart.plans.fetch import LiveFeed
from feedmart.plans.views import CatalogModel
from feedmart.sources import files
from feedmart.sources.blocks import IDS_PER_BLOCK
from feedmart.sources.http import Client
from feedmart.sources.tables import AppendTable, scan
from feedmart.sources.upserts import get_stored_block_size
from feedmart.streaming.runner import StreamCheckpoint, read_landing_stream

RawPath = Annotated[str, "the raw table"]
ResponsesPath = Annotated[str, "the table of landed responses"]
PollsPath = Annotated[str, "the table of landed polls"]
RejectsPath = Annotated[str, "the table to write rejected rows to"]
OutputPath = Annotated[str, "where to write the result"]


@dataclass(frozen=True)
class SourceOptions:
    """URLs, request settings and landing table paths for the live feed."""

    spark: SparkSession
    head_url: Annotated[str, "the address of the newest document"]
    url_template: Annotated[str, "the address of a document, with {id} for its id"]
    responses: ResponsesPath
    polls: PollsPath
    tasks: Annotated[int, "how many tasks send requests"] = LiveFeed.tasks
    retries: Annotated[int, "how often to ask again after a transient failure"] = (
        Client.retries
    )

    @property
    def live(self) -> LiveFeed:
        polls = AppendTable(self.spark, self.polls, schemas.POLLS)
        responses = AppendTable(self.spark, self.responses, schemas.RESPONSES)
        client = Client(retries=self.retries)
        return LiveFeed(
            self.head_url,
            self.url_template,
            polls,
            responses,
            self.tasks,
            client=client,
        )


@dataclass(frozen=True)
class FeedOptions:
    """Landing table paths for the feed's responses and polls."""

    spark: SparkSession
    responses: ResponsesPath
    polls: PollsPath

    @property
    def landed(self) -> LandedFeed:
        responses = AppendTable(self.spark, self.responses, schemas.RESPONSES)
        return LandedFeed(responses.read(), scan(self.spark, schemas.POLLS, self.polls))


@dataclass(frozen=True)
class ModelOptions:
    """Storage location, layout and build rules for a model."""

    spark: SparkSession
    model: Annotated[str, "the folder of dimension, fact and check report"]
    database: Annotated[
        str | None,
        "keep dimension and fact as bucketed tables of this catalog database",
    ] = None
    ids_per_block: Annotated[
        int | None, "keep them in blocks of this many ids, which allows merges"
    ] = None
    count_characters: Annotated[
        bool, "use the alternative rules, which pay for every character of a title"
    ] = False

    @property
    def stored(self) -> StoredModel:
        """The stored model, preserving any existing block layout unless a layout is specified."""
        rules = CHARACTER_RULES if self.count_characters else LETTER_RULES
        stored_block_size = (
            None
            if self.database
            else get_stored_block_size(self.spark, files.join(self.model, DIM_TABLE))
        )
        return StoredModel(
            self.spark,
            self.model,
            rules,
            self.ids_per_block or stored_block_size,
            self.database,
        )

    @property
    def named(self) -> CatalogModel:
        return CatalogModel(self.spark, self.model, self.database or "default")

    @property
    def mergeable(self) -> StoredModel:
        """The model with a block layout, using the default block size if none is specified or stored."""
        model = self.stored
        return replace(model, ids_per_block=model.ids_per_block or IDS_PER_BLOCK)

    @property
    def dim_and_fact(self) -> tuple[DataFrame, DataFrame]:
        """The dimension and fact tables, which must exist. No block size is needed to read them."""
        stored_model = replace(self, ids_per_block=None).stored
        return stored_model.dim.read(), stored_model.fact.read()


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and micro-batch settings for a streaming job."""

    spark: SparkSession
    progress: Annotated[str, "a folder of this job's own, from which it resumes"]
    interval: Annotated[
        str | None,
        "run until stopped, with a batch every so often, such as '30 minutes'",
    ] = None
    batch_bytes: Annotated[
        int | None, "read at most about this many bytes per batch"
    ] = None
    state_block: Annotated[
        int, "how many ids share a block of the job's own tables"
    ] = IDS_PER_BLOCK

    @property
    def kept_progress(self) -> StreamCheckpoint:
        return StreamCheckpoint(
            self.spark, self.progress, self.interval, self.state_block
        )

    def read(self, path: str, schema: StructType) -> DataFrame:
        return read_landing_stream(self.spark, path, schema, self.batch_bytes)


def get_raw_table(spark: SparkSession, path: str) -> AppendTable:
    return AppendTable(spark, path, schemas.RAW)


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw table, failing if it is missing so a mistyped path cannot overwrite a model with an empty one."""
    return scan(spark, schemas.RAW, path)


def summarise(**fields: object) -> None:
    """Print a command's summary as one line of JSON."""
    print(json.dumps(fields, default=str))
