"""Incremental updates to the model and its reports from raw rows that may arrive out of order.

An upsert table tracks the latest fetch of each comic, so stale fetches that arrive late are ignored.
This table is the only state, and each batch writes only the changed rows.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedmart.model import star
from feedmart.model.star import FETCH_ORDER, KEY
from feedmart.operators.per_key import top_n_per_key
from feedmart.plans.build import StoredModel
from feedmart.schemas import DOUBLE, INT, LONG, STRING, schema_of
from feedmart.sources import files
from feedmart.sources.tables import PartitionedTable, Table
from feedmart.sources.upserts import UpsertTable
from feedmart.streaming.runner import StreamCheckpoint

# Raw columns required by the streaming reports.
REPORT_INPUT = (KEY, *FETCH_ORDER, "title", "year")


@dataclass(frozen=True)
class StreamingModel:
    """Upsert into the dimension and fact tables. The model must be partitioned into blocks of ids."""

    model: StoredModel
    progress: StreamCheckpoint

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of raw rows."""
        return self.progress.start(
            raw_df,
            lambda latest_df, _: self.model.merge_latest(latest_df),
            reduce=star.latest_fetches,
        )


@dataclass(frozen=True)
class StreamingReport(ABC):
    """Base class for incrementally maintained reports over all comics.

    Partial aggregates are stored per block of ids. Each batch recomputes them for the affected blocks,
    replacing those comics' previous contributions, then combines all partial aggregates into the report.
    """

    path: str
    progress: StreamCheckpoint

    schema: ClassVar[StructType]
    comic_columns: ClassVar[tuple[str, ...]]

    @abstractmethod
    def summarise(self, comics_df: DataFrame, block: str) -> DataFrame:
        """Compute a small partial aggregate for each value of the ``block`` column."""

    @abstractmethod
    def combine(self, summaries_df: DataFrame) -> DataFrame:
        """Combine the partial aggregates of all blocks into the final report."""

    @property
    def table(self) -> Table:
        return Table(self.progress.spark, self.path, self.schema)

    def start(self, raw_df: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of raw rows."""
        return self.progress.start(
            star.drop_null_ids(raw_df).select(*REPORT_INPUT),
            self._update,
            reduce=self._comics,
        )

    def _comics(self, fetches_df: DataFrame) -> DataFrame:
        comics_df = star.clean_fetches(star.latest_fetches(fetches_df)).withColumn(
            "cost_eur", star.expected_title_cost()
        )
        return comics_df.select(KEY, *FETCH_ORDER, *self.comic_columns)

    def _update(self, latest_df: DataFrame, batch_id: int) -> None:
        path = files.join(self.progress.folder, "comics")
        comics_table = UpsertTable(
            self.progress.spark,
            path,
            latest_df.schema,
            KEY,
            self.progress.ids_per_block,
        )
        blocks = comics_table.blocks_of(comics_table.upsert(latest_df, FETCH_ORDER))
        summaries_df = self.summarise(
            comics_table.with_block(comics_table.read(blocks)),
            comics_table.block_column,
        )
        path = files.join(self.progress.folder, "summaries")
        summaries_table = PartitionedTable(
            self.progress.spark, path, summaries_df.schema, comics_table.block_column
        )
        summaries_table.replace_partitions(summaries_df)
        self.table.replace(self.combine(summaries_table.read_or_empty()))


@dataclass(frozen=True)
class StreamingYearlyTrend(StreamingReport):
    """Comic count and total cost per publication year."""

    schema = schema_of(publish_year=LONG, total_comics=LONG, total_cost_eur=DOUBLE)
    comic_columns = ("year", "cost_eur")

    def summarise(self, comics_df: DataFrame, block: str) -> DataFrame:
        return comics_df.groupBy(block, "year").agg(
            F.count("*").alias("comics"), F.sum("cost_eur").alias("cost")
        )

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        return summaries_df.groupBy(F.col("year").alias("publish_year")).agg(
            F.sum("comics").alias("total_comics"),
            F.sum("cost").cast("double").alias("total_cost_eur"),
        )


@dataclass(frozen=True)
class StreamingTopByCost(StreamingReport):
    """The top ``size`` comics by cost."""

    size: int = 10

    schema = schema_of(
        position=INT,
        comic_id=LONG,
        title=STRING,
        title_letter_count=LONG,
        cost_eur=LONG,
    )
    comic_columns = ("title", "title_letter_count", "cost_eur")

    def summarise(self, comics_df: DataFrame, block: str) -> DataFrame:
        return top_n_per_key(comics_df, [block], self._order(), self.size)

    def combine(self, summaries_df: DataFrame) -> DataFrame:
        top_df = summaries_df.orderBy(*self._order()).limit(self.size)
        return top_df.withColumn(
            "position", F.row_number().over(Window.orderBy(*self._order()))
        )

    @staticmethod
    def _order() -> list[Column]:
        return [F.desc_nulls_last("cost_eur"), F.asc(KEY)]
