"""Fact and relationship quality checks, run incrementally on a stream of fact rows."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedmart import schemas
from feedmart.model.star import KEY
from feedmart.operators.per_key import count_by_key
from feedmart.quality.rules import count_failures
from feedmart.quality.suites import DUPLICATE_ID, FACT_SUITE, RELATIONSHIP_SUITE
from feedmart.schemas import LONG, schema_of
from feedmart.scratch import create_local_df
from feedmart.sources.blocks import BlockTable
from feedmart.sources.ledger import Ledger
from feedmart.sources.tables import Table
from feedmart.streaming.runner import StreamCheckpoint

_RULES = (*FACT_SUITE, *RELATIONSHIP_SUITE)

# One row per id and batch it appeared in. repeat_batch is that same batch if the id was duplicated within it.
_SEEN_IDS = schema_of(comic_id=LONG, first_batch=LONG, repeat_batch=LONG)


@dataclass(frozen=True)
class StreamingFactChecks:
    """Maintain failure counts for the seven checks, using a dimension snapshot taken on the first start.

    All checks except the duplicate check are row-level, so their counts are additive across batches.
    Ledger record n holds the cumulative counts before batch n.
    """

    dim: DataFrame
    path: str
    progress: StreamCheckpoint

    @property
    def table(self) -> Table:
        return Table(self.progress.spark, self.path, schemas.CHECK_COUNTS)

    def start(self, fact_df: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of fact rows."""
        self._letter_counts.create(self.dim)
        if not self._totals.has(0):
            self._publish(0, {rule.name: 0 for rule in _RULES})
        return self.progress.start(fact_df, self._check)

    @property
    def _letter_counts(self) -> BlockTable:
        return self.progress.table(
            "dim", schema_of(comic_id=LONG, title_letter_count=LONG), KEY
        )

    @property
    def _totals(self) -> Ledger:
        return self.progress.ledger("totals")

    def _check(self, fact_df: DataFrame, batch_id: int) -> None:
        if self._totals.has(batch_id + 1):
            return
        dim_df = self._letter_counts.read_blocks(self._letter_counts.blocks_of(fact_df))
        failure_counts_df = count_failures(
            fact_df, [rule for rule in _RULES if rule != DUPLICATE_ID], dim_df
        )
        totals = Counter(self._totals.read(batch_id))
        totals.update(
            dict(
                failure_counts_df.union(
                    self._new_duplicates(fact_df, batch_id)
                ).collect()
            )
        )
        self._publish(batch_id + 1, totals)

    def _new_duplicates(self, fact_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a single check row counting the ids that first become duplicates in this batch."""
        current_batch = F.lit(batch_id).cast("long")
        id_counts_df = count_by_key(fact_df, [KEY]).withColumns(
            {
                "first_batch": current_batch,
                "repeat_batch": F.when(F.col("cnt") > 1, current_batch),
            }
        )
        seen_ids_df = self.progress.table("seen_ids", _SEEN_IDS, KEY).add_distinct(
            id_counts_df
        )
        is_prior_batch = F.col("first_batch") < batch_id
        occurrences = F.when(F.col("repeat_batch").isNull(), 1).otherwise(2)
        occurrences_df = seen_ids_df.groupBy(KEY).agg(
            F.sum(occurrences).alias("so_far"),
            F.sum(F.when(is_prior_batch, occurrences).otherwise(0)).alias("before"),
        )
        return occurrences_df.agg(
            F.lit(DUPLICATE_ID.name),
            F.count_if((F.col("so_far") > 1) & (F.col("before") <= 1)),
        )

    def _publish(self, next_batch_id: int, totals: dict[str, int]) -> None:
        self.table.replace(
            create_local_df(self.progress.spark, totals.items(), schemas.CHECK_COUNTS)
        )
        self._totals.write(next_batch_id, totals)
