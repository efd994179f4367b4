"""Compact stored tables and refresh them incrementally, rewriting only what has changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.errors import JobFailure
from feedmart.model import star
from feedmart.model.star import FETCH_ORDER, KEY
from feedmart.operators.copies import subtract_rows
from feedmart.operators.joins import (
    broadcast_if_small,
    lookup_join,
    semi_join,
    anti_join,
)
from feedmart.operators.per_key import duplicate_keys, count_by_key
from feedmart.schemas import BOOLEAN, LONG, schema_of
from feedmart.scratch import create_local_df, materialize
from feedmart.sources import files
from feedmart.sources.tables import AppendTable, PartitionedTable
from feedmart.sources.upserts import UpsertTable

YEAR_CHANGES_SCHEMA = schema_of(
    publish_year=LONG, rows_before=LONG, rows_after=LONG, rewritten=BOOLEAN
)

# Years 1 to 9999, plus null. More partitions than this can only come from corrupt rows.
MAX_YEAR_PARTITIONS = 10_000


def compact_raw(
    raw: DataFrame, compacted: AppendTable, archive: AppendTable, run_id: str
) -> DataFrame:
    """Write each comic's latest fetch to a new raw table, and all other rows to the archive.

    The input is not modified; switch to the new table after this returns. Reuse the ``run_id`` to
    resume an interrupted compaction. Returns the retained rows with their ``superseded_rows`` count.
    """
    load_name = f"compaction-{run_id}"
    latest, superseded = split_superseded(raw)
    retained = compacted.append(latest, load_name).read()
    archived = archive.append(superseded, load_name).read()
    counts = broadcast_if_small(
        materialize(count_by_key(archived, [KEY], "superseded_rows"))
    )
    return lookup_join(retained, counts, [KEY]).fillna({"superseded_rows": 0})


def split_superseded(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each comic's latest fetch from its superseded rows. Only rows with duplicate IDs are compared."""
    duplicate_ids = materialize(duplicate_keys(raw, [KEY]).select(KEY))
    duplicate_rows = materialize(semi_join(raw, duplicate_ids))
    latest = materialize(star.latest_fetches(duplicate_rows))
    return anti_join(raw, duplicate_ids).union(latest), subtract_rows(
        duplicate_rows, latest
    )


def dimension_by_year(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the dimension table partitioned by publication year."""
    return PartitionedTable(spark, path, schemas.DIMENSION, "publish_year")


def write_dimension_by_year(raw: DataFrame, dim: PartitionedTable) -> None:
    """Rebuild ``dimension_by_year`` from all raw rows."""
    comics = star.to_dimension(star.staging(raw))
    _count_rows_by_year(comics)
    dim.replace(comics)
    _latest_fetch(dim).replace(star.latest_fetches(raw))


def refresh_changed_years(new_fetches: DataFrame, dim: PartitionedTable) -> DataFrame:
    """Merge possibly out-of-order fetches into ``dimension_by_year``, rewriting only changed partitions.

    Returns each year's row counts before and after, and whether its partition was rewritten.
    """
    dim.recover()
    old_counts = _count_rows_by_year(dim.read_or_empty())
    latest = _latest_fetch(dim).upsert(
        materialize(star.latest_fetches(new_fetches)), FETCH_ORDER
    )
    changes = materialize(
        star.detect_dimension_changes(
            dim.read_or_empty(), star.to_dimension(star.clean_fetches(latest))
        )
    )
    previous_years = changes.filter(F.col("stored").isNotNull()).select(
        "stored.publish_year"
    )
    changed_years = _count_rows_by_year(
        changes.select("publish_year").union(previous_years)
    )
    if changed_years:
        unchanged = anti_join(dim.read_partitions(changed_years), changes.select(KEY))
        dim.rewrite_partitions(
            unchanged.unionByName(changes.select(*schemas.DIMENSION.names)),
            changed_years,
        )

    new_counts = _count_rows_by_year(dim.read_or_empty())
    summary = [
        (year, old_counts.get(year, 0), new_counts.get(year, 0), year in changed_years)
        for year in old_counts | new_counts
    ]
    return create_local_df(dim.spark, summary, YEAR_CHANGES_SCHEMA)


def _latest_fetch(dim: PartitionedTable) -> UpsertTable:
    """Return the latest-fetch table, kept in a hidden subfolder so it is deleted along with the dimension."""
    return UpsertTable(
        dim.spark, files.join(dim.path, "_latest_fetch"), schemas.LATEST_FETCH, KEY
    )


def _count_rows_by_year(comics: DataFrame) -> dict[int | None, int]:
    """Count rows per year partition, failing before any partition is written if there are too many."""
    counts = dict(count_by_key(comics, ["publish_year"]).take(MAX_YEAR_PARTITIONS + 1))
    if len(counts) > MAX_YEAR_PARTITIONS:
        raise JobFailure(
            f"the comics have more than {MAX_YEAR_PARTITIONS} different years"
        )
    return counts
