"""Track load progress, using the raw table as the single source of truth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.ingest.feed import get_feed_head
from feedmart.operators import gaps
from feedmart.operators.joins import union_all


def get_high_water_mark(raw: DataFrame) -> DataFrame:
    """Return a single row with ``mark``, the maximum loaded id, or 0 if there is none."""
    return raw.agg(F.coalesce(F.max("comic_id"), F.lit(0)).alias("mark"))


def get_max_loaded_id(raw: DataFrame) -> int:
    return get_high_water_mark(raw).first()["mark"]


def count_loaded_ids(raw: DataFrame) -> DataFrame:
    """Return a single row with ``loaded_ids``, the number of distinct ids. Null counts as one id."""
    return raw.select("comic_id").distinct().agg(F.count("*").alias("loaded_ids"))


def get_load_position(raw: DataFrame, polls: DataFrame) -> DataFrame:
    """Return a single row with the high-water mark, feed head, pending id range and loaded id count."""
    metrics = union_all(
        [get_high_water_mark(raw), get_feed_head(polls), count_loaded_ids(raw)]
    )
    high_water_mark = F.col("mark")
    head = F.col("head")
    return metrics.agg(*(F.max(name).alias(name) for name in metrics.columns)).select(
        high_water_mark,
        head,
        F.when(head > high_water_mark, high_water_mark + 1).alias("first_pending_id"),
        F.when(head > high_water_mark, head).alias("last_pending_id"),
        F.when(head > high_water_mark, head - high_water_mark)
        .otherwise(0)
        .alias("pending_count"),
        "loaded_ids",
    )


def find_pending_ids(raw: DataFrame, head: int) -> DataFrame:
    """Return each ``requested_id`` to load incrementally: ids above the high-water mark, through ``head``."""
    return gaps.id_range(
        raw.sparkSession, get_max_loaded_id(raw) + 1, head, "requested_id"
    )


def find_missing_ids(raw: DataFrame, head: int) -> DataFrame:
    """Return each ``requested_id`` to backfill: ids from 1 through ``head`` that are not loaded."""
    return gaps.missing_ids(raw, "comic_id", 1, head).toDF("requested_id")


def find_missing_ranges(raw: DataFrame, head: int) -> DataFrame:
    """Return missing ids as contiguous ranges. Ranges flagged ``below_mark`` require a backfill."""
    first_id = F.col("first_id")
    last_id = F.col("last_id")
    return gaps.missing_ranges(raw, "comic_id", 1, head).withColumns(
        {
            "missing_count": last_id - first_id + 1,
            "below_mark": last_id < get_max_loaded_id(raw),
        }
    )
