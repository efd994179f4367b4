"""Gap detection for integer id columns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.operators.joins import distinct_keys

# Each window partition in ``missing_ranges`` holds at most 2 ** 16 rows.
LEVEL_BITS = 16

_IDS_PER_TASK = 16_000_000


def id_range(
    spark: SparkSession, first_id: int, last_id: int, column_name: str
) -> DataFrame:
    """Return the ids from ``first_id`` to ``last_id`` inclusive, or no rows if ``last_id < first_id``."""
    if last_id < first_id:
        return spark.range(0).toDF(column_name)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, (last_id - first_id) // _IDS_PER_TASK
    )
    return spark.range(first_id, last_id + 1, numPartitions=num_partitions).toDF(
        column_name
    )


def missing_ids(df: DataFrame, key: str, first_id: int, last_id: int) -> DataFrame:
    """Return the ids from ``first_id`` to ``last_id`` that are missing from ``df``."""
    return id_range(df.sparkSession, first_id, last_id, key).join(
        distinct_keys(df, key), key, "left_anti"
    )


def missing_ranges(
    df: DataFrame, key: str, first_id: int, last_id: int, level_bits: int = LEVEL_BITS
) -> DataFrame:
    """Return the maximal ranges of missing ids within the given bounds, as ``(first_id, last_id)`` rows.

    Avoids both enumerating the missing ids and a global sort. Adjacent ids are compared within
    small blocks, then the bounds of adjacent blocks are compared within larger blocks, and so on.
    """
    ids = distinct_keys(df.filter(F.col(key).between(first_id, last_id)), key)
    spans = ids.select(F.col(key).alias("low"), F.col(key).alias("high"))
    low, high = F.col("low"), F.col("high")

    leading_gap = F.struct(
        F.lit(first_id).cast("long"), F.coalesce(low - 1, F.lit(last_id))
    )
    trailing_gap = F.struct(
        F.when(high < last_id, high + 1), F.lit(last_id).cast("long")
    )
    range_type = "struct<first_id: long, last_id: long>"
    gaps = spans.agg(F.min(low).alias("low"), F.max(high).alias("high")).select(
        F.inline(F.array(leading_gap.cast(range_type), trailing_gap.cast(range_type)))
    )

    span_bits = max(last_id - first_id, 0).bit_length()
    for bits in range(level_bits, span_bits + level_bits, level_bits):
        spans = spans.withColumn(
            "block", F.shiftright(low - first_id, min(bits, span_bits))
        )
        previous_high = F.lag(high).over(Window.partitionBy("block").orderBy(low))
        gaps = gaps.union(spans.select(previous_high + 1, low - 1))
        spans = spans.groupBy("block").agg(
            F.min(low).alias("low"), F.max(high).alias("high")
        )
    return gaps.filter(F.col("first_id") <= F.col("last_id"))


def find_last_contiguous_id(df: DataFrame, key: str, after: int) -> int:
    """Return the last id of the contiguous run following ``after``, or ``after`` if none. Ids must be unique."""
    candidates = df.filter(F.col(key) > after)
    count, max_id = candidates.agg(F.count("*"), F.max(key)).first()
    if max_id is None or max_id == after + count:
        return after + count
    return (
        missing_ranges(candidates, key, after + 1, after + count)
        .agg(F.min("first_id"))
        .first()[0]
        - 1
    )
