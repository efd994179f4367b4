"""Operators for expanding rows with a count into individual rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000


def repeat_rows(
    df: DataFrame,
    count_column: str,
    number: str | None = None,
    chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row by its positive ``count_column``, with a 1-based index in column ``number`` if given.

    Large counts are split into chunks and repartitioned, so no single task writes all copies of a row.
    Other rows are expanded without a shuffle. ``df`` is read twice, once for each case.
    """
    chunk_start = F.col("_first_copy")
    total = F.col(count_column)
    # Both the list of chunks and each chunk are arrays. The square root keeps both short.
    chunk_size = F.greatest(F.lit(chunk), F.ceil(F.sqrt(total)))
    unchunked = df.filter(total <= chunk).withColumn("_first_copy", F.lit(1))
    chunked = df.filter(total > chunk).withColumn(
        "_first_copy", F.explode(F.sequence(F.lit(1), total, chunk_size))
    )
    copy_numbers = F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, total))
    repeated = unchunked.union(spread(chunked, chunked.columns)).withColumn(
        "_copy", F.explode(copy_numbers)
    )
    repeated = repeated.drop("_first_copy", count_column)
    return (
        repeated.withColumnRenamed("_copy", number)
        if number
        else repeated.drop("_copy")
    )


def spread(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition before a fan-out. The explicit count stops AQE from coalescing the still-small partitions."""
    return df.repartition(get_shuffle_partitions(df), *columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def subtract_rows(df: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Return the multiset difference. Avoids ``exceptAll``, which generates all copies of a row in one task."""
    weighted = df.withColumn("_copies", F.lit(1)).unionByName(
        to_remove.withColumn("_copies", F.lit(-1))
    )
    net_counts = weighted.groupBy(*df.columns).agg(F.sum("_copies").alias("_copies"))
    return repeat_rows(net_counts.filter(F.col("_copies") > 0), "_copies")
