"""Per-key ranking, deduplication and counting.

Rows are reduced map-side before the shuffle, so a hot key contributes only a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ROW_NUMBER_COLUMN = "_place"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``rank_column`` if given."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn(_ROW_NUMBER_COLUMN, row_number).filter(
        F.col(_ROW_NUMBER_COLUMN) <= n
    )
    return (
        top_rows.withColumnRenamed(_ROW_NUMBER_COLUMN, rank_column)
        if rank_column
        else top_rows.drop(_ROW_NUMBER_COLUMN)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. Nulls sort lowest; null keys form one group."""
    return top_n_per_key(df, keys, [F.desc_nulls_last(name) for name in order_by], 1)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values per key. Nulls sort lowest."""
    return top_n_per_key(df, keys, [F.asc_nulls_first(name) for name in order_by], 1)


def count_by_key(
    df: DataFrame, keys: Sequence[Column | str], count_column: str = "cnt"
) -> DataFrame:
    """Count the rows for each key."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_column))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicated keys with their row count in ``cnt``. Null keys form one group."""
    return count_by_key(df, keys).filter(F.col("cnt") > 1)
