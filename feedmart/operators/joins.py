"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.scratch import materialize

# Tens of megabytes, assuming rows with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality.

    AQE splits a skewed key of ``df`` across tasks only if both sides come directly from a shuffle.
    A plain join to an aggregate reuses the aggregate's shuffle and is never split;
    the null-safe condition forces a separate shuffle.
    """
    key_aliases = {key: f"_{key}_of_lookup" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the child rows with no matching parent key. Rows with a null key are always orphans.

    Only distinct keys are shuffled to find the orphaned ones, which are usually few.
    """
    orphan_keys = (
        child.select(key).distinct().join(distinct_keys(parent, key), key, "left_anti")
    )
    return semi_join(child, materialize(orphan_keys))


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows matching ``keys_df`` on all its columns. Small key sets are broadcast to avoid a shuffle."""
    return lookup_join(df, broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of ``semi_join``."""
    return lookup_join(df, broadcast_if_small(keys_df), keys_df.columns, "left_anti")


def broadcast_if_small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if ``df`` has at most ``limit`` rows. Assumes fixed-width rows.

    Both the count and the join read ``df``, so it should be materialized or cheap to compute.
    """
    return F.broadcast(df) if df.count() <= limit else df
