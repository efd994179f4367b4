"""Sketches that are built per task and then merged in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SKETCHES = 2_048
SKETCHES_PER_CORE = 2

# With this many counters, the error in a key's count is below 0.03 percent of the total row count.
_SKETCH_COUNTERS = 10_000


def limit_scan_tasks(df: DataFrame) -> DataFrame:
    """Coalesce without a shuffle so the task count scales with cluster size rather than table size.

    A huge table can have a million file splits. One sketch per split would overwhelm the merge task.
    """
    return df.coalesce(
        max(
            MIN_SKETCHES,
            SKETCHES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism,
        )
    )


def estimate_frequent_keys(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Estimate, in one scan, which keys account for more than ``min_fraction`` of the rows with a non-null key.

    Returns at most about ``1 / min_fraction`` keys, each with ``approx_rows`` and the exact ``total_rows``.
    """
    sketch = F.call_function(
        "approx_top_k",
        F.col(key),
        F.lit(int(1 / min_fraction) + 1),
        F.lit(_SKETCH_COUNTERS),
    )
    return (
        limit_scan_tasks(df.filter(F.col(key).isNotNull()))
        .agg(sketch.alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline_outer("frequent").alias(key, "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") > F.col("total_rows") * min_fraction)
    )
