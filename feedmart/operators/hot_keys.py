"""Salted inner join for keys that are skewed on one or both sides."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import isin_integers
from feedmart.operators.copies import repeat_rows, get_shuffle_partitions, spread
from feedmart.operators.joins import union_all
from feedmart.operators.per_key import count_by_key
from feedmart.operators.sketches import estimate_frequent_keys

# A key is hot if, on either side, its row count exceeds both one salt bucket and this fraction of the table.
ROWS_PER_SALT_BUCKET = 2_500
HOT_KEY_FRACTION = 0.001

# Salt buckets are hash partitioned, so using several per task evens out the load.
_SALT_BUCKETS_PER_TASK = 8


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    rows_per_lane: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join on an integer key, salting hot keys to distribute their output across tasks.

    AQE splits partitions by input size, so it misses a key whose few megabytes fan out into billions
    of rows. Here each side of a hot key is salted into buckets in proportion to its row count, and each
    pair of buckets is joined separately. The frequency estimate affects only partitioning, not the result.
    """
    sides = {"left": left, "right": right}
    frequent_keys = union_all(
        estimate_frequent_keys(df, key, HOT_KEY_FRACTION).select(
            F.lit(side).alias("side"), key, "approx_rows"
        )
        for side, df in sides.items()
    )
    bucket_counts = {side: {} for side in sides}
    for side, hot_key, approx_rows in frequent_keys.filter(
        F.col("approx_rows") > rows_per_lane
    ).collect():
        bucket_counts[side][hot_key] = min(
            ceil(approx_rows / rows_per_lane),
            _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(left),
        )
    if not any(bucket_counts.values()):
        return left.join(right, key)

    is_hot = isin_integers(key, bucket_counts["left"] | bucket_counts["right"])
    salted_key = [key, "_left_lane", "_right_lane"]

    def salt_hot_rows(side: str, other_side: str) -> DataFrame:
        # Derive the salt from the row content so it is stable across task retries. Exact duplicates
        # would all land in one bucket, so collapse them into a single row with a count.
        df = sides[side]
        salt = F.pmod(
            F.xxhash64(*df.columns), _salt_bucket_count(key, bucket_counts[side])
        ).cast("int")
        other_salts = F.explode(
            F.sequence(F.lit(0), _salt_bucket_count(key, bucket_counts[other_side]) - 1)
        )
        row_counts = count_by_key(df.filter(is_hot), df.columns, f"_{side}_copies")
        return spread(
            row_counts.withColumns(
                {f"_{side}_lane": salt, f"_{other_side}_lane": other_salts}
            ),
            salted_key,
        )

    salted_join = salt_hot_rows("left", "right").join(
        salt_hot_rows("right", "left"), salted_key
    )
    unsalted_join = left.filter(~is_hot).join(right.filter(~is_hot), key)
    copy_count = (F.col("_left_copies") * F.col("_right_copies")).alias("_copies")
    return unsalted_join.union(
        repeat_rows(salted_join.select(*unsalted_join.columns, copy_count), "_copies")
    )


def _salt_bucket_count(key: str, bucket_counts: dict[int, int]) -> Column:
    entries = ", ".join(
        f"{hot_key}L, {count}" for hot_key, count in bucket_counts.items()
    )
    return (
        F.expr(f"coalesce(map({entries})[`{key}`], 1)") if bucket_counts else F.lit(1)
    )
