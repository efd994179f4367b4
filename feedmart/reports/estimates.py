"""Low-cost profiling of large tables: single-pass sketches and a sample for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import to_utc_date
from feedmart.model.star import KEY, drop_null_ids
from feedmart.operators.joins import lookup_join
from feedmart.operators.per_key import count_by_key, top_n_per_key
from feedmart.operators.sketches import estimate_frequent_keys, limit_scan_tasks
from feedmart.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2 ** 14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14

# The relative rank error of a percentile is about 1 / accuracy.
_QUANTILE_ACCURACY = 2_500


def distinct_ids_by_period(raw: DataFrame) -> DataFrame:
    """Return fetch counts and approximate distinct comic counts per UTC month, per year and overall.

    HLL sketches are built once per month, then merged for the yearly and overall estimates.
    """
    fetch_date = to_utc_date("fetched_at")
    year = F.col("fetch_year")
    month = F.col("fetch_month")
    fetches = limit_scan_tasks(drop_null_ids(raw))
    monthly = fetches.groupBy(
        F.year(fetch_date).alias("fetch_year"), F.month(fetch_date).alias("fetch_month")
    ).agg(F.count("*").alias("fetches"), F.hll_sketch_agg(KEY, _HLL_BITS).alias("ids"))
    period_labels = F.array(
        F.format_string("%04d-%02d", year, month),
        F.format_string("%04d", year),
        F.lit("all"),
    )
    periods = F.when(year.isNull(), F.lit(["unknown", "all"])).otherwise(period_labels)
    merged = (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(F.sum("fetches").alias("fetches"), F.hll_union_agg("ids").alias("ids"))
    )
    # An unmerged sketch's estimate depends on row order. A self-union makes it order-independent.
    return merged.select(
        "period",
        "fetches",
        F.hll_sketch_estimate(F.hll_union("ids", "ids")).alias("approx_ids"),
    )


def estimate_quantiles(
    df: DataFrame, measures: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the approximate percentiles and the exact non-null count of each measure."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(
                F.col(name).cast("double"), fractions, _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in measures
    ]
    return (
        limit_scan_tasks(df)
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline_outer("summaries"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("index", "percent"))
        .select(
            "measure",
            "percent",
            "value_count",
            F.get("estimates", "index").alias("estimate"),
        )
    )


def find_frequently_fetched_comics(
    raw: DataFrame, min_share: float = 0.009
) -> DataFrame:
    """Return the comics estimated to account for more than ``min_share`` of the raw rows with a non-null id."""
    return estimate_frequent_keys(raw, KEY, min_share)


def sample_per_year(dim: DataFrame, sample_size: int = 10, seed: int = 0) -> DataFrame:
    """Return a deterministic sample stratified by year, taking the comics with the lowest id hashes."""
    comics = materialize(
        drop_null_ids(dim).select(KEY, "title", "published_date", "publish_year")
    )
    id_hash = F.xxhash64(F.lit(seed), KEY)
    sampled = top_n_per_key(
        comics, ["publish_year"], [id_hash.asc(), F.asc(KEY)], sample_size, "slot"
    )
    with_counts = lookup_join(
        sampled, count_by_key(comics, ["publish_year"], "year_comics"), ["publish_year"]
    )
    return with_counts.select(
        "publish_year", "slot", "year_comics", KEY, "title", "published_date"
    )
