"""KPI reports, overall and by period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import (
    to_hundredths,
    divide_and_round,
    sum_as_decimal,
)
from feedmart.model.star import KEY
from feedmart.operators.joins import union_all
from feedmart.operators.per_key import count_by_key
from feedmart.schemas import STRING, schema_of
from feedmart.scratch import create_local_df

# Additive aggregates used to derive the KPIs. Unlike averages, they can be weighted and re-aggregated.
_TOTALS = (
    "comics",
    "views_sum",
    "views_count",
    "score_sum",
    "score_count",
    "cost_sum",
    "cost_count",
)


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Return one row with the comic count, average views and score, and total and average cost."""
    mean_cost = divide_and_round(F.col("cost_sum"), F.col("cost_count"))
    return _totals(fact, []).select(*_metric_columns(), mean_cost.alias("avg_cost_eur"))


def yearly_trend(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the KPIs per publication year, sorted by year."""
    return _format_yearly_trend(_joined_totals(dim, fact, ["publish_year"]))


def yearly_trend_of_comics(comics: DataFrame) -> DataFrame:
    """Compute ``yearly_trend`` without a join, from denormalized rows that include the year and measures."""
    return _format_yearly_trend(_totals(comics, ["publish_year"]))


def period_rollup(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the KPIs per month, per year and overall, with the grain given by ``level``."""
    period_cols = ["publish_year", "publish_month"]
    level = F.col("level")
    exploded = _joined_totals(dim, fact, period_cols).withColumn(
        "level", F.explode(F.lit(["month", "year", "all"]))
    )
    grouping_sets = exploded.withColumns(
        {
            "publish_year": F.when(level != "all", F.col("publish_year")),
            "publish_month": F.when(level == "month", F.col("publish_month")),
        }
    )
    # Emit a grand total row even for an empty model; Spark's ``rollup`` would omit it.
    with_total = union_all(
        [
            grouping_sets,
            create_local_df(dim.sparkSession, [("all",)], schema_of(level=STRING)),
        ]
    )
    return _sum_weighted_totals(with_total, ["level", *period_cols]).select(
        "level", *period_cols, *_metric_columns()
    )


def year_over_year(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Return each month's comic count and cost, with prior-year values, cost growth and cumulative cost."""
    dated = dim.dropna(subset="published_date").withColumn(
        "month_start", F.trunc("published_date", "month")
    )
    monthly = _joined_totals(dated, fact, ["month_start"]).select(
        "month_start",
        F.col("comics").alias("total_comics"),
        F.coalesce("cost_sum", F.lit(0)).cast("long").alias("total_cost_eur"),
    )
    # This unpartitioned window has only one row per calendar month.
    month_window = Window.orderBy(F.year("month_start") * 12 + F.month("month_start"))
    prior_year_window = month_window.rangeBetween(-12, -12)
    cost = F.col("total_cost_eur")
    prior_cost = F.max("total_cost_eur").over(prior_year_window)
    return monthly.withColumns(
        {
            "prior_comics": F.max("total_comics").over(prior_year_window),
            "prior_cost_eur": prior_cost,
            "cost_growth": F.try_divide(cost - prior_cost, prior_cost),
            "cost_to_date_eur": F.sum(cost).over(month_window),
        }
    )


def _totals(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    score = to_hundredths(F.col("review_score"))
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("comics"),
        sum_as_decimal(F.col("views")).alias("views_sum"),
        F.count("views").alias("views_count"),
        sum_as_decimal(score).alias("score_sum"),
        F.count(score).alias("score_count"),
        sum_as_decimal(F.col("cost_eur")).alias("cost_sum"),
        F.count("cost_eur").alias("cost_count"),
    )


def _sum_weighted_totals(
    totals: DataFrame, group_cols: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    return totals.groupBy(*group_cols).agg(
        *(F.sum(F.col(name) * weight).alias(name) for name in _TOTALS)
    )


def _joined_totals(
    dim: DataFrame, fact: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate the joined model by weighting each id's fact totals by its dimension row count in the group."""
    weighted = count_by_key(dim, [KEY, *group_cols], "dim_rows").join(
        _totals(fact, [KEY]), KEY
    )
    return _sum_weighted_totals(weighted, group_cols, F.col("dim_rows"))


def _format_yearly_trend(totals: DataFrame) -> DataFrame:
    return totals.select("publish_year", *_metric_columns()).orderBy("publish_year")


def _metric_columns() -> list[Column]:
    return [
        F.coalesce("comics", F.lit(0)).alias("total_comics"),
        divide_and_round(F.col("views_sum"), F.col("views_count")).alias("avg_views"),
        divide_and_round(F.col("score_sum"), F.col("score_count") * 100).alias(
            "avg_review_score"
        ),
        F.col("cost_sum").cast("double").alias("total_cost_eur"),
    ]
