"""Sketches, sampling and fitted models. These guarantee bounds, not exact rows, so they have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.model import star
from feedmart.queries.dataset import Dataset
from feedmart.reports import estimates, forecast, regression


def approx_loaded_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct comics fetched per month, per year and overall."""
    return estimates.distinct_ids_by_period(Dataset(spark, folder).raw)


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of the three measures."""
    return estimates.estimate_quantiles(Dataset(spark, folder).fact, schemas.MEASURES)


def approx_refetch_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Find the heavy hitters: comics that each account for about 1% or more of the raw rows."""
    return estimates.find_frequently_fetched_comics(Dataset(spark, folder).raw)


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of ten comics per year."""
    return estimates.sample_per_year(
        star.to_dimension(star.staging(Dataset(spark, folder).raw))
    )


def cost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the actual cost of the latest twelve months with a forecast fitted on earlier months."""
    return forecast.backtest_cost_forecast(
        star.staging(Dataset(spark, folder).raw)
    ).months


def views_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress views on title length, review score, year and the presence of a transcript."""
    return regression.fit_views(*Dataset(spark, folder).star)
