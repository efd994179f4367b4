"""Publish the seven business reports together."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.concurrency import run_concurrently
from feedmart.operators.joins import union_all
from feedmart.reports import rankings, trends
from feedmart.sources import files
from feedmart.sources.tables import replace_table

REPORTS: dict[str, Callable[[DataFrame, DataFrame], DataFrame]] = {
    "kpi_summary": lambda dim, fact: trends.kpi_summary(fact),
    "yearly_trend": trends.yearly_trend,
    "top_by_views": partial(rankings.top_comics, ranking=rankings.BY_VIEWS),
    "top_by_review": partial(rankings.top_comics, ranking=rankings.BY_REVIEW),
    "top_by_cost": partial(rankings.top_comics, ranking=rankings.BY_COST),
    "top_by_value": partial(rankings.top_comics, ranking=rankings.BY_VALUE),
    "most_recent": partial(rankings.top_comics, ranking=rankings.BY_DATE),
}


def publish_reports(
    dim: DataFrame, fact: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Overwrite each report in a subfolder named after it and return the written tables.

    A DataFrame's file listing is fixed at creation, so all reports read the same snapshot of the model.
    """

    def publish(name: str) -> DataFrame:
        return replace_table(REPORTS[name](dim, fact), files.join(folder, name))

    written = run_concurrently(
        dim.sparkSession, *(partial(publish, name) for name in REPORTS)
    )
    return dict(zip(REPORTS, written, strict=True))


def build_report_index(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union all published rows into an index of report name, position, comic or year, views and cost."""
    column_renames = {"avg_views": "views", "total_cost_eur": "cost_eur"}
    positions = {
        "kpi_summary": F.lit(1),
        "yearly_trend": F.row_number().over(Window.orderBy("publish_year")),
    }
    index_rows = union_all(
        df.withColumnsRenamed(column_renames).withColumns(
            {"report": F.lit(name), "position": positions.get(name, F.col("position"))}
        )
        for name, df in reports.items()
    )
    return index_rows.select(
        "report", "position", "comic_id", "publish_year", "views", "cost_eur"
    )
