"""Queries on refetched comics: compaction, upserts, version history and linked series."""

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.model import history, series, star
from feedmart.model.star import KEY
from feedmart.operators.joins import lookup_join
from feedmart.plans import maintenance
from feedmart.plans.build import DIM_TABLE, FACT_TABLE, STAGING_VIEW
from feedmart.plans.views import CatalogModel
from feedmart.queries import shared_sql as sql
from feedmart.queries.dataset import PAGE_URL, Dataset
from feedmart.sources.blocks import IDS_PER_BLOCK
from feedmart.sources.tables import AppendTable, replace_table

# Rows fetched at or after these cutoffs are merged into tables built from the earlier rows.
MERGE_FROM = datetime.datetime(2024, 7, 1, tzinfo=datetime.UTC)
REFRESH_FROM = datetime.datetime(2024, 12, 23, tzinfo=datetime.UTC)


def compact_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the raw table and return each comic's latest fetch with its archived row count."""
    dataset = Dataset(spark, folder)
    archive_table = AppendTable(spark, dataset.output("archive"), schemas.RAW)
    return maintenance.compact_raw(
        dataset.raw, dataset.working_raw(empty=True), archive_table, run_id="query"
    )


COMPACT_RAW_SQL = f"""
SELECT {sql.RAW_COLUMNS}, count(*) OVER (PARTITION BY comic_id) - 1 AS superseded_rows FROM raw_comics
QUALIFY row_number() OVER (PARTITION BY comic_id ORDER BY {sql.LATEST_FIRST}) = 1"""


def upsert_model(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the rows fetched since ``MERGE_FROM`` and return the model with each comic's merge action."""
    dataset = Dataset(spark, folder)
    initial_df, new_df = dataset.raw_split_at(MERGE_FROM)
    model = dataset.working_model(IDS_PER_BLOCK)
    model.build(initial_df)
    changes_df = model.merge(new_df)
    return lookup_join(model.overview(), changes_df, [KEY]).fillna(
        {"action": "unchanged"}
    )


UPSERT_MODEL_SQL = f"""
WITH {sql.MODEL_CTES}, {sql.earlier_dimension_cte(MERGE_FROM)}, changed AS (FROM dim EXCEPT FROM earlier)
SELECT *, CASE
    WHEN NOT EXISTS (FROM earlier WHERE earlier.comic_id IS NOT DISTINCT FROM merged.comic_id) THEN 'inserted'
    WHEN EXISTS (FROM changed WHERE changed.comic_id IS NOT DISTINCT FROM merged.comic_id) THEN 'updated'
    ELSE 'unchanged' END AS action
FROM ({sql.OVERVIEW_SELECT}) merged"""


def reopen_model_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Query a published model by name from another session after appending the rows fetched since ``MERGE_FROM``.

    The staging view reflects the new rows, while the dimension and fact tables remain as published.
    """
    dataset = Dataset(spark, folder)
    database = f"model_{uuid.uuid4().hex}"
    initial_df, new_df = dataset.raw_split_at(MERGE_FROM)
    raw_table = dataset.working_raw(empty=True)
    raw_table.create()
    raw_table.append(initial_df)
    publisher = CatalogModel(spark.newSession(), dataset.output("model"), database)
    publisher.publish(raw_table.path)
    publisher.close()

    model = CatalogModel(spark, dataset.output("model"), database)
    model.open()
    model.append(new_df)
    result_df = spark.sql(
        f"""
        SELECT staged.comic_id, staged.title AS staged_title, fetched_at, coalesce(in_model, false) AS in_model,
            dim.title AS model_title, views, review_score, cost_eur
        FROM {model.name_of(STAGING_VIEW)} staged
        LEFT JOIN (SELECT *, true AS in_model FROM {model.name_of(DIM_TABLE)}) dim ON staged.comic_id <=> dim.comic_id
        LEFT JOIN {model.name_of(FACT_TABLE)} fact ON staged.comic_id <=> fact.comic_id"""
    )
    model.close()
    return result_df


REOPEN_MODEL_BY_NAME_SQL = f"""
WITH {sql.STAGING_CTE}, {sql.earlier_dimension_cte(MERGE_FROM)}
SELECT staging.comic_id, staging.title AS staged_title, fetched_at, built IS NOT NULL AS in_model,
    dim.title AS model_title, views, review_score, cost_eur
FROM staging
LEFT JOIN (SELECT *, true AS built FROM earlier) dim ON staging.comic_id IS NOT DISTINCT FROM dim.comic_id
LEFT JOIN ({sql.select_fact("earlier")}) fact ON staging.comic_id IS NOT DISTINCT FROM fact.comic_id"""


def refresh_changed_years(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rows fetched since ``REFRESH_FROM`` to the dimension and report the rewritten year partitions."""
    dataset = Dataset(spark, folder)
    initial_df, new_df = dataset.raw_split_at(REFRESH_FROM)
    dim_table = maintenance.dimension_by_year(spark, dataset.output("dim_by_year"))
    maintenance.write_dimension_by_year(initial_df, dim_table)
    return maintenance.refresh_changed_years(new_df, dim_table)


REFRESH_CHANGED_YEARS_SQL = f"""
WITH {sql.MODEL_CTES}, {sql.earlier_dimension_cte(REFRESH_FROM)},
sides AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS before, count(*) FILTER (is_new) AS after
    FROM (SELECT *, false AS is_new FROM earlier UNION ALL SELECT *, true FROM dim) GROUP BY ALL)
SELECT publish_year, sum(before)::BIGINT AS rows_before, sum(after)::BIGINT AS rows_after,
    bool_or(before <> after) AS rewritten
FROM sides GROUP BY publish_year"""


def comic_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history table: every version of each comic with its validity period."""
    dataset = Dataset(spark, folder)
    return replace_table(
        history.build_version_history(dataset.raw), dataset.output("history")
    )


_TIMED_SQL = (
    "timed AS (FROM raw_comics WHERE comic_id IS NOT NULL AND fetched_at IS NOT NULL)"
)

COMIC_HISTORY_SQL = f"""
WITH {_TIMED_SQL},
fetches AS (FROM timed QUALIFY row_number() OVER (PARTITION BY comic_id, fetched_at ORDER BY {sql.LATEST_FIRST}) = 1),
contents AS (
    SELECT *, struct_pack(title, safe_title, alt, img_url, transcript, news, link, published_date) AS content
    FROM ({sql.select_cleaned("fetches")})),
starts AS (
    SELECT *, row_number() OVER in_time AS place, count(*) OVER (PARTITION BY comic_id) AS places FROM contents
    WINDOW in_time AS (PARTITION BY comic_id ORDER BY fetched_at)
    QUALIFY content IS DISTINCT FROM lag(content) OVER in_time)
SELECT comic_id, row_number() OVER versions AS version_no, fetched_at AS valid_from,
    lead(fetched_at) OVER versions AS valid_to, title, published_date, title_letter_count,
    coalesce(lead(place) OVER versions, places + 1) - place AS fetches
FROM starts WINDOW versions AS (PARTITION BY comic_id ORDER BY fetched_at)"""


def kpi_as_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the comic count and total cost as of the end of each load month."""
    return history.kpis_by_load_month(Dataset(spark, folder).raw)


KPI_AS_OF_MONTH_SQL = f"""
WITH {_TIMED_SQL},
fetches AS (
    SELECT comic_id, date_trunc('month', {sql.utc_date("fetched_at")})::DATE AS fetched_in,
        coalesce(5 * {sql.letters("title")}, 0) AS cost,
        row_number() OVER (PARTITION BY comic_id ORDER BY {sql.LATEST_FIRST}) AS age
    FROM timed),
states AS (
    SELECT month_start, comic_id, arg_min(cost, age) AS cost, min(fetched_in) AS first_fetched_in
    FROM (SELECT DISTINCT fetched_in AS month_start FROM fetches) JOIN fetches ON fetched_in <= month_start
    GROUP BY ALL)
SELECT month_start, count(*) AS total_comics, count(*) FILTER (first_fetched_in = month_start) AS new_comics,
    sum(cost)::BIGINT AS total_cost_eur
FROM states GROUP BY month_start"""


def linked_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each comic's series (its connected component in the link graph) with the series size and cost."""
    return series.assign_comic_series(
        star.staging(Dataset(spark, folder).raw), PAGE_URL
    )


LINKED_SERIES_SQL = f"""
WITH RECURSIVE {sql.STAGING_CTE},
comics AS MATERIALIZED (FROM staging WHERE comic_id IS NOT NULL),
links AS (
    SELECT source.comic_id AS here, target.comic_id AS there
    FROM comics source JOIN comics target ON source.link = 'https://feed.example/' || target.comic_id || '/'),
neighbours AS MATERIALIZED (FROM links UNION SELECT there, here FROM links),
reached (comic_id, here) AS (
    SELECT comic_id, comic_id FROM comics UNION SELECT comic_id, there FROM reached JOIN neighbours USING (here)),
members AS (SELECT comic_id, min(here) AS series_id FROM reached GROUP BY comic_id)
SELECT comic_id, series_id, count(*) OVER series AS series_size,
    (sum(coalesce(5 * title_letter_count, 0)) OVER series)::BIGINT AS series_cost_eur
FROM members JOIN comics USING (comic_id) WINDOW series AS (PARTITION BY series_id)"""
