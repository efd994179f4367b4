"""Queries for the staging view, the dimension and fact tables, and their individual transformations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.functions import dates, measures, text
from feedmart.model import star
from feedmart.model.star import CHARACTER_RULES, KEY, LETTER_RULES
from feedmart.operators.joins import distinct_keys
from feedmart.queries import shared_sql as sql
from feedmart.queries.dataset import Dataset
from feedmart.reports import trends
from feedmart.sources import tables

_OPTIONAL_TEXT_COLUMNS = schemas.TEXT_COLUMNS[1:]


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view: the latest record per comic, cleaned, with a title letter count."""
    dataset = Dataset(spark, data_dir)
    return dataset.working_model().refresh_staging(dataset.raw)


BUILD_STAGING_SQL = f"""
WITH {sql.STAGING_CTE}
SELECT comic_id, title, safe_title, alt, img_url, transcript, news, link, published_date, year, month, day,
    fetched_at, title_letter_count
FROM staging"""


def build_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension table from the staging view and read it back."""
    dataset = Dataset(spark, data_dir)
    return dataset.working_model().refresh_dim(dataset.raw)


BUILD_DIMENSION_SQL = sql.select_dimension("raw_comics")


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension, build the fact table from it and read the fact table back."""
    dataset = Dataset(spark, data_dir)
    model = dataset.working_model()
    model.build(dataset.raw)
    return model.fact.read()


BUILD_FACT_SQL = f"WITH {sql.MODEL_CTES} FROM fact"


def build_staging_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging with ``CHARACTER_RULES``: blank titles become null and all characters are counted."""
    staging_df = star.staging(Dataset(spark, data_dir).raw, CHARACTER_RULES)
    return staging_df.select(KEY, "title", "published_date", "title_letter_count")


BUILD_STAGING_DOCUMENTED_SQL = f"""
WITH {sql.STAGING_CTE}
SELECT comic_id, nullif(title, '') AS title, published_date, nullif(length(title), 0) AS title_letter_count
FROM staging"""


def build_fact_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows with ``CHARACTER_RULES``, which use different hash salts and a per-character cost."""
    return star.fact(
        star.staging(Dataset(spark, data_dir).raw, CHARACTER_RULES), CHARACTER_RULES
    )


BUILD_FACT_DOCUMENTED_SQL = f"""
WITH titles AS MATERIALIZED ({BUILD_STAGING_DOCUMENTED_SQL})
{sql.select_fact("titles", views_salt="", review_salt="-review")}"""


def build_fact_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from the stored dimension, deriving measures from each ID's hash fingerprint."""
    return star.fact(Dataset(spark, data_dir).dim)


BUILD_FACT_FINGERPRINT_SQL = f"""
WITH ids AS (SELECT DISTINCT comic_id, 0 AS title_letter_count FROM stored_dim)
SELECT comic_id, views, review_score, 5 * title_letter_count AS cost_eur
FROM stored_dim LEFT JOIN ({sql.select_fact("ids")}) USING (comic_id)"""


def raw_to_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly trend directly from the raw table, without a stored model or a join."""
    staging_df = star.staging(star.drop_null_ids(Dataset(spark, data_dir).raw))
    return trends.yearly_trend_of_comics(
        star.with_measures(star.to_dimension(staging_df))
    )


RAW_TO_YEARLY_TREND_SQL = f"""
WITH {sql.MODEL_CTES}
SELECT publish_year, {sql.KPI_AGGREGATES} FROM dim JOIN fact USING (comic_id) GROUP BY publish_year"""


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw table with its declared schema."""
    return Dataset(spark, data_dir).raw


SCAN_TABLE_SQL = f"SELECT {sql.RAW_COLUMNS} FROM raw_comics"


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the comics and their measures as the ``measured_comics`` view and read it back."""
    measures_df = star.with_measures(star.staging(Dataset(spark, data_dir).raw))
    return tables.publish_view(
        measures_df.select(*schemas.COMIC_OVERVIEW.names), "measured_comics"
    )


PUBLISH_VIEW_SQL = f"WITH {sql.MODEL_CTES} {sql.OVERVIEW_SELECT}"


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table, keeping the latest record per comic without cleaning it."""
    return star.latest_fetches(Dataset(spark, data_dir).raw)


LATEST_PER_KEY_SQL = f"SELECT {sql.RAW_COLUMNS} FROM {sql.latest('raw_comics')}"


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing whitespace from each raw record's title."""
    return Dataset(spark, data_dir).raw.select(
        KEY, "fetched_at", text.trim_text("title").alias("title")
    )


TRIM_TEXT_SQL = (
    f"SELECT comic_id, fetched_at, {sql.trimmed('title')} AS title FROM raw_comics"
)


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the raw table's optional text columns and convert blank values to null."""
    return star.clean_fetches(Dataset(spark, data_dir).raw).select(
        KEY, "fetched_at", *_OPTIONAL_TEXT_COLUMNS
    )


BLANK_TO_NULL_SQL = f"SELECT comic_id, fetched_at, {', '.join(_OPTIONAL_TEXT_COLUMNS)} FROM ({sql.select_cleaned('raw_comics')})"


def letter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ASCII letters in each raw record's title."""
    return Dataset(spark, data_dir).raw.select(
        KEY, "title", text.letter_count("title").alias("title_letter_count")
    )


LETTER_COUNT_SQL = f"SELECT comic_id, title, {sql.letters('title')} AS title_letter_count FROM raw_comics"


def assemble_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date from each raw record's year, month and day, and return it with the stored date."""
    assembled_date = dates.try_make_date(F.col("year"), F.col("month"), F.col("day"))
    return Dataset(spark, data_dir).raw.select(
        KEY, "published_date", assembled_date.alias("assembled_date")
    )


ASSEMBLE_DATE_SQL = """
SELECT comic_id, published_date,
    CASE WHEN year BETWEEN 1 AND 9999 THEN try(make_date(year, month, day)) END AS assembled_date
FROM raw_comics"""


def stable_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic view count for each loaded ID."""
    ids_df = distinct_keys(Dataset(spark, data_dir).raw, KEY)
    return ids_df.withColumn(
        "views", measures.deterministic_views(F.col(KEY), LETTER_RULES.views_salt)
    )


STABLE_VIEWS_SQL = (
    f"WITH {sql.MODEL_CTES} SELECT comic_id, views FROM fact WHERE comic_id IS NOT NULL"
)


def stable_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a deterministic review score for each loaded ID."""
    ids_df = distinct_keys(Dataset(spark, data_dir).raw, KEY)
    return ids_df.withColumn(
        "review_score",
        measures.deterministic_review_score(F.col(KEY), LETTER_RULES.review_salt),
    )


STABLE_REVIEW_SCORE_SQL = f"WITH {sql.MODEL_CTES} SELECT comic_id, review_score FROM fact WHERE comic_id IS NOT NULL"


def unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected cost of each row in the stored dimension."""
    return Dataset(spark, data_dir).dim.select(
        KEY, "title_letter_count", star.expected_title_cost().alias("cost_eur")
    )


UNIT_COST_SQL = "SELECT comic_id, title_letter_count, 5 * title_letter_count AS cost_eur FROM stored_dim"
