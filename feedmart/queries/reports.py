"""Queries for the business reports."""

from pyspark.sql import DataFrame, SparkSession

from feedmart.model import star
from feedmart.plans import publish
from feedmart.queries import shared_sql as sql
from feedmart.queries.dataset import Dataset
from feedmart.queries.model import BUILD_STAGING_SQL
from feedmart.reports import rankings, schedule, trends
from feedmart.sources import tables

_VIEWS_PER_EURO_CTES = f"""{sql.STAR_JOIN_CTE},
valued AS (SELECT *, {sql.rounded_ratio("views", "cost_eur")} AS views_per_euro FROM pairs)"""


def _ranking_sql(order_by: str, columns: str, limit: int) -> str:
    return f"""
WITH {_VIEWS_PER_EURO_CTES}
SELECT (row_number() OVER (ORDER BY {order_by}, comic_id, {columns}))::INTEGER AS position, comic_id, {columns}
FROM valued QUALIFY position <= {limit}"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the dimension and fact tables to return each comic's title and measures."""
    return rankings.star_join(*Dataset(spark, data_dir).star)


STAR_JOIN_SQL = f"WITH {sql.STAR_JOIN_CTE} SELECT comic_id, title, title_letter_count, views, review_score, cost_eur FROM pairs"


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the joined model as a table with a full refresh and read it back."""
    dataset = Dataset(spark, data_dir)
    return tables.replace_table(
        rankings.star_join(*dataset.star), dataset.output("joined_model")
    )


REPLACE_TABLE_SQL = STAR_JOIN_SQL


def preview_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows of the joined model."""
    return rankings.preview(*Dataset(spark, data_dir).star)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten staging rows, ordered by ID."""
    return star.staging(Dataset(spark, data_dir).raw).orderBy(star.KEY).limit(10)


PREVIEW_SQL = f"{BUILD_STAGING_SQL} ORDER BY comic_id NULLS FIRST LIMIT 10"


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the comic count, average views and review score, and total and average cost."""
    return trends.kpi_summary(Dataset(spark, data_dir).fact)


KPI_SUMMARY_SQL = f"""
SELECT {sql.KPI_AGGREGATES}, {sql.rounded_ratio("sum(cost_eur)", "count(cost_eur)")} AS avg_cost_eur FROM stored_fact"""


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the comic count, average views and review score, and total cost per publication year."""
    return trends.yearly_trend(*Dataset(spark, data_dir).star)


YEARLY_TREND_SQL = f"""
WITH {sql.STAR_JOIN_CTE}
SELECT publish_year, {sql.KPI_AGGREGATES} FROM pairs GROUP BY publish_year ORDER BY publish_year NULLS FIRST"""


def top_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed comics."""
    return rankings.top_comics(*Dataset(spark, data_dir).star, rankings.BY_VIEWS)


TOP_BY_VIEWS_SQL = _ranking_sql(
    "views DESC", "title, published_date, views, review_score, cost_eur", 5
)


def top_by_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten comics by review score, breaking ties by views."""
    return rankings.top_comics(*Dataset(spark, data_dir).star, rankings.BY_REVIEW)


TOP_BY_REVIEW_SQL = _ranking_sql(
    "review_score DESC, views DESC",
    "title, published_date, review_score, views, cost_eur",
    10,
)


def top_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive comics."""
    return rankings.top_comics(*Dataset(spark, data_dir).star, rankings.BY_COST)


TOP_BY_COST_SQL = _ranking_sql(
    "cost_eur DESC", "title, title_letter_count, cost_eur, views, review_score", 10
)


def top_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five comics with the most views per euro."""
    return rankings.top_comics(*Dataset(spark, data_dir).star, rankings.BY_VALUE)


TOP_BY_VALUE_SQL = _ranking_sql(
    "views_per_euro DESC", "title, views, cost_eur, views_per_euro, review_score", 5
)


def most_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently published comics."""
    return rankings.top_comics(*Dataset(spark, data_dir).star, rankings.BY_DATE)


MOST_RECENT_SQL = _ranking_sql(
    "published_date DESC", "title, published_date, views, review_score, cost_eur", 10
)


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven reports from one model snapshot and return an index with one entry per written row."""
    dataset = Dataset(spark, data_dir)
    return publish.build_report_index(
        publish.publish_reports(*dataset.star, dataset.output("reports"))
    )


_RANKINGS = {
    "top_by_views": TOP_BY_VIEWS_SQL,
    "top_by_review": TOP_BY_REVIEW_SQL,
    "top_by_cost": TOP_BY_COST_SQL,
    "top_by_value": TOP_BY_VALUE_SQL,
    "most_recent": MOST_RECENT_SQL,
}

PUBLISH_REPORTS_SQL = f"""
SELECT 'yearly_trend' AS report, (row_number() OVER (ORDER BY publish_year NULLS FIRST))::INTEGER AS position,
    NULL::BIGINT AS comic_id, publish_year, avg_views AS views, total_cost_eur AS cost_eur
FROM ({YEARLY_TREND_SQL})
UNION ALL SELECT 'kpi_summary', 1, NULL, NULL, avg_views, total_cost_eur FROM ({KPI_SUMMARY_SQL})
""" + "\n".join(
    f"UNION ALL SELECT '{name}', position, comic_id, NULL, views, cost_eur FROM ({ranking_sql})"
    for name, ranking_sql in _RANKINGS.items()
)


def top_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five comics per year for each of views, review score, cost and views per euro."""
    return rankings.top_per_year(*Dataset(spark, data_dir).star)


TOP_PER_YEAR_SQL = f"""
WITH {_VIEWS_PER_EURO_CTES},
scores AS (
    SELECT publish_year, comic_id, title, unnest(['views', 'review_score', 'cost_eur', 'views_per_euro']) AS ranking,
        unnest([views, review_score, cost_eur, views_per_euro]) AS score
    FROM valued)
SELECT publish_year, ranking,
    (row_number() OVER (PARTITION BY publish_year, ranking ORDER BY score DESC, comic_id, title))::INTEGER AS position,
    comic_id, title, score
FROM scores WHERE score IS NOT NULL QUALIFY position <= 5"""


def value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all comics by views per euro, with cumulative views and cost."""
    return rankings.value_ranking(*Dataset(spark, data_dir).star)


VALUE_RANKING_SQL = f"""
WITH {_VIEWS_PER_EURO_CTES},
placed AS (
    SELECT row_number() OVER (ORDER BY views_per_euro DESC, comic_id, views, cost_eur) AS position,
        comic_id, views, cost_eur, views_per_euro
    FROM valued WHERE views IS NOT NULL AND cost_eur > 0)
SELECT *, (sum(views) OVER so_far)::BIGINT AS cumulative_views,
    (sum(cost_eur) OVER so_far)::BIGINT AS cumulative_cost_eur
FROM placed WINDOW so_far AS (ORDER BY position)"""


def period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the KPIs by month, by year and overall."""
    return trends.period_rollup(*Dataset(spark, data_dir).star)


PERIOD_ROLLUP_SQL = f"""
WITH {sql.STAR_JOIN_CTE}
SELECT CASE grouping(publish_year, publish_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
    publish_year, publish_month, {sql.KPI_AGGREGATES}
FROM pairs GROUP BY ROLLUP (publish_year, publish_month)"""


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly comic counts and cost year over year, with a running total of cost."""
    return trends.year_over_year(*Dataset(spark, data_dir).star)


YEAR_OVER_YEAR_SQL = f"""
WITH {sql.STAR_JOIN_CTE},
months AS (
    SELECT date_trunc('month', published_date)::DATE AS month_start, count(*) AS total_comics,
        coalesce(sum(cost_eur), 0)::BIGINT AS total_cost_eur
    FROM pairs WHERE published_date IS NOT NULL GROUP BY 1)
SELECT months.*, prior.total_comics AS prior_comics, prior.total_cost_eur AS prior_cost_eur,
    (months.total_cost_eur - prior.total_cost_eur) / nullif(prior.total_cost_eur, 0) AS cost_growth,
    (sum(months.total_cost_eur) OVER (ORDER BY months.month_start))::BIGINT AS cost_to_date_eur
FROM months LEFT JOIN months prior ON prior.month_start + INTERVAL 1 YEAR = months.month_start"""


def publishing_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly adherence to the Monday, Wednesday and Friday publishing schedule."""
    return schedule.publishing_cadence(star.staging(Dataset(spark, data_dir).raw))


PUBLISHING_CADENCE_SQL = f"""
WITH {sql.STAGING_CTE},
daily AS (
    SELECT published_date AS day, count(*) AS dated FROM staging
    WHERE comic_id IS NOT NULL AND published_date IS NOT NULL GROUP BY 1),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily),
calendar AS (
    SELECT day, isodow(day) IN (1, 3, 5) AS due, coalesce(dated, 0) AS dated FROM days LEFT JOIN daily USING (day))
SELECT year(day)::INTEGER AS calendar_year, sum(dated)::BIGINT AS comics,
    sum(CASE WHEN due THEN 0 ELSE dated END)::BIGINT AS off_schedule_comics,
    count(*) FILTER (due) AS scheduled_days, count(*) FILTER (due AND dated = 0) AS empty_days
FROM calendar GROUP BY 1"""
