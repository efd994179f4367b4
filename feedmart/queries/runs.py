"""End-to-end pipeline runs from the feed or the raw table to a validated model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.plans.refresh import BLOCKED, FAILED, ScheduledRun, set_up
from feedmart.plans.subscribers import RAW_BY_RUN_SCHEMA, load_polling_runs
from feedmart.queries import shared_sql as sql
from feedmart.queries.dataset import HEAD_URL, Dataset
from feedmart.queries.feed import FRESHNESS_GATE_SQL
from feedmart.reports.trends import yearly_trend
from feedmart.schemas import INT, LONG, STRING, columns_of, schema_of
from feedmart.scratch import create_local_df
from feedmart.sources.tables import AppendTable

_REFRESHED_SQL = f"""{sql.POLLS_CTE}, {sql.PARSED_CTE}, {sql.strict_load_ctes("raw_comics", "loaded")},
{sql.model_ctes("loaded")}, {sql.checks_cte("dim", "fact")}"""


def _create_scheduled_run(dataset: Dataset) -> ScheduledRun:
    return ScheduledRun(
        dataset.feed, dataset.working_raw(), dataset.working_model(), run_id="scheduled"
    )


def poll_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new comics for each polling run and report the row count or the reason nothing was loaded."""
    dataset = Dataset(spark, data_dir)
    return load_polling_runs(
        dataset.feed,
        AppendTable(spark, dataset.output("raw_by_run"), RAW_BY_RUN_SCHEMA),
    )


POLL_AND_LOAD_SQL = f"""
WITH runs AS ({FRESHNESS_GATE_SQL}), {sql.POLLS_CTE}, {sql.PARSED_CTE},
pending AS (
    SELECT run_id, unnest(range(known_id, announced_id)) + 1 AS requested_id
    FROM (FROM polls WHERE attempt <= 24 AND coalesce(announced_id > known_id, true)
          QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY attempt, poll_id) = 1)),
blockers AS (
    SELECT run_id, requested_id AS failed_id, coalesce(reason, 'no_response') AS reason, error
    FROM ({sql.select_responses("FROM pending", "from_first")}) WHERE NOT usable
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_id) = 1)
SELECT run_id,
    CASE WHEN failed_id IS NOT NULL THEN 'load_failed' WHEN outcome = 'new' THEN 'loaded'
         WHEN outcome = 'error' THEN 'head_failed' WHEN outcome = 'nothing_new' THEN 'window_used_up'
         ELSE outcome END AS status,
    CASE WHEN status = 'loaded' THEN new_ids ELSE 0 END AS rows_loaded, failed_id, reason, error
FROM runs LEFT JOIN blockers USING (run_id)"""


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled refresh and return the model with its failed check count, or no rows if blocked."""
    scheduled_run = _create_scheduled_run(Dataset(spark, data_dir))
    if scheduled_run.run().tasks[-1].status == BLOCKED:
        return create_local_df(
            spark,
            [],
            schema_of(**columns_of(schemas.COMIC_OVERVIEW), failed_checks=LONG),
        )
    failed_count_df = scheduled_run.model.check_report.read().agg(
        F.count_if(~F.col("passed"))
    )
    return (
        scheduled_run.model.overview()
        .dropna(subset="comic_id")
        .withColumn("failed_checks", failed_count_df.scalar())
    )


SCHEDULED_REFRESH_SQL = f"""
WITH {_REFRESHED_SQL}
SELECT comic_id, title, published_date, title_letter_count, views, review_score, cost_eur,
    (SELECT count(*) FROM checks WHERE failed_records > 0) AS failed_checks
FROM dim JOIN fact USING (comic_id) WHERE EXISTS (FROM loaded_rows)"""


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled refresh and return its check report, or no rows if blocked."""
    scheduled_run = _create_scheduled_run(Dataset(spark, data_dir))
    scheduled_run.run()
    return scheduled_run.model.check_report.read_or_empty().select(
        "suite", "check_name", "failed_records", "passed"
    )


REFRESH_MODEL_SQL = f"""
WITH {_REFRESHED_SQL}
SELECT *, failed_records = 0 AS passed FROM checks WHERE EXISTS (FROM loaded_rows)"""


def scheduled_refresh_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a scheduled run after ``refresh_dim``, resume from its saved state and return the task results."""
    dataset = Dataset(spark, data_dir)
    report = _create_scheduled_run(dataset).run(last_task="refresh_dim")
    if report.tasks[0].status != FAILED:
        report = _create_scheduled_run(dataset).run()
    rows = [
        (result.task, position, result.status, result.attempt, result.row_count)
        for position, result in enumerate(report.tasks, 1)
    ]
    return create_local_df(
        spark,
        rows,
        schema_of(
            task=STRING, position=INT, status=STRING, attempt=INT, row_count=LONG
        ),
    )


SCHEDULED_REFRESH_RESUME_SQL = f"""
WITH {_REFRESHED_SQL},
tasks (task, position, attempt, row_count) AS (
    SELECT 'load_raw', 1, 1, count(*) FROM loaded
    UNION ALL SELECT 'refresh_staging', 2, 1, count(*) FROM dim
    UNION ALL SELECT 'refresh_dim', 3, 1, count(*) FROM dim
    UNION ALL SELECT 'refresh_fact', 4, 2, count(*) FROM fact
    UNION ALL SELECT 'run_all_checks', 5, 2, sum(failed_records)::BIGINT FROM checks),
judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM loaded_rows) THEN CASE WHEN position = 1 THEN 'failed' ELSE 'blocked' END
        WHEN position = 5 AND row_count > 0 THEN 'failed' ELSE 'done' END AS status
    FROM tasks)
SELECT task, position, status, CASE WHEN status <> 'blocked' THEN attempt END AS attempt,
    CASE WHEN status <> 'blocked' THEN row_count END AS row_count
FROM judged"""


def initial_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the model with an initial full load and return the yearly trend."""
    dataset = Dataset(spark, data_dir)
    model = dataset.working_model()
    set_up(
        dataset.feed,
        dataset.working_raw(empty=True),
        model,
        dataset.output("rejects"),
        HEAD_URL,
    )
    return yearly_trend(model.dim.read(), model.fact.read())


INITIAL_FULL_LOAD_SQL = f"""
WITH {sql.POLLS_CTE}, {sql.PARSED_CTE},
trial AS MATERIALIZED (
    SELECT document.*, polled_at AS fetched_at, NULL AS source_url, body AS raw_json
    FROM ({sql.documents("head_polls")}) WHERE reason IS NULL ORDER BY sent_num DESC, poll_id DESC LIMIT 1),
loaded AS (FROM trial UNION ALL SELECT {sql.RAW_COLUMNS} FROM ({sql.select_responses(sql.select_missing_ids("trial"))}) WHERE usable),
{sql.model_ctes("loaded")}
SELECT publish_year, {sql.KPI_AGGREGATES} FROM dim JOIN fact USING (comic_id) GROUP BY publish_year"""


def rebuild_and_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the model from the raw table and return the results of all twelve checks."""
    dataset = Dataset(spark, data_dir)
    return dataset.working_model().rebuild(dataset.raw).rows.drop("gate_passed")


REBUILD_AND_CHECK_SQL = f"""
WITH {sql.MODEL_CTES}, {sql.checks_cte("dim", "fact")}
SELECT *, (SELECT count(*) FROM dim) AS checked_rows, failed_records = 0 AS passed FROM checks"""
