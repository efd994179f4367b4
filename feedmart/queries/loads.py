"""Queries that run the load jobs against a working raw table."""

from dataclasses import replace
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession

from feedmart.ingest.documents import parse_responses, to_raw_rows
from feedmart.plans import inserts, loads
from feedmart.queries import shared_sql as sql
from feedmart.queries.dataset import Dataset
from feedmart.schemas import INT, LONG, STRING, columns_of, schema_of
from feedmart.scratch import create_local_df
from feedmart.sources.json_lines import write_json_lines

_SUMMARY_SCHEMA = schema_of(
    latest_loaded_before_run=LONG,
    latest_api_comic_id=LONG,
    rows_loaded=LONG,
    failed_id=LONG,
)
_get_summary_values = attrgetter(*_SUMMARY_SCHEMA.names)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run a strict incremental load and return the appended rows. Nothing is loaded if any new comic is invalid."""
    dataset = Dataset(spark, folder)
    raw_table = dataset.working_raw()
    loads.load_pending(dataset.feed, raw_table, "incremental")
    return raw_table.read_load("incremental")


INCREMENTAL_LOAD_SQL = f"WITH {sql.POLLS_CTE}, {sql.PARSED_CTE}, {sql.strict_load_ctes('raw_comics', 'loaded')} FROM loaded_rows"


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run a strict load and return the previous high-water mark, feed head, loaded row count and first failed id."""
    dataset = Dataset(spark, folder)
    return create_local_df(
        spark,
        [_get_summary_values(loads.load_pending(dataset.feed, dataset.working_raw()))],
        _SUMMARY_SCHEMA,
    )


def _summary_sql(raw_table: str, cte_prefix: str) -> str:
    return f"""{sql.mark_of(raw_table)} AS latest_loaded_before_run, {sql.HEAD_ID} AS latest_api_comic_id,
    (SELECT count(*) FROM {cte_prefix}_rows) AS rows_loaded,
    (SELECT min(requested_id) FROM {cte_prefix}_answers WHERE NOT usable) AS failed_id"""


LOAD_SUMMARY_SQL = f"""
WITH {sql.POLLS_CTE}, {sql.PARSED_CTE}, {sql.strict_load_ctes("raw_comics", "loaded")}
SELECT {_summary_sql("raw_comics", "loaded")}"""


def incremental_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run three strict loads into one table: once with each id's first response, then twice with its latest."""
    dataset = Dataset(spark, folder)
    raw_table, runs = dataset.working_raw(), []
    for run_no, feed in enumerate(
        [replace(dataset.feed, answer="first"), dataset.feed, dataset.feed], 1
    ):
        summary = loads.load_pending(feed, raw_table)
        runs.append(
            (
                run_no,
                summary.status,
                *_get_summary_values(summary),
                raw_table.read().count(),
            )
        )
    return create_local_df(
        spark,
        runs,
        schema_of(
            run_no=INT,
            status=STRING,
            **columns_of(_SUMMARY_SCHEMA),
            raw_rows_after=LONG,
        ),
    )


INCREMENTAL_LOAD_RESTART_SQL = f"""
WITH {sql.POLLS_CTE}, {sql.PARSED_CTE},
{sql.strict_load_ctes("raw_comics", "one", "from_first")},
{sql.strict_load_ctes("one", "two")}, {sql.strict_load_ctes("two", "three")},
runs AS (
    SELECT 1 AS run_no, {_summary_sql("raw_comics", "one")}, (SELECT count(*) FROM one) AS raw_rows_after
    UNION ALL SELECT 2, {_summary_sql("one", "two")}, (SELECT count(*) FROM two)
    UNION ALL SELECT 3, {_summary_sql("two", "three")}, (SELECT count(*) FROM three))
SELECT run_no,
    CASE WHEN failed_id IS NOT NULL THEN 'failed' WHEN rows_loaded = 0 THEN 'nothing_new' ELSE 'loaded' END AS status,
    * EXCLUDE (run_no)
FROM runs"""


def backfill_load(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all missing ids, skipping failures, and return the appended rows."""
    dataset = Dataset(spark, folder)
    return loads.backfill(
        dataset.feed, dataset.working_raw(), dataset.output("rejects")
    ).load.read()


BACKFILL_LOAD_SQL = f"""
WITH {sql.POLLS_CTE}, {sql.PARSED_CTE}
SELECT {sql.RAW_COLUMNS} FROM ({sql.select_responses(sql.select_missing_ids("raw_comics"))}) WHERE usable"""


def backfill_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the ids a backfill would skip, with their rejection reasons."""
    dataset = Dataset(spark, folder)
    return loads.write_rejects(
        loads.fetch_missing_documents(dataset.feed, dataset.raw),
        dataset.output("rejects"),
    )


BACKFILL_REJECTS_SQL = f"""
WITH {sql.POLLS_CTE}, {sql.PARSED_CTE}
SELECT requested_id, coalesce(reason, 'no_response') AS reason, response_id, error, raw_json AS body
FROM ({sql.select_responses(sql.select_missing_ids("raw_comics"))}) WHERE NOT usable"""


def backfill_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat the backfill until it loads no more rows, and return one summary row per round."""
    dataset = Dataset(spark, folder)
    return loads.backfill_until_stable(
        dataset.feed, dataset.working_raw(), dataset.output("open_ids")
    )


BACKFILL_UNTIL_STABLE_SQL = f"""
WITH RECURSIVE {sql.POLLS_CTE}, {sql.PARSED_CTE},
open_ids AS MATERIALIZED (
    SELECT requested_id, min(from_first) FILTER (reason IS NULL) AS closed_in
    FROM ({sql.select_missing_ids("raw_comics")}) LEFT JOIN parsed USING (requested_id) GROUP BY requested_id),
passes AS (
    SELECT 1 AS round_no, count(*) AS ids_requested, count(*) FILTER (closed_in = 1) AS rows_loaded FROM open_ids
    UNION ALL
    SELECT round_no + 1, ids_requested - rows_loaded, (SELECT count(*) FROM open_ids WHERE closed_in = round_no + 1)
    FROM passes WHERE rows_loaded > 0)
SELECT *, ids_requested - rows_loaded AS ids_left FROM passes"""


def reload_changed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Append new versions of the loaded comics that changed at the source, and return the changes."""
    dataset = Dataset(spark, folder)
    return loads.reload_edited(dataset.responses, dataset.working_raw()).edits


_CONTENT_COLUMNS = (
    "alt",
    "img_url",
    "link",
    "news",
    "published_date",
    "safe_title",
    "title",
    "transcript",
)

RELOAD_CHANGED_DOCUMENTS_SQL = f"""
WITH {sql.PARSED_CTE}, {sql.STAGING_CTE},
refetched AS (
    FROM parsed WHERE comic_id = requested_id QUALIFY from_last = min(from_last) OVER (PARTITION BY requested_id))
SELECT comic_id, response_id,
    {sql.concat_matching_names({name: f"staging.{name} IS DISTINCT FROM fresh.{name}" for name in _CONTENT_COLUMNS})} AS changed_columns,
    staging.title AS old_title, fresh.title AS new_title,
    5 * (fresh.title_letter_count - staging.title_letter_count) AS cost_change_eur
FROM staging JOIN ({sql.select_cleaned("refetched")}) fresh USING (comic_id)
WHERE changed_columns IS NOT NULL"""


def append_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Append all distinct valid responses as one load, and return the loaded and total row counts."""
    dataset = Dataset(spark, folder)
    raw_table = dataset.working_raw()
    load = raw_table.append(to_raw_rows(parse_responses(dataset.responses.distinct())))
    return create_local_df(
        spark,
        [(load.row_count, raw_table.read().count())],
        schema_of(rows_loaded=LONG, raw_rows_after=LONG),
    )


APPEND_RAW_SQL = f"""
WITH {sql.PARSED_CTE}
SELECT count(*) AS rows_loaded, count(*) + (SELECT count(*) FROM raw_comics) AS raw_rows_after
FROM parsed WHERE reason IS NULL"""


def append_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Insert untyped rows with row-level validation, and return each row's cast values or invalid columns."""
    dataset = Dataset(spark, folder)
    return inserts.insert_rows(
        dataset.untyped_rows, dataset.working_raw(empty=True), dataset.output("rejects")
    ).verdicts


_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)"
_CAST_RULES = {
    **dict.fromkeys(("comic_id", "month", "day", "year"), (r"-?\d+", "BIGINT")),
    "published_date": (_DATE_PATTERN, "DATE"),
    "fetched_at": (_DATE_PATTERN + _TIME_PATTERN, "TIMESTAMPTZ"),
}
_CAST_EXPRESSIONS = {
    name: f"""CASE WHEN regexp_full_match({name}, '{pattern}') AND {name} NOT LIKE '0000-%'
        THEN TRY_CAST({name} AS {sql_type}) END"""
    for name, (pattern, sql_type) in _CAST_RULES.items()
}
_CAST_FAILURE_CONDITIONS = {
    name: f"{name} IS NOT NULL AND {expr} IS NULL"
    for name, expr in _CAST_EXPRESSIONS.items()
}
_CHECKED_CTE = f"checked AS (SELECT *, {sql.concat_matching_names(_CAST_FAILURE_CONDITIONS)} AS bad_columns FROM load_rows)"

APPEND_CHECKED_SQL = f"""
WITH {_CHECKED_CTE}
SELECT row_id, bad_columns IS NULL AS inserted, bad_columns,
    {", ".join(f"CASE WHEN inserted THEN {expr} END AS {name}" for name, expr in _CAST_EXPRESSIONS.items())}
FROM checked"""


def append_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Append each prepared batch atomically, and return its input, invalid and loaded row counts."""
    dataset = Dataset(spark, folder)
    return inserts.insert_batches(dataset.untyped_rows, dataset.working_raw()).verdicts


APPEND_BATCHES_SQL = f"""
WITH {_CHECKED_CTE}
SELECT batch_id, count(*) AS rows_offered, count(bad_columns) AS bad_rows,
    min(row_id) FILTER (bad_columns IS NOT NULL) AS first_bad_row_id,
    CASE WHEN bad_rows = 0 THEN rows_offered ELSE 0 END AS rows_loaded
FROM checked GROUP BY batch_id"""


def load_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw table to newline-delimited JSON, import it into a new raw table and return its rows."""
    dataset = Dataset(spark, folder)
    raw_table = dataset.working_raw(empty=True)
    write_json_lines(dataset.raw, dataset.output("load_files"))
    inserts.import_json_lines(dataset.output("load_files"), raw_table)
    return raw_table.read()


LOAD_JSON_LINES_SQL = f"SELECT {sql.RAW_COLUMNS} FROM raw_comics"
