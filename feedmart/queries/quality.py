"""Queries for individual data quality checks, check suites and row-level audits."""

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.model.star import KEY
from feedmart.operators import joins, per_key
from feedmart.plans import checks
from feedmart.quality import audits, suites
from feedmart.quality.rules import Rule, count_failures
from feedmart.queries import shared_sql as sql
from feedmart.queries.dataset import Dataset

_CHECKS_SQL = sql.checks_cte("stored_dim", "stored_fact")


def _check_dim(spark: SparkSession, data_dir: str, *rules: Rule) -> DataFrame:
    return count_failures(Dataset(spark, data_dir).dim, rules)


def _check_fact(spark: SparkSession, data_dir: str, *rules: Rule) -> DataFrame:
    dim_df, fact_df = Dataset(spark, data_dir).star
    return count_failures(fact_df, rules, parent=dim_df)


def _failure_counts_sql(suite: str, check_name: str | None = None) -> str:
    predicate = f"suite = '{suite}'" + (
        f" AND check_name = '{check_name}'" if check_name else ""
    )
    return f"WITH {_CHECKS_SQL} SELECT check_name, failed_records FROM checks WHERE {predicate}"


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all twelve checks on the stored model and write a report with the overall gate result."""
    dataset = Dataset(spark, data_dir)
    return checks.check_model(*dataset.star, dataset.output("check_report")).rows.drop(
        "checked_rows"
    )


QUALITY_GATE_SQL = f"""
WITH {_CHECKS_SQL}
SELECT *, failed_records = 0 AS passed, max(failed_records) OVER () = 0 AS gate_passed FROM checks"""


def dim_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five dimension table checks."""
    return _check_dim(spark, data_dir, *suites.DIM_SUITE)


DIM_CHECK_SUITE_SQL = _failure_counts_sql("dim")


def fact_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five fact table checks."""
    return count_failures(Dataset(spark, data_dir).fact, suites.FACT_SUITE)


FACT_CHECK_SUITE_SQL = _failure_counts_sql("fact")


def relationship_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the two checks that validate the fact table against the dimension."""
    return _check_fact(spark, data_dir, *suites.RELATIONSHIP_SUITE)


RELATIONSHIP_CHECK_SUITE_SQL = _failure_counts_sql("relationship")


def dim_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension rows with a null ID."""
    return _check_dim(spark, data_dir, suites.NULL_ID)


DIM_NULL_KEY_SQL = _failure_counts_sql("dim", "null_comic_id")


def dim_duplicate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated IDs in the dimension table."""
    return _check_dim(spark, data_dir, suites.DUPLICATE_ID)


DIM_DUPLICATE_KEY_SQL = _failure_counts_sql("dim", "duplicate_comic_id")


def dim_null_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension rows with a null publication date."""
    return _check_dim(spark, data_dir, suites.NULL_DATE)


DIM_NULL_DATE_SQL = _failure_counts_sql("dim", "null_published_date")


def dim_null_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension rows with a null title. Blank titles pass this check."""
    return _check_dim(spark, data_dir, suites.NULL_TITLE)


DIM_NULL_TITLE_SQL = _failure_counts_sql("dim", "null_title")


def dim_invalid_letter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dimension rows with a negative letter count."""
    return _check_dim(spark, data_dir, suites.INVALID_LETTER_COUNT)


DIM_INVALID_LETTER_COUNT_SQL = _failure_counts_sql("dim", "invalid_title_letter_count")


def fact_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows with a null ID."""
    return _check_fact(spark, data_dir, suites.NULL_ID)


FACT_NULL_KEY_SQL = _failure_counts_sql("fact", "null_comic_id")


def fact_duplicate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicated IDs in the fact table."""
    return _check_fact(spark, data_dir, suites.DUPLICATE_ID)


FACT_DUPLICATE_KEY_SQL = _failure_counts_sql("fact", "duplicate_comic_id")


def fact_invalid_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows whose views are out of range."""
    return _check_fact(spark, data_dir, suites.INVALID_VIEWS)


FACT_INVALID_VIEWS_SQL = _failure_counts_sql("fact", "invalid_views")


def fact_invalid_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows whose review score is out of range."""
    return _check_fact(spark, data_dir, suites.INVALID_REVIEW)


FACT_INVALID_REVIEW_SQL = _failure_counts_sql("fact", "invalid_review_score")


def fact_invalid_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows with a negative cost."""
    return _check_fact(spark, data_dir, suites.INVALID_COST)


FACT_INVALID_COST_SQL = _failure_counts_sql("fact", "invalid_cost_eur")


def fact_missing_in_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows with no matching dimension row."""
    return _check_fact(spark, data_dir, suites.MISSING_IN_DIM)


FACT_MISSING_IN_DIM_SQL = _failure_counts_sql("relationship", "fact_row_missing_in_dim")


def fact_cost_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the joined rows whose cost is inconsistent with the title letter count."""
    return _check_fact(spark, data_dir, suites.COST_MISMATCH)


FACT_COST_MISMATCH_SQL = _failure_counts_sql("relationship", "invalid_cost_logic")


def raw_check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight raw table checks and write the report."""
    dataset = Dataset(spark, data_dir)
    return checks.check_raw(dataset.raw, dataset.output("check_report")).rows


_REQUIRED_COLUMNS = ("comic_id", "title", "published_date", "fetched_at")

RAW_CHECK_SUITE_SQL = sql.select_failure_counts(
    {
        **{
            f"null_{name}": f"raw_comics WHERE {name} IS NULL"
            for name in _REQUIRED_COLUMNS
        },
        "duplicate_fetch": "(SELECT count(*) AS copies FROM raw_comics GROUP BY comic_id, fetched_at) WHERE copies > 1",
        "invalid_comic_id": "raw_comics WHERE comic_id < 1",
        "date_mismatch": """raw_comics
            WHERE year <> year(published_date) OR month <> month(published_date) OR day <> day(published_date)""",
        "fetched_before_published": f"raw_comics WHERE {sql.utc_date('fetched_at')} < published_date",
    }
)


def quarantine_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored model into valid and quarantined rows; return the latter with their failed checks."""
    dataset = Dataset(spark, data_dir)
    dim_split, fact_split = checks.quarantine_model(
        *dataset.star, dataset.output("split")
    )
    quarantined_df = audits.union_with_table_name(
        {"stored_dim": dim_split.quarantined, "stored_fact": fact_split.quarantined}
    )
    return quarantined_df.select("table_name", KEY, "failed_checks")


_DUPLICATE_ID_CONDITION = "count(*) OVER (PARTITION BY comic_id) > 1"
_PARENT_ROWS_SQL = "FROM stored_dim WHERE stored_dim.comic_id = stored_fact.comic_id"
_DIM_FAILURE_CONDITIONS = {
    "duplicate_comic_id": _DUPLICATE_ID_CONDITION,
    "invalid_title_letter_count": "title_letter_count < 0",
    "null_comic_id": "comic_id IS NULL",
    "null_published_date": "published_date IS NULL",
    "null_title": "title IS NULL",
}
_FACT_FAILURE_CONDITIONS = {
    "duplicate_comic_id": _DUPLICATE_ID_CONDITION,
    "fact_row_missing_in_dim": f"NOT EXISTS ({_PARENT_ROWS_SQL})",
    "invalid_cost_eur": "cost_eur < 0",
    "invalid_cost_logic": f"EXISTS ({_PARENT_ROWS_SQL} AND cost_eur <> 5 * title_letter_count)",
    "invalid_review_score": "review_score NOT BETWEEN 1 AND 10",
    "invalid_views": "views NOT BETWEEN 0 AND 10000",
    "null_comic_id": "comic_id IS NULL",
}

QUARANTINE_FAILED_ROWS_SQL = f"""
FROM (
    SELECT 'stored_dim' AS table_name, comic_id, {sql.concat_matching_names(_DIM_FAILURE_CONDITIONS)} AS failed_checks FROM stored_dim
    UNION ALL SELECT 'stored_fact', comic_id, {sql.concat_matching_names(_FACT_FAILURE_CONDITIONS)} FROM stored_fact)
WHERE failed_checks IS NOT NULL"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs that are duplicated within the dimension or the fact table."""
    dataset = Dataset(spark, data_dir)
    table_names = ("stored_dim", "stored_fact")
    return audits.union_with_table_name(
        {
            name: per_key.duplicate_keys(dataset.read(name), [KEY])
            for name in table_names
        }
    )


_ALL_IDS_SQL = """(SELECT 'stored_dim' AS table_name, comic_id FROM stored_dim
    UNION ALL SELECT 'stored_fact', comic_id FROM stored_fact)"""

DUPLICATE_KEYS_SQL = (
    f"SELECT *, count(*) AS cnt FROM {_ALL_IDS_SQL} GROUP BY ALL HAVING cnt > 1"
)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows with no matching dimension row."""
    dim_df, fact_df = Dataset(spark, data_dir).star
    return joins.orphan_rows(fact_df, dim_df, KEY)


ORPHAN_FACTS_SQL = "FROM stored_fact ANTI JOIN stored_dim USING (comic_id)"


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID of every dimension or fact row with no match in the other table."""
    dim_df, fact_df = (df.select(KEY) for df in Dataset(spark, data_dir).star)
    return audits.union_with_table_name(
        {
            "stored_dim": joins.orphan_rows(dim_df, fact_df, KEY),
            "stored_fact": joins.orphan_rows(fact_df, dim_df, KEY),
        }
    )


ORPHAN_ROWS_SQL = (
    f"WITH {sql.STAR_JOIN_CTE} FROM {_ALL_IDS_SQL} ANTI JOIN pairs USING (comic_id)"
)


def cost_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows whose cost is not five euros per letter, along with the difference."""
    return audits.find_cost_mismatches(*Dataset(spark, data_dir).star)


COST_MISMATCH_ROWS_SQL = f"""
WITH {sql.STAR_JOIN_CTE}
SELECT comic_id, title, title_letter_count, cost_eur, 5 * title_letter_count AS expected_cost_eur,
    cost_eur - expected_cost_eur AS difference_eur
FROM pairs WHERE difference_eur <> 0"""


def model_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the join cardinality between dimension and fact, with the resulting row counts."""
    return audits.compute_key_coverage(*Dataset(spark, data_dir).star)


MODEL_KEY_COVERAGE_SQL = """
SELECT coalesce(dim.copies, 0) AS dim_rows, coalesce(fact.copies, 0) AS fact_rows, count(*) AS ids,
    min(comic_id) AS example_id, coalesce(sum(dim.copies * fact.copies), 0)::BIGINT AS joined_rows
FROM (SELECT comic_id, count(*) AS copies FROM stored_dim GROUP BY ALL) dim
FULL JOIN (SELECT comic_id, count(*) AS copies FROM stored_fact GROUP BY ALL) fact USING (comic_id)
WHERE comic_id IS NOT NULL GROUP BY 1, 2"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table, staging (one per distinct ID) and the stored model tables."""
    dataset = Dataset(spark, data_dir)
    staging_ids_df = dataset.raw.select(KEY).distinct()
    return audits.row_counts(
        {
            "raw_comics": dataset.raw,
            "staging": staging_ids_df,
            "stored_dim": dataset.dim,
            "stored_fact": dataset.fact,
        }
    )


ROW_COUNTS_SQL = f"WITH {sql.STAGING_CTE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS total_rows FROM {name}"
    for name in ("raw_comics", "staging", "stored_dim", "stored_fact")
)


def range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each measure."""
    return audits.range_profile(Dataset(spark, data_dir).fact, schemas.MEASURES)


RANGE_PROFILE_SQL = f"""
SELECT {", ".join(f"min({name}) AS min_{name}, max({name}) AS max_{name}" for name in schemas.MEASURES)}
FROM stored_fact"""


def raw_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw text column for null, blank, whitespace-padded and non-ASCII values."""
    return audits.profile_text_columns(
        Dataset(spark, data_dir).raw, schemas.TEXT_COLUMNS
    )


RAW_TEXT_PROFILE_SQL = " UNION ALL ".join(
    rf"""
SELECT '{name}' AS column_name, count(*) - count(text) AS null_rows, count(*) FILTER (core = '') AS blank_rows,
    count(*) FILTER (core NOT IN ('', text)) AS padded_rows,
    count(*) - null_rows - blank_rows - padded_rows AS clean_rows,
    count(*) FILTER (regexp_matches(text, '[^\x00-\x7f]')) AS non_ascii_rows, max(length(text)) AS max_length
FROM (SELECT {name} AS text, {sql.trimmed(name)} AS core FROM raw_comics)"""
    for name in schemas.TEXT_COLUMNS
)


def raw_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows whose JSON payload is missing, invalid or inconsistent with their columns."""
    return audits.find_payload_mismatches(Dataset(spark, data_dir).raw)


_MISMATCH_CONDITIONS = {
    name: f"{name} IS DISTINCT FROM document.{name}" for name in schemas.DOCUMENT.names
}

RAW_PAYLOAD_AUDIT_SQL = f"""
SELECT comic_id, fetched_at,
    CASE WHEN raw_json IS NULL THEN 'no_payload' ELSE coalesce(reason, 'differs') END AS finding,
    CASE WHEN reason IS NULL THEN {sql.concat_matching_names(_MISMATCH_CONDITIONS)} END AS differing_columns,
    document.comic_id AS payload_id
FROM ({sql.documents("(SELECT DISTINCT * FROM raw_comics)", "raw_json")})
WHERE reason IS NOT NULL OR differing_columns IS NOT NULL"""
