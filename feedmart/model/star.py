"""Staging, dimension and fact tables, with one row per comic from its latest fetch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.functions.measures import (
    deterministic_review_score,
    deterministic_views,
    unit_cost,
)
from feedmart.functions.text import (
    WHITE_SPACE,
    blank_to_null,
    character_count,
    letter_count,
    trim_text,
)
from feedmart.operators.joins import lookup_join, semi_join
from feedmart.operators.per_key import latest_per_key

KEY = "comic_id"

# Sort order for a comic's fetches. The payload is a tiebreaker that makes reruns deterministic.
FETCH_ORDER = ("fetched_at", "raw_json")

_DATE_PARTS = {"year": "publish_year", "month": "publish_month", "day": "publish_day"}


@dataclass(frozen=True)
class ModelRules:
    """Rules for cleaning and measuring titles, and the salts used to derive measures from an id.

    Catalog views must be defined in SQL, so the title and its count also have SQL templates over ``{trimmed}``.
    """

    clean_title: Callable[[str], Column]
    count_title: Callable[[str], Column]
    views_salt: str
    review_salt: str
    title_sql: str
    count_sql: str


# Blank titles stay empty strings, and only ASCII letters count toward the cost.
LETTER_RULES = ModelRules(
    trim_text,
    letter_count,
    views_salt="_views",
    review_salt="_review",
    title_sql="{trimmed}",
    count_sql="regexp_count({trimmed}, '[A-Za-z]')",
)

# Alternative rules: blank titles become null, and every character counts toward the cost.
CHARACTER_RULES = ModelRules(
    blank_to_null,
    character_count,
    views_salt="",
    review_salt="-review",
    title_sql="nullif({trimmed}, '')",
    count_sql="length(nullif({trimmed}, ''))",
)


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null comic id."""
    return df.filter(F.col(KEY).isNotNull())


def latest_fetches(raw: DataFrame) -> DataFrame:
    """Return the latest raw row for each comic. Null ids form one group."""
    return latest_per_key(raw, [KEY], FETCH_ORDER)


def clean_fetches(raw: DataFrame, rules: ModelRules = LETTER_RULES) -> DataFrame:
    """Trim the text columns present and convert blanks to null. The title is cleaned and measured per ``rules``."""
    text_columns = {
        name: blank_to_null(name)
        for name in schemas.TEXT_COLUMNS
        if name in raw.columns
    }
    cleaned = raw.withColumns({**text_columns, "title": rules.clean_title("title")})
    return cleaned.withColumn("title_letter_count", rules.count_title("title"))


def staging(raw: DataFrame, rules: ModelRules = LETTER_RULES) -> DataFrame:
    """Return the latest fetch of each comic, cleaned and without its raw payload."""
    return clean_fetches(latest_fetches(raw.drop("source_url")), rules).select(
        KEY,
        *schemas.TEXT_COLUMNS,
        "published_date",
        *_DATE_PARTS,
        "fetched_at",
        "title_letter_count",
    )


def staging_view_sql(raw_table: str, rules: ModelRules = LETTER_RULES) -> str:
    """Return the Spark SQL equivalent of ``staging`` over ``raw_table``."""
    trimmed = {name: f"btrim({name}, '{WHITE_SPACE}')" for name in schemas.TEXT_COLUMNS}
    title_expr, count_expr = (
        sql.format(trimmed=trimmed["title"])
        for sql in (rules.title_sql, rules.count_sql)
    )
    text_exprs = {name: f"nullif({expr}, '')" for name, expr in trimmed.items()} | {
        "title": title_expr
    }
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in FETCH_ORDER)
    return f"""
        SELECT {KEY}, {", ".join(f"{expr} AS {name}" for name, expr in text_exprs.items())},
            published_date, {", ".join(_DATE_PARTS)}, fetched_at, bigint({count_expr}) AS title_letter_count
        FROM (SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) AS place FROM {raw_table})
        WHERE place = 1"""


def to_dimension(staged: DataFrame) -> DataFrame:
    """Project staged rows to the dimension schema. Invalid rows are kept for the data quality checks."""
    return staged.withColumnsRenamed(_DATE_PARTS).select(*schemas.DIMENSION.names)


def with_measures(comics: DataFrame, rules: ModelRules = LETTER_RULES) -> DataFrame:
    """Add views, review score and cost to staged or dimension rows."""
    return comics.withColumns(
        {
            "views": deterministic_views(F.col(KEY), rules.views_salt),
            "review_score": deterministic_review_score(F.col(KEY), rules.review_salt),
            "cost_eur": expected_title_cost(),
        }
    )


def fact(dim: DataFrame, rules: ModelRules = LETTER_RULES) -> DataFrame:
    """Build the fact table, with one row of measures per dimension row."""
    return with_measures(dim, rules).select(*schemas.FACT.names)


def expected_title_cost() -> Column:
    """Return the expected cost of a staged or dimension row."""
    return unit_cost(F.col("title_letter_count"))


def detect_dimension_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming dimension rows that are new or differ from the existing row with the same id.

    The ``stored`` column holds the row being replaced. ``incoming`` is read more than once.
    """
    row_struct = F.struct(*schemas.DIMENSION.names)
    matched = semi_join(existing, incoming.select(KEY))
    joined = lookup_join(
        incoming, matched.select(KEY, row_struct.alias("stored")), [KEY]
    )
    return joined.filter(~row_struct.eqNullSafe(F.col("stored")))
