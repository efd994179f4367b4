"""Validate feed documents and map them to the raw schema."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.functions.dates import try_make_date
from feedmart.functions.strict_json import has_keys, parse_object
from feedmart.functions.text import full_match_or_null
from feedmart.operators.columns import with_columns_evaluated_once
from feedmart.schemas import STRING, schema_of

# Required JSON keys, mapped to their raw table columns.
NUMBER_KEYS = {"num": "comic_id", "month": "month", "day": "day", "year": "year"}
TEXT_KEYS = {
    "title": "title",
    "safe_title": "safe_title",
    "alt": "alt",
    "img": "img_url",
    "transcript": "transcript",
    "news": "news",
    "link": "link",
}
DOCUMENT_KEYS = (*NUMBER_KEYS, *TEXT_KEYS)

# Parse every value as a string first, because numbers may be quoted.
_DOCUMENT_STRING_SCHEMA = schema_of(**dict.fromkeys(DOCUMENT_KEYS, STRING))

# Reason codes for ids without a valid document, in order of precedence.
NO_RESPONSE = "no_response"
FETCH_FAILED = "fetch_failed"
BAD_JSON = "bad_json"
MISSING_KEY = "missing_key"
BAD_NUMBER = "bad_number"
BAD_DATE = "bad_date"


def is_valid() -> Column:
    """Return whether a parsed row contains a valid document."""
    return F.col("reason").isNull()


def get_successful_body() -> Column:
    """Return the body of a response or poll, or null if the request failed, even if it has a body."""
    return F.when(F.col("error").isNull(), F.col("body"))


def with_document(df: DataFrame, body: Column) -> DataFrame:
    """Parse the body into a ``document`` struct of raw columns, or set ``reason`` if it is invalid.

    Malformed bodies never fail the job. Each body is parsed once, and again only if a key is null or missing.
    """
    json_fields = {key: F.col(f"_sent.{key}") for key in DOCUMENT_KEYS}
    numeric_cols = {name: F.col(f"_numbers.{name}") for name in NUMBER_KEYS.values()}
    date = F.col("_date")
    reason = (
        F.when(body.isNull(), FETCH_FAILED)
        .when(F.isnull("_sent"), BAD_JSON)
        .when(
            _any_null(json_fields.values()) & ~has_keys(body, DOCUMENT_KEYS),
            MISSING_KEY,
        )
        .when(_any_null(numeric_cols.values()), BAD_NUMBER)
        .when(date.isNull(), BAD_DATE)
    )
    validated = with_columns_evaluated_once(
        df,
        _sent=parse_object(body, _DOCUMENT_STRING_SCHEMA),
        _numbers=F.struct(
            *(
                _parse_integer(json_fields[key]).alias(name)
                for key, name in NUMBER_KEYS.items()
            )
        ),
        _date=try_make_date(
            numeric_cols["year"], numeric_cols["month"], numeric_cols["day"]
        ),
        reason=reason,
    )
    text_cols = (json_fields[key].alias(name) for key, name in TEXT_KEYS.items())
    document = F.struct(
        *numeric_cols.values(), *text_cols, date.alias("published_date")
    )
    return validated.withColumn("document", F.when(is_valid(), document)).drop(
        "_sent", "_numbers", "_date"
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``reason`` and the raw columns to responses. Document columns are null for invalid responses."""
    parsed = with_document(responses, get_successful_body())
    return parsed.select(
        *responses.columns, "reason", "document.*", F.col("body").alias("raw_json")
    )


def parse_polls(polls: DataFrame, head_url: str | None = None) -> DataFrame:
    """Parse the documents returned by polls of the head URL, as ``parse_responses`` does."""
    return parse_responses(add_lineage(polls, F.col("polled_at"), F.lit(head_url)))


def add_lineage(df: DataFrame, fetched_at: Column, source_url: Column) -> DataFrame:
    """Add ``fetched_at`` and ``source_url`` to bodies that were not landed as responses."""
    return df.withColumns(
        {"fetched_at": fetched_at, "source_url": source_url.cast("string")}
    )


def to_raw_rows(parsed: DataFrame) -> DataFrame:
    """Filter parsed responses to valid documents and select the raw table's columns."""
    return parsed.filter(is_valid()).select(*schemas.RAW.names)


def with_announced_id(polls: DataFrame) -> DataFrame:
    """Add ``announced_id`` from the ``num`` key of each poll's document. Other keys are not validated."""
    raw_num = parse_object(get_successful_body(), schema_of(num=STRING))["num"]
    return with_columns_evaluated_once(
        polls, _num=raw_num, announced_id=_parse_integer(F.col("_num"))
    ).drop("_num")


def _parse_integer(value: Column) -> Column:
    """Parse a long, or return null. Feed numbers may be quoted, signed or padded with spaces."""
    return full_match_or_null(value, " *[+-]?[0-9]+ *").try_cast("long")


def _any_null(values: Iterable[Column]) -> Column:
    return reduce(or_, map(F.isnull, values))
