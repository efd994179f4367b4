"""Feed health metrics and schema drift detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import to_utc_date
from feedmart.functions.strict_json import get_key_types
from feedmart.ingest.documents import (
    DOCUMENT_KEYS,
    FETCH_FAILED,
    is_valid,
    parse_responses,
    get_successful_body,
)
from feedmart.ingest.feed import RESPONSE_ORDER
from feedmart.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    apply_window_functions,
)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Validate responses and drop their bodies, keeping ``reason`` if invalid and ``comic_id`` if valid."""
    return parse_responses(responses).select(
        "requested_id", *RESPONSE_ORDER, "reason", "comic_id"
    )


def compute_daily_health(classified: DataFrame, *group_cols: str) -> DataFrame:
    """Count valid, failed and malformed responses by UTC day and ``group_cols``. Expects deduplicated input."""
    return classified.groupBy(
        *group_cols, to_utc_date("fetched_at").alias("fetch_day")
    ).agg(
        F.count("*").alias("responses"),
        F.count_if(is_valid()).alias("valid"),
        F.count_if(F.col("reason") == FETCH_FAILED).alias("failed"),
        F.count_if(F.col("reason") != FETCH_FAILED).alias("malformed"),
        F.max("comic_id").alias("newest_comic_id"),
    )


def merge_daily_health(partial_aggregates: DataFrame) -> DataFrame:
    """Merge ``compute_daily_health`` results computed over disjoint sets of responses."""
    counts = (
        F.sum(name).alias(name)
        for name in ("responses", "valid", "failed", "malformed")
    )
    return partial_aggregates.groupBy("fetch_day").agg(
        *counts, F.max("newest_comic_id").alias("newest_comic_id")
    )


def find_failure_streaks(responses: DataFrame) -> DataFrame:
    """Return each streak of consecutive invalid responses per id, with its recovery time, if any."""
    classified = classify_responses(responses).distinct()
    starts_streak = ~is_valid() & F.coalesce("after_valid", F.lit(True))
    numbered = apply_window_functions(
        classified,
        "requested_id",
        RESPONSE_ORDER,
        {
            "after_valid": PreviousValue(is_valid()),
            "next_at": NextValue(F.col("fetched_at")),
        },
        {"streak_no": RunningSum(starts_streak.cast("long"))},
    )
    sort_key = F.struct(*RESPONSE_ORDER)
    return (
        numbered.filter(~is_valid())
        .groupBy("requested_id", "streak_no")
        .agg(
            F.count("*").alias("failures"),
            F.min("fetched_at").alias("started_at"),
            F.max_by("reason", sort_key).alias("last_reason"),
            F.max_by("next_at", sort_key).alias("recovered_at"),
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Profile each top-level key and JSON type: response count, first and last seen, and whether it is mapped."""
    key_types = responses.select(
        *RESPONSE_ORDER, get_key_types(get_successful_body()).alias("members")
    ).distinct()
    return (
        key_types.select("fetched_at", F.inline_outer("members"))
        .filter(F.col("key_name").isNotNull())
        .groupBy("key_name", "json_type")
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("mapped", F.col("key_name").isin(*DOCUMENT_KEYS))
    )
