"""Version history and change detection for comics across fetches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.functions.dates import to_utc_date
from feedmart.functions.text import digest, letter_count, concat_matching_names
from feedmart.ingest.documents import parse_responses
from feedmart.ingest.feed import get_latest_responses
from feedmart.model.star import (
    FETCH_ORDER,
    KEY,
    clean_fetches,
    drop_null_ids,
    staging,
    expected_title_cost,
)
from feedmart.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    apply_window_functions,
)
from feedmart.operators.per_key import latest_per_key
from feedmart.scratch import materialize

# A comic counts as changed if any of these columns differs after cleaning.
CONTENT_COLUMNS = tuple(sorted((*schemas.TEXT_COLUMNS, "published_date")))


def build_version_history(raw: DataFrame) -> DataFrame:
    """Return every version of each comic with its validity interval (SCD Type 2).

    A fetch starts a new version if its content differs from the previous fetch. Content is compared
    by SHA-256 hash to keep long text columns out of the sort.
    """
    display_columns = ("title", "published_date")
    fetches = clean_fetches(
        latest_per_key(
            _filter_timestamped_fetches(raw), [KEY, "fetched_at"], ["raw_json"]
        )
    )
    fetches = materialize(
        fetches.select(
            KEY,
            "fetched_at",
            *display_columns,
            digest(CONTENT_COLUMNS).alias("content")
        )
    )
    is_new_version = ~F.col("content").eqNullSafe(F.col("previous_content"))
    versioned_fetches = apply_window_functions(
        fetches,
        KEY,
        ["fetched_at"],
        {
            "previous_content": PreviousValue(F.col("content")),
            "next_at": NextValue(F.col("fetched_at")),
        },
        {"version_no": RunningSum(is_new_version.cast("long"))},
    )
    versions = versioned_fetches.groupBy(KEY, "version_no", *display_columns).agg(
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_at", "fetched_at").alias("valid_to"),
        F.count("*").alias("fetches"),
    )
    title_letter_count = letter_count("title").alias("title_letter_count")
    return versions.select(
        KEY,
        "version_no",
        "valid_from",
        "valid_to",
        *display_columns,
        title_letter_count,
        "fetches"
    )


def kpis_by_load_month(raw: DataFrame) -> DataFrame:
    """Return the comic count and total cost as of the end of each load month.

    Totals are running sums of per-comic cost deltas, which avoids rebuilding the model for each month.
    Each partition of either window holds at most one row per calendar month.
    """
    fetches = _filter_timestamped_fetches(raw).withColumn(
        "month_start", F.trunc(to_utc_date("fetched_at"), "month")
    )
    month_end_costs = clean_fetches(
        latest_per_key(fetches, [KEY, "month_start"], FETCH_ORDER)
    ).select(
        KEY, "month_start", F.coalesce(expected_title_cost(), F.lit(0)).alias("cost")
    )
    monthly_deltas = (
        month_end_costs.withColumn(
            "before", F.lag("cost").over(Window.partitionBy(KEY).orderBy("month_start"))
        )
        .groupBy("month_start")
        .agg(
            F.count_if(F.col("before").isNull()).alias("new_comics"),
            F.sum(F.col("cost") - F.coalesce("before", F.lit(0))).alias("cost_change"),
        )
    )
    cumulative_window = Window.orderBy("month_start")
    return monthly_deltas.select(
        "month_start",
        F.sum("new_comics").over(cumulative_window).alias("total_comics"),
        "new_comics",
        F.sum("cost_change").over(cumulative_window).alias("total_cost_eur"),
    )


def detect_source_changes(raw: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the loaded comics whose latest valid refetch differs from their staged row.

    Each row lists the changed columns and includes the refetch as the ``raw_row`` struct.
    """
    refetches = get_latest_responses(
        parse_responses(responses).filter(F.col(KEY) == F.col("requested_id"))
    )
    new_df = clean_fetches(
        refetches.withColumn("raw_row", F.struct(*schemas.RAW.names))
    )
    old_df = staging(drop_null_ids(raw)).select(
        KEY,
        F.struct(*CONTENT_COLUMNS, expected_title_cost().alias("cost")).alias("old"),
    )
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.col("old")[name]) for name in CONTENT_COLUMNS
    }
    diff_df = new_df.join(old_df, KEY).select(
        KEY,
        "response_id",
        concat_matching_names(change_flags).alias("changed_columns"),
        F.col("old.title").alias("old_title"),
        F.col("title").alias("new_title"),
        (expected_title_cost() - F.col("old.cost")).alias("cost_change_eur"),
        "raw_row",
    )
    return diff_df.filter(F.col("changed_columns").isNotNull())


def _filter_timestamped_fetches(raw: DataFrame) -> DataFrame:
    return drop_null_ids(raw).filter(F.col("fetched_at").isNotNull())
