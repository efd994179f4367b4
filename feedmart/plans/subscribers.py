"""Run all-or-nothing loads for many subscribers' polling runs in one batch, from landed polls and responses."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.ingest.documents import NO_RESPONSE, is_valid
from feedmart.ingest.feed import LandedFeed
from feedmart.ingest.polling import get_run_outcomes
from feedmart.operators.copies import repeat_rows
from feedmart.operators.hot_keys import skew_join
from feedmart.operators.joins import union_all
from feedmart.operators.ordered import PreviousValue, apply_window_functions
from feedmart.operators.per_key import count_by_key
from feedmart.schemas import LONG, columns_of, schema_of
from feedmart.scratch import materialize
from feedmart.sources.tables import AppendTable

RAW_BY_RUN_SCHEMA = schema_of(run_id=LONG, **columns_of(schemas.RAW))

# Maps the polling outcome to a status for runs that never reached the load step.
_STATUSES = {"error": "head_failed", "nothing_new": "window_used_up"}


def load_polling_runs(feed: LandedFeed, raw_by_run: AppendTable) -> DataFrame:
    """For each run with new comics, append every new ID's first response, or none if any is invalid or missing.

    Returns each run's ``status``, ``rows_loaded`` and failure details: ``failed_id``, ``reason`` and ``error``.
    """
    first_id = F.col("first_new_id")
    runs = materialize(
        get_run_outcomes(feed.polls).withColumn(
            "last_new_id", first_id + (F.col("new_ids") - 1)
        )
    )
    min_id, max_id = runs.agg(F.min(first_id), F.max("last_new_id")).fillna(0).first()
    documents = replace(feed, answer="first").documents_between(min_id, max_id)
    documents = materialize(
        documents.select("requested_id", "reason", "error", *schemas.RAW.names)
    )

    eligible_runs = runs.filter("may_refresh")
    blocker = F.when(
        F.col("blocker.failed_id") <= F.col("last_new_id"), F.col("blocker")
    )
    checked_runs = skew_join(
        eligible_runs, _find_blocking_ids(eligible_runs, documents), "first_new_id"
    ).withColumn("blocker", blocker)
    checked_runs = materialize(
        checked_runs.select("run_id", "first_new_id", "new_ids", "blocker.*")
    )
    can_load = F.col("failed_id").isNull()
    exploded = repeat_rows(
        checked_runs.filter(can_load).select("run_id", "first_new_id", "new_ids"),
        "new_ids",
        "number",
    )
    pending_ids = exploded.select(
        "run_id", (first_id + (F.col("number") - 1)).alias("requested_id")
    )
    loaded = raw_by_run.append(skew_join(pending_ids, documents, "requested_id")).read()

    statuses = union_all(
        [
            checked_runs.withColumn(
                "status", F.when(can_load, "loaded").otherwise("load_failed")
            ),
            runs.filter("NOT may_refresh")
            .select("run_id", F.col("outcome").alias("status"))
            .replace(_STATUSES),
        ]
    )
    summary = statuses.join(
        count_by_key(loaded, ["run_id"], "rows_loaded"), "run_id", "left"
    ).fillna({"rows_loaded": 0})
    return summary.select(
        "run_id", "status", "rows_loaded", "failed_id", "reason", "error"
    )


def _find_blocking_ids(runs: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each ``first_new_id`` with its ``blocker``: the lowest ID at or above it with no valid response.

    A blocker is a run's first ID or follows a valid ID, so one descending scan finds it without exploding ranges.
    """
    start_ids = runs.select(
        F.col("first_new_id").alias("requested_id"), F.lit(True).alias("starts_run")
    )
    next_ids = (
        documents.filter(is_valid())
        .select(F.try_add("requested_id", F.lit(1)), F.lit(False))
        .dropna()
    )
    candidate_ids = (
        start_ids.union(next_ids)
        .groupBy("requested_id")
        .agg(F.bool_or("starts_run").alias("starts_run"))
    )
    validation_results = documents.select(
        "requested_id", "reason", "error", is_valid().alias("valid")
    )
    failure = F.struct(
        F.col("requested_id").alias("failed_id"),
        F.coalesce("reason", F.lit(NO_RESPONSE)).alias("reason"),
        "error",
    )
    flagged = candidate_ids.join(validation_results, "requested_id", "left").select(
        F.col("requested_id").alias("first_new_id"),
        F.bitwise_not("requested_id").alias("descending"),
        "starts_run",
        F.when(F.col("valid"), None).otherwise(failure).alias("own"),
    )
    starts_and_failures = flagged.filter(F.col("starts_run") | F.col("own").isNotNull())
    with_next_failure = apply_window_functions(
        starts_and_failures,
        None,
        ["descending"],
        {"above": PreviousValue(F.col("own"))},
    )
    return with_next_failure.filter("starts_run").select(
        "first_new_id", F.coalesce("own", "above").alias("blocker")
    )
