"""Freshness metrics derived from polls of the head URL."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import integer_divide
from feedmart.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, period_index
from feedmart.ingest.documents import is_valid, parse_responses, with_announced_id
from feedmart.operators.joins import union_all
from feedmart.operators.ordered import PreviousValue, apply_window_functions

# A scheduled run polls every half hour, for twelve hours.
POLL_SECONDS = 1_800
MAX_ATTEMPTS = 24

# Inactivity gap that closes a wait session.
WAIT_GAP_SECONDS = 3_600

# Maximum lag for matching a fetch to the poll that detected its comic.
MAX_LAG_SECONDS = SECONDS_PER_DAY


def get_run_outcomes(polls: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return whether each polling run detected a new comic within ``max_attempts``, allowing its refresh to proceed.

    The outcome is set by the first poll that announces a new id (``new``) or no id at all (``error``).
    Otherwise it is ``nothing_new`` once the last attempt is made, and ``unfinished`` until then.
    """
    announced_id = F.col("announced_id")
    attempt = F.col("attempt")
    is_terminal = (attempt <= max_attempts) & (
        announced_id.isNull() | (announced_id > F.col("known_id"))
    )
    poll = F.struct("attempt", "poll_id", "polled_at", "announced_id", "known_id")
    runs = (
        with_announced_id(polls)
        .groupBy("run_id")
        .agg(
            F.min(F.when(is_terminal, poll)).alias("decisive"),
            F.bool_or(attempt == max_attempts).alias("exhausted"),
        )
    )
    terminal_poll = F.col("decisive")
    new_id_count = terminal_poll["announced_id"] - terminal_poll["known_id"]
    outcome = (
        F.when(new_id_count.isNotNull(), "new")
        .when(terminal_poll.isNotNull(), "error")
        .when(F.col("exhausted"), "nothing_new")
        .otherwise("unfinished")
    )
    return runs.select(
        "run_id",
        outcome.alias("outcome"),
        terminal_poll["attempt"].alias("decided_attempt"),
        terminal_poll["polled_at"].alias("decided_at"),
        F.coalesce(new_id_count, F.lit(0)).alias("new_ids"),
        new_id_count.isNotNull().alias("may_refresh"),
        F.when(new_id_count.isNotNull(), terminal_poll["known_id"] + 1).alias(
            "first_new_id"
        ),
    )


def idle_polls(polls: DataFrame) -> DataFrame:
    """Return successful polls that detected no new id."""
    idle = with_announced_id(polls).filter(F.col("announced_id") <= F.col("known_id"))
    return idle.select("run_id", "poll_id", "polled_at")


def waits(idle: DataFrame, gap_seconds: int = WAIT_GAP_SECONDS) -> DataFrame:
    """Sessionize each run's deduplicated idle polls. A gap of at least ``gap_seconds`` starts a new wait session.

    Polls in the same time bucket of ``gap_seconds`` always share a session. They are pre-aggregated,
    so the window processes one row per bucket regardless of polling frequency.
    """
    buckets = idle.groupBy("run_id", period_index("polled_at", gap_seconds)).agg(
        F.min("polled_at").alias("first"),
        F.max("polled_at").alias("last"),
        F.count("*").alias("polls"),
    )
    run_window = Window.partitionBy("run_id").orderBy("first")
    gap_micros = F.unix_micros("first") - F.unix_micros(F.lag("last").over(run_window))
    return (
        buckets.withColumn("after_gap", gap_micros >= gap_seconds * MICROS_PER_SECOND)
        .withColumn("wait", F.count_if("after_gap").over(run_window))
        .groupBy("run_id", "wait")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("polls").alias("idle_polls"),
        )
        .withColumn("timed_out", F.col("idle_polls") >= MAX_ATTEMPTS)
        .drop("wait")
    )


def build_poll_and_response_events(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """Union polls that detected a new id (with ``poll_id``) and valid responses as ``(comic_id, at)`` events."""
    new_id_polls = with_announced_id(polls).filter(
        F.col("announced_id") > F.col("known_id")
    )
    valid_responses = parse_responses(responses).filter(is_valid())
    return union_all(
        [
            new_id_polls.selectExpr(
                "announced_id AS comic_id", "polled_at AS at", "poll_id"
            ),
            valid_responses.selectExpr(
                "requested_id AS comic_id", "fetched_at AS at", "response_id"
            ),
        ]
    )


def compute_fetch_lags(
    events: DataFrame, max_lag_seconds: int = MAX_LAG_SECONDS
) -> DataFrame:
    """Compute the lag from each poll event to the next response for its comic, if within ``max_lag_seconds``.

    Expects deduplicated events. Each comic's events are scanned once in reverse chronological order.
    A join would produce every poll-response pair for a frequently polled comic.
    """
    is_poll = F.col("poll_id").isNotNull()
    reverse_sort_keys = {
        "time_left": -F.unix_micros("at"),
        "is_sighting": is_poll,
        "falling_id": F.bitwise_not(F.coalesce("poll_id", "response_id")),
    }
    next_response = PreviousValue(F.when(~is_poll, F.struct("at", "response_id")))
    matched = apply_window_functions(
        events.withColumns(reverse_sort_keys),
        "comic_id",
        list(reverse_sort_keys),
        {"delivery": next_response},
    )
    lag_micros = F.unix_micros("delivery.at") - F.unix_micros("at")
    within_max_lag = lag_micros <= max_lag_seconds * MICROS_PER_SECOND
    return matched.filter(is_poll).select(
        "poll_id",
        F.col("comic_id").alias("announced_id"),
        F.col("at").alias("polled_at"),
        F.when(within_max_lag, F.col("delivery.response_id")).alias("response_id"),
        F.when(within_max_lag, integer_divide(lag_micros, MICROS_PER_SECOND)).alias(
            "lag_seconds"
        ),
    )
