"""Load landed documents into the raw table: all-or-nothing for new comics, best-effort for backfills."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.errors import JobResult
from feedmart.ingest.documents import (
    NO_RESPONSE,
    is_valid,
    parse_polls,
    parse_responses,
    to_raw_rows,
)
from feedmart.ingest.feed import RESPONSE_ORDER, LandedFeed, get_earliest_responses
from feedmart.ingest.feed_health import classify_responses
from feedmart.ingest.position import find_missing_ids, get_max_loaded_id
from feedmart.model.history import detect_source_changes
from feedmart.operators.gaps import find_last_contiguous_id
from feedmart.operators.hot_keys import skew_join
from feedmart.operators.joins import lookup_join, semi_join
from feedmart.operators.per_key import count_by_key, latest_per_key
from feedmart.schemas import INT, LONG, schema_of
from feedmart.scratch import create_local_df, materialize
from feedmart.sources.tables import AppendTable, Load, replace_table

log = logging.getLogger(__name__)

PASSES = schema_of(round_no=INT, ids_requested=LONG, rows_loaded=LONG, ids_left=LONG)

# Deduplication key: raw rows that match on these columns are duplicates of the same fetch.
_FETCH = schemas.LATEST_FETCH.names


@dataclass(frozen=True)
class LoadSummary(JobResult):
    """The result of an all-or-nothing incremental load.

    ``failed_id`` is the lowest pending ID with no valid document; ``reason`` and the request ``error`` explain why.
    """

    latest_loaded_before_run: int
    latest_api_comic_id: int
    rows_loaded: int = 0
    failed_id: int | None = None
    reason: str | None = None
    error: str | None = None

    @property
    def status(self) -> str:
        """The load status: ``loaded``, ``nothing_new`` or ``failed``."""
        if self.failed_id is not None:
            return "failed"
        return "loaded" if self.rows_loaded else "nothing_new"

    @property
    def failure(self) -> str | None:
        if self.failed_id is None:
            return None
        details = ": ".join(filter(None, (self.reason, self.error)))
        return f"comic {self.failed_id} has no valid document ({details}); nothing was loaded"


@dataclass(frozen=True)
class BackfillResult:
    """The load appended by a backfill and the IDs it rejected."""

    load: Load
    rejects: DataFrame


@dataclass(frozen=True)
class ReloadResult:
    """The load appended by a reload and each edited comic's differences from its staged row."""

    load: Load
    edits: DataFrame


def load_pending(
    feed: LandedFeed, raw: AppendTable, load_name: str | None = None
) -> LoadSummary:
    """Append every comic above the largest loaded id, or none if one has no valid document.

    Later runs start above the largest id, so a comic that was skipped now would be lost unnoticed.
    """
    max_loaded_id = get_max_loaded_id(raw.read())
    summary = LoadSummary(max_loaded_id, feed.head)
    if feed.head > max_loaded_id:
        documents = feed.documents_between(max_loaded_id + 1, feed.head).filter(
            is_valid()
        )
        valid_rows = materialize(documents.select("requested_id", *schemas.RAW.names))
        last_contiguous_id = find_last_contiguous_id(
            valid_rows, "requested_id", after=max_loaded_id
        )
        if last_contiguous_id < feed.head:
            failed_id = last_contiguous_id + 1
            response = (
                feed.documents_between(failed_id, failed_id)
                .select("reason", "error")
                .first()
            )
            reason, error = response or (NO_RESPONSE, None)
            summary = replace(summary, failed_id=failed_id, reason=reason, error=error)
        else:
            summary = replace(
                summary, rows_loaded=raw.append(valid_rows, load_name).row_count
            )
    log.log(
        logging.WARNING if summary.failure else logging.INFO,
        "%s: %s",
        summary.status,
        summary,
    )
    return summary


def backfill(feed: LandedFeed, raw: AppendTable, rejects_path: str) -> BackfillResult:
    """Load every missing ID that has a valid document; record the rest as rejects with a reason."""
    documents = materialize(fetch_missing_documents(feed, raw.read()))
    return BackfillResult(
        raw.append(to_raw_rows(documents)), write_rejects(documents, rejects_path)
    )


def fetch_missing_documents(feed: LandedFeed, raw: DataFrame) -> DataFrame:
    """Return the parsed response for each ID missing from the raw table, up to the feed's latest ID."""
    missing_ids = materialize(find_missing_ids(raw, feed.head))
    return feed.limited_to(missing_ids).documents_for(missing_ids)


def write_rejects(documents: DataFrame, path: str) -> DataFrame:
    """Overwrite the rejects table with the parsed responses that are invalid."""
    return replace_table(
        documents.filter(~is_valid()).select(*schemas.REJECTS.names), path
    )


def insert_smoke_test_row(
    feed: LandedFeed, raw: AppendTable, head_url: str | None = None
) -> Load:
    """Smoke-test a new raw table by appending one row: the latest valid document across all polls."""
    last_poll_per_body = latest_per_key(feed.polls, ["body", "error"], ["poll_id"])
    valid_polls = parse_polls(last_poll_per_body, head_url).filter(is_valid())
    return raw.append(
        valid_polls.orderBy(F.desc("comic_id"), F.desc("poll_id")).limit(1), "trial"
    )


def backfill_until_stable(
    feed: LandedFeed, raw: AppendTable, unresolved_ids_path: str
) -> DataFrame:
    """Backfill in passes until one loads nothing; pass n uses the n-th response of each unresolved ID.

    The passes are not run sequentially. An ID is resolved by the pass that reaches its first valid
    response, so counting the failures before that response computes all passes at once.
    Returns one summary row per pass.
    """
    missing_ids = materialize(find_missing_ids(raw.read(), feed.head))
    pass_by_id = materialize(
        missing_ids.join(
            _first_valid_responses(feed.limited_to(missing_ids)), "requested_id", "left"
        )
    )
    # Pass n requires an ID with n responses, so r responses yield fewer than sqrt(2r) distinct passes to collect.
    passes = list(_summarize_passes(dict(count_by_key(pass_by_id, ["pass"]).collect())))
    is_resolved = F.coalesce(F.col("pass") < len(passes), F.lit(False))
    responses_to_load = semi_join(
        feed.responses, pass_by_id.filter(is_resolved).select("response_id")
    )
    raw.append(parse_responses(responses_to_load.distinct()))
    replace_table(
        pass_by_id.filter(~is_resolved).select("requested_id"), unresolved_ids_path
    )
    return create_local_df(raw.spark, passes, PASSES)


def reload_edited(responses: DataFrame, raw: AppendTable) -> ReloadResult:
    """Append the new version of each loaded comic that was edited at the source.

    A response older than the staged row keeps being reported as an edit, but is appended only once.
    """
    edits = materialize(detect_source_changes(raw.read(), responses))
    existing_rows = semi_join(
        raw.read(), edits.select("raw_row.comic_id", "raw_row.fetched_at")
    )
    new_rows = lookup_join(
        edits.select("raw_row.*"),
        existing_rows.select(*_FETCH).distinct(),
        _FETCH,
        "left_anti",
    )
    return ReloadResult(raw.append(new_rows), edits.drop("raw_row"))


def _first_valid_responses(feed: LandedFeed) -> DataFrame:
    """Return each ID's first valid response and the backfill ``pass`` that reaches it."""
    classified = materialize(classify_responses(feed.responses).distinct())
    sort_key = F.struct(*RESPONSE_ORDER)
    first_valid = get_earliest_responses(classified.filter(is_valid())).select(
        "requested_id", sort_key.alias("closed_by")
    )
    failures = classified.filter(~is_valid()).select("requested_id", *RESPONSE_ORDER)
    earlier_failures = skew_join(failures, first_valid, "requested_id").filter(
        sort_key < F.col("closed_by")
    )
    return first_valid.join(
        count_by_key(earlier_failures, ["requested_id"], "delay"),
        "requested_id",
        "left",
    ).select(
        "requested_id",
        "closed_by.response_id",
        (F.coalesce("delay", F.lit(0)) + 1).alias("pass"),
    )


def _summarize_passes(
    counts_by_pass: Mapping[int | None, int],
) -> Iterator[tuple[int, int, int, int]]:
    remaining = sum(counts_by_pass.values())
    for pass_number in count(1):
        resolved = counts_by_pass.get(pass_number, 0)
        yield pass_number, remaining, resolved, remaining - resolved
        if not resolved:
            return
        remaining -= resolved
