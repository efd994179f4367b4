"""Test that streaming results are independent of arrival order, micro-batch boundaries and crash points.

Each test writes several batches to a landing zone. A job run with the crash injector (the `saboteur`
fixture) crashes after each of its writes in turn and is restarted from its checkpoint directory.
"""

import datetime
import tempfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from feedmart import schemas
from feedmart.model import star
from feedmart.plans.build import StoredModel
from feedmart.quality.rules import count_failures
from feedmart.quality.suites import FACT_SUITE, RELATIONSHIP_SUITE
from feedmart.sources.tables import AppendTable
from feedmart.streaming.checks import StreamingFactChecks
from feedmart.streaming.loads import ContinuousBackfill, OrderedIngest
from feedmart.streaming.model import (
    StreamingModel,
    StreamingTopByCost,
    StreamingYearlyTrend,
)
from feedmart.streaming.monitors import (
    RESPONSE_BLOCKS,
    FetchHealth,
    FetchLag,
    PollWaits,
)
from feedmart.streaming.runner import StreamCheckpoint, read_landing_stream
from tests.support.rows import (
    at,
    row_multiset,
    list_data_files,
    document,
    fetch,
    make_df,
    poll,
    make_raw_table,
    response,
    values,
)

pytestmark = pytest.mark.usefixtures("saboteur", "side_by_side")


class LandingZone:
    """A temporary landing directory that receives one file per input batch."""

    def __init__(self, spark, tmp_path, schema):
        self.table = AppendTable(
            spark, tempfile.mkdtemp(prefix="landing-", dir=tmp_path), schema
        )
        self.rows = []

    def deliver(self, *rows):
        self.rows += rows
        self.table.append(make_df(self.table.spark, self.table.schema, rows))

    def stream(self, batch_bytes=None):
        return read_landing_stream(
            self.table.spark, self.table.path, self.table.schema, batch_bytes
        )


def progress(spark, tmp_path):
    return StreamCheckpoint(spark, str(tmp_path / "progress"), ids_per_block=10)


def process_available(job, *sources, despite=None):
    def run_job():
        job.start(*(source.stream() for source in sources)).awaitTermination()

    if despite:
        despite.finish(run_job, Path(job.progress.folder).parent)
    else:
        run_job()


def test_ordered_ingest_buffers_ids_after_gap_and_appends_exactly_once(
    spark, tmp_path, saboteur
):
    responses = LandingZone(spark, tmp_path, schemas.RESPONSES)
    raw = make_raw_table(spark, tmp_path, [fetch(7)])
    job = OrderedIngest(raw, progress(spark, tmp_path))
    mismatched_response = response(8, body=document(10, title="Asked for 8"))
    responses.deliver(
        response(6),
        mismatched_response,
        response(9, body=""),
        response(10),
        response(12),
    )
    process_available(job, responses)
    assert (values(raw.read(), "title"), job.blocking_id()) == (
        ["Asked for 8", "Title"],
        9,
    )

    later_response = response(10, 1, body=document(10, title="Too late"))
    responses.deliver(
        mismatched_response, response(9, 1), later_response, response(13, 1)
    )
    process_available(job, responses, despite=saboteur)
    assert (values(raw.read(), "title"), job.blocking_id()) == (
        ["Asked for 8", "Comic 10", "Comic 9", "Title"],
        11,
    )

    responses.deliver(response(11, 2))
    process_available(job, responses)
    assert (values(raw.read(), "comic_id"), job.blocking_id()) == (
        [7, 9, 10, 10, 11, 12, 13],
        14,
    )


def test_backfill_loads_first_valid_responses_and_quarantines_invalid_ones_once(
    spark, tmp_path, saboteur
):
    responses = LandingZone(spark, tmp_path, schemas.RESPONSES)
    raw = make_raw_table(spark, tmp_path, [fetch(2)])
    quarantine = AppendTable(spark, str(tmp_path / "quarantine"), schemas.REJECTS)
    job = ContinuousBackfill(raw, quarantine, progress(spark, tmp_path))
    invalid = response(15, body="[]")
    responses.deliver(
        response(0),
        response(2, body=""),
        response(1, body=document(3)),
        invalid,
        invalid,
    )
    process_available(job, responses)

    responses.deliver(
        invalid,
        response(1, 1),
        response(1, 2, error="timed out"),
        response(3, 1),
        response(15, 1),
    )
    process_available(job, responses, despite=saboteur)
    assert values(raw.read(), "comic_id") == [2, 3, 3, 15]
    assert row_multiset(job.quarantine.read(), "requested_id", "reason") == Counter(
        [(15, "bad_json"), (1, "fetch_failed")]
    )
    outcomes = row_multiset(job.outcomes(), "requested_id", "comic_id", "quarantined")
    assert outcomes == Counter([(1, 3, 1), (3, 3, 0), (15, 15, 1)])


def test_streaming_model_matches_full_rebuild_with_late_arriving_fetches(
    spark, tmp_path, saboteur
):
    raw = LandingZone(spark, tmp_path, schemas.RAW)
    model = StoredModel(spark, str(tmp_path / "model"), ids_per_block=10)
    job = StreamingModel(model, progress(spark, tmp_path))
    raw.deliver(
        fetch(1, "Newest", 9),
        fetch(2, "Tie a"),
        fetch(3, fetched_at=None),
        fetch(None, "Old"),
        fetch(25),
    )
    process_available(job, raw)
    untouched_files = {
        name for name in list_data_files(model.folder) if "block_of_10=2" in name
    }

    raw.deliver(
        fetch(1, "Stale", 1),
        fetch(2, "Tie b"),
        fetch(3, None),
        fetch(None, "Newer", 1),
        fetch(14),
    )
    process_available(job, raw, despite=saboteur)
    dim = star.to_dimension(star.staging(raw.table.read()))
    assert (row_multiset(model.dim.read()), row_multiset(model.fact.read())) == (
        row_multiset(dim),
        row_multiset(star.fact(dim)),
    )
    assert untouched_files and untouched_files <= list_data_files(model.folder)

    original_files = list_data_files(model.dim.path), list_data_files(model.fact.path)
    raw.deliver(fetch(1, " Newest ", 20), fetch(25, minutes=20))
    process_available(job, raw)
    assert (
        list_data_files(model.dim.path),
        list_data_files(model.fact.path),
    ) == original_files


def test_streaming_trend_moves_updated_comic_out_of_previous_year(
    spark, tmp_path, saboteur
):
    raw = LandingZone(spark, tmp_path, schemas.RAW)
    job = StreamingYearlyTrend(str(tmp_path / "trend"), progress(spark, tmp_path))
    raw.deliver(
        fetch(1, "Ab", year=2020),
        fetch(2, "Abc", 5, year=2021),
        fetch(15, "A", year=2021),
        fetch(None),
    )
    process_available(job, raw)
    assert row_multiset(job.table.read()) == Counter([(2020, 1, 10.0), (2021, 2, 20.0)])

    raw.deliver(fetch(1, None, 1, year=None), fetch(2, "Stale", 1, year=2019))
    process_available(job, raw, despite=saboteur)
    assert row_multiset(job.table.read()) == Counter([(None, 1, None), (2021, 2, 20.0)])


def test_streaming_ranking_promotes_next_comic_when_top_cost_decreases(spark, tmp_path):
    raw = LandingZone(spark, tmp_path, schemas.RAW)
    job = StreamingTopByCost(
        str(tmp_path / "ranking"), progress(spark, tmp_path), size=2
    )
    raw.deliver(
        fetch(1, "aaaaa"),
        fetch(2, "aaaa"),
        fetch(3, "aaa"),
        fetch(15, "aaa"),
        fetch(16, None),
    )
    process_available(job, raw)
    assert row_multiset(job.table.read(), "position", "comic_id") == Counter(
        [(1, 1), (2, 2)]
    )

    raw.deliver(fetch(1, "a", 1), fetch(2, None, 1))
    process_available(job, raw)
    assert row_multiset(job.table.read(), "position", "comic_id") == Counter(
        [(1, 3), (2, 15)]
    )


def test_streaming_checks_match_batch_checks_after_each_input_batch(
    spark, tmp_path, saboteur
):
    def make_fact(comic_id, cost=10, views=0):
        return {
            "comic_id": comic_id,
            "views": views,
            "review_score": 1.0,
            "cost_eur": cost,
        }

    dim = make_df(
        spark,
        schemas.DIMENSION,
        [{"comic_id": n, "title_letter_count": 2} for n in (1, 1, 2, 15, None)],
    )
    fact = LandingZone(spark, tmp_path, schemas.FACT)
    job = StreamingFactChecks(dim, str(tmp_path / "report"), progress(spark, tmp_path))
    batches = [
        (
            None,
            [
                make_fact(1, cost=11),
                make_fact(2),
                make_fact(2),
                make_fact(None),
                make_fact(15),
            ],
        ),
        (
            saboteur,
            [
                make_fact(1, cost=11),
                make_fact(2, cost=-1),
                make_fact(None),
                make_fact(7),
            ],
        ),
        (None, [make_fact(1), make_fact(15, views=-1)]),
    ]
    for crash_injector, rows in batches:
        fact.deliver(*rows)
        process_available(job, fact, despite=crash_injector)
        assert row_multiset(job.table.read()) == row_multiset(
            count_failures(fact.table.read(), FACT_SUITE + RELATIONSHIP_SUITE, dim)
        )


def test_daily_health_deduplicates_responses_regardless_of_lateness(
    spark, tmp_path, saboteur
):
    responses = LandingZone(spark, tmp_path, schemas.RESPONSES)
    job = FetchHealth(str(tmp_path / "health"), progress(spark, tmp_path))
    year_minutes = 365 * 24 * 60
    responses.deliver(response(4), response(9, year_minutes, error="timed out"))
    process_available(job, responses)

    responses.deliver(*responses.rows, response(5, body="{}"))
    process_available(job, responses, despite=saboteur)
    expected = [
        (datetime.date(2025, 1, 6), 2, 1, 0, 1, 4),
        (datetime.date(2026, 1, 6), 1, 0, 1, 0, None),
    ]
    assert row_multiset(job.table.read()) == Counter(expected)


def test_daily_health_uses_no_state_store_and_writes_only_affected_blocks(
    spark, tmp_path
):
    responses = LandingZone(spark, tmp_path, schemas.RESPONSES)
    job = FetchHealth(str(tmp_path / "health"), progress(spark, tmp_path))
    responses.deliver(response(1, response_id=1), response(2, response_id=25))
    process_available(job, responses)
    original_files = list_data_files(job.progress.folder)

    responses.deliver(
        *[responses.rows[0]] * 100, response(3, response_id=10 * RESPONSE_BLOCKS + 1)
    )
    query = job.start(responses.stream())
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]
    assert {
        Path(name).parent.name
        for name in list_data_files(job.progress.folder) ^ original_files
    } == {"block_of_10=0"}
    assert row_multiset(job.table.read(), "responses", "newest_comic_id") == Counter(
        [(3, 3)]
    )


def test_daily_health_keeps_first_outcome_for_null_and_extreme_response_ids(
    spark, tmp_path
):
    responses = LandingZone(spark, tmp_path, schemas.RESPONSES)
    job = FetchHealth(str(tmp_path / "health"), progress(spark, tmp_path))
    responses.deliver(
        {},
        {},
        response(1, response_id=2**63 - 1),
        response(2, response_id=-(2**63), body=""),
    )
    process_available(job, responses)

    duplicates = [
        response(9, 24 * 60, response_id=response_id)
        for response_id in (None, 2**63 - 1, -(2**63))
    ]
    responses.deliver(*duplicates, response(3, response_id=0, body=None))
    process_available(job, responses)
    assert row_multiset(job.table.read()) == Counter(
        [(None, 1, 0, 1, 0, None), (datetime.date(2025, 1, 6), 3, 1, 1, 1, 1)]
    )


def test_daily_health_rejects_stateful_checkpoint_instead_of_losing_counts(
    spark, tmp_path
):
    responses = LandingZone(spark, tmp_path, schemas.RESPONSES)
    job = FetchHealth(str(tmp_path / "health"), progress(spark, tmp_path))
    responses.deliver(response(1))
    job.progress.start(
        responses.stream().dropDuplicates(["response_id"]), lambda *_: None
    ).awaitTermination()

    responses.deliver(response(2))
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="STATEFUL_OPERATOR_NOT_MATCH"
        ):
            process_available(job, responses)
    assert not job.table.exists()


def test_late_poll_merges_two_wait_sessions(spark, tmp_path, saboteur):
    polls = LandingZone(spark, tmp_path, schemas.POLLS)
    job = PollWaits(str(tmp_path / "waits"), progress(spark, tmp_path))
    idle_polls = [poll(5, 30 * attempt, known_id=5) for attempt in range(24)]
    polls.deliver(
        idle_polls[0],
        *idle_polls[2:],
        poll(6, 30, known_id=5),
        poll(5, 30, known_id=5, error="timed out"),
    )
    process_available(job, polls)
    assert row_multiset(job.table.read()) == Counter(
        [(1, at(0), at(0), 1, False), (1, at(60), at(690), 22, False)]
    )

    polls.deliver(idle_polls[0], idle_polls[1])
    process_available(job, polls, despite=saboteur)
    assert row_multiset(job.table.read()) == Counter([(1, at(0), at(690), 24, True)])


def test_late_response_replaces_match_with_higher_lag(spark, tmp_path, saboteur):
    polls = LandingZone(spark, tmp_path, schemas.POLLS)
    responses = LandingZone(spark, tmp_path, schemas.RESPONSES)
    job = FetchLag(str(tmp_path / "lags"), progress(spark, tmp_path))
    day_minutes = 24 * 60
    polls.deliver(poll(1), poll(2), poll(15))
    responses.deliver(
        response(1, -1),
        response(1, day_minutes),
        response(3),
        response(15, fetched_at=at(day_minutes, 1)),
    )
    process_available(job, polls, responses)
    assert row_multiset(job.table.read(), "announced_id", "lag_seconds") == Counter(
        [(1, 86_400), (2, None), (15, None)]
    )

    polls.deliver(*polls.rows, poll(3))
    responses.deliver(
        response(1, fetched_at=at(1, -1)), response(2, body=""), response(2, 2)
    )
    process_available(job, polls, responses, despite=saboteur)
    assert row_multiset(job.table.read(), "announced_id", "lag_seconds") == Counter(
        [(1, 59), (2, 120), (3, 0), (15, None)]
    )


def test_job_with_trigger_interval_stays_active_and_splits_input_into_micro_batches(
    spark, tmp_path
):
    responses = LandingZone(spark, tmp_path, schemas.RESPONSES)
    raw = make_raw_table(spark, tmp_path)
    job = OrderedIngest(
        raw,
        StreamCheckpoint(
            spark, str(tmp_path / "progress"), interval="100 milliseconds"
        ),
    )
    query = job.start(responses.stream(batch_bytes=1))
    try:
        responses.deliver(response(2))
        responses.deliver(response(1))
        query.processAllAvailable()
        assert query.isActive and query.lastProgress["batchId"] >= 1
    finally:
        query.stop()
    assert values(raw.read(), "comic_id") == [1, 2]
