"""Test the rows that loads write to the raw table and the summaries they return."""

from collections import Counter, defaultdict
from dataclasses import replace
from unittest import mock
from urllib.error import HTTPError, URLError
from urllib.request import urlopen

import pytest

from feedmart import schemas
from feedmart.errors import JobFailure
from feedmart.ingest.feed import LandedFeed
from feedmart.ingest.polling import get_run_outcomes
from feedmart.plans import inserts, loads
from feedmart.plans.fetch import LiveFeed
from feedmart.plans.loads import LoadSummary
from feedmart.sources import http
from feedmart.sources.tables import AppendTable
from tests.support.crashes import Crash
from tests.support.rows import (
    row_multiset,
    list_data_files,
    document,
    make_feed,
    fetch,
    make_df,
    make_raw_table,
    response,
    values,
)


@pytest.fixture
def raw(spark, tmp_path):
    return make_raw_table(spark, tmp_path, [fetch(1), fetch(2), fetch(5)])


def loaded_ids(raw_table):
    return values(raw_table.read(), "comic_id")


def test_strict_load_populates_empty_table_and_is_idempotent(spark, tmp_path):
    raw = make_raw_table(spark, tmp_path)
    feed = make_feed(spark, 3, map(response, range(1, 5)))
    assert loads.load_pending(feed, raw) == LoadSummary(0, 3, 3)
    files_before = list_data_files(raw.path)
    assert loads.load_pending(feed, raw) == LoadSummary(3, 3, 0)
    assert (loaded_ids(raw), list_data_files(raw.path)) == ([1, 2, 3], files_before)


def test_strict_load_ignores_gaps_below_watermark(spark, raw):
    assert loads.load_pending(
        make_feed(spark, 7, map(response, range(1, 8))), raw
    ) == LoadSummary(5, 7, 2)
    assert loaded_ids(raw) == [1, 2, 5, 6, 7]


@pytest.mark.parametrize(
    ("answers_to_7", "why"),
    [
        ([], "no_response"),
        ([response(7), response(7, minutes=1, body="{")], "bad_json"),
        ([response(7, error="timed out")], "fetch_failed: timed out"),
    ],
)
def test_strict_load_aborts_and_reports_lowest_failed_id_with_reason(
    spark, raw, answers_to_7, why
):
    files_before = list_data_files(raw.path)
    summary = loads.load_pending(
        make_feed(spark, 9, [response(6), *answers_to_7, response(8)]), raw
    )
    with pytest.raises(JobFailure, match=f"comic 7 .*{why}"):
        summary.raise_for_failure()
    assert (summary.status, list_data_files(raw.path)) == ("failed", files_before)


def test_strict_load_fails_on_huge_head_id_without_enumerating_ids(spark, raw):
    assert (
        loads.load_pending(make_feed(spark, 2**63 - 1, [response(6)]), raw).failed_id
        == 7
    )


def test_backfill_skips_failed_ids_and_retries_only_those_on_rerun(
    spark, raw, tmp_path
):
    responses = [
        response(1),
        response(3),
        response(6, body=document(6, day="32")),
        response(7),
    ]
    first_run = loads.backfill(
        make_feed(spark, 7, responses), raw, str(tmp_path / "rejects")
    )
    assert row_multiset(first_run.rejects, "requested_id", "reason") == Counter(
        [(4, "no_response"), (6, "bad_date")]
    )
    second_run = loads.backfill(
        make_feed(spark, 7, [*responses, response(6, minutes=1)]),
        raw,
        str(tmp_path / "rejects"),
    )
    assert (
        first_run.load.row_count,
        second_run.load.row_count,
        values(second_run.rejects, "requested_id"),
    ) == (2, 1, [4])
    assert loaded_ids(raw) == [1, 2, 3, 5, 6, 7]


def test_backfill_until_stable_stops_when_a_pass_loads_no_rows(spark, raw, tmp_path):
    failures_before_success = {3: 0, 4: 1, 6: 3}
    responses = [
        response(comic_id, minutes, error="timed out" if minutes < failures else None)
        for comic_id, failures in failures_before_success.items()
        for minutes in range(5)
    ]
    passes_df = loads.backfill_until_stable(
        make_feed(spark, 7, responses * 2), raw, str(tmp_path / "open")
    )
    assert row_multiset(passes_df) == Counter(
        [(1, 4, 1, 3), (2, 3, 1, 2), (3, 2, 0, 2)]
    )
    assert loaded_ids(raw) == [1, 2, 3, 4, 5]
    assert values(spark.read.parquet(str(tmp_path / "open")), "requested_id") == [6, 7]


def test_reload_appends_only_edited_documents_and_is_idempotent(spark, raw):
    def refetch(comic_id, title):
        return response(
            comic_id, minutes=9, body=document(comic_id, title=title, year=2024, day=1)
        )

    responses_df = make_df(
        spark,
        schemas.RESPONSES,
        [refetch(1, " Title\n"), refetch(2, " Titles "), refetch(3, "New")],
    )
    edits_df = loads.reload_edited(responses_df, raw).edits
    assert row_multiset(
        edits_df, "comic_id", "changed_columns", "cost_change_eur"
    ) == Counter([(2, "title", 5)])
    assert loads.reload_edited(responses_df, raw).edits.isEmpty()
    assert values(raw.read(), "title") == [" Titles ", "Title", "Title", "Title"]


def test_response_older_than_staged_row_is_appended_once(spark, raw):
    responses_df = make_df(spark, schemas.RESPONSES, [response(1, minutes=-9)])
    assert [
        loads.reload_edited(responses_df, raw).load.row_count for _ in range(2)
    ] == [1, 0]
    assert loaded_ids(raw) == [1, 1, 2, 5]


@pytest.fixture
def untyped(spark):
    rows = [(1, 1, "7"), (2, 1, "7"), (3, 2, "8"), (4, 2, " 9")]
    records = [
        {
            "row_id": row_id,
            "batch_id": batch_id,
            "comic_id": comic_id,
            "title": " kept ",
        }
        for row_id, batch_id, comic_id in rows
    ]
    return make_df(spark, schemas.UNTYPED_ROWS, records)


def test_inserts_valid_rows_and_writes_rejects_unmodified(
    spark, raw, untyped, tmp_path
):
    result = inserts.insert_rows(untyped, raw, str(tmp_path / "rejects"))
    assert row_multiset(result.load.read(), "comic_id", "title") == Counter(
        {(7, " kept "): 2, (8, " kept "): 1}
    )
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert row_multiset(rejects_df.drop("bad_columns")) == row_multiset(
        untyped.filter("row_id = 4")
    )
    assert values(rejects_df, "bad_columns") == ["comic_id"]


def test_batch_with_invalid_row_is_rejected_entirely(raw, untyped):
    result = inserts.insert_batches(untyped, raw)
    assert row_multiset(result.verdicts) == Counter(
        [(1, 2, 0, None, 2), (2, 2, 1, 4, 0)]
    )
    assert loaded_ids(raw) == [1, 2, 5, 7, 7]


@pytest.fixture
def mirror(tmp_path):
    """Create a file-based feed of comics 1 to 7, with comic 4 missing."""
    mirror_dir = tmp_path / "mirror"
    mirror_dir.mkdir()
    for name, comic_id in {
        "head": 7,
        **{number: number for number in (1, 2, 3, 5, 6, 7)},
    }.items():
        (mirror_dir / f"{name}.json").write_text(document(comic_id))
    return mirror_dir


@pytest.fixture
def live(spark, mirror, tmp_path):
    polls = AppendTable(spark, str(tmp_path / "polls"), schemas.POLLS)
    responses = AppendTable(spark, str(tmp_path / "responses"), schemas.RESPONSES)
    return LiveFeed(
        f"{mirror.as_uri()}/head.json",
        mirror.as_uri() + "/{id}.json",
        polls,
        responses,
        tasks=2,
    )


def test_live_fetch_writes_one_response_per_missing_id_for_backfill(
    live, raw, mirror, tmp_path
):
    responses_df = live.fetch_absent(raw.read())
    assert row_multiset(responses_df, "requested_id", "body") == Counter(
        [(4, None), *((n, document(n)) for n in (3, 6, 7))]
    )
    assert values(responses_df.filter("error IS NOT NULL"), "requested_id") == [4]
    loads.backfill(
        LandedFeed(live.responses.read(), live.polls.read()),
        raw,
        str(tmp_path / "rejects"),
    )

    (mirror / "4.json").write_text(document(4))
    assert values(live.fetch_absent(raw.read()), "body") == [document(4)]
    assert len(set(values(live.responses.read(), "response_id"))) == 5


def test_resumed_fetch_keeps_committed_ranges_and_requests_only_remaining_ids(
    live, raw, mirror
):
    live = replace(live, ids_per_load=2)
    request_all = http.request_all

    def crash_after_first_range(urls_df, *args):
        if values(urls_df, "requested_id") != [3, 4]:
            raise Crash
        return request_all(urls_df, *args)

    with mock.patch.object(http, "request_all", crash_after_first_range), pytest.raises(
        Crash
    ):
        live.fetch_absent(raw.read(), "history")
    for name in (3, 8, "head"):
        (mirror / f"{name}.json").write_text(document(8))
    responses_df = live.fetch_absent(raw.read(), "history")
    assert row_multiset(responses_df, "requested_id", "body") == Counter(
        [(4, None), *((n, document(n)) for n in (3, 6, 7, 8))]
    )
    assert (
        len(set(values(live.responses.read(), "response_id")))
        == live.responses.read().count()
        == 5
    )


def test_each_task_requests_contiguous_id_range_in_ascending_order(spark, live):
    unsorted_ids_df = spark.range(120, numPartitions=4).selectExpr(
        "id * 37 % 120 + 1 AS requested_id"
    )
    responses_df = (
        replace(live, connections=1)
        .fetch(unsorted_ids_df)
        .select("_metadata.file_name", "fetched_at", "requested_id")
    )
    ids_by_task = defaultdict(list)
    for file_name, _, requested_id in sorted(responses_df.collect()):
        ids_by_task[file_name].append(requested_id)
    lower_ids, upper_ids = sorted(ids_by_task.values())
    assert lower_ids + upper_ids == list(range(1, 121))


def test_fetching_one_range_does_not_scan_all_ids(spark, live, as_if_large):
    request_all = http.request_all
    scanned_row_counts = []

    def count_scanned_ids(urls_df, *args):
        urls_df.collect()
        scan_node = urls_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan_node.metrics().apply("numOutputRows").value())
        return request_all(urls_df, *args)

    unsorted_ids_df = spark.range(199, numPartitions=4).selectExpr(
        "id * 37 % 199 + 1 AS requested_id"
    )
    with mock.patch.object(http, "request_all", count_scanned_ids):
        responses_df = replace(live, ids_per_load=40).fetch(unsorted_ids_df)
    assert values(responses_df, "requested_id") == list(range(1, 200))
    assert len(scanned_row_counts) == 4
    assert max(scanned_row_counts) <= 100


def test_loaded_ids_can_be_refetched(live, raw):
    assert values(live.fetch_loaded(raw.read()), "body") == [
        document(n) for n in (1, 2, 5)
    ]


def test_polling_waits_until_a_new_comic_appears(live, raw, mirror):
    (mirror / "head.json").write_text(document(5))
    with pytest.raises(JobFailure, match="no comic above 5 at attempt 2"):
        live.fetch_pending(raw.read(), attempts=2, pause_seconds=0)

    with mock.patch(
        "feedmart.plans.fetch.sleep",
        lambda _: (mirror / "head.json").write_text(document(6)),
    ):
        assert values(live.fetch_pending(raw.read(), attempts=9), "requested_id") == [6]
    outcomes_df = get_run_outcomes(live.polls.read(), max_attempts=2)
    assert row_multiset(outcomes_df, "run_id", "outcome", "decided_attempt") == Counter(
        [(1, "nothing_new", None), (2, "new", 2)]
    )


def test_unreadable_head_fails_fetch_but_poll_is_recorded(live, raw, mirror):
    (mirror / "head.json").write_bytes(b"\xff not text")
    with pytest.raises(JobFailure, match="head.json"):
        live.fetch_absent(raw.read())
    assert (live.polls.read().count(), live.responses.read().count()) == (1, 0)


@pytest.mark.parametrize(
    ("failure", "status", "error"),
    [
        (HTTPError("", 404, "Not Found", None, None), 404, "status 404"),
        (TimeoutError(), None, "TimeoutError"),
    ],
)
def test_failed_request_returns_error_response(failure, status, error):
    with mock.patch.object(http, "urlopen", side_effect=failure):
        assert http.Client(retries=0).request("https://feed.example/1/doc.json")[
            1:
        ] == (status, None, error)


@pytest.mark.parametrize(
    ("failures", "pauses", "error"),
    [
        (
            [URLError(ConnectionResetError()), HTTPError("", 503, "Busy", None, None)],
            [1, 2],
            None,
        ),
        ([TimeoutError()] * 3, [1, 2], "TimeoutError"),
        ([HTTPError("", 404, "Not Found", None, None)], [], "status 404"),
    ],
)
def test_retries_only_transient_failures_up_to_retry_limit(
    mirror, failures, pauses, error
):
    with urlopen((mirror / "1.json").as_uri()) as ok_response, mock.patch.object(
        http, "sleep"
    ) as mock_sleep:
        result = http.Client(
            opener=mock.Mock(side_effect=[*failures, ok_response])
        ).request("https://feed.example/1")
    assert (result.error, [call.args[0] for call in mock_sleep.mock_calls]) == (
        error,
        pauses,
    )
