"""Test queries on small synthetic datasets against hand-computed results."""

import datetime
from collections import Counter

import pytest

from feedmart.queries import discover_queries
from tests.support import hostile
from tests.support.rows import at, row_multiset, document, fetch, poll, response

pytestmark = pytest.mark.usefixtures("side_by_side")

MINUTES_PER_DAY = 24 * 60
day = datetime.date.fromisoformat


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run a query on the given tables and return a row multiset of the named columns (all by default)."""

    def run_query(name, columns="", **tables):
        dataset_dir = hostile.write_dataset(tmp_path_factory.mktemp(name), tables)
        return row_multiset(
            discover_queries()[name](spark, dataset_dir), *columns.split()
        )

    return run_query


def comic(comic_id, title="Title", date=None, letters=None):
    row = {"comic_id": comic_id, "title": title, "title_letter_count": letters}
    if date is None:
        return row
    return row | {
        "published_date": day(date),
        "publish_year": day(date).year,
        "publish_month": day(date).month,
    }


def measures(comic_id, views=None, score=None, cost=None):
    return {
        "comic_id": comic_id,
        "views": views,
        "review_score": score,
        "cost_eur": cost,
    }


def test_top_by_review_breaks_ties_by_views_id_and_title_without_extra_rows(run):
    dim = [
        comic(1, "b"),
        comic(1, None),
        comic(1, "B"),
        *map(comic, range(2, 11)),
        comic(None),
    ]
    fact = [
        measures(1, 5, 9.0),
        measures(2, 5, 9.0),
        measures(3, 6, 9.0),
        measures(4, None, 9.0),
    ]
    fact += [
        measures(5, 0, 11.0),
        measures(5, 0, 11.0),
        measures(6, 99),
        measures(7),
        measures(8),
    ]
    fact += [measures(None, 9, 12.0), measures(77, 9, 12.0)]
    expected = [(5, "Title"), (5, "Title"), (3, "Title"), (1, "B"), (1, "b"), (1, None)]
    expected += [(2, "Title"), (4, "Title"), (6, "Title"), (7, "Title")]
    actual = run(
        "top_by_review", "position comic_id title", stored_dim=dim, stored_fact=fact
    )
    assert actual == Counter(
        (position, *row) for position, row in enumerate(expected, 1)
    )


def test_top_by_cost_ranks_by_stored_cost_and_breaks_ties_by_id_then_views(run):
    dim = [comic(1, letters=99), comic(2, letters=1), comic(3), comic(4)]
    fact = [
        measures(1, 0, cost=-5),
        measures(2, 8, cost=50),
        measures(2, 7, cost=50),
        measures(3, 1, cost=50),
    ]
    actual = run(
        "top_by_cost",
        "position comic_id views",
        stored_dim=dim,
        stored_fact=[*fact, measures(4)],
    )
    assert actual == Counter([(1, 2, 7), (2, 2, 8), (3, 3, 1), (4, 1, 0), (5, 4, None)])


def test_value_ranking_orders_by_rounded_ratio_with_running_totals(run):
    # 201 / 200 = 1.005 rounds to 1.01 and ties with 101 / 100.
    fact = [
        measures(1, 201, cost=200),
        measures(2, 101, cost=100),
        *[measures(3, 10, cost=3)] * 2,
    ]
    fact += [measures(4, 5, cost=0), measures(5, None, cost=5)]
    assert run(
        "value_ranking", stored_dim=[*map(comic, range(1, 6))], stored_fact=fact
    ) == Counter(
        [(1, 3, 10, 3, 3.33, 10, 3), (2, 3, 10, 3, 3.33, 20, 6)]
        + [(3, 1, 201, 200, 1.01, 221, 206), (4, 2, 101, 100, 1.01, 322, 306)]
    )


def test_top_per_year_returns_top_five_for_each_measure(run):
    dim = [*(comic(n, date="2020-01-01") for n in range(1, 7)), comic(7)]
    fact = [*(measures(n, views=n // 2) for n in range(1, 7)), measures(7, 3, 2.5, 2)]
    expected = [
        (2020, "views", position, n, n // 2)
        for position, n in enumerate((6, 4, 5, 2, 3), 1)
    ]
    scores = {"views": 3, "review_score": 2.5, "cost_eur": 2, "views_per_euro": 1.5}
    expected += [(None, ranking, 1, 7, score) for ranking, score in scores.items()]
    columns = "publish_year ranking position comic_id score"
    assert run("top_per_year", columns, stored_dim=dim, stored_fact=fact) == Counter(
        expected
    )


def test_year_over_year_compares_with_same_month_of_previous_year(run):
    dates = [
        "2020-03-09",
        "2020-03-31",
        "2021-03-01",
        "2020-04-01",
        "2021-04-01",
        "2023-03-01",
        None,
    ]
    costs = [50, -10, 50, None, 5, 1, 1_000]
    dim = [comic(n, date=date) for n, date in enumerate(dates)]
    fact = [measures(n, cost=cost) for n, cost in enumerate(costs)]
    assert run("year_over_year", stored_dim=dim, stored_fact=fact) == Counter(
        [
            (day("2020-03-01"), 2, 40, None, None, None, 40),
            (day("2020-04-01"), 1, 0, None, None, None, 40),
            (day("2021-03-01"), 1, 50, 2, 40, 0.25, 90),
            (day("2021-04-01"), 1, 5, 1, 0, None, 95),
            (day("2023-03-01"), 1, 1, None, None, None, 96),
        ]
    )


def test_period_rollup_averages_joined_rows_and_separates_null_periods_from_totals(run):
    dim = [
        comic(1, date="2020-01-01"),
        comic(2, date="2020-01-02"),
        comic(3, date="2020-02-01"),
        comic(4),
    ]
    fact = [
        measures(1, 1, 1.0, 5),
        measures(2, 2, 1.01, 5),
        measures(3, 7, None, 10),
        measures(4),
    ]
    assert run("period_rollup", stored_dim=dim, stored_fact=fact) == Counter(
        [
            ("month", 2020, 1, 2, 1.5, 1.01, 10.0),
            ("month", 2020, 2, 1, 7.0, None, 10.0),
            ("month", None, None, 1, None, None, None),
            ("year", 2020, None, 3, 3.33, 1.01, 20.0),
            ("year", None, None, 1, None, None, None),
            ("all", None, None, 4, 3.33, 1.01, 20.0),
        ]
    )


def test_key_coverage_groups_ids_by_dim_and_fact_row_counts(run):
    dim = map(comic, (1, 2, 3, 3, 4, None))
    fact = map(measures, (1, 2, 3, 3, 3, 5, None))
    actual = run("model_key_coverage", stored_dim=list(dim), stored_fact=list(fact))
    assert actual == Counter(
        [(1, 1, 2, 1, 2), (2, 3, 1, 3, 6), (1, 0, 1, 4, 0), (0, 1, 1, 5, 0)]
    )


def test_cost_mismatch_rows_lists_every_mismatched_joined_row(run):
    dim = [
        comic(1, "a", letters=2),
        comic(1, "b", letters=-1),
        comic(2),
        comic(3, letters=1),
        comic(None, letters=1),
    ]
    fact = [
        measures(1, cost=10),
        *[measures(1, cost=7)] * 2,
        measures(2, cost=1),
        measures(3),
        measures(None, cost=1),
    ]
    assert run("cost_mismatch_rows", stored_dim=dim, stored_fact=fact) == Counter(
        {
            (1, "a", 2, 7, 10, -3): 2,
            (1, "b", -1, 7, -5, 12): 2,
            (1, "b", -1, 10, -5, 15): 1,
        }
    )


def test_range_profile_ignores_only_nulls(run):
    fact = [measures(None, -1, 10.015), measures(1, 10_001, 0.5), measures(1)]
    assert run("range_profile", stored_fact=fact) == Counter(
        [(-1, 10_001, 0.5, 10.015, None, None)]
    )


def test_row_counts_include_duplicates_except_in_staging(run):
    actual = run(
        "row_counts",
        raw_comics=[*map(fetch, (1, 1, 2, None, None))],
        stored_dim=[comic(None)] * 2,
    )
    assert actual == Counter(
        [("raw_comics", 5), ("staging", 3), ("stored_dim", 2), ("stored_fact", 0)]
    )


def test_comic_history_adds_version_for_reverted_content_but_not_whitespace_padding(
    run,
):
    raw = [
        fetch(1, "A", 0),
        fetch(1, " A ", 1),
        fetch(1, "B", 2),
        *[fetch(1, "Bc", 2)] * 2,
        fetch(1, "A", 3),
    ]
    raw += [fetch(1, "Untimed", fetched_at=None), fetch(None)]
    actual = run(
        "comic_history",
        "version_no valid_from valid_to title title_letter_count fetches",
        raw_comics=raw,
    )
    expected = [
        (1, at(0), at(2), "A", 1, 2),
        (2, at(2), at(3), "Bc", 2, 1),
        (3, at(3), None, "A", 1, 1),
    ]
    assert actual == Counter(expected)


def test_kpi_as_of_month_uses_updated_cost_in_later_months(run):
    raw = [
        fetch(1, "Abcd"),
        fetch(2, "Ab"),
        fetch(1, "A", 30 * MINUTES_PER_DAY),
        fetch(3, None, 90 * MINUTES_PER_DAY),
        fetch(None),
    ]
    assert run("kpi_as_of_month", raw_comics=raw) == Counter(
        [
            (day("2025-01-01"), 2, 2, 30),
            (day("2025-02-01"), 2, 0, 15),
            (day("2025-04-01"), 3, 1, 15),
        ]
    )


def test_publishing_cadence_counts_scheduled_days_within_date_range(run):
    # Two comics on a Friday, one on a Tuesday and one on a Monday. None on Mon Dec 30, Wed Jan 1 or Fri Jan 3.
    dates = ["2024-12-27", "2024-12-27", "2024-12-31", "2025-01-06"]
    raw = [fetch(n, published_date=day(date)) for n, date in enumerate(dates)] + [
        fetch(None),
        fetch(9, year=None),
    ]
    assert run("publishing_cadence", raw_comics=raw) == Counter(
        [(2024, 3, 1, 2, 1), (2025, 1, 0, 3, 2)]
    )


def test_failure_streak_ends_at_next_valid_response(run):
    responses = [
        response(1, 0, error="timed out"),
        *[response(1, 1, body="{")] * 2,
        response(1, 2),
        response(1, 3),
    ]
    responses += [response(1, 4, body="{}"), response(2)]
    assert run("fetch_failure_streaks", feed_responses=responses) == Counter(
        [(1, 1, 2, at(0), "bad_json", at(2)), (1, 2, 1, at(4), "missing_key", None)]
    )


def test_payload_audit_lists_columns_that_differ_from_raw_json(run):
    blanks = dict.fromkeys(
        ("safe_title", "alt", "img_url", "transcript", "news", "link"), ""
    )
    valid_row = fetch(
        1,
        "Comic 1",
        year=2025,
        day=6,
        published_date=day("2025-01-06"),
        raw_json=document(1),
        **blanks,
    )
    raw = [valid_row, *[valid_row | {"comic_id": 2, "alt": None}] * 2]
    raw += [valid_row | {"raw_json": None}, valid_row | {"raw_json": "{'a'}"}]
    assert run(
        "raw_payload_audit",
        "comic_id finding differing_columns payload_id",
        raw_comics=raw,
    ) == Counter(
        [
            (2, "differs", "comic_id,alt", 1),
            (1, "no_payload", None, None),
            (1, "bad_json", None, None),
        ]
    )


def test_text_profile_assigns_each_value_to_one_of_four_categories(run):
    titles = [
        None,
        "",
        "\N{NO-BREAK SPACE}",
        " a\n",
        "ab",
        "ab",
        "\N{GRINNING FACE}" * 4,
    ]
    null_profiles = [
        (name, 7, 0, 0, 0, 0, None)
        for name in ("safe_title", "alt", "img_url", "transcript", "news", "link")
    ]
    actual = run("raw_text_profile", raw_comics=[fetch(1, title) for title in titles])
    assert actual == Counter([("title", 1, 2, 1, 3, 2, 4), *null_profiles])


def test_raw_checks_count_failing_rows_but_each_duplicate_group_once(run):
    raw = [
        *[fetch(0, None)] * 3,
        *[fetch(None, fetched_at=None)] * 2,
        fetch(1, year=None),
        fetch(2, day=2),
    ]
    raw += [
        fetch(3, year=2026),
        fetch(4, year=2025, day=6, published_date=day("2025-01-06")),
        fetch(5, "", day=None),
    ]
    null_failures = {
        "null_comic_id": 2,
        "null_title": 3,
        "null_published_date": 1,
        "null_fetched_at": 2,
    }
    other_failures = {
        "duplicate_fetch": 2,
        "invalid_comic_id": 3,
        "date_mismatch": 1,
        "fetched_before_published": 1,
    }
    assert run("raw_check_suite", raw_comics=raw) == Counter(
        (null_failures | other_failures).items()
    )


def test_each_polling_run_loads_all_comics_or_reports_stop_reason(run):
    responses = [
        response(1),
        response(2),
        response(3, error="timed out"),
        response(3, 1),
        response(4),
    ]
    polls = [
        poll(2, run_id=1),
        poll(4, run_id=2, known_id=1),
        poll(2**63 - 1, run_id=3, known_id=3),
    ]
    polls += [
        poll(0, run_id=4, attempt=24),
        poll(0, run_id=5),
        poll(9, run_id=6, error="status 503"),
    ]
    assert run("poll_and_load", feed_responses=responses, head_polls=polls) == Counter(
        [
            (1, "loaded", 2, None, None, None),
            (2, "load_failed", 0, 3, "fetch_failed", "timed out"),
            (3, "load_failed", 0, 5, "no_response", None),
            (4, "window_used_up", 0, None, None, None),
            (5, "unfinished", 0, None, None, None),
            (6, "head_failed", 0, None, None, None),
        ]
    )
