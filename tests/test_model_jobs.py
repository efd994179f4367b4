"""Test build, merge, resume and compaction jobs on stored tables."""

from collections import Counter
from dataclasses import replace
from unittest import mock

import pytest

from feedmart import schemas
from feedmart.errors import JobFailure
from feedmart.model import star
from feedmart.plans import maintenance, publish
from feedmart.plans.build import STAGING_VIEW, StoredModel
from feedmart.plans.refresh import ScheduledRun, set_up
from feedmart.plans.views import CatalogModel
from feedmart.sources.files import REPLACED
from feedmart.sources.ledger import Ledger
from tests.support.crashes import Crash
from tests.support.rows import (
    row_multiset,
    list_data_files,
    make_feed,
    fetch,
    make_df,
    make_raw_table,
    response,
    values,
)

INITIAL_FETCHES = [
    fetch(1, year=2020),
    fetch(2, year=2021),
    fetch(3, year=2022),
    fetch(25, year=2022),
    fetch(None, year=None),
]
NEW_FETCHES = [
    fetch(1, " Title ", minutes=1, year=2020),
    fetch(2, minutes=1, year=2022),
    fetch(14, minutes=1, year=2023),
    fetch(None, "Renamed", minutes=1, year=2023),
]


@pytest.fixture
def model(spark, tmp_path):
    return StoredModel(spark, str(tmp_path / "model"))


def assert_built_from(model, raw_df):
    expected_dim_df = star.to_dimension(star.staging(raw_df))
    assert row_multiset(model.dim.read()) == row_multiset(expected_dim_df)
    assert row_multiset(model.fact.read()) == row_multiset(star.fact(expected_dim_df))


def statuses(report):
    return [result.status for result in report.tasks]


def test_rebuild_overwrites_model_without_rollback_on_failed_checks(spark, model):
    model.rebuild(make_df(spark, schemas.RAW, [fetch(99)])).raise_for_failure()
    raw_df = make_df(spark, schemas.RAW, [fetch(1, " "), fetch(2, None)])
    with pytest.raises(JobFailure, match=r"^failed checks: dim.null_title \(1\)$"):
        model.rebuild(raw_df).raise_for_failure()
    assert_built_from(model, raw_df)
    assert (
        model.check_report.read().count(),
        values(spark.table(STAGING_VIEW), "title"),
    ) == (12, [None, ""])


def test_set_up_is_idempotent(spark, model, tmp_path):
    raw = make_raw_table(spark, tmp_path)
    feed = make_feed(spark, 3, map(response, (1, 2, 3)))
    for _ in range(2):
        set_up(feed, raw, model, str(tmp_path / "rejects")).raise_for_failure()
    assert (
        values(raw.read(), "comic_id")
        == values(model.fact.read(), "comic_id")
        == [1, 2, 3]
    )
    assert values(raw.read_load("trial"), "comic_id") == [3]


@pytest.fixture
def run(spark, model, tmp_path):
    feed = make_feed(spark, 3, map(response, (2, 3)))
    return ScheduledRun(
        feed,
        make_raw_table(spark, tmp_path, [fetch(1)]),
        model,
        run_id="daily/2025-01-06T09:00:00+00:00",
    )


def test_run_recovers_from_crash_between_load_and_ledger_write(run):
    with mock.patch.object(Ledger, "write", side_effect=Crash), pytest.raises(Crash):
        run.run()
    assert statuses(run.run()) == ["done"] * 5
    assert values(run.raw.read(), "comic_id") == [1, 2, 3]
    assert_built_from(run.model, run.raw.read())


def test_resumed_run_skips_completed_tasks_and_needs_no_session_state(spark, run):
    run.run(last_task="refresh_staging")
    spark.catalog.dropTempView(STAGING_VIEW)
    run.run(last_task="refresh_dim")
    dim_files = list_data_files(run.model.dim.path)
    report = run.run()
    assert [result.attempt for result in report.tasks] == [1, 1, 2, 3, 3]
    assert (run.run(), list_data_files(run.model.dim.path)) == (report, dim_files)


def test_run_without_new_comics_fails_and_blocks_downstream_tasks(spark, run):
    report = replace(run, feed=make_feed(spark, 1, [])).run()
    with pytest.raises(JobFailure, match="no comic above 1"):
        report.raise_for_failure()
    assert (statuses(report), run.model.dim.exists()) == (
        ["failed"] + ["blocked"] * 4,
        False,
    )


def test_failed_load_is_retried_on_next_attempt(spark, run):
    assert (
        "comic 2"
        in replace(run, feed=make_feed(spark, 3, [response(3)])).run().tasks[0].failure
    )
    load_result = run.run(last_task="load_raw").tasks[0]
    assert (load_result.status, load_result.attempt, load_result.row_count) == (
        "done",
        2,
        3,
    )


def test_merge_matches_rebuild_after_any_crash_and_is_idempotent(
    spark, model, saboteur, tmp_path
):
    model, updates_df = replace(model, ids_per_block=10), make_df(
        spark, schemas.RAW, NEW_FETCHES
    )
    model.build(make_df(spark, schemas.RAW, INITIAL_FETCHES))
    saboteur.finish(lambda: model.merge(updates_df), tmp_path)
    assert_built_from(model, make_df(spark, schemas.RAW, INITIAL_FETCHES + NEW_FETCHES))

    files_before = list_data_files(model.folder)
    assert model.merge(updates_df).isEmpty()
    assert list_data_files(model.folder) == files_before


# Comic 1 has a stale row and comic 2 a fetched_at tie. Comic 3 has a late-arriving edit, superseded by an unchanged refetch.
LOADS = [
    [fetch(1, "Newest", 9), fetch(2, "Tie b"), fetch(3, "Kept"), fetch(None, "Timed")],
    [
        fetch(1, "Stale", 1, year=2019),
        fetch(3, "Kept", 9),
        fetch(None, "Untimed", fetched_at=None),
    ],
    [fetch(2, "Tie a"), fetch(3, "Undone", 5), fetch(14)],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_merge_matches_rebuild_regardless_of_load_order(spark, model, tmp_path, order):
    model = replace(model, ids_per_block=10)
    dim_by_year = maintenance.dimension_by_year(spark, str(tmp_path / "dim"))
    initial_df, *incremental_dfs = (
        make_df(spark, schemas.RAW, LOADS[index]) for index in order
    )
    model.build(initial_df)
    maintenance.write_dimension_by_year(initial_df, dim_by_year)
    for load_df in incremental_dfs:
        model.merge(load_df)
        maintenance.refresh_changed_years(load_df, dim_by_year)
    assert values(dim_by_year.read(), "title") == [
        "Kept",
        "Newest",
        "Tie b",
        "Timed",
        "Title",
    ]
    assert_built_from(model, make_df(spark, schemas.RAW, sum(LOADS, [])))


@pytest.mark.parametrize("rules", [star.LETTER_RULES, star.CHARACTER_RULES])
def test_reopened_views_reflect_new_loads_while_tables_keep_last_build(
    spark, tmp_path, rules
):
    raw = make_raw_table(spark, tmp_path, INITIAL_FETCHES)
    model_dir = str(tmp_path / "model")
    publisher = CatalogModel(spark.newSession(), model_dir, "lasting")
    publisher.publish(raw.path, rules)
    publisher.close()
    spark.sql("DROP DATABASE lasting")

    model = CatalogModel(spark, model_dir, "lasting")
    model.open()
    assert spark.table("lasting.staged_comics").count() == len(INITIAL_FETCHES)
    model.append(
        make_df(
            spark,
            schemas.RAW,
            [*NEW_FETCHES, fetch(30, "\xa0\n", alt=" "), fetch(31, "\té 1 a\u3000")],
        )
    )
    assert row_multiset(spark.table("lasting.staged_comics")) == row_multiset(
        star.staging(raw.read(), rules)
    )
    assert row_multiset(spark.table("lasting.raw_comics")) == row_multiset(raw.read())
    for table in ("lasting.dim_comic", "lasting.fact_comic_metrics"):
        assert values(spark.table(table), "comic_id") == [None, 1, 2, 3, 25]


def test_refresh_rewrites_only_changed_partitions_and_clears_emptied_ones(
    spark, tmp_path
):
    dim = maintenance.dimension_by_year(spark, str(tmp_path / "dim"))
    maintenance.refresh_changed_years(make_df(spark, schemas.RAW, INITIAL_FETCHES), dim)
    files_before = list_data_files(dim.path)
    summary_df = maintenance.refresh_changed_years(
        make_df(spark, schemas.RAW, NEW_FETCHES), dim
    )
    expected = [
        (2020, 1, 1, False),
        (2021, 1, 0, True),
        (2022, 2, 3, True),
        (2023, 0, 2, True),
        (None, 1, 0, True),
    ]
    assert row_multiset(summary_df) == Counter(expected)
    assert {
        name.partition("/")[0] for name in files_before & list_data_files(dim.path)
    } == {"publish_year=2020"}
    assert row_multiset(dim.read()) == row_multiset(
        star.to_dimension(
            star.staging(make_df(spark, schemas.RAW, INITIAL_FETCHES + NEW_FETCHES))
        )
    )


def test_compaction_is_lossless_and_idempotent(spark, saboteur, tmp_path):
    raw_df = make_df(spark, schemas.RAW, INITIAL_FETCHES + NEW_FETCHES * 3)
    compacted, recompacted, archive = (
        make_raw_table(spark, tmp_path / name)
        for name in ("compacted", "again", "archive")
    )
    saboteur.finish(
        lambda: maintenance.compact_raw(raw_df, compacted, archive, "first"), tmp_path
    )
    assert row_multiset(star.staging(compacted.read())) == row_multiset(
        star.staging(raw_df)
    )
    assert set(
        values(
            maintenance.compact_raw(compacted.read(), recompacted, archive, "second"),
            "superseded_rows",
        )
    ) == {0}
    assert row_multiset(recompacted.read()) + row_multiset(
        archive.read()
    ) == row_multiset(raw_df)


def test_republishing_overwrites_reports(spark, tmp_path):
    for rows in (INITIAL_FETCHES, NEW_FETCHES):
        dim_df = star.to_dimension(star.staging(make_df(spark, schemas.RAW, rows)))
        publish.publish_reports(dim_df, star.fact(dim_df), str(tmp_path))
    assert {path.name for path in tmp_path.iterdir()} == {*publish.REPORTS, REPLACED}
    assert values(spark.read.parquet(str(tmp_path / "most_recent")), "comic_id") == [
        1,
        2,
        14,
    ]
