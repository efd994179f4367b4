"""End-to-end tests for the command-line interface."""

import json

import pytest

from feedmart import cli
from tests.support.rows import document, values


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON summary."""

    def run_command(command, **options):
        args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        exit_code = cli.main([command, *args], spark)
        captured = capsys.readouterr()
        return exit_code, json.loads(captured.out or "{}") | (
            {"stderr": captured.err} if exit_code else {}
        )

    return run_command


def test_end_to_end_from_live_feed_to_published_reports(spark, run, tmp_path):
    def publish_comic(comic_id, **changes):
        for name in (comic_id, "head"):
            (tmp_path / f"{name}.json").write_text(document(comic_id, **changes))

    feed_options = {
        "head_url": f"{tmp_path.as_uri()}/head.json",
        "url_template": tmp_path.as_uri() + "/{id}.json",
    }
    table_paths = {name: tmp_path / name for name in ("responses", "polls", "raw")}
    model_dir = tmp_path / "model"
    publish_comic(1)
    publish_comic(3)
    assert run("fetch", ids="absent", **feed_options, **table_paths, tasks=2) == (
        0,
        {"responses_landed": 3},
    )
    assert run(
        "set-up", **table_paths, model=model_dir, rejects=tmp_path / "rejects"
    ) == (0, {"failed_checks": {}})

    exit_code, summary = run("refresh", **table_paths, model=model_dir, run_id="monday")
    assert exit_code == 1 and "no comic above 3" in summary["stderr"]

    for command in ("fetch", "poll-and-load"):
        exit_code, summary = run(
            command, **feed_options, **table_paths, attempts=2, pause=0
        )
        assert exit_code == 1 and "no comic above 3 at attempt 2" in summary["stderr"]

    publish_comic(4, title=None)
    assert run("fetch", **feed_options, **table_paths, tasks=2) == (
        0,
        {"responses_landed": 1},
    )
    _, status_summary = run(
        "status", polls=table_paths["polls"], raw=table_paths["raw"]
    )
    assert (status_summary["pending_count"], status_summary["ids_in_gaps"]) == (1, 1)
    exit_code, summary = run(
        "refresh", **table_paths, model=model_dir, run_id="wednesday"
    )
    assert exit_code == 1 and "dim.null_title (1)" in summary["stderr"]

    assert run("publish-reports", model=model_dir, output=tmp_path / "reports")[0] == 0
    assert values(
        spark.read.parquet(str(tmp_path / "reports" / "most_recent")), "comic_id"
    ) == [1, 3, 4]
    recompute_views_sql = """SELECT comic_id FROM staged_comics JOIN fact_comic_metrics USING (comic_id)
        WHERE views = abs(farm_fingerprint(comic_id || '_views')) % 10001"""
    sql_result = run(
        "sql",
        statement=recompute_views_sql,
        model=model_dir,
        raw=table_paths["raw"],
        output=tmp_path / "answer",
    )
    assert sql_result == (0, {"rows": 3})
    assert run("check", model=model_dir, output=tmp_path / "report")[0] == 1
    quarantine_counts = {"dim_rows_quarantined": 1, "fact_rows_quarantined": 0}
    assert run("quarantine", model=model_dir, output=tmp_path / "split") == (
        0,
        quarantine_counts,
    )
    stream_dirs = {name: tmp_path / name for name in ("output", "progress")}
    exit_code, counts = run(
        "stream-checks",
        landing=model_dir / "fact_comic_metrics",
        model=model_dir,
        **stream_dirs,
    )
    assert exit_code == 0 and set(counts.values()) == {0}

    publish_comic(5, day="32")
    exit_code, summary = run("poll-and-load", **feed_options, **table_paths, tasks=1)
    assert (
        exit_code == 1
        and "comic 5 has no valid document (bad_date)" in summary["stderr"]
    )
    publish_comic(5)
    assert (
        run("poll-and-load", **feed_options, **table_paths, tasks=1)[1]["rows_loaded"]
        == 1
    )


# COMMANDS maps each command to (input table options, output directory options, expected exit code).
FEED = {"responses": "feed_responses", "polls": "head_polls"}
RAW = {"raw": "raw_comics"}
COMMANDS = {
    "backfill": (FEED, "raw rejects", 0),
    "backfill-until-stable": (FEED, "raw open_ids", 0),
    "reload-edited": ({"responses": "feed_responses"}, "raw", 0),
    "insert-rows": ({"rows": "load_rows"}, "raw rejects", 0),
    "insert-batches": ({"rows": "load_rows"}, "raw output", 0),
    "export-json": (RAW, "output", 0),
    "rebuild": (RAW, "model", 1),
    "merge": ({"new_fetches": "raw_comics"}, "model", 0),
    "refresh-years": ({"new_fetches": "raw_comics"}, "dim", 0),
    "write-history": (RAW, "output", 0),
    "check-raw": (RAW, "output", 1),
    "forecast": (RAW, "output", 0),
    "stream-ingest": ({"landing": "feed_responses"}, "raw progress", 0),
    "stream-backfill": ({"landing": "feed_responses"}, "raw rejects progress", 0),
    "stream-model": (RAW, "progress model", 0),
    "stream-trend": (RAW, "progress output", 0),
    "stream-top-by-cost": (RAW, "progress output", 0),
    "stream-health": ({"responses": "feed_responses"}, "progress output", 0),
    "stream-waits": ({"polls": "head_polls"}, "progress output", 0),
    "stream-lag": (FEED, "progress output", 0),
}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_output_and_returns_expected_exit_code(
    run, hostile_folder, tmp_path, command
):
    inputs, outputs, expected_exit_code = COMMANDS[command]
    for option, table in inputs.items():
        (tmp_path / option).mkdir()
        (tmp_path / option / "rows.parquet").symlink_to(
            f"{hostile_folder}/{table}.parquet"
        )
    exit_code, summary = run(
        command, **{option: tmp_path / option for option in (*inputs, *outputs.split())}
    )
    assert exit_code == expected_exit_code and summary
    assert (tmp_path / outputs.split()[-1]).exists()


def test_blocked_load_reports_failed_id_and_writes_nothing(
    run, hostile_folder, tmp_path
):
    feed_options = {
        option: f"{hostile_folder}/{table}.parquet" for option, table in FEED.items()
    }
    exit_code, summary = run("load", **feed_options, raw=tmp_path / "raw")
    assert (
        exit_code == 1
        and f"comic {summary['failed_id']} has no valid document" in summary["stderr"]
    )
    assert not (tmp_path / "raw").exists()


def test_raw_table_json_round_trip_and_compaction(spark, run, hostile_folder, tmp_path):
    source_path = f"{hostile_folder}/raw_comics.parquet"
    comic_ids = values(spark.read.parquet(source_path), "comic_id")
    run("export-json", raw=source_path, output=tmp_path / "files")
    assert run("import-json", files=tmp_path / "files", raw=tmp_path / "raw") == (
        0,
        {"rows_loaded": len(comic_ids)},
    )
    compact_result = run(
        "compact",
        raw=tmp_path / "raw",
        output=tmp_path / "new",
        archive=tmp_path / "old",
        run_id="once",
    )
    assert compact_result == (0, {"rows_kept": len(set(comic_ids))})


def test_block_partitioned_model_is_readable_without_block_size_option(
    run, hostile_folder, tmp_path
):
    _, rebuild_summary = run(
        "rebuild",
        raw=f"{hostile_folder}/raw_comics.parquet",
        model=tmp_path / "model",
        ids_per_block=25,
    )
    assert run("compact-model", model=tmp_path / "model")[0] == 0
    _, check_summary = run(
        "check", model=tmp_path / "model", output=tmp_path / "report"
    )
    assert check_summary["failed_checks"] == rebuild_summary["failed_checks"] != {}


def test_published_model_is_queryable_by_name_after_database_is_dropped(
    spark, run, hostile_folder, tmp_path
):
    model_options = {"model": tmp_path / "model", "database": "comics"}
    assert run(
        "publish-model", raw=f"{hostile_folder}/raw_comics.parquet", **model_options
    ) == (0, {"database": "comics"})
    spark.sql("DROP DATABASE comics CASCADE")
    statement = "SELECT comic_id FROM comics.staged_comics JOIN comics.dim_comic USING (comic_id) WHERE comic_id = 5"
    assert run(
        "sql", statement=statement, **model_options, output=tmp_path / "answer"
    ) == (0, {"rows": 1})


def test_runs_query_by_name(run, hostile_folder, tmp_path):
    assert run(
        "query", name="top_by_views", dataset=hostile_folder, output=tmp_path
    ) == (0, {"rows": 5})
    exit_code, summary = run("query", name="mistyped", dataset=hostile_folder)
    assert exit_code == 1 and "top_by_views" in summary["stderr"]
