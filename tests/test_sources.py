"""Test table atomicity and idempotency when writes fail, are retried or are interrupted."""

import shutil
from collections import Counter
from dataclasses import replace
from types import SimpleNamespace
from unittest import mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from feedmart import schemas, scratch
from feedmart.plans.inserts import import_json_lines
from feedmart.schemas import LONG, STRING, schema_of
from feedmart.sources import files
from feedmart.sources.blocks import BlockTable
from feedmart.sources.catalog import BucketedTable
from feedmart.sources.json_lines import write_json_lines
from feedmart.sources.ledger import Ledger
from feedmart.sources.tables import AppendTable, PartitionedTable, Table, publish_view
from feedmart.sources.upserts import UpsertTable
from tests.support.crashes import Crash, CrashInjector
from tests.support.rows import (
    at,
    row_multiset,
    list_data_files,
    fetch,
    make_df,
    make_raw_table,
    values,
)

SCHEMA = schema_of(id=LONG, text=STRING)
JOB_ERRORS = (Py4JJavaError, PySparkException)


def make_text_df(spark, text_by_id):
    return scratch.create_local_df(spark, text_by_id.items(), SCHEMA)


@pytest.fixture
def appended(spark, tmp_path):
    return AppendTable(spark, str(tmp_path / "table"), SCHEMA)


@pytest.fixture
def blocks(spark, tmp_path):
    table = BlockTable(spark, str(tmp_path / "table"), SCHEMA, "id", ids_per_block=10)
    table.create(make_text_df(spark, {None: "old", 1: "old", 2: "old", 15: "old"}))
    return table


def test_replace_overwrites_all_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA)
    table.replace(make_text_df(spark, {1: "a", 2: "b"}))
    assert values(table.replace(make_text_df(spark, {3: "c"})), "id") == [3]
    assert table.replace(make_text_df(spark, {})).isEmpty()


@pytest.fixture(params=["plain", "partitioned", "versioned", "bucketed"])
def replaceable(request, spark, tmp_path):
    table_args = spark, str(tmp_path / "table"), SCHEMA
    table = {
        "plain": Table(*table_args),
        "partitioned": PartitionedTable(*table_args, "id"),
        "versioned": UpsertTable(*table_args, "id"),
        "bucketed": BucketedTable(*table_args, "default.replaceable", "id"),
    }[request.param]
    table.replace(make_text_df(spark, {1: "old", 2: "old"}))
    return table


def test_replace_preserves_existing_rows_when_last_task_fails(spark, replaceable):
    text = F.when(F.col("id") < 3, "new").otherwise(
        F.raise_error("the last row is bad")
    )
    with pytest.raises(JOB_ERRORS):
        replaceable.replace(spark.range(4, numPartitions=4).withColumn("text", text))
    assert values(replaceable.read(), "text") == ["old", "old"]


def test_replace_is_atomic_at_every_crash_point(spark, replaceable, tmp_path):
    snapshots = []

    def snapshot_and_replace():
        snapshots.append(tuple(values(replaceable.read(), "text")))
        replaceable.replace(make_text_df(spark, dict.fromkeys((2, 3, 4), "new")))

    with CrashInjector().watching() as crash_injector:
        crash_injector.finish(snapshot_and_replace, tmp_path)
    assert len(snapshots) > 3 and set(snapshots) == {("old",) * 2, ("new",) * 3}
    oldest_backup = min((tmp_path / files.REPLACED / "table").iterdir())
    assert values(spark.read.parquet(str(oldest_backup)), "text") == ["old", "old"]


def test_replace_rejects_append_tables_and_non_table_directories(
    spark, appended, tmp_path
):
    appended.append(make_text_df(spark, {1: "a"}), "1")
    for path in (appended.path, str(tmp_path)):
        with pytest.raises(FileExistsError):
            Table(spark, path, SCHEMA).replace(make_text_df(spark, {}))
    assert values(appended.read(), "id") == [1]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Table(spark, str(tmp_path / "mistyped"), SCHEMA).read()


def test_publish_view_replaces_existing_view(spark):
    publish_view(make_text_df(spark, {1: "a"}), "latest")
    publish_view(make_text_df(spark, {2: "b"}), "latest")
    assert values(spark.sql("SELECT * FROM latest"), "id") == [2]


def test_append_is_idempotent_per_load_name(spark, appended):
    assert (
        appended.append(make_text_df(spark, {1: "a", 2: "b"}), "first").row_count == 2
    )
    assert (
        appended.append(make_text_df(spark, {1: "a", 2: "b"}), "first").row_count == 2
    )
    assert values(appended.append(make_text_df(spark, {1: "a"})).read(), "id") == [1]
    assert (
        values(appended.read(), "id")
        == values(spark.read.parquet(appended.path), "id")
        == [1, 1, 2]
    )


def test_empty_append_writes_no_files(spark, appended, tmp_path):
    assert appended.append(make_text_df(spark, {})).row_count == 0
    assert not [path for path in tmp_path.rglob("*") if path.is_file()]


def test_append_counts_zero_rows_for_input_found_empty_at_planning_or_runtime(
    spark, appended
):
    df = spark.range(100, numPartitions=2).withColumn("text", F.lit("a"))
    runtime_empty_df = df.join(df.filter("id % 2 = 2").select("id").distinct(), "id")
    for empty_df in (df.filter("false"), df.filter("id < 0"), runtime_empty_df):
        load = appended.append(empty_df)
        assert load.row_count == 0 and not appended.has_load(load.name)


def test_append_commits_no_rows_when_last_task_fails(spark, appended, tmp_path):
    text = F.when(F.col("id") < 99, "fine").otherwise(
        F.raise_error("the last row is bad")
    )
    with pytest.raises(JOB_ERRORS):
        appended.append(spark.range(100, numPartitions=4).withColumn("text", text))
    assert appended.read().isEmpty()


def test_task_retry_appends_rows_exactly_once(spark, appended, configure):
    def fail_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            yield batch

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    df = spark.range(100, numPartitions=2).withColumn("text", F.lit("a"))
    assert (
        appended.append(df.mapInArrow(fail_on_first_attempt, df.schema)).row_count
        == 100
    )
    assert values(appended.read(), "id") == list(range(100))


def test_append_to_derived_table_leaves_base_table_unchanged(spark, appended, tmp_path):
    appended.append(make_text_df(spark, {1: "a"}))
    derived_table = AppendTable(
        spark, str(tmp_path / "trial"), SCHEMA, base=appended.path
    )
    derived_table.append(make_text_df(spark, {2: "b"}))
    assert (values(derived_table.read(), "id"), values(appended.read(), "id")) == (
        [1, 2],
        [1],
    )


def test_created_table_exposes_schema_to_plain_parquet_reader(spark, appended):
    appended.create()
    assert spark.read.parquet(appended.path).drop("load").schema == SCHEMA


def test_add_distinct_is_idempotent_and_rewrites_no_files(spark, blocks):
    original_files = list_data_files(blocks.path)
    before = row_multiset(blocks.read())
    changes = {None: "new", 2: "new", -25: "new"}
    for _ in range(2):
        blocks.add_distinct(make_text_df(spark, changes))
        assert row_multiset(blocks.read()) == before + Counter(changes.items())
    assert original_files and original_files <= list_data_files(blocks.path)


def test_only_blocks_exceeding_max_files_are_compacted(spark, blocks):
    before = row_multiset(blocks.read())
    untouched_files = {
        name for name in list_data_files(blocks.path) if "block_of_10=1/" in name
    }
    batches = [{3: "new", 16: "new"}, {4: "new"}]
    for rows in batches:
        replace(blocks, max_files=2).append(make_text_df(spark, rows))
    assert row_multiset(blocks.read()) == before + Counter(
        row for rows in batches for row in rows.items()
    )
    files_per_block = Counter(
        name.partition("/")[0] for name in list_data_files(blocks.path)
    )
    assert files_per_block == {"block_of_10=0": 1, "block_of_10=1": 2}
    assert untouched_files <= list_data_files(blocks.path)


def test_read_run_reads_only_contiguous_blocks_from_start_id(spark, blocks):
    blocks.append(make_text_df(spark, {35: "beyond"}))
    assert values(blocks.read_run(12, make_text_df(spark, {})), "id") == [15]
    assert values(blocks.read_run(12, make_text_df(spark, {20: "bridge"})), "id") == [
        15,
        35,
    ]
    assert blocks.read_run(-4, make_text_df(spark, {})).count() == 4


def test_block_lost_during_partition_swap_is_recovered(spark, blocks, tmp_path):
    before = row_multiset(blocks.read())
    with mock.patch.object(
        PartitionedTable, "recover", side_effect=[None, Crash]
    ), pytest.raises(Crash):
        replace(blocks, max_files=1).add_distinct(make_text_df(spark, {3: "new"}))
    shutil.rmtree(tmp_path / "table" / "block_of_10=0")
    blocks.add_distinct(make_text_df(spark, {16: "new"}))
    assert row_multiset(blocks.read()) == before + Counter([(3, "new"), (16, "new")])


def test_upsert_across_all_blocks_writes_only_changed_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path / "table"), SCHEMA, "id", ids_per_block=100)
    old = dict.fromkeys([None, *range(1_000)], "old")
    changes = dict.fromkeys([None, -25, *range(0, 1_000, 50)], "new")
    table.replace(make_text_df(spark, old))
    original_files = list_data_files(table.path)
    result_df = table.upsert(make_text_df(spark, changes | {1: "old"}))
    assert row_multiset(result_df, "action") == Counter(
        {("updated",): 21, ("inserted",): 1, ("unchanged",): 1}
    )
    table.upsert(make_text_df(spark, changes))
    table.upsert(make_text_df(spark, {50: None}))
    expected = Counter((old | changes | {50: None}).items())
    assert original_files <= list_data_files(table.path)
    assert (row_multiset(table.read()), spark.read.parquet(table.path).count()) == (
        expected,
        1_001 + 22 + 1,
    )

    table.compact()
    assert (row_multiset(table.read()), spark.read.parquet(table.path).count()) == (
        expected,
        1_002,
    )


@pytest.mark.parametrize(("base_rows", "versions"), [(9, [0, 3, 4]), (2, [0, 1])])
def test_version_compaction_rewrites_base_only_when_deltas_are_larger(
    spark, tmp_path, base_rows, versions
):
    table = UpsertTable(spark, str(tmp_path / "table"), SCHEMA, "id", max_versions=2)
    expected = {}
    for changes in (
        dict.fromkeys(range(base_rows), "old"),
        {0: "a", 1: "a"},
        {1: "b"},
        {20: "c"},
    ):
        table.upsert(make_text_df(spark, changes))
        expected |= changes
    assert row_multiset(table.read()) == Counter(expected.items())
    assert files.list_visible_names(spark, table.path) == [
        f"version={version}" for version in versions
    ]


def test_write_with_mismatched_block_size_raises(spark, blocks, tmp_path):
    versioned = UpsertTable(
        spark, str(tmp_path / "versioned"), SCHEMA, "id", ids_per_block=10
    )
    versioned.upsert(blocks.read())
    for write in (
        replace(blocks, ids_per_block=20).add_distinct,
        replace(versioned, ids_per_block=20).upsert,
    ):
        with pytest.raises(ValueError, match="blocks of 20 ids"):
            write(make_text_df(spark, {15: "new"}))


def test_ledger_orders_entries_numerically_and_rejects_overwrites(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for number in (10, 9):
        ledger.write(number, {"number": number})
    with pytest.raises(OSError):
        ledger.write(9, {})
    assert [ledger.read(number) for number in ledger.numbers()] == [
        {"number": 9},
        {"number": 10},
    ]


def test_json_lines_round_trip_preserves_all_values(spark, tmp_path):
    edge_cases = [
        "",
        None,
        " a\r\n",
        '"\\',
        "\x00\x7f\x85",
        "\N{LINE SEPARATOR}\N{GRINNING FACE}",
        "null",
        "x" * 200_000,
    ]
    rows = [
        fetch(2**63 - 1, text, raw_json=text, fetched_at=at(microseconds=1))
        for text in edge_cases
    ] * 2
    rows += [
        {},
        fetch(-1, year=1, fetched_at=at().replace(year=1582, month=10, day=10)),
    ]
    source_df = make_df(spark, schemas.RAW, rows)
    raw = make_raw_table(spark, tmp_path)
    write_json_lines(source_df, str(tmp_path / "files"))
    assert import_json_lines(str(tmp_path / "files"), raw).row_count == len(rows)
    assert row_multiset(raw.read()) == row_multiset(source_df)
    assert any(
        '"2025-01-06T09:00:00.000001Z"' in path.read_text()
        for path in (tmp_path / "files").glob("*.json")
    )


def test_json_lines_import_parses_writes_and_counts_in_one_job(spark, tmp_path):
    (tmp_path / "load.json").write_text(
        '{"comic_id": 1, "title": ""}\n' * 2 + '\n{}\n{"comic_id": null}\n'
    )
    raw = make_raw_table(spark, tmp_path)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "import")
    try:
        load = import_json_lines(str(tmp_path / "load.json"), raw)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert load.row_count == 4
    assert row_multiset(raw.read(), "comic_id", "title") == Counter(
        {(1, ""): 2, (None, None): 2}
    )
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("import")) == 1


# These malformed lines are synthetic test data.
@pytest.mark.parametrize(
    "line",
    [
        '{"comic_id": 2',
        '{"comic_id": "x"}',
        "{'comic_id': 2}",
        '{"comic_id": 2}{"comic_id": 3}',
        '[{"comic_id": 2}]',
    ],
)
def test_malformed_line_fails_entire_import(spark, tmp_path, line):
    (tmp_path / "load.json").write_text(f'{{"comic_id": 1}}\n{line}\n')
    raw = make_raw_table(spark, tmp_path)
    with pytest.raises(JOB_ERRORS):
        import_json_lines(str(tmp_path / "load.json"), raw)
    assert raw.read().isEmpty()


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
