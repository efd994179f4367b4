"""Test the physical plans Spark would produce for tables too large to broadcast."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from feedmart.ingest.documents import parse_responses, to_raw_rows
from feedmart.operators.joins import broadcast_if_small, lookup_join
from feedmart.plans import loads, maintenance
from feedmart.plans.build import StoredModel
from feedmart.queries import discover_queries
from feedmart.queries.dataset import Dataset
from feedmart.reports.trends import yearly_trend
from feedmart.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def columns_read(plan_text):
    return [
        set(re.findall(r"(\w+):", read_schema))
        for read_schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    ]


@pytest.fixture
def data(spark, data_root, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Dataset(spark, str(data_root / "sf0.001"))


@pytest.fixture
def plan(data):
    return lambda query_name: plan_of(
        discover_queries()[query_name](data.spark, data.folder)
    )


def test_staging_drops_superseded_fetches_before_its_only_shuffle(plan):
    after_shuffle, before_shuffle = plan("build_staging").split("Exchange")
    assert (
        re.search("WindowGroupLimit .* Partial", before_shuffle)
        and "regexp_replace" in after_shuffle
    )


def test_raw_to_yearly_trend_reads_five_columns_with_no_join_and_one_python_eval(plan):
    plan_text = plan("raw_to_yearly_trend")
    assert columns_read(plan_text) == [
        {"comic_id", "year", "title", "fetched_at", "raw_json"}
    ]
    assert "Join" not in plan_text and re.findall(r"\w+EvalPython", plan_text) == [
        "ArrowEvalPython"
    ]


def test_yearly_trend_prunes_text_columns_and_aggregates_both_sides_before_join(plan):
    plan_text = plan("yearly_trend")
    assert columns_read(plan_text) == [
        {"comic_id", "publish_year"},
        {"comic_id", "views", "review_score", "cost_eur"},
    ]
    assert (
        len(
            re.findall(
                r"HashAggregate\(keys=\[comic_id.*partial_count",
                plan_text.partition("Join")[2],
            )
        )
        == 2
    )


def test_period_rollup_uses_single_join(plan):
    assert plan("period_rollup").count("Join") == 1


def test_bucketed_model_supports_overwrite_and_joins_without_shuffle(
    spark, data, tmp_path
):
    model = StoredModel(spark, str(tmp_path), database="default")
    for raw_df in (data.raw.withColumn("comic_id", -F.col("comic_id")), data.raw):
        model.build(raw_df)
    trend_df = yearly_trend(spark.table("default.dim_comic"), model.fact.read())
    assert "hashpartitioning(comic_id" not in plan_of(trend_df)
    assert (
        trend_df.collect()
        == discover_queries()["raw_to_yearly_trend"](spark, data.folder).collect()
    )


def test_bucketed_model_survives_dropped_catalog_entries(
    spark, data, tmp_path, configure
):
    model = StoredModel(spark, str(tmp_path), database="default")
    rebuild_result = model.rebuild(data.raw)
    for name in ("dim_comic", "fact_comic_metrics"):
        spark.sql(f"DROP TABLE default.{name}")
    configure({"spark.sql.shuffle.partitions": "3"})
    assert model.check().failures == rebuild_result.failures
    assert "Exchange" not in plan_of(
        model.dim.read().join(model.fact.read(), "comic_id")
    )


def test_backfill_filters_responses_by_id_before_shuffling_or_parsing(data):
    with mock.patch.object(loads, "materialize", wraps=materialize) as materialize_spy:
        loads.backfill(data.feed, data.working_raw(), data.output("rejects"))
        loads.backfill_until_stable(data.feed, data.working_raw(), data.output("open"))
    plans = [
        plan_text
        for plan_text in (plan_of(call.args[0]) for call in materialize_spy.mock_calls)
        if "from_json" in plan_text
    ]
    assert len(plans) == 2
    for plan_text in plans:
        from_scan_to_filter = re.search(
            "BroadcastHashJoin [^\n]*LeftSemi(.*?)FileScan", plan_text, re.DOTALL
        )[1]
        assert not re.search("from_json|Exchange", from_scan_to_filter)


def test_compaction_does_not_shuffle_comics_fetched_once(data):
    retained_plan, superseded_plan = map(
        plan_of, maintenance.split_superseded(data.raw)
    )
    assert (
        "Exchange hashpartitioning" not in retained_plan
        and "FileScan" not in superseded_plan
    )


@pytest.mark.parametrize("name", ["top_by_views", "top_by_value", "most_recent"])
def test_ranking_pushes_down_top_id_filter_to_both_scans(plan, name):
    plan_text = plan(name)
    assert (
        "TakeOrderedAndProject" in plan_text
        and len(re.findall(r"PushedFilters: .*In\(comic_id", plan_text)) == 2
    )


def test_relationship_checks_use_two_hash_shuffles_and_no_join(plan):
    plan_text = plan("relationship_check_suite")
    assert (
        "Join" not in plan_text
        and plan_text.count("Exchange hashpartitioning")
        == len(columns_read(plan_text))
        == 2
    )


def test_filters_do_not_duplicate_json_parsing_and_codegen_fits_jit_limit(
    data, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = to_raw_rows(parse_responses(data.responses)).filter(
        "comic_id > 1 AND title IS NOT NULL"
    )
    # One from_json parses every body; the other distinguishes a missing key from an explicit null when a value is absent.
    assert plan_of(df).count("from_json") == 2 and "Python" not in plan_of(df)
    df.explain("codegen")
    # The JVM does not JIT-compile methods larger than 8000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


def test_pending_range_filter_is_pushed_down_to_responses_scan(data):
    assert "GreaterThanOrEqual(requested_id,300)" in plan_of(
        data.feed.documents_between(300, 310)
    )


def test_broadcast_if_small_respects_row_limit(spark):
    df, keys_df = spark.range(100), spark.range(10)
    assert "BroadcastHashJoin" in plan_of(
        lookup_join(df, broadcast_if_small(keys_df, limit=10), ["id"])
    )
    assert "Broadcast" not in plan_of(
        lookup_join(df, broadcast_if_small(keys_df, limit=9), ["id"])
    )


def test_lookup_join_on_aggregate_uses_aqe_skew_handling(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000, numPartitions=6).withColumn(
        "key", F.expr("if(id % 20 = 0, id, 1)")
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)
