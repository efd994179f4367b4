"""Test the generic operators against brute-force implementations in Python or a single Spark task."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedmart.operators import gaps
from feedmart.operators.copies import repeat_rows, subtract_rows
from feedmart.operators.hot_keys import skew_join
from feedmart.operators.joins import lookup_join, orphan_rows
from feedmart.operators.link_groups import find_root_nodes
from feedmart.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningSum,
    apply_window_functions,
)
from feedmart.operators.per_key import duplicate_keys, latest_per_key
from feedmart.quality.audits import find_cost_mismatches
from feedmart.schemas import LONG, STRING, schema_of
from feedmart.scratch import create_local_df
from tests.support.rows import row_multiset, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def numbers(spark, rows, *column_names):
    return create_local_df(spark, rows, schema_of(**dict.fromkeys(column_names, LONG)))


def max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_latest_per_key_keeps_whole_row_ordering_nulls_lowest_and_strings_by_code_point(
    spark,
):
    non_bmp_char = "\N{GRINNING FACE}"
    high_bmp_char = "\N{REPLACEMENT CHARACTER}"
    latest_rows = [(1, 2, None, None), (2, 1, non_bmp_char, 5), (None, None, "a", 7)]
    superseded_rows = [
        (1, 1, "z", 3),
        (1, None, "z", 4),
        (2, 1, high_bmp_char, 6),
        (None, None, None, 8),
    ]
    df = create_local_df(
        spark,
        superseded_rows + latest_rows * 2,
        schema_of(key=LONG, time=LONG, text=STRING, value=LONG),
    )
    assert row_multiset(latest_per_key(df, ["key"], ["time", "text"])) == Counter(
        latest_rows
    )


def test_duplicate_keys_treats_nulls_as_equal(spark):
    df = numbers(spark, [(1,), (1,), (1,), (2,), (None,), (None,)], "key")
    assert row_multiset(duplicate_keys(df, ["key"])) == Counter([(1, 3), (None, 2)])


def test_lookup_join_is_null_safe_but_null_keys_are_always_orphans(spark):
    df = numbers(spark, [(1,), (2,), (2,), (None,)], "key")
    parent_df = numbers(spark, [(1, 5), (None, 6)], "key", "v")
    assert row_multiset(lookup_join(df, parent_df, ["key"])) == Counter(
        [(1, 5), (2, None), (2, None), (None, 6)]
    )
    assert values(orphan_rows(df, parent_df, "key"), "key") == [None, 2, 2]


@pytest.mark.parametrize(
    ("first", "last"), [(1, 300), (-20, 64), (5, 5), (1, 0), (400, 410)]
)
def test_missing_ids_and_ranges_match_set_difference(spark, first, last):
    rng = random.Random(first)
    ids = [
        None,
        5,
        5,
        *rng.choices(range(-30, 100), k=150),
        *rng.choices(range(100, 330), k=12),
    ]
    df = numbers(spark, [(value,) for value in ids], "id")
    missing = [value for value in range(first, last + 1) if value not in ids]
    missing_runs = [
        [value for _, value in run]
        for _, run in groupby(enumerate(missing), lambda pair: pair[1] - pair[0])
    ]
    assert values(gaps.missing_ids(df, "id", first, last), "id") == missing
    assert row_multiset(
        gaps.missing_ranges(df, "id", first, last, level_bits=3)
    ) == Counter((r[0], r[-1]) for r in missing_runs)


def test_missing_ranges_handles_max_long_without_enumerating_ids(spark):
    max_long = 2**63 - 1
    df = numbers(spark, [(3,), (2**40,), (max_long,)], "id")
    assert row_multiset(gaps.missing_ranges(df, "id", 1, max_long)) == Counter(
        [(1, 2), (4, 2**40 - 1), (2**40 + 1, max_long - 1)]
    )


@pytest.mark.parametrize(
    ("ids", "end"),
    [([], 3), ([1, 4, 5, 6], 6), ([5, 6], 3), ([4, 5, 7, 2**62], 5), ([9], 3)],
)
def test_last_contiguous_id_precedes_first_gap(spark, ids, end):
    assert (
        gaps.find_last_contiguous_id(
            numbers(spark, [(value,) for value in ids], "id"), "id", after=3
        )
        == end
    )


def test_gap_operators_do_not_overflow_past_max_long(spark):
    max_long = 2**63 - 1
    assert gaps.id_range(spark, max_long + 1, 9, "id").isEmpty()
    assert (
        gaps.find_last_contiguous_id(
            numbers(spark, [(max_long,)], "id"), "id", after=max_long
        )
        == max_long
    )


def test_repeat_rows_numbers_copies_and_spreads_them_across_partitions(spark):
    counts = {1: 1, 2: 10, 3: 11, 4: 995}
    repeated_df = repeat_rows(
        numbers(spark, counts.items(), "key", "copies"),
        "copies",
        number="copy",
        chunk=10,
    )
    assert row_multiset(repeated_df) == Counter(
        (key, copy + 1) for key, copies in counts.items() for copy in range(copies)
    )
    assert max_partition_fraction(repeated_df) < 0.5


def test_subtract_rows_removes_one_occurrence_per_row(spark):
    df = numbers(spark, [(1, None)] * 3 + [(2, 2), (3, 3)], "a", "b")
    to_remove_df = numbers(spark, [(1, None), (2, 2), (4, 4)], "a", "b")
    assert row_multiset(subtract_rows(df, to_remove_df)) == Counter(
        {(1, None): 2, (3, 3): 1}
    )


def test_skew_join_matches_inner_join_and_splits_key_skewed_on_both_sides(spark):
    rng = random.Random(2)

    def make_skewed_df(value_column, extra_hot_key):
        keys = (
            [1] * 200
            + [extra_hot_key] * 100
            + [None] * 100
            + rng.choices(range(40), k=60)
        )
        return numbers(
            spark,
            [(key, rng.choice([None, *range(90)])) for key in keys],
            "key",
            value_column,
        )

    left_df = make_skewed_df("a", 2)
    right_df = make_skewed_df("b", 3)
    joined_df = skew_join(left_df, right_df, "key", rows_per_lane=20)
    assert row_multiset(joined_df) == row_multiset(left_df.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.5


@pytest.mark.parametrize("key", ["key", None])
def test_apply_window_functions_matches_native_windows(spark, key):
    rng = random.Random(4)
    keys = [rng.choice([5, 5, 5, rng.randrange(10)]) for _ in range(600)]
    # The "rare" column is entirely null in some partitions, so it must be forward-filled across them.
    rows = [
        (group, time, rng.randint(-9, 9), time if time % 400 < 5 else None)
        for time, group in enumerate(keys)
    ]
    rng.shuffle(rows)
    df = numbers(spark, rows, "key", "time", "value", "rare")
    value = F.col("value")
    increase_flag = F.coalesce(F.col("next") > value, F.lit(False)).cast("long")

    first_pass = {
        "total": RunningSum(value),
        "seen": PreviousValue(F.col("rare")),
        "next": NextValue(value),
    }
    result_df = apply_window_functions(
        df, key, ["time"], first_pass, {"rises": RunningSum(increase_flag)}
    )

    window = Window.partitionBy(key or F.lit(0)).orderBy("time")
    expected_cols = {
        "total": F.sum(value).over(window),
        "seen": F.last("rare", ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "next": F.lead(value).over(window),
    }
    assert row_multiset(result_df) == row_multiset(
        df.withColumns(expected_cols).withColumn(
            "rises", F.sum(increase_flag).over(window)
        )
    )
    assert max_partition_fraction(result_df) < 0.4


def test_find_root_nodes_resolves_chains_trees_and_cycles(spark):
    rng = random.Random(5)
    edges = {node: node + 1 for node in range(150)}
    cycle = rng.sample(range(1_000, 1_100), 67)
    edges |= dict(zip(cycle, cycle[1:] + cycle[:1], strict=True)) | {
        500: cycle[9],
        600: 600,
        700: 701,
        701: 700,
    }
    edges |= {node: rng.randrange(2_000, 2_310) for node in range(2_000, 2_300)}

    def find_root(node):
        path = []
        while node in edges and node not in path:
            path.append(node)
            node = edges[node]
        return min(path[path.index(node) :]) if node in path else node

    roots_df = find_root_nodes(numbers(spark, edges.items(), "node", "target"))
    assert row_multiset(roots_df) == Counter((node, find_root(node)) for node in edges)


def test_edges_to_one_node_are_spread_across_partitions(spark, as_if_large):
    roots_df = find_root_nodes(
        spark.range(1, 60_001).selectExpr("id AS node", "0L AS target")
    )
    assert row_multiset(roots_df, "anchor") == Counter({(0,): 60_000})
    assert max_partition_fraction(roots_df) < 0.5


def test_cost_mismatches_for_one_id_are_spread_across_partitions(spark, as_if_large):
    dim_df = spark.range(20).selectExpr(
        "1L AS comic_id", "string(id) AS title", "id AS title_letter_count"
    )
    fact_df = spark.range(30_000).selectExpr("1L AS comic_id", "id AS cost_eur")
    mismatches_df = find_cost_mismatches(dim_df, fact_df)
    assert tuple(mismatches_df.agg(F.count("*"), F.sum("difference_eur")).first()) == (
        599_980,
        600_000 * (14_999.5 - 47.5),
    )
    assert max_partition_fraction(mismatches_df) < 0.5
