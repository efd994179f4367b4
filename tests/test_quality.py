"""Test data quality checks on synthetic invalid data with hand-computed failure counts."""

import datetime
from collections import Counter

import pytest

from feedmart import schemas
from feedmart.plans import checks
from feedmart.quality.rules import (
    MatchesParent,
    HasParent,
    Unique,
    count_failures,
    flag_failures,
)
from feedmart.quality.suites import COST_MISMATCH
from feedmart.schemas import LONG, STRING, schema_of
from feedmart.scratch import create_local_df
from tests.support.rows import row_multiset, make_df

DAY = datetime.date(2024, 1, 1)


@pytest.fixture
def dim(spark):
    rows = [(1, "Ab", DAY, 2)] * 3 + [
        (2, None, None, None),
        (None, "C", DAY, -1),
        (3, "", DAY, 0),
    ]
    column_names = ("comic_id", "title", "published_date", "title_letter_count")
    return make_df(
        spark,
        schemas.DIMENSION,
        [dict(zip(column_names, row, strict=True)) for row in rows],
    )


@pytest.fixture
def fact(spark):
    rows = [
        (1, 10_001, 0.99, 11),
        (2, None, None, None),
        (9, 0, 1.0, 0),
        (9, 10_000, 10.0, 5),
        (None, -1, 10.01, -5),
    ]
    return create_local_df(spark, rows, schemas.FACT)


def test_every_check_reports_expected_failure_count(dim, fact, tmp_path):
    assert checks.check_model(dim, fact, str(tmp_path)).failures == {
        "dim.null_comic_id": 1,
        "dim.duplicate_comic_id": 1,
        "dim.null_published_date": 1,
        "dim.null_title": 1,
        "dim.invalid_title_letter_count": 1,
        "fact.null_comic_id": 1,
        "fact.duplicate_comic_id": 1,
        "fact.invalid_views": 2,
        "fact.invalid_review_score": 2,
        "fact.invalid_cost_eur": 1,
        "relationship.fact_row_missing_in_dim": 3,
        "relationship.invalid_cost_logic": 3,
    }


def test_quarantine_split_preserves_all_input_rows(dim, fact, tmp_path):
    splits = checks.quarantine_model(dim, fact, str(tmp_path))
    for split, input_df, passing_id in zip(splits, (dim, fact), (3, 2), strict=True):
        assert row_multiset(split.passing, "comic_id") == Counter([(passing_id,)])
        assert row_multiset(split.passing) + row_multiset(
            split.quarantined.drop("failed_checks")
        ) == row_multiset(input_df)


def test_huge_letter_count_fails_cost_check_without_overflow_error(spark, fact):
    dim_df = make_df(
        spark, schemas.DIMENSION, [{"comic_id": 1, "title_letter_count": 2**63 - 1}]
    )
    assert row_multiset(count_failures(fact, [COST_MISMATCH], dim_df)) == Counter(
        [("invalid_cost_logic", 1)]
    )


def test_counts_mismatches_for_key_skewed_on_both_sides_without_join_explosion(spark):
    df = spark.range(300_000).selectExpr("1 AS key", "id % 3 AS value")
    rule = MatchesParent("differs", ("key",), "value", expected="value")
    assert row_multiset(count_failures(df, [rule], parent=df)) == Counter(
        [("differs", 300_000 * 200_000)]
    )


def test_rules_apply_to_any_table(spark):
    schema = schema_of(shop=STRING, item=LONG, price=LONG, size=LONG)
    products_df = create_local_df(spark, [("a", 1, 10, 1), ("b", None, 10, 1)], schema)
    sales_df = create_local_df(
        spark, [("a", 1, 20, 1), ("a", 1, 21, 2), ("b", None, 20, 1)], schema
    )
    keys = ("shop", "item")
    rules = [
        Unique("sold_twice", keys),
        HasParent("unlisted", keys),
        MatchesParent("price", keys, "price", expected="2 * price"),
        MatchesParent("size", keys, "size", expected="size"),
    ]
    assert row_multiset(count_failures(sales_df, rules, products_df)) == Counter(
        (rule.name, 1) for rule in rules
    )
    failed_checks = row_multiset(
        flag_failures(sales_df, rules, products_df), "failed_checks"
    )
    assert failed_checks == Counter(
        [("sold_twice",), ("price,size,sold_twice",), ("unlisted",)]
    )
    with pytest.raises(ValueError, match="need a parent table"):
        count_failures(sales_df, rules)
