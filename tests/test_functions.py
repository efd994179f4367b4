"""Test column expressions against plain Python and an independent hash implementation."""

import datetime
import random
import string
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from feedmart.functions import arithmetic, dates, measures, text
from feedmart.functions.fingerprint import fingerprint64
from feedmart.schemas import DOUBLE, LONG, STRING, TIMESTAMP, schema_of
from feedmart.scratch import create_local_df


def evaluate(spark, expression, rows, **columns):
    return (
        create_local_df(spark, rows, schema_of(**columns))
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def evaluate_on_texts(spark, function, texts):
    return evaluate(
        spark, function(F.col("text")), [(value,) for value in texts], text=STRING
    )


def test_trim_text_strips_only_unicode_whitespace(spark):
    characters = [chr(code) for code in (*range(0x3100), 0xFEFF, 0x1F600)]
    # Python treats the four information separators (U+001C to U+001F) as whitespace; Unicode does not.
    whitespace = {
        character
        for character in characters
        if character.isspace() and not "\x1c" <= character <= "\x1f"
    }
    padded = [f"{c}{c}\xe9{c}b{c}" for c in characters]
    expected = [
        f"\xe9{c}b" if c in whitespace else original
        for c, original in zip(characters, padded, strict=True)
    ]
    assert evaluate_on_texts(spark, text.trim_text, padded) == expected


def test_blank_strings_become_null(spark):
    assert evaluate_on_texts(
        spark, text.blank_to_null, [None, "", " \t\r\n", " a "]
    ) == [None, None, None, "a"]


def test_letter_count_counts_only_ascii_letters_at_any_length(spark):
    expected = {
        "d65536": 1,
        "1 to 10": 2,
        "Caf\xe9": 3,
        "2048": 0,
        "": 0,
        None: None,
        "a-" * 100_000: 100_000,
    }
    assert evaluate_on_texts(spark, text.letter_count, expected) == list(
        expected.values()
    )


def test_character_count_counts_code_points(spark):
    assert evaluate_on_texts(
        spark,
        text.character_count,
        ["\N{GRINNING FACE}", "e\N{COMBINING ACUTE ACCENT}"],
    ) == [1, 2]


def test_digest_distinguishes_rows_with_same_concatenation(spark):
    rows = list(product([None, "", ":", "a", "a:", ":a", "-1"], repeat=2))
    assert len(
        set(evaluate(spark, text.digest(["a", "b"]), rows, a=STRING, b=STRING))
    ) == len(rows)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_division_rounds_half_away_from_zero(spark, configure, ansi):
    def reference_divide(dividend, divisor):
        if dividend is None or not divisor:
            return None
        scaled = Fraction(dividend, divisor) * 100
        return int(scaled + Fraction(1 if scaled > 0 else -1, 2)) / 100

    configure({"spark.sql.ansi.enabled": ansi})
    operands = [
        None,
        0,
        1,
        -1,
        3,
        40,
        199,
        200,
        -200,
        201,
        -201,
        6704,
        2**62,
        2**63 - 1,
        -(2**63),
    ]
    rows = list(product(operands, repeat=2))
    quotients = evaluate(
        spark, arithmetic.divide_and_round(F.col("a"), F.col("b")), rows, a=LONG, b=LONG
    )
    assert quotients == [reference_divide(*row) for row in rows]


def test_scores_convert_to_exact_hundredths(spark):
    rows = [(number / 100,) for number in range(1_100)] + [
        (float("nan"),),
        (float("inf"),),
    ]
    assert evaluate(
        spark, arithmetic.to_hundredths(F.col("score")), rows, score=DOUBLE
    ) == [*range(1_100), None, None]


def test_try_make_date_returns_null_for_invalid_dates(spark):
    def date_or_none(*parts):
        try:
            return datetime.date(*parts)
        except (TypeError, ValueError, OverflowError):
            return None

    years = [None, 0, 1, 1582, 1900, 2024, 9999, 10_000, 2**32 + 1]
    months = [None, 0, 2, 10, 12, 13]
    rows = list(product(years, months, [None, -(2**63), 0, 10, 29, 31, 32]))
    date_expr = dates.try_make_date(F.col("y"), F.col("m"), F.col("d"))
    assert evaluate(spark, date_expr, rows, y=LONG, m=LONG, d=LONG) == [
        date_or_none(*row) for row in rows
    ]


def test_to_utc_date_ignores_session_time_zone(spark):
    iso_strings = [
        "1969-12-31T23:59:59.999999Z",
        "1970-01-01T00:00:00Z",
        "2024-12-31T23:59:59.999999Z",
    ]
    timestamps = [
        datetime.datetime.fromisoformat(iso_string) for iso_string in iso_strings
    ]
    utc_dates = evaluate(
        spark, dates.to_utc_date("at"), [(ts,) for ts in timestamps], at=TIMESTAMP
    )
    assert utc_dates == [ts.date() for ts in timestamps]


def test_fingerprint64_matches_guava_across_input_lengths(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(string.printable, k=size))
        for size in (*range(260), 5_000)
        for _ in range(4)
    ]
    texts += ["\xe9", "\N{GRINNING FACE}" * 8]
    rng.shuffle(texts)
    farm_hash = spark._jvm.com.google.common.hash.Hashing.farmHashFingerprint64()
    expected = [farm_hash.hashBytes(value.encode()).asLong() for value in texts]
    assert evaluate_on_texts(spark, fingerprint64, [None, *texts]) == [None, *expected]


@pytest.mark.parametrize(
    ("salts", "views", "score"),
    [(("_views", "_review"), 1316, 3.99), (("", "-review"), 7545, 3.73)],
)
def test_first_comic_measures_match_known_values(spark, salts, views, score):
    measure_cols = [
        measures.deterministic_views(F.col("id"), salts[0]),
        measures.deterministic_review_score(F.col("id"), salts[1]),
    ]
    assert tuple(spark.range(1, 2).select(measure_cols).first()) == (views, score)


def test_deterministic_measures_have_expected_min_and_max(spark):
    ids_df = spark.range(-1_000, 200_000).union(
        create_local_df(spark, [(-(2**63),), (2**63 - 1,)], schema_of(id=LONG))
    )
    views = measures.deterministic_views(F.col("id"), "_views")
    score = measures.deterministic_review_score(F.col("id"), "_review")
    assert tuple(
        ids_df.agg(F.min(views), F.max(views), F.min(score), F.max(score)).first()
    ) == (0, 10_000, 1.0, 10.0)


def test_cost_and_views_per_euro_match_known_values(spark):
    rows = [("d65536", 6704), ("1 to 10", 9261), ("X", 4527), ("2048", 5000)]
    comics_df = create_local_df(spark, rows, schema_of(title=STRING, views=LONG))
    cost_df = comics_df.withColumn(
        "cost_eur", measures.unit_cost(text.letter_count("title"))
    )
    actual = [
        tuple(row)
        for row in cost_df.select("cost_eur", measures.views_per_euro()).collect()
    ]
    assert actual == [(5, 1340.8), (10, 926.1), (5, 905.4), (0, None)]
