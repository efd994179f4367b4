"""Check reports with no SQL equivalent against brute-force results, and that rankings avoid a full join."""

import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.model import star
from feedmart.queries import estimates as queries
from feedmart.queries import reports as report_queries
from feedmart.queries.dataset import Dataset
from feedmart.reports import estimates, rankings, regression, trends
from feedmart.reports.forecast import backtest_cost_forecast
from tests.support.rows import row_multiset, fetch, make_df, values
from tests.support.sql import run_sql


@pytest.fixture(params=["realistic", "hostile"])
def data(request, spark, data_root, hostile_folder):
    return Dataset(
        spark,
        hostile_folder if request.param == "hostile" else str(data_root / "sf0.1"),
    )


def make_dim_df(spark, ids, **columns):
    return make_df(
        spark,
        schemas.DIMENSION,
        [{"comic_id": comic_id, **columns} for comic_id in ids],
    )


def test_preview_returns_ten_joined_rows(data):
    preview_rows = row_multiset(report_queries.preview_model(data.spark, data.folder))
    assert preview_rows.total() == 10
    assert preview_rows <= row_multiset(
        run_sql(data.folder, report_queries.STAR_JOIN_SQL)
    )


def test_ranking_is_complete_when_top_facts_are_orphans(spark):
    fact = make_df(
        spark,
        schemas.FACT,
        [{"comic_id": n, "views": n} for n in reversed(range(1_000))],
    )
    dim = make_dim_df(spark, [1, 2, 3, 4, 5, 6, 999])
    assert values(rankings.top_comics(dim, fact, rankings.BY_VIEWS), "comic_id") == [
        3,
        4,
        5,
        6,
        999,
    ]
    assert rankings.preview(dim, fact).count() == 7


def test_reports_avoid_join_explosion_on_key_skewed_in_both_tables(spark, as_if_large):
    df = spark.range(200_000).withColumn("comic_id", F.lit(1).cast("long"))
    dim = df.selectExpr(
        "comic_id",
        "string(id) AS title",
        "2024L AS publish_year",
        "date(NULL) AS published_date",
    )
    fact = df.selectExpr(
        "comic_id", "id AS views", "5D AS review_score", "5L AS cost_eur"
    )
    assert row_multiset(trends.yearly_trend(dim, fact)) == Counter(
        [(2024, 200_000**2, 99_999.5, 5.0, 5.0 * 200_000**2)]
    )
    assert values(rankings.top_comics(dim, fact, rankings.BY_VIEWS), "title") == [
        "0",
        "1",
        "10",
        "100",
        "1000",
    ]
    assert rankings.top_per_year(dim, fact).count() == 20


def test_kpi_summary_handles_sums_exceeding_64_bits(spark):
    fact = make_df(spark, schemas.FACT, [{"views": 2**62, "cost_eur": -(2**63)}] * 4)
    assert tuple(trends.kpi_summary(fact).first()) == (
        4,
        2.0**62,
        None,
        -(2.0**65),
        -(2.0**63),
    )


def test_approx_distinct_ids_are_within_five_percent_and_ignore_order_and_duplicates(
    data,
):
    ids_by_period = defaultdict(list)
    for (comic_id, fetched_at), count in row_multiset(
        star.drop_null_ids(data.raw), "comic_id", "fetched_at"
    ).items():
        utc_time = fetched_at and fetched_at.astimezone(datetime.UTC)
        for period in (
            (f"{utc_time:%Y-%m}", f"{utc_time:%Y}", "all")
            if utc_time
            else ("unknown", "all")
        ):
            ids_by_period[period] += [comic_id] * count
    estimates_df = queries.approx_loaded_ids(data.spark, data.folder)
    assert values(estimates_df, "period") == sorted(ids_by_period)
    for period, fetches, approx_ids in estimates_df.collect():
        assert fetches == len(ids_by_period[period])
        assert approx_ids == pytest.approx(
            len(set(ids_by_period[period])), rel=0.05, abs=2
        )

    duplicated_df = data.raw.union(data.raw).orderBy(F.rand(1)).coalesce(1)
    columns = ("period", "approx_ids")
    assert row_multiset(
        estimates.distinct_ids_by_period(duplicated_df), *columns
    ) == row_multiset(estimates_df, *columns)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(data):
    actual = queries.approx_metric_quantiles(data.spark, data.folder).collect()
    observed = {
        name: np.array(values(data.fact.dropna(subset=name), name))
        for name in schemas.MEASURES
    }
    assert (
        len({(row["measure"], row["percent"]) for row in actual}) == len(actual) == 21
    )
    for measure, percent, count, estimate in actual:
        assert count == len(observed[measure]) and estimate in observed[measure]
        assert (observed[measure] < estimate).sum() <= (
            percent / 100 + 0.002
        ) * count + 1
        assert (observed[measure] <= estimate).sum() >= (
            percent / 100 - 0.002
        ) * count - 1


def test_refetch_leaders_include_all_heavy_hitters_and_no_infrequent_ids(data):
    counts = Counter(values(star.drop_null_ids(data.raw), "comic_id"))
    actual = queries.approx_refetch_leaders(data.spark, data.folder).collect()
    threshold = 0.01 * counts.total()
    assert (
        {row["comic_id"] for row in actual}
        >= {key for key in counts if counts[key] > threshold}
        != set()
    )
    for comic_id, approx_rows, total_rows in actual:
        assert total_rows == counts.total() and counts[comic_id] >= 0.008 * total_rows
        assert approx_rows == pytest.approx(counts[comic_id], abs=0.002 * total_rows)


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    raw = spark.range(1_000_000).selectExpr(
        "if(id < 10001, -1, if(id % 126 = 0, -2, id)) AS comic_id"
    )
    assert values(estimates.find_frequently_fetched_comics(raw), "comic_id") == [-1]


def test_sample_has_ten_comics_per_year_and_is_deterministic(data):
    columns = ("publish_year", "comic_id", "title", "published_date")
    comics = row_multiset(
        star.drop_null_ids(star.to_dimension(star.staging(data.raw))), *columns
    )
    sample_df = queries.review_sample(data.spark, data.folder)
    sizes = Counter(year for year, *_ in comics)
    slots = Counter(
        (year, slot + 1, size)
        for year, size in sizes.items()
        for slot in range(min(size, 10))
    )
    assert row_multiset(sample_df, "publish_year", "slot", "year_comics") == slots
    assert row_multiset(sample_df, *columns) <= comics
    duplicated_df = data.raw.union(data.raw).repartition(3)
    assert row_multiset(
        estimates.sample_per_year(star.to_dimension(star.staging(duplicated_df)))
    ) == row_multiset(sample_df)


def test_sample_is_uniform_within_each_year(spark):
    dim = spark.range(40_000).selectExpr(
        "id AS comic_id", "id DIV 40 AS publish_year", "'' title", "1 published_date"
    )
    draws = Counter(
        comic_id % 40 for comic_id in values(estimates.sample_per_year(dim), "comic_id")
    )
    assert [draws[position] for position in range(40)] == pytest.approx(
        [250] * 40, abs=55
    )


def test_estimates_handle_empty_tables(spark):
    raw, dim, fact = (
        make_df(spark, schema, [])
        for schema in (schemas.RAW, schemas.DIMENSION, schemas.FACT)
    )
    assert (
        estimates.distinct_ids_by_period(raw).isEmpty()
        and estimates.find_frequently_fetched_comics(raw).isEmpty()
    )
    assert (
        estimates.sample_per_year(dim).isEmpty()
        and rankings.preview(dim, fact).isEmpty()
    )
    assert backtest_cost_forecast(star.staging(raw)).months.isEmpty()
    assert row_multiset(
        estimates.estimate_quantiles(fact, schemas.MEASURES), "value_count", "estimate"
    ) == {(0, None): 21}
    assert row_multiset(regression.fit_views(dim, fact).drop("term")) == {
        (None, 0, None): 5
    }


def backtest(spark, letters_by_month):
    rows = [
        fetch(
            month,
            "a" * letters,
            published_date=datetime.date(2020 + month // 12, month % 12 + 1, 28),
        )
        for month, letters in enumerate(letters_by_month)
        if letters
    ]
    return backtest_cost_forecast(
        star.staging(
            make_df(spark, schemas.RAW, [*rows, fetch(None), fetch(-1, year=None)])
        )
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_mean_baseline_on_holdout_months(spark, data_root, scale):
    result = backtest_cost_forecast(
        star.staging(Dataset(spark, str(data_root / scale)).raw)
    )
    assert result.months.count() == 12
    assert result.forecast_error < 0.7 * result.baseline_error


def test_forecast_extrapolates_linear_trend_with_missing_month_and_no_holdout_leakage(
    spark,
):
    training = [*range(1, 10), 0, *range(11, 25)]
    months = (
        backtest(spark, training + [7] * 12).months.orderBy("month_start").collect()
    )
    assert [row["forecast_eur"] for row in months] == pytest.approx(
        [5 * letters for letters in range(25, 37)]
    )
    assert tuple(months[0])[:3] == (
        datetime.date(2022, 1, 1),
        35,
        5 * sum(training) / 24,
    )


@pytest.mark.parametrize(
    "letters",
    [
        pytest.param([2] * 48 + [40] * 24, id="step"),
        pytest.param([2] * 55 + [40] * 17, id="late step"),
        pytest.param([2] * 36 + [*range(2, 74, 2)], id="ramp"),
        pytest.param(
            [2] * 36 + [*range(2, 66, 4)] + [66] * 20, id="ramp that levels off"
        ),
    ],
)
def test_forecast_adapts_to_level_shifts_and_trend_changes(spark, letters):
    result = backtest(spark, letters)
    assert result.forecast_error < 0.2 * result.baseline_error


def test_forecast_is_non_negative_and_requires_three_years_of_history(spark):
    assert set(
        values(backtest(spark, [*range(24, 0, -1)] + [1] * 12).months, "forecast_eur")
    ) == {0.0}
    assert backtest(spark, [1] * 35).months.isEmpty()


def test_regression_matches_least_squares_on_joined_rows(data):
    joined = run_sql(
        data.folder,
        """SELECT 1, title_letter_count, review_score, publish_year - 2000, (transcript IS NOT NULL)::INTEGER, views
        FROM stored_dim JOIN stored_fact USING (comic_id)
        WHERE views BETWEEN 0 AND 10000 AND review_score BETWEEN 1 AND 10
            AND title_letter_count >= 0 AND publish_year IS NOT NULL""",
    )
    matrix = joined.to_pandas().to_numpy(float)
    coefficients, (residual,), *_ = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])
    fit = {
        row["term"]: row
        for row in queries.views_regression(data.spark, data.folder).collect()
    }
    assert [fit[term]["coefficient"] for term in regression.TERMS] == pytest.approx(
        coefficients, rel=1e-9
    )
    assert fit["intercept"]["training_rows"] == len(matrix)
    assert fit["intercept"]["r_squared"] == pytest.approx(
        1 - residual / (len(matrix) * matrix[:, -1].var())
    )


@pytest.mark.parametrize("collinear", [True, False])
def test_regression_has_null_coefficients_if_collinear_and_null_r_squared_if_views_constant(
    spark, collinear
):
    rng = random.Random(6)
    comics = [
        {
            "comic_id": n,
            "title_letter_count": n,
            "publish_year": rng.randrange(2010, 2020),
            "transcript": rng.choice([None, ""]),
            "review_score": (100 + (7 * n if collinear else rng.randrange(900))) / 100,
            "views": 42,
        }
        for n in range(30)
    ]
    fit = regression.fit_views(
        make_df(spark, schemas.DIMENSION, comics), make_df(spark, schemas.FACT, comics)
    )
    assert values(fit, "coefficient") == ([None] * 5 if collinear else [0, 0, 0, 0, 42])
    assert row_multiset(fit, "training_rows", "r_squared") == {(30, None): 5}
