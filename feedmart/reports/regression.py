"""Least-squares regression to check that views are independent of the other features, as intended."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import WIDE_INTEGER, sum_or_zero, sum_as_decimal
from feedmart.functions.measures import MAX_SCORE, MAX_VIEWS, MIN_SCORE, MIN_VIEWS
from feedmart.model.star import KEY
from feedmart.operators.per_key import count_by_key
from feedmart.schemas import DOUBLE, LONG, STRING, schema_of
from feedmart.scratch import create_local_df

TERMS = (
    "intercept",
    "title_letter_count",
    "review_score",
    "years_since_2000",
    "has_transcript",
)
FIT_SCHEMA = schema_of(
    term=STRING, coefficient=DOUBLE, training_rows=LONG, r_squared=DOUBLE
)

_VARIABLES = (*TERMS, "views")
_DIM_VARIABLES = ("title_letter_count", "years_since_2000", "has_transcript")

# Scale scores to fixed-point integers so that every sum is exact.
_SCORE_SCALE = 10**9

Matrix = list[list[Fraction]]


def fit_views(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Regress views on ``TERMS`` over the joined rows with valid values, and return one row per term.

    Spark aggregates the rows into 21 exact sums. Solving with rational arithmetic detects a singular
    system without a numerical tolerance; the coefficients and ``r_squared`` are then null.
    """
    sums = _cross_products(dim, fact)
    training_rows = sums[0][0]
    views_sum = sums[0][-1]
    views_sum_sq = sums[-1][-1]
    weights, r_squared = _solve_normal_equations(sums[:-1]), None
    if weights and (total_sum_sq := views_sum_sq - views_sum**2 / training_rows):
        fitted_sum_sq = sum(
            weight * row[-1] for weight, row in zip(weights, sums[:-1], strict=True)
        )
        r_squared = float(1 - (views_sum_sq - fitted_sum_sq) / total_sum_sq)
    coefficients = map(float, weights) if weights else [None] * len(TERMS)
    rows = [
        (term, value, int(training_rows), r_squared)
        for term, value in zip(TERMS, coefficients, strict=True)
    ]
    return create_local_df(dim.sparkSession, rows, FIT_SCHEMA)


def _cross_products(dim: DataFrame, fact: DataFrame) -> Matrix:
    """Compute the Gram matrix: the sum of products of each pair of variables over the joined training rows.

    Each product has a dimension factor and a fact factor. Fact factors are summed by id before the
    join and by dimension feature values after it, and only then multiplied by the dimension factors.
    """
    letter_count = F.col("title_letter_count")
    year = F.col("publish_year")
    dim_features = dim.filter((letter_count >= 0) & year.isNotNull()).select(
        KEY,
        letter_count,
        (year - 2000).alias("years_since_2000"),
        F.col("transcript").isNotNull().cast("int").alias("has_transcript"),
    )
    views = F.col("views")
    score = F.col("review_score")
    valid_facts = fact.filter(
        views.between(MIN_VIEWS, MAX_VIEWS) & score.between(MIN_SCORE, MAX_SCORE)
    )
    scaled_score = F.rint(score * _SCORE_SCALE).cast("long")
    fact_factors = {
        "sum": F.lit(1),
        "sum_review_score": scaled_score,
        "sum_views": views,
        "sum_review_score_review_score": scaled_score.cast(WIDE_INTEGER) * scaled_score,
        "sum_review_score_views": scaled_score * views,
        "sum_views_views": views * views,
    }
    sums_by_id = valid_facts.groupBy(KEY).agg(
        *(sum_as_decimal(col).alias(name) for name, col in fact_factors.items())
    )
    sums_by_features = (
        count_by_key(dim_features, dim_features.columns, "dim_rows")
        .join(sums_by_id, KEY)
        .groupBy(*_DIM_VARIABLES)
        .agg(
            *(
                F.sum(F.col(name) * F.col("dim_rows")).alias(name)
                for name in fact_factors
            )
        )
    )

    products = {}
    for pair in combinations_with_replacement(_VARIABLES, 2):
        product = F.col(
            "_".join(
                ["sum", *(name for name in pair if name in ("review_score", "views"))]
            )
        )
        for name in pair:
            if name in _DIM_VARIABLES:
                product *= F.col(name)
        products[pair] = product
    totals = sums_by_features.agg(*map(sum_or_zero, products.values())).first()
    exact_sums = {
        frozenset(pair): Fraction(
            int(total), _SCORE_SCALE ** pair.count("review_score")
        )
        for pair, total in zip(products, totals, strict=True)
    }
    return [
        [exact_sums[frozenset((row, column))] for column in _VARIABLES]
        for row in _VARIABLES
    ]


def _solve_normal_equations(augmented_matrix: Matrix) -> list[Fraction] | None:
    """Solve the normal equations by Gauss-Jordan elimination, or return None if there is no unique solution.

    The coefficient matrix is positive semi-definite, so a zero pivot means that it is singular.
    """
    rows = list(augmented_matrix)
    for index in range(len(rows)):
        if rows[index][index] == 0:
            return None
        pivot_row = [value / rows[index][index] for value in rows[index]]
        rows = [
            [
                value - row[index] * pivot_val
                for value, pivot_val in zip(row, pivot_row, strict=True)
            ]
            for row in rows
        ]
        rows[index] = pivot_row
    return [row[-1] for row in rows]
