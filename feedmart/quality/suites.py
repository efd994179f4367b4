"""Data quality check suites for the raw table and the model."""

from feedmart.functions.measures import (
    EUR_PER_LETTER,
    MAX_SCORE,
    MAX_VIEWS,
    MIN_SCORE,
    MIN_VIEWS,
)
from feedmart.quality.rules import (
    MatchesParent,
    HasParent,
    RowRule,
    Unique,
    at_least,
    in_range,
    not_null,
)

# Cast to decimal so that an extremely large letter count fails the check instead of overflowing.
_EXPECTED_COST = f"{EUR_PER_LETTER} * CAST(title_letter_count AS DECIMAL(19))"

NULL_ID = not_null("null_comic_id", "comic_id")
DUPLICATE_ID = Unique("duplicate_comic_id", ("comic_id",))
NULL_DATE = not_null("null_published_date", "published_date")
NULL_TITLE = not_null("null_title", "title")
INVALID_LETTER_COUNT = at_least("invalid_title_letter_count", "title_letter_count", 0)
INVALID_VIEWS = in_range("invalid_views", "views", MIN_VIEWS, MAX_VIEWS)
INVALID_REVIEW = in_range("invalid_review_score", "review_score", MIN_SCORE, MAX_SCORE)
INVALID_COST = at_least("invalid_cost_eur", "cost_eur", 0)
MISSING_IN_DIM = HasParent("fact_row_missing_in_dim", ("comic_id",))
COST_MISMATCH = MatchesParent(
    "invalid_cost_logic", ("comic_id",), "cost_eur", _EXPECTED_COST
)

DIM_SUITE = (NULL_ID, DUPLICATE_ID, NULL_DATE, NULL_TITLE, INVALID_LETTER_COUNT)
FACT_SUITE = (NULL_ID, DUPLICATE_ID, INVALID_VIEWS, INVALID_REVIEW, INVALID_COST)
RELATIONSHIP_SUITE = (MISSING_IN_DIM, COST_MISMATCH)

RAW_SUITE = (
    NULL_ID,
    NULL_TITLE,
    NULL_DATE,
    not_null("null_fetched_at", "fetched_at"),
    Unique("duplicate_fetch", ("comic_id", "fetched_at")),
    at_least("invalid_comic_id", "comic_id", 1),
    RowRule(
        "date_mismatch",
        "year <> year(published_date) OR month <> month(published_date) OR day <> day(published_date)",
    ),
    RowRule(
        "fetched_before_published",
        "unix_seconds(fetched_at) < unix_date(published_date) * 86400L",
    ),
)
