"""Business measures for comics.

The feed has no audience metrics. Views and review scores are derived from a hash of the id, so
they look random but are deterministic across runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import divide_and_round
from feedmart.functions.fingerprint import fingerprint64

# Price per title letter and inclusive bounds for the two synthetic measures.
EUR_PER_LETTER = 5
MIN_VIEWS, MAX_VIEWS = 0, 10_000
MIN_SCORE, MAX_SCORE = 1, 10


def deterministic_views(key: Column, salt: str) -> Column:
    """Return a deterministic view count for the id."""
    return _hash_to_range(key, salt, MIN_VIEWS, MAX_VIEWS)


def deterministic_review_score(key: Column, salt: str) -> Column:
    """Return a deterministic review score for the id, in increments of 0.01."""
    return _hash_to_range(key, salt, MIN_SCORE * 100, MAX_SCORE * 100) / 100


def unit_cost(letter_count: Column, rate: int = EUR_PER_LETTER) -> Column:
    """Compute a title's cost in euros from its letter count."""
    return letter_count * rate


def views_per_euro() -> Column:
    """Return a fact row's views per euro, rounded to two decimal places, or null if the cost is zero."""
    return divide_and_round(F.col("views"), F.col("cost_eur"))


def _hash_to_range(key: Column, salt: str, min_value: int, max_value: int) -> Column:
    hashed = fingerprint64(F.concat(key.cast("string"), F.lit(salt)))
    # Taking the remainder before abs gives the same result and avoids overflow on Long.MIN_VALUE.
    return F.abs(hashed % (max_value - min_value + 1)) + min_value
