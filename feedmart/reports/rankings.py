"""The joined model and its rankings. Ties are broken by id and then by the output columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import isin_integers
from feedmart.functions.measures import views_per_euro
from feedmart.model.star import KEY, drop_null_ids
from feedmart.operators.copies import repeat_rows
from feedmart.operators.hot_keys import skew_join
from feedmart.operators.ordered import RunningSum, apply_window_functions
from feedmart.operators.per_key import count_by_key, top_n_per_key
from feedmart.operators.sketches import limit_scan_tasks

# Number of candidate rows to check per result row before a ranking falls back to joining the unpruned tables.
SHORTLIST_FACTOR = 20

_TITLE_COLUMNS = (KEY, "title", "title_letter_count")


@dataclass(frozen=True)
class Ranking:
    """Defines the top ``size`` rows by ``scores``, descending. All score columns must come from one table."""

    scores: tuple[str, ...]
    shown: tuple[str, ...]
    size: int


BY_VIEWS = Ranking(
    ("views",), ("title", "published_date", "views", "review_score", "cost_eur"), 5
)
BY_REVIEW = Ranking(
    ("review_score", "views"),
    ("title", "published_date", "review_score", "views", "cost_eur"),
    10,
)
BY_COST = Ranking(
    ("cost_eur",),
    ("title", "title_letter_count", "cost_eur", "views", "review_score"),
    10,
)
BY_VALUE = Ranking(
    ("views_per_euro",),
    ("title", "views", "cost_eur", "views_per_euro", "review_score"),
    5,
)
BY_DATE = Ranking(
    ("published_date",),
    ("title", "published_date", "views", "review_score", "cost_eur"),
    10,
)


def star_join(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Join each comic's title to its measures. Duplicate ids produce one row per matching pair."""
    return skew_join(dim.select(*_TITLE_COLUMNS), fact, KEY)


def preview(dim: DataFrame, fact: DataFrame, n: int = 10) -> DataFrame:
    """Return up to ``n`` arbitrary rows of the joined model."""
    fact, dim = _prune_to_top_candidates(fact, dim, [], n)
    return dim.select(*_TITLE_COLUMNS).join(fact, KEY).limit(n)


def top_comics(dim: DataFrame, fact: DataFrame, ranking: Ranking) -> DataFrame:
    """Return the top rows of the joined model for a ranking, with their ``position``."""
    order_by = {name: F.desc_nulls_last(name) for name in ranking.scores}
    order_by |= {
        name: F.asc_nulls_last(name)
        for name in (KEY, *ranking.shown)
        if name not in order_by
    }
    sides = [dim, fact.withColumn("views_per_euro", views_per_euro())]
    scored, other = sides if ranking.scores[0] in dim.columns else reversed(sides)
    pruned = _prune_to_top_candidates(
        scored, other, [order_by[name] for name in (*ranking.scores, KEY)], ranking.size
    )

    # Only the top N rows per id on each side can contribute to the top N rows of the join.
    left, right = (
        top_n_per_key(
            side,
            [KEY],
            [expr for name, expr in order_by.items() if name in side.columns],
            ranking.size,
        )
        for side in pruned
    )
    top_rows = (
        left.join(right, KEY)
        .select(*order_by)
        .orderBy(*order_by.values())
        .limit(ranking.size)
    )
    position = F.row_number().over(Window.orderBy(*order_by.values()))
    return top_rows.select(position.alias("position"), KEY, *ranking.shown)


def top_per_year(dim: DataFrame, fact: DataFrame, n: int = 5) -> DataFrame:
    """Return each year's top ``n`` comics by views, review score, cost and views per euro."""
    by_score = F.desc("score")
    by_title = F.asc_nulls_last("title")
    scores = (
        fact.withColumn("views_per_euro", views_per_euro())
        .unpivot(
            KEY,
            ["views", "review_score", "cost_eur", "views_per_euro"],
            "ranking",
            "score",
        )
        .filter(F.col("score").isNotNull())
    )
    titles = top_n_per_key(
        dim.select(KEY, "publish_year", "title"), [KEY, "publish_year"], [by_title], n
    )
    joined = titles.join(top_n_per_key(scores, [KEY, "ranking"], [by_score], n), KEY)
    top_rows = top_n_per_key(
        joined,
        ["publish_year", "ranking"],
        [by_score, F.asc(KEY), by_title],
        n,
        "position",
    )
    return top_rows.select("publish_year", "ranking", "position", KEY, "title", "score")


def value_ranking(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Rank all comics with a positive cost by views per euro, with cumulative views and cost."""
    views = F.col("views")
    cost = F.col("cost_eur")
    pair_count = F.col("pairs")
    fact_counts = count_by_key(
        fact.filter(views.isNotNull() & (cost > 0)), [KEY, views, cost], "fact_rows"
    )
    distinct_pairs = fact_counts.join(count_by_key(dim, [KEY], "dim_rows"), KEY).select(
        KEY,
        views,
        cost,
        (-views_per_euro()).alias("negated_value"),
        (F.col("fact_rows") * F.col("dim_rows")).alias("pairs"),
    )
    increments = {
        "position": F.lit(1),
        "cumulative_views": views,
        "cumulative_cost_eur": cost,
    }
    running_sums = {
        name: RunningSum(increment * pair_count)
        for name, increment in increments.items()
    }
    totals = apply_window_functions(
        distinct_pairs, None, ["negated_value", KEY, "views", "cost_eur"], running_sums
    )

    # The running sums apply to the last of a group of duplicate rows; subtract increments for the earlier ones.
    adjusted_sums = {
        name: F.col(name) - increment * (F.col("copy") - 1)
        for name, increment in increments.items()
    }
    ranked = repeat_rows(totals, "pairs", number="copy").withColumns(adjusted_sums)
    value = (-F.col("negated_value")).alias("views_per_euro")
    return ranked.select(
        "position", KEY, views, cost, value, "cumulative_views", "cumulative_cost_eur"
    )


def _prune_to_top_candidates(
    scored: DataFrame, other: DataFrame, order_by: Sequence[Column], n: int
) -> tuple[DataFrame, DataFrame]:
    """Filter both tables to the ids that can appear in the top ``n`` rows of their join.

    The top ``n`` rows of ``scored`` with a match in ``other`` are sufficient, and finding them takes
    two scans. If too few candidates have a match, both tables are returned unfiltered.
    """
    candidates = (
        limit_scan_tasks(drop_null_ids(scored)).orderBy(*order_by)
        if order_by
        else drop_null_ids(scored)
    )
    candidate_ids = [
        row[KEY] for row in candidates.select(KEY).take(n * SHORTLIST_FACTOR)
    ]
    matched_ids = {
        row[KEY]
        for row in other.filter(isin_integers(KEY, candidate_ids))
        .select(KEY)
        .distinct()
        .collect()
    }
    top_ids = [comic_id for comic_id in candidate_ids if comic_id in matched_ids][:n]
    if len(top_ids) < n:
        return scored, other
    return scored.filter(isin_integers(KEY, top_ids)), other.filter(
        isin_integers(KEY, top_ids)
    )
