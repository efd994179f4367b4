"""Declarative, table-independent data quality rules.

Use ``count_failures`` to count the failures per rule, or ``flag_failures`` to flag the failing
rows. Conditions are Spark SQL expressions. A comparison with null evaluates to null and passes.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import sum_or_zero
from feedmart.functions.text import concat_matching_names
from feedmart.operators.joins import broadcast_if_small, lookup_join, union_all
from feedmart.scratch import materialize


@dataclass(frozen=True)
class RowRule:
    """A row-level rule that counts one failure per row where ``fails_when`` is true."""

    name: str
    fails_when: str

    def broken(self) -> Column:
        return F.expr(self.fails_when)


def not_null(name: str, column: str) -> RowRule:
    """Build a rule that fails when the column is null. Empty strings pass."""
    return RowRule(name, f"`{column}` IS NULL")


def at_least(name: str, column: str, min_value: float) -> RowRule:
    """Build a rule that fails when the column is below ``min_value``."""
    return RowRule(name, f"`{column}` < {min_value}")


def in_range(name: str, column: str, min_value: float, max_value: float) -> RowRule:
    """Build a rule that fails when the column is below ``min_value`` or above ``max_value``."""
    return RowRule(name, f"`{column}` NOT BETWEEN {min_value} AND {max_value}")


@dataclass(frozen=True)
class KeyRule(ABC):
    """A rule over all rows that share a key, evaluated on the aggregates from ``_key_profile``."""

    name: str
    keys: tuple[str, ...]

    @abstractmethod
    def failures(self) -> Column:
        """Return the failure count for the key."""

    def broken(self) -> Column:
        """Return whether a row, joined to its key's profile, contributes to a failure."""
        return self.failures() > 0


class Unique(KeyRule):
    """A uniqueness rule that counts one failure per duplicated key. Nulls are treated as equal."""

    def failures(self) -> Column:
        return (F.col("_rows") > 1).cast("long")


class HasParent(KeyRule):
    """A referential integrity rule that counts one failure per orphan row. Keys containing null always fail."""

    def failures(self) -> Column:
        return F.when(F.col("_parents") == 0, F.col("_rows")).otherwise(0)


@dataclass(frozen=True)
class MatchesParent(KeyRule):
    """A rule that counts one failure per child-parent row pair where ``column`` differs from ``expected``.

    ``expected`` is a SQL expression over the parent table. Pairs are counted without joining the tables.
    """

    column: str
    expected: str

    def failures(self) -> Column:
        return F.col("_disagreeing_pairs")

    def broken(self) -> Column:
        value = F.col(self.column)
        return (value != F.col("_least_expected")) | (
            value != F.col("_greatest_expected")
        )


Rule = RowRule | KeyRule


def count_failures(
    df: DataFrame, rules: Sequence[Rule], parent: DataFrame | None = None
) -> DataFrame:
    """Return one ``(check_name, failed_records)`` row per rule.

    All row rules share a single scan, and rules on the same key share their shuffles.
    """
    count_dfs = [
        _key_profile(df, group, parent).agg(
            *(sum_or_zero(rule.failures()).alias(rule.name) for rule in group)
        )
        for group in _group_key_rules(rules)
    ]
    if row_rules := [rule for rule in rules if isinstance(rule, RowRule)]:
        count_dfs.append(
            df.agg(*(F.count_if(rule.broken()).alias(rule.name) for rule in row_rules))
        )
    return union_all(
        wide_df.unpivot([], None, "check_name", "failed_records")
        for wide_df in count_dfs
    )


def flag_failures(
    df: DataFrame, rules: Sequence[Rule], parent: DataFrame | None = None
) -> DataFrame:
    """Add ``failed_checks``: the sorted names of the rules a row violates, or null if it passes them all.

    Failing keys are computed first. There are usually few enough to broadcast, which avoids
    shuffling the input table for the join.
    """
    flag_columns = {rule.name: f"_breaks_{rule.name}" for rule in rules}
    flagged_df = df.withColumns(
        {
            flag_columns[rule.name]: rule.broken()
            for rule in rules
            if isinstance(rule, RowRule)
        }
    )
    for group in _group_key_rules(rules):
        keys = group[0].keys
        failing_keys_df = _key_profile(df, group, parent).filter(
            sum(rule.failures() for rule in group) > 0
        )
        flagged_df = (
            lookup_join(
                flagged_df, broadcast_if_small(materialize(failing_keys_df)), keys
            )
            .withColumns({flag_columns[rule.name]: rule.broken() for rule in group})
            .drop(*failing_keys_df.drop(*keys).columns)
        )
    failed_checks = concat_matching_names(
        {name: F.col(flag_columns[name]) for name in sorted(flag_columns)}
    )
    return flagged_df.select(*df.columns, failed_checks.alias("failed_checks"))


def _group_key_rules(rules: Sequence[Rule]) -> list[list[KeyRule]]:
    """Group the key rules that can share a profile: same keys, and at most one ``MatchesParent`` rule."""
    groups = defaultdict(list)
    match_rule_counters = defaultdict(count)
    for rule in rules:
        if isinstance(rule, KeyRule):
            group_index = (
                next(match_rule_counters[rule.keys])
                if isinstance(rule, MatchesParent)
                else 0
            )
            groups[rule.keys, group_index].append(rule)
    return list(groups.values())


def _key_profile(
    df: DataFrame, group: Sequence[KeyRule], parent: DataFrame | None
) -> DataFrame:
    """Compute child and parent row counts per key, plus mismatch statistics for a ``MatchesParent`` rule.

    The tables are unioned and aggregated rather than joined, so a hot key in both causes no row explosion.
    """
    keys = group[0].keys
    match_rule = next((rule for rule in group if isinstance(rule, MatchesParent)), None)
    value_sql, expected_sql = (
        (f"`{match_rule.column}`", match_rule.expected) if match_rule else ("0", "0")
    )
    combined_df = df.selectExpr(
        *keys, f"{value_sql} AS _value", "1 AS _rows", "0 AS _parents"
    )
    if not all(isinstance(rule, Unique) for rule in group):
        if parent is None:
            raise ValueError(f"the rules on {', '.join(keys)} need a parent table")
        combined_df = combined_df.union(
            parent.dropna(subset=list(keys)).selectExpr(*keys, expected_sql, "0", "1")
        )

    sum_exprs = [F.sum(name).alias(name) for name in ("_rows", "_parents")]
    if not match_rule:
        return combined_df.groupBy(*keys).agg(*sum_exprs)

    has_value = F.col("_value").isNotNull().cast("long")
    parent_count = F.col("_parents")
    actual_count = F.col("_rows") * has_value
    expected_count = parent_count * has_value
    expected_value = F.when(parent_count > 0, F.col("_value"))
    value_counts_df = combined_df.groupBy(*keys, "_value").agg(*sum_exprs)
    return value_counts_df.groupBy(*keys).agg(
        *sum_exprs,
        (
            F.sum(actual_count) * F.sum(expected_count)
            - F.sum(actual_count * expected_count)
        ).alias("_disagreeing_pairs"),
        F.min(expected_value).alias("_least_expected"),
        F.max(expected_value).alias("_greatest_expected"),
    )
