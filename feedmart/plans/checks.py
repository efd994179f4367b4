"""Run data quality checks, write their report, and quarantine failing rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.concurrency import run_concurrently
from feedmart.errors import JobResult
from feedmart.quality.audits import union_with_table_name
from feedmart.quality.rules import RowRule, Rule, count_failures, flag_failures
from feedmart.quality.suites import DIM_SUITE, FACT_SUITE, RAW_SUITE, RELATIONSHIP_SUITE
from feedmart.schemas import BOOLEAN, LONG, STRING, schema_of
from feedmart.scratch import create_local_df
from feedmart.sources import files
from feedmart.sources.tables import replace_table

CHECK_REPORT_SCHEMA = schema_of(
    suite=STRING,
    check_name=STRING,
    failed_records=LONG,
    checked_rows=LONG,
    passed=BOOLEAN,
    gate_passed=BOOLEAN,
)

# One (suite name, target table, rules) entry per suite.
_MODEL_SUITES = (
    ("dim", "dim", DIM_SUITE),
    ("fact", "fact", FACT_SUITE),
    ("relationship", "fact", RELATIONSHIP_SUITE),
)

# Counts the checked rows in the same scan that evaluates the row rules.
_ROW_COUNT_RULE = RowRule("every_row", "true")


@dataclass(frozen=True)
class CheckReport(JobResult):
    """The stored report and the number of failed records for each failed check."""

    rows: DataFrame
    failures: dict[str, int]

    @property
    def failure(self) -> str | None:
        details = ", ".join(
            f"{name} ({count})" for name, count in self.failures.items()
        )
        return f"failed checks: {details}" if details else None


@dataclass(frozen=True)
class QuarantineResult:
    """A table's stored passing rows, and its quarantined rows with their ``failed_checks``."""

    passing: DataFrame
    quarantined: DataFrame


def check_model(dim: DataFrame, fact: DataFrame, report_path: str) -> CheckReport:
    """Run all twelve checks in one query and write the report. Every check runs even if others fail."""
    counts_df = union_with_table_name(
        {
            "dim": count_failures(dim, (*DIM_SUITE, _ROW_COUNT_RULE)),
            "fact": count_failures(
                fact, (*FACT_SUITE, *RELATIONSHIP_SUITE, _ROW_COUNT_RULE), parent=dim
            ),
        }
    )
    counts = {(table, name): failed for table, name, failed in counts_df.collect()}
    checks = [
        (
            suite,
            rule.name,
            counts[table, rule.name],
            counts[table, _ROW_COUNT_RULE.name],
        )
        for suite, table, rules in _MODEL_SUITES
        for rule in rules
    ]
    failures = {
        f"{suite}.{name}": failed for suite, name, failed, _ in checks if failed
    }
    report = [
        (suite, name, failed, total, not failed, not failures)
        for suite, name, failed, total in checks
    ]
    return CheckReport(
        replace_table(
            create_local_df(dim.sparkSession, report, CHECK_REPORT_SCHEMA), report_path
        ),
        failures,
    )


def check_raw(raw: DataFrame, report_path: str) -> CheckReport:
    """Run the raw table's checks and write the report, to catch a bad load before a rebuild."""
    counts = sorted(count_failures(raw, RAW_SUITE).collect())
    report = replace_table(
        create_local_df(raw.sparkSession, counts, schemas.CHECK_COUNTS), report_path
    )
    return CheckReport(report, {name: failed for name, failed in counts if failed})


def quarantine_model(
    dim: DataFrame, fact: DataFrame, folder: str
) -> tuple[QuarantineResult, QuarantineResult]:
    """Split the dimension and fact rows into separate passing and quarantine tables."""

    def quarantine_table(
        name: str, df: DataFrame, rules: Sequence[Rule]
    ) -> QuarantineResult:
        flagged = flag_failures(df, rules, parent=dim)
        passes_checks = F.col("failed_checks").isNull()
        return QuarantineResult(
            replace_table(
                flagged.filter(passes_checks).drop("failed_checks"),
                files.join(folder, "passing", name),
            ),
            replace_table(
                flagged.filter(~passes_checks), files.join(folder, "quarantine", name)
            ),
        )

    dim_result, fact_result = run_concurrently(
        dim.sparkSession,
        lambda: quarantine_table("dim", dim, DIM_SUITE),
        lambda: quarantine_table("fact", fact, (*FACT_SUITE, *RELATIONSHIP_SUITE)),
    )
    return dim_result, fact_result
