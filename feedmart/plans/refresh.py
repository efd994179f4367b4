"""End-to-end pipelines from feed to validated model: initial setup and scheduled refresh."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from feedmart.errors import JobResult
from feedmart.ingest.feed import LandedFeed
from feedmart.ingest.position import count_loaded_ids
from feedmart.plans.build import StoredModel
from feedmart.plans.checks import CheckReport
from feedmart.plans.loads import backfill, insert_smoke_test_row, load_pending
from feedmart.sources import files
from feedmart.sources.ledger import Ledger
from feedmart.sources.tables import AppendTable

log = logging.getLogger(__name__)

DONE = "done"
FAILED = "failed"
BLOCKED = "blocked"

# A task's row count and failure message (None on success).
_TaskOutcome = tuple[int, str | None]


def set_up(
    feed: LandedFeed,
    raw: AppendTable,
    model: StoredModel,
    rejects_path: str,
    head_url: str | None = None,
) -> CheckReport:
    """Create the raw table, insert a smoke-test row, backfill the rest, then build and check the model."""
    raw.create()
    insert_smoke_test_row(feed, raw, head_url)
    backfill(feed, raw, rejects_path)
    return model.rebuild(raw.read())


@dataclass(frozen=True)
class TaskResult:
    """The result of a task. ``row_count`` counts output rows, or failed records for the checks task."""

    task: str
    status: str = BLOCKED
    attempt: int | None = None
    row_count: int | None = None
    failure: str | None = None


@dataclass(frozen=True)
class RunReport(JobResult):
    """The status of each task in a run, in execution order."""

    tasks: list[TaskResult]

    @property
    def failure(self) -> str | None:
        return next(
            (
                f"{result.task}: {result.failure}"
                for result in self.tasks
                if result.failure
            ),
            None,
        )


@dataclass(frozen=True)
class ScheduledRun:
    """Load new comics, rebuild the model and run the quality checks.

    Each finished task is recorded under ``run_id``. Rerunning with the same ID resumes at the first
    incomplete task, so an interrupted run neither loads twice nor fails for lack of new comics.
    """

    feed: LandedFeed
    raw: AppendTable
    model: StoredModel
    run_id: str

    def run(self, last_task: str | None = None) -> RunReport:
        """Run one attempt, stopping after ``last_task`` if given. A failed task blocks downstream tasks."""
        ledger = Ledger(
            self.raw.spark,
            files.join(self.model.folder, "runs", files.escape_file_name(self._name)),
        )
        results = [TaskResult(**ledger.read(number)) for number in ledger.numbers()]
        attempt = max((result.attempt for result in results), default=0) + 1
        completed_tasks = {result.task for result in results if result.status == DONE}

        for task, run_task in self._tasks.items():
            if task not in completed_tasks:
                row_count, failure = run_task()
                results.append(
                    TaskResult(
                        task, FAILED if failure else DONE, attempt, row_count, failure
                    )
                )
                ledger.write(len(results), asdict(results[-1]))
                log.info("%s: %s", self._name, results[-1])
                if failure:
                    break
            if task == last_task:
                break
        latest_results = {result.task: result for result in results}
        return RunReport(
            [latest_results.get(task, TaskResult(task)) for task in self._tasks]
        )

    @property
    def _name(self) -> str:
        return f"run-{self.run_id}"

    @property
    def _tasks(self) -> dict[str, Callable[[], _TaskOutcome]]:
        return {
            "load_raw": self._load_raw,
            "refresh_staging": self._refresh_staging,
            "refresh_dim": self._refresh_dim,
            "refresh_fact": self._refresh_fact,
            "run_all_checks": self._run_all_checks,
        }

    def _load_raw(self) -> _TaskOutcome:
        failure = None
        # An interrupted attempt may have committed the load without recording it in the ledger.
        if not self.raw.has_load(self._name):
            summary = load_pending(self.feed, self.raw, self._name)
            if not summary.rows_loaded:
                failure = (
                    summary.failure
                    or f"the feed has no comic above {summary.latest_loaded_before_run}"
                )
        return self.raw.read().count(), failure

    def _refresh_staging(self) -> _TaskOutcome:
        raw = self.raw.read()
        self.model.refresh_staging(raw)
        return count_loaded_ids(raw).first()["loaded_ids"], None

    def _refresh_dim(self) -> _TaskOutcome:
        return self.model.refresh_dim(self.raw.read()).count(), None

    def _refresh_fact(self) -> _TaskOutcome:
        return self.model.refresh_fact().count(), None

    def _run_all_checks(self) -> _TaskOutcome:
        report = self.model.check()
        return sum(report.failures.values()), report.failure
