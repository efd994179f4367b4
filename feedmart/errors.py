"""Exception and result types for reporting data-related job failures."""

from abc import ABC, abstractmethod


class JobFailure(Exception):
    """Raised when a run fails because of its data rather than a bug in the job."""


class JobResult(ABC):
    """A job result that may represent a failure. The caller decides whether and when to raise."""

    @property
    @abstractmethod
    def failure(self) -> str | None:
        """The failure reason, or None if the run succeeded."""

    def raise_for_failure(self) -> None:
        if self.failure:
            raise JobFailure(self.failure)
