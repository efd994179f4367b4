"""Fault injection that crashes a job after each of its writes in turn."""

import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from feedmart.sources import files


class Crash(Exception):
    """Raised to simulate a crash of the entire application."""


class CrashInjector:
    """Crashes a job after its first write or rename to each path under the job's directory."""

    def __init__(self):
        self._reached = {}

    @contextmanager
    def watching(self):
        with (
            mock.patch.object(
                DataFrameWriter, "parquet", self._crashing(DataFrameWriter.parquet)
            ),
            mock.patch.object(files, "rename", self._crashing(files.rename)),
        ):
            yield self

    def finish(self, job, job_dir):
        """Restart the job until it completes without a simulated crash."""
        self._reached[job_dir] = set()
        while not _runs_to_completion(job):
            pass
        assert self._reached.pop(job_dir), "the job wrote nothing"

    def _crashing(self, operation):
        def wrapper(*args):
            operation(*args)
            normalized_path = Path(
                re.sub("(_draft|until|part)-[0-9a-f-]+", r"\1", args[-1])
            )
            for parent_dir in normalized_path.parents:
                if (
                    parent_dir in self._reached
                    and normalized_path not in self._reached[parent_dir]
                ):
                    self._reached[parent_dir].add(normalized_path)
                    raise Crash

        return wrapper


def _runs_to_completion(job):
    try:
        job()
    except Crash:
        return False
    except StreamingQueryException as error:
        if Crash.__name__ not in str(error):
            raise
        return False
    return True
