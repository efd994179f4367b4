"""Named queries over a dataset folder, each a function taking ``(spark, folder)``.

Queries never modify the dataset. Jobs that write output run in a new folder under
``spark.checkpoint.dir``, against a raw table seeded with the dataset's rows.

A query ``name`` is paired with ``NAME_SQL``, an independent reference implementation in
DuckDB SQL over views of the dataset's tables. The tests compare the two results.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "feed",
    "loads",
    "runs",
    "model",
    "history",
    "quality",
    "reports",
    "estimates",
    "streams",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
