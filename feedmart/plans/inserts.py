"""Insert raw rows from outside the feed: manually prepared rows or imported load files."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.ingest.typed_rows import (
    TYPED_COLUMNS,
    summarise_batch_validation,
    with_cast_errors,
    cast_columns,
)
from feedmart.operators.joins import anti_join, union_all
from feedmart.schemas import LONG, columns_of, schema_of
from feedmart.scratch import materialize
from feedmart.sources.json_lines import read_json_lines
from feedmart.sources.tables import AppendTable, Load, replace_table


@dataclass(frozen=True)
class InsertResult:
    """The appended load and the validation result for each input row or batch."""

    load: Load
    verdicts: DataFrame


def insert_rows(
    untyped: DataFrame, raw: AppendTable, rejects_path: str
) -> InsertResult:
    """Append rows that can be cast to the raw schema; store rejected rows unchanged, with their errors.

    The load's files include ``row_id`` with the raw columns, so validation results are read from the stored data.
    """
    validated = with_cast_errors(untyped)
    is_valid = F.col("bad_columns").isNull()
    rejects = replace_table(validated.filter(~is_valid), rejects_path)
    raw_with_row_id = replace(
        raw, schema=schema_of(**columns_of(raw.schema), row_id=LONG)
    )
    load = raw_with_row_id.append(cast_columns(validated).filter(is_valid))
    stored = union_all([load.read(), rejects.select("row_id", "bad_columns")])
    row_results = stored.select(
        "row_id", is_valid.alias("inserted"), "bad_columns", *TYPED_COLUMNS
    )
    return InsertResult(replace(load, table=raw), row_results)


def insert_batches(untyped: DataFrame, raw: AppendTable) -> InsertResult:
    """Append all batches that have no invalid rows as a single load."""
    validated = with_cast_errors(untyped)
    batch_results = materialize(summarise_batch_validation(validated))
    rejected_batch_ids = batch_results.filter(F.col("bad_rows") > 0).select("batch_id")
    return InsertResult(
        raw.append(cast_columns(anti_join(validated, rejected_batch_ids))),
        batch_results,
    )


def import_json_lines(folder: str, raw: AppendTable) -> Load:
    """Append rows from a folder of JSON Lines files. Any malformed line fails the whole load."""
    return raw.append(read_json_lines(raw.spark, folder, raw.schema))
