"""Cast manually prepared rows to the raw schema. Invalid values are reported, never coerced."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.functions.text import full_match_or_null, concat_matching_names

# The accepted format for each type. A cast alone would also accept "1.5", " 7" or "2025-06".
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    schemas.LONG: "-?[0-9]+",
    schemas.DATE: _DATE_PATTERN,
    schemas.TIMESTAMP: _DATE_PATTERN
    + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})",
}

TYPED_COLUMNS = tuple(
    field.name for field in schemas.RAW if field.dataType in _TYPE_PATTERNS
)


def with_cast_errors(untyped: DataFrame) -> DataFrame:
    """Add ``bad_columns``, the names of the columns that fail strict casting, or null if none do."""
    cast_errors = {
        name: F.col(name).isNotNull() & _try_cast_column(name).isNull()
        for name in TYPED_COLUMNS
    }
    return untyped.withColumn("bad_columns", concat_matching_names(cast_errors))


def cast_columns(validated: DataFrame) -> DataFrame:
    """Cast the output of ``with_cast_errors`` to the raw types. All typed columns are null for invalid rows."""
    is_valid = F.col("bad_columns").isNull()
    return validated.withColumns(
        {name: F.when(is_valid, _try_cast_column(name)) for name in TYPED_COLUMNS}
    )


def summarise_batch_validation(validated: DataFrame) -> DataFrame:
    """Count total, invalid and loadable rows per ``batch_id``. Any invalid row rejects the whole batch."""
    bad_row_id = F.when(F.col("bad_columns").isNotNull(), F.col("row_id"))
    counts = validated.groupBy("batch_id").agg(
        F.count("*").alias("rows_offered"),
        F.count(bad_row_id).alias("bad_rows"),
        F.min(bad_row_id).alias("first_bad_row_id"),
    )
    rows_loaded = F.when(F.col("bad_rows") == 0, F.col("rows_offered")).otherwise(0)
    return counts.withColumn("rows_loaded", rows_loaded)


def _try_cast_column(name: str) -> Column:
    data_type = schemas.RAW[name].dataType
    return full_match_or_null(F.col(name), _TYPE_PATTERNS[data_type]).try_cast(
        data_type
    )
