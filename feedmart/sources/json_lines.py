"""Lossless reading and writing of typed rows as newline-delimited JSON load files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedmart.functions.strict_json import parse_object
from feedmart.operators.columns import with_columns_evaluated_once


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row to a new directory, with explicit nulls and UTC timestamps."""
    timestamp_options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    df.write.options(**timestamp_options, ignoreNullFields=False).json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON Lines files. The job fails if a non-empty line is not exactly one object matching the schema.

    Spark's JSON source silently drops anything after the first object on a line, even in FAILFAST mode.
    """
    line = F.col("value")
    parse_error = F.raise_error(
        F.concat(F.lit("unreadable line in "), "_metadata.file_path", F.lit(": "), line)
    )
    lines_df = spark.read.text(path).filter(line != "")
    return with_columns_evaluated_once(
        lines_df, row=F.coalesce(parse_object(line, schema), parse_error)
    ).select(*(f"row.{name}" for name in schema.names))
