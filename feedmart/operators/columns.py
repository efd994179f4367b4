"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add the columns in order, evaluating each once per row.

    Spark inlines a projected expression into every downstream filter that references it, so a parser
    would run once per reference. Wrapping the expression in a generator prevents this.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, F.explode_outer(F.array(expr)))
    return df
