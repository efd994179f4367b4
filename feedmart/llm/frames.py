"""DataFrame and column helpers shared by the corpus operators. None of them runs Python on the executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.operators.copies import get_shuffle_partitions
from feedmart.operators.joins import broadcast_if_small
from feedmart.operators.per_key import top_n_per_key
from feedmart.scratch import materialize, new_scratch_path

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# A key is hot if its rows exceed one salt bucket. Any key outside the top MAX_HOT_KEYS has under 0.1% of the rows.
ROWS_PER_SALT_BUCKET = 1_000
MAX_HOT_KEYS = 1_000

# Fewer narrow rows than this do not justify the overhead of a separate task.
ROWS_PER_TASK = 20_000

# A few megabytes. An operator can run a dozen lookups, whose broadcasts may all be in memory at once.
LOOKUP_BROADCAST_ROWS = 100_000


def column(name: str) -> Column:
    """Return the named column, quoting the name so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column(name)), F.lit(""))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def positions(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count - 1``, empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def row_key(key: str, *content_cols: str) -> Column:
    """Build a row key that is stable across scans: the id plus a content hash, since ids may not be unique."""
    hash_inputs = [
        expr for name in content_cols for expr in (column(name), column(name).isNull())
    ]
    return F.struct(column(key).alias("id"), F.xxhash64(*hash_inputs).alias("version"))


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    name = "_spare"
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns."""
    temp_col = unused_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_on_row_key(
    docs_df: DataFrame, key_expr: Column, results_df: DataFrame
) -> DataFrame:
    """Left join ``results_df``, which must be unique on ``row``. Unmatched rows get nulls in the added columns."""
    temp_col = unused_column_name(docs_df)
    keyed_df = docs_df.withColumn(temp_col, key_expr).drop(
        *(name for name in results_df.columns if name != "row")
    )
    return keyed_df.join(
        results_df.withColumnRenamed("row", temp_col), temp_col, "left"
    ).drop(temp_col)


def apply_dedup_decisions(
    docs_df: DataFrame, key_expr: Column, decisions_df: DataFrame
) -> DataFrame:
    """Apply ``(row, copies, wins)`` decisions: keep one copy if ``wins``, else none. Unmatched rows pass through."""
    temp_col = unused_column_name(docs_df)
    keyed_df = docs_df.withColumn(temp_col, key_expr)
    changes_df = decisions_df.filter(~F.col("wins") | (F.col("copies") > 1))
    changes_df = materialize(changes_df.select(F.col("row").alias(temp_col), "wins"))
    deduped_df = keyed_df.join(
        broadcast_if_small(changes_df.select(temp_col)), temp_col, "left_anti"
    )
    duplicate_keys_df = changes_df.filter("wins").select(temp_col)
    if not duplicate_keys_df.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df), temp_col, "left_semi"
        )
        deduped_df = deduped_df.union(
            top_n_per_key(
                duplicates_df,
                [temp_col],
                [F.to_json(F.struct(*map(column, docs_df.columns)))],
                1,
            )
        )
    return deduped_df.drop(temp_col)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size limits, except those already set on the session.

    Several copies of a batch are held off-heap, so Spark's 64 MB default can run an executor out of memory.
    """
    limits = {"maxBytesPerBatch": "4m", "maxRecordsPerBatch": "2000"}
    settings = {
        f"spark.sql.execution.arrow.{name}": value for name, value in limits.items()
    }
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new path, by default in the shared folder, and read it back.

    Unlike a checkpoint, the result is compressed and supports column pruning.
    """
    path = path or new_scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_col: str,
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a materialized lookup table with one row per key, salting hot keys to mitigate skew.

    ``count_col`` holds each key's row count in ``df``. Salts hash ``salt_col``, so task retries are deterministic.
    """
    required_buckets = F.least(
        F.ceil(F.col(count_col) / ROWS_PER_SALT_BUCKET),
        F.lit(8 * get_shuffle_partitions(df)),
    )
    top_keys_df = (
        lookup_df.filter(required_buckets > 1)
        .orderBy(F.desc(count_col))
        .limit(MAX_HOT_KEYS)
        .select(key, required_buckets.alias("_lanes"))
    )
    hot_keys_df = F.broadcast(materialize(top_keys_df))
    if hot_keys_df.isEmpty():
        return df.join(lookup_df, key, how)
    n_buckets = F.coalesce("_lanes", F.lit(1))
    salted_df = df.join(hot_keys_df, key, "left").withColumn(
        "_lane", F.pmod(F.xxhash64(salt_col), n_buckets)
    )
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted_df.drop("_lanes")
        .join(replicated_df.drop("_lanes"), [key, "_lane"], how)
        .drop("_lane")
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str, salt_col: str
) -> DataFrame:
    """Materialize and count a fixed-width lookup table, then broadcast join it if small or use ``salted_join``.

    The lookup table is never broadcast if the session has disabled automatic broadcast joins.
    """
    lookup_df, row_count = _materialize_and_count(lookup_df)
    broadcast_enabled = not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and row_count <= LOOKUP_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), key)
    return salted_join(df, lookup_df, key, count_col, salt_col)


def compacted(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame and coalesce its partitions according to its row count."""
    return _materialize_and_count(df)[0]


def _materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    materialized_df = materialize(df)
    row_count = materialized_df.coalesce(
        df.sparkSession.sparkContext.defaultParallelism
    ).count()
    return materialized_df.coalesce(row_count // ROWS_PER_TASK + 2), row_count
