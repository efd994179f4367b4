"""Audit reports and data profiles for investigating quality check failures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.functions.text import concat_matching_names, trim_text
from feedmart.ingest.documents import with_document
from feedmart.model.star import KEY, drop_null_ids, expected_title_cost
from feedmart.operators.copies import repeat_rows
from feedmart.operators.hot_keys import skew_join
from feedmart.operators.joins import semi_join, union_all
from feedmart.operators.per_key import count_by_key
from feedmart.scratch import materialize


def union_with_table_name(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all tables, adding ``table_name`` as the first column."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one ``(table_name, total_rows)`` row per table."""
    return union_with_table_name(
        {name: df.agg(F.count("*").alias("total_rows")) for name, df in tables.items()}
    )


def range_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the minimum and maximum of each column."""
    agg_funcs = {"min": F.min, "max": F.max}
    return df.agg(
        *(
            func(name).alias(f"{prefix}_{name}")
            for name in columns
            for prefix, func in agg_funcs.items()
        )
    )


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null, blank, padded, clean and non-ASCII values of each text column in a single scan."""
    profiles = []
    for name in columns:
        text = F.col(name)
        trimmed = F.col(f"_trimmed_{name}")
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count_if(text.isNull()).alias("null_rows"),
                F.count_if(trimmed == "").alias("blank_rows"),
                F.count_if((trimmed != "") & (trimmed != text)).alias("padded_rows"),
                F.count_if((trimmed != "") & (trimmed == text)).alias("clean_rows"),
                F.count_if(F.octet_length(text) > F.length(text)).alias(
                    "non_ascii_rows"
                ),
                F.max(F.length(text)).cast("long").alias("max_length"),
            )
        )
    trimmed_df = df.withColumns(
        {f"_trimmed_{name}": trim_text(name) for name in columns}
    )
    return trimmed_df.agg(F.array(*profiles).alias("profiles")).select(
        F.inline_outer("profiles")
    )


def compute_key_coverage(dim_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Count the ids for each combination of dimension and fact row counts. Only 1:1 is valid."""
    ids_df = drop_null_ids(
        union_with_table_name({"dim": dim_df.select(KEY), "fact": fact_df.select(KEY)})
    )
    in_dim = F.col("table_name") == "dim"
    return (
        ids_df.groupBy(KEY)
        .agg(
            F.count_if(in_dim).alias("dim_rows"), F.count_if(~in_dim).alias("fact_rows")
        )
        .groupBy("dim_rows", "fact_rows")
        .agg(F.count("*").alias("ids"), F.min(KEY).alias("example_id"))
        .withColumn(
            "joined_rows", F.col("ids") * F.col("dim_rows") * F.col("fact_rows")
        )
    )


def find_cost_mismatches(dim_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return each dimension-fact row pair whose cost differs from the title's expected cost.

    Distinct mismatched costs are computed first, without titles, so matching row pairs are never produced.
    """
    comics_df = dim_df.select(
        KEY,
        "title",
        "title_letter_count",
        expected_title_cost().alias("expected_cost_eur"),
    )
    cost = F.col("cost_eur")
    expected = F.col("expected_cost_eur")
    expected_df = comics_df.select(KEY, expected).distinct()
    cost_counts_df = materialize(count_by_key(fact_df, [KEY, cost], "copies"))
    mismatches_df = materialize(
        skew_join(materialize(expected_df), cost_counts_df, KEY).filter(
            cost != expected
        )
    )
    # The second join uses a composite key. Hash it into a single join key so it can be salted.
    join_key = F.struct(KEY, expected)
    hashed_df = mismatches_df.select(
        F.xxhash64(join_key).alias("route"), join_key.alias("case"), cost, "copies"
    )
    candidates_df = semi_join(
        comics_df, mismatches_df.select(KEY).distinct()
    ).withColumn("route", F.xxhash64(join_key))
    pairs_df = repeat_rows(
        skew_join(candidates_df, hashed_df, "route").filter(join_key == F.col("case")),
        "copies",
    )
    difference = (cost - expected).alias("difference_eur")
    return pairs_df.select(
        KEY, "title", "title_letter_count", cost, expected, difference
    )


def find_payload_mismatches(raw_df: DataFrame) -> DataFrame:
    """Return the distinct raw rows whose columns cannot be reproduced from their stored JSON payload."""
    payload = F.col("raw_json")
    document = F.col("document")
    mismatch_conditions = {
        name: ~F.col(name).eqNullSafe(document[name]) for name in schemas.DOCUMENT.names
    }
    finding = F.when(payload.isNull(), "no_payload").otherwise(
        F.coalesce("reason", F.lit("differs"))
    )
    audit_columns = {
        "finding": finding,
        "differing_columns": F.when(
            document.isNotNull(), concat_matching_names(mismatch_conditions)
        ),
        "payload_id": document[KEY],
    }
    mismatches_df = with_document(raw_df, payload).filter(
        ~F.struct(*schemas.DOCUMENT.names).eqNullSafe(document)
    )
    return (
        mismatches_df.withColumns(audit_columns)
        .drop("document")
        .distinct()
        .select(KEY, "fetched_at", *audit_columns)
    )
