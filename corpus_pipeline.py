"""Prepare raw documents for training: quality filtering, exact and near deduplication, PII redaction and packing.

Each stage is materialised as Parquet and read by the next, so an executor loss or interrupted run recomputes at
most one stage. All stages except the last preserve their input columns, including any extra ones. Rows with null
or duplicate ids are processed normally, and empty input produces empty output.

    spark-submit corpus_pipeline.py --dataset /lake/corpus --output /lake/prepared
"""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.errors import JobFailure
from feedmart.llm import exact_dedup, near_dedup, pii, quality_rules
from feedmart.llm.queries import packing_manifest, read_table
from feedmart.scratch import new_scratch_path
from feedmart.session import build_session
from feedmart.sources import files


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop texts that are null, short, repetitive or lose too much content."""
    return _refresh_n_chars(quality_rules.clean(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Clustering uses a Jaccard threshold of 0.8 on five-word shingles. Texts with no words are retained.
    """
    return near_dedup.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by marks such as ``[EMAIL]``. Every row stays, and a null text stays null."""
    return _refresh_n_chars(pii.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence. A null text yields only an end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Stage tables are left for the caller to inspect and clean up.

    Each table is written atomically to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
    Rerunning with the same ``output`` resumes from the first incomplete stage.
    """
    output = output or new_scratch_path(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir)
    _validate_and_register_output(spark, output, sf_dir)
    for name, stage in STAGES:
        table_path = files.join(output, name)
        if not files.exists(spark, table_path):
            with files.draft_for(spark, table_path) as temp_path:
                stage(spark, docs, sf_dir).write.parquet(temp_path)
                files.rename(spark, temp_path, table_path)
        docs = spark.read.parquet(table_path)
    return docs


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Start or resume a run and print each stage's output row count as JSON."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--dataset", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder that gets one table for each stage"
    )
    options = parser.parse_args(arguments)
    spark = spark or build_session("feedmart corpus pipeline")
    run(spark, options.dataset, options.output)
    print(
        json.dumps(
            {
                name: spark.read.parquet(files.join(options.output, name)).count()
                for name, _ in STAGES
            }
        )
    )


def _validate_and_register_output(
    spark: SparkSession, output: str, sf_dir: str
) -> None:
    """Record the source dataset for a new output. Fail on a dataset mismatch or a gap in the completed stages."""
    marker_path = files.join(output, "_dataset")
    dataset_path = files.qualify_path(spark, sf_dir)
    stage_completed = [
        files.exists(spark, files.join(output, name)) for name, _ in STAGES
    ]
    if not any(stage_completed) and not files.exists(spark, marker_path):
        files.write_text(spark, marker_path, dataset_path)
    if (
        not files.exists(spark, marker_path)
        or files.read_text(spark, marker_path) != dataset_path
    ):
        raise JobFailure(f"{output} does not belong to a run on {dataset_path}")
    if stage_completed != sorted(stage_completed, reverse=True):
        raise JobFailure(
            f"{output} holds the table of a stage without those of all stages before it"
        )


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column from ``text``, if the column exists."""
    column_types = dict(docs.dtypes)
    return (
        docs.withColumn("n_chars", F.length("text").cast(column_types["n_chars"]))
        if "n_chars" in column_types
        else docs
    )


if __name__ == "__main__":
    main()
