"""Contract tests for all operators and stages: empty input and pass-through of extra columns with any name."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedmart.llm import (
    bpe,
    exact_dedup,
    language_id,
    near_dedup,
    pii,
    quality_classifier,
    quality_rules,
)
from feedmart.llm.context_tree import ContextTreeModel
from feedmart.llm.language_model import UnigramModel, score_texts
from feedmart.llm.merge_replay import Vocabulary
from tests.llm.support import (
    CLASHING_NAMES,
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_dicts,
    make_docs_df,
    sort_rows,
    with_clashing_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

SHORT_EDGE_CASE_ROWS = EDGE_CASE_ROWS[:-1]


def classified(docs):
    labels_df = docs.select(
        "doc_id", (F.col("doc_id") % 2).alias("quality"), F.lit("extra").alias("target")
    )
    return quality_classifier.classify(
        docs, quality_classifier.fit_classifier(docs, labels_df)
    )


# Operators that add columns, each paired with its output columns that appear in CLASHING_NAMES.
OPERATORS = {
    "scores": (
        lambda docs: score_texts(
            docs, {"score": ContextTreeModel(docs), "base": UnigramModel(docs)}
        ),
        "score",
    ),
    "near duplicates": (near_dedup.mark_near_duplicates, "kept component_id"),
    "bpe": (
        lambda docs: bpe.encode(
            docs, Vocabulary([bytes([byte]) for byte in range(256)])
        ),
        "token_ids",
    ),
    "languages": (
        lambda docs: language_id.identify_language(
            docs, language_id.fit_profiles(docs)
        ),
        "lang_pred score",
    ),
    "personal data": (pii.find_personal_data, "pii_spans"),
    "exact duplicates": (exact_dedup.mark_exact_duplicates, "kept keep_id"),
    "classifier": (classified, "score predicted"),
    "rules": (quality_rules.assess, "kept n_words"),
}


@pytest.mark.parametrize("rows", [[], SHORT_EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_its_output_columns(
    spark, name, rows
):
    operator, overwritten_columns = OPERATORS[name]
    result_df = operator(with_clashing_columns(make_docs_df(spark, rows)))
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert set(result_df.columns) >= {*DOCUMENT_SCHEMA.names, *CLASHING_NAMES}
    actual_rows = collect_dicts(result_df)
    assert sort_rows(
        {column: row[column] for column in DOCUMENT_SCHEMA.names} for row in actual_rows
    ) == sort_rows(rows)
    for row in actual_rows:
        assert {column for column in CLASHING_NAMES if row[column] != "extra"} == set(
            overwritten_columns.split()
        )


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 1005, 1006, 1007, 1007, 1008, 1008]),
        ("exact_dedup", [None, 1002, 1003, 1004, 1005, 1006, 1007, 1008, 1008]),
        (
            "near_dedup",
            [None, None, 1001, 1002, 1003, 1004, 1005, 1006, 1007, 1008, 1008],
        ),
        ("pii", [row["doc_id"] for row in SHORT_EDGE_CASE_ROWS]),
        ("packing", [row["doc_id"] for row in SHORT_EDGE_CASE_ROWS]),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_extra_columns(spark, name, ids):
    docs = with_clashing_columns(make_docs_df(spark, SHORT_EDGE_CASE_ROWS))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    actual_rows = collect_dicts(result_df)
    assert sort_rows(row["doc_id"] for row in actual_rows) == sort_rows(ids)
    if name != "packing":
        assert result_df.dtypes == docs.dtypes
        assert {row[column] for row in actual_rows for column in CLASHING_NAMES} == {
            "extra"
        }
