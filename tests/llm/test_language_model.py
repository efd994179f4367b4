"""Test the language models against reference implementations of their definitions."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from feedmart.llm import queries
from feedmart.llm.context_tree import ContextTreeModel
from feedmart.llm.language_model import BLOCK_BYTES, UnigramModel, score_texts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_dicts,
    make_docs_df,
    held_out,
    sort_rows,
    ascii_lower,
    make_docs,
    split_words,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

TRAINING_TEXTS = [
    "Abracadabra abra",
    "abracadabra",
    None,
    "ça va, Barbara?",
    "abracadabra",
]
TEXTS_TO_SCORE = ["ABRA", "", None, "zebra ça \N{GRINNING FACE}", "barbara cadabra"]


def get_bit_contexts(text, depth):
    """Yield ``(bit prefix, preceding bytes, bit)`` for each bit of each byte, with the most recent context byte first."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from (
            (bits[:bit_index], data[i - depth : i][::-1], bits[bit_index])
            for bit_index in range(8)
        )


def weighted_probability(events):
    """Recursively compute the context tree weighting (CTW) probability of ``(context, bit)`` events."""
    kt_estimate = Fraction(1)
    bit_counts = Counter()
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else kt_estimate
    )


def expected_tree_score(text, depth):
    trees = defaultdict(list)
    for training_text in TRAINING_TEXTS:
        for prefix, context, bit in get_bit_contexts(training_text, depth):
            trees[prefix].append((context, bit))
    return sum(
        math.log10(
            weighted_probability([*trees[prefix], (context, bit)])
            / weighted_probability(trees[prefix])
        )
        for prefix, context, bit in get_bit_contexts(text, depth)
    )


@pytest.mark.parametrize(("depth", "frequent_items"), [(2, 0), (4, 12), (6, 1_000)])
def test_context_tree_matches_reference_regardless_of_broadcast_items(
    spark, depth, frequent_items
):
    model = ContextTreeModel(make_docs_df(spark, make_docs(TRAINING_TEXTS)), depth)
    for row in collect_dicts(
        score_texts(
            make_docs_df(spark, make_docs(TEXTS_TO_SCORE)),
            {"tree": model},
            frequent_items,
        )
    ):
        assert row["tree"]["n_items"] == len(ascii_lower(row["text"]).encode()) + 1
        assert row["tree"]["log10_p"] == pytest.approx(
            expected_tree_score(row["text"], depth), rel=1e-9
        )


def test_unigram_matches_reference_and_context_tree_compresses_held_out_text(
    spark, corpus, tmp_path
):
    rows = corpus + EDGE_CASE_ROWS
    doc_tokens = [[*split_words(ascii_lower(row["text"])), None] for row in rows]
    counts = Counter(
        token
        for row, tokens in zip(rows, doc_tokens)
        if not held_out(row["doc_id"], 10)
        for token in tokens
    )
    total = counts.total()
    expected = sort_rows(
        (
            (
                row["doc_id"],
                held_out(row["doc_id"], 10),
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
        )
        for row, tokens in zip(rows, doc_tokens, strict=True)
    )
    scored_rows = collect_dicts(
        queries.language_model_scores(spark, write_corpus(tmp_path, rows))
    )
    actual = sort_rows(
        (tuple(row.values())[:5], row["base_score"]) for row in scored_rows
    )
    assert [stats for stats, _ in actual] == [stats for stats, _ in expected]
    assert [score for _, score in actual] == pytest.approx(
        [score for _, score in expected], rel=1e-9
    )
    assert (
        mean(
            row["bits_per_byte"]
            for row in scored_rows
            if row["held_out"] and row["doc_id"] in range(1_000)
        )
        < 2.6
    )


def test_untrained_models_are_uniform_and_large_text_is_chunked(spark):
    empty_df = make_docs_df(spark, [])
    models = {"tree": ContextTreeModel(empty_df), "words": UnigramModel(empty_df)}
    (row,) = collect_dicts(
        score_texts(make_docs_df(spark, make_docs(["ab c"])), models)
    )
    assert row["tree"] == {
        "n_items": 5,
        "n_known": 0,
        "log10_p": pytest.approx(40 * math.log10(0.5)),
    }
    assert row["words"] == {"n_items": 3, "n_known": 0, "log10_p": 0.0}

    ngram_chunks, counts = zip(
        *models["tree"].split(pa.array(["abc" * BLOCK_BYTES])), strict=True
    )
    assert len(ngram_chunks) > 1 and [len(chunk) for chunk in ngram_chunks] == [
        count.item() for count in counts
    ]
    assert (np.concatenate(ngram_chunks) >> 32).astype(
        np.uint8
    ).tobytes() == b"abc" * BLOCK_BYTES + b"\xff"
