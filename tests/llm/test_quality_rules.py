"""Tests for quality statistics against a Python reference, and for boilerplate removal on synthetic hosts."""

import random
import re
from collections import Counter

import pytest

from feedmart.llm import quality_rules, queries
from feedmart.llm.quality_rules import QualityThresholds
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_dicts,
    make_doc,
    make_docs_df,
    make_docs,
    random_text,
    split_words,
    write_corpus,
)
from tests.support.rows import row_multiset

pytestmark = pytest.mark.usefixtures("side_by_side")

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
FOOTER = "Page 1 of this site is brought to you by all our kind sponsors"


def expected_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_reference_without_python_udfs(spark, corpus, tmp_path):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(
            rng.choices(["a ", "b ", "A\n", "#", "\r\n", " "], k=rng.randint(0, 60))
        )
        for _ in range(300)
    ]
    rows = (
        corpus
        + EDGE_CASE_ROWS
        + [make_doc(2_000 + index, text) for index, text in enumerate(fuzz_texts)]
    )
    result_df = queries.quality_verdicts(spark, write_corpus(tmp_path, rows))
    actual_rows = collect_dicts(result_df)
    assert Counter(
        tuple(row[name] for name in BASE_COLUMNS) for row in actual_rows
    ) == Counter((row["doc_id"], *expected_statistics(row["text"])) for row in rows)
    assert all(
        row["kept"] == (not row["base_failed"] and not row["depleted"])
        for row in actual_rows
    )
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_boilerplate_removal_is_scoped_per_host(session_as_if_large):
    footer_variants = [
        FOOTER,
        FOOTER.upper(),
        FOOTER.replace("1", "234"),
        f" {FOOTER.replace(' ', '  ')}\r",
    ]
    rows = [
        make_doc(
            n, f"{random_text(n, 12)}\n{line}\n\n{random_text(-n - 1, 3)}", source=None
        )
        for n, line in enumerate(footer_variants)
    ]
    rows += [
        make_doc(n, f"{random_text(n, 12)}\n{FOOTER}", source="other")
        for n in (4, 5, 6)
    ]
    rows += [make_doc(7, f"{FOOTER}\nthree own words", source=None), rows[0]]
    expected = [
        (n, f"{random_text(n, 12)}\n\n{random_text(-n - 1, 3)}")
        for n in (0, 0, 1, 2, 3)
    ]
    expected += [(row["doc_id"], row["text"]) for row in rows[4:7]]
    assert row_multiset(
        quality_rules.clean(make_docs_df(session_as_if_large, rows)), "doc_id", "text"
    ) == Counter(expected)


def test_document_is_depleted_when_remaining_word_ratio_is_below_threshold(spark):
    banner = random_text("banner", 60, words_per_line=60)
    rows = make_docs(
        f"{banner}\n{random_text(word_count, word_count)}"
        for word_count in (9, 14, 15, 40)
    )
    assessed_df = quality_rules.assess(make_docs_df(spark, rows))
    expected = [
        (9, 1, True, False),
        (14, 1, True, False),
        (15, 1, False, True),
        (40, 1, False, True),
    ]
    assert row_multiset(
        assessed_df, "n_words_left", "n_removed_lines", "depleted", "kept"
    ) == Counter(expected)


def test_duplicate_docs_are_not_boilerplate_and_line_share_applies_only_to_short_lines(
    spark,
):
    clean_texts = [random_text("copied", 30)] * 50 + [
        random_text(n, 12) + "\nof it." * (n < 5) for n in range(19)
    ]
    rows = make_docs(
        text + f"\n{FOOTER}" * text.endswith("of it.") for text in clean_texts
    )
    cleaned_df = quality_rules.clean(
        make_docs_df(spark, rows), QualityThresholds(line_share=0.25)
    )
    assert row_multiset(cleaned_df, "text") == Counter((text,) for text in clean_texts)


def test_removes_long_boilerplate_lines_regardless_of_host_size(session_as_if_large):
    # The licence and the other repeated lines are synthetic.
    licence = "Released under the Example Public Licence, version 2."
    passage = random_text("passage", 50, words_per_line=50)
    boilerplate_lines = (
        [licence] * 36
        + [passage] * 36
        + ["All rights reserved."] * 4
        + ["Read more"] * 200
    )
    retained_lines = [FOOTER] * 3 + ["and."] * 36 + ["of it."] * 36
    clean_texts = [random_text(n, 24) for n in range(10_000)] + [
        f"{random_text(f'stays {n}', 12)}\n{line}"
        for n, line in enumerate(retained_lines)
    ]
    texts = (
        [f"{text}\n{line}" for text, line in zip(clean_texts, boilerplate_lines)]
        + clean_texts[len(boilerplate_lines) :]
        + [f"{licence}\n{passage}"]
    )
    assessed_df = quality_rules.assess(
        make_docs_df(session_as_if_large, make_docs(texts))
    )
    expected = [
        (n, text, int(n < len(boilerplate_lines)), False, True)
        for n, text in enumerate(clean_texts)
    ]
    expected.append((len(clean_texts), "", 2, True, False))
    assert row_multiset(
        assessed_df, "doc_id", "clean_text", "n_removed_lines", "depleted", "kept"
    ) == Counter(expected)
