"""Tests for PII detection against reference regexes, and for redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from feedmart.llm import pii, queries
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_dicts,
    make_doc,
    make_docs_df,
    sort_rows,
    make_docs,
    write_corpus,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

CARD = "4111111111111111"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(match):
    weighted_digits = [
        digit * (index % 2 + 1)
        for index, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        16 <= len(weighted_digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )


BASE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_base_spans(text):
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in BASE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes_and_are_retained(spark, corpus, tmp_path):
    rng = random.Random(2)
    fragments = [
        *"@.. -+_a1(\n",
        "255",
        "256",
        "007",
        CARD,
        "b@c.d",
        "1.2.3",
        "+49 30",
        " version ",
        "\N{GRINNING FACE}",
    ]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1_500)
    ]
    repetitive_texts = [
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "x 10.0.0.1 " * 5_000,
        "0" * 30 + ".0.0.0 1.1.1." + "9" * 30,
    ]
    rows = (
        corpus
        + EDGE_CASE_ROWS
        + [
            make_doc(2_000 + index, text)
            for index, text in enumerate(fuzz_texts + repetitive_texts)
        ]
    )
    result_df = queries.personal_data(spark, write_corpus(tmp_path, rows))

    spans_by_digest, expected = {}, []
    for row in rows:
        spans = expected_base_spans(row["text"])
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        spans_by_digest[digest] = spans
        expected.append(
            (
                row["doc_id"],
                *(
                    sum(span.startswith(pii_type) for span in spans)
                    for pii_type in BASE_PII_PATTERNS
                ),
                digest,
            )
        )
    actual_rows = collect_dicts(result_df)
    assert sort_rows(tuple(row.values())[:-1] for row in actual_rows) == sort_rows(
        expected
    )
    assert all(
        set(spans_by_digest[row["base_sha256"]]) <= set(row["spans"].split(","))
        for row in actual_rows
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_redaction_uses_checksums_and_context(spark):
    cases = {
        None: None,
        "": "",
        "\ufeff\N{GRINNING FACE} ann@mail.example\ufeff, 10.0.0.1!": "\ufeff\N{GRINNING FACE} [EMAIL]\ufeff, [IP]!",
        f"{CARD} but 4111111111111112": "[CARD] but 4111111111111112",
        "DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432.": "[IBAN] or [IBAN].",
        "DE88 3704 0044 0532 0130 00": "DE88 3704 0044 0532 0130 00",
        "Amex: 378282246310005": "Amex: [CARD]",
        "lot 378282246310005": "lot 378282246310005",
        "SSN 078-05-1120, not 000-05-1120": "SSN [SSN], not 000-05-1120",
        "call 202-555-0143": "call [PHONE]",
        "call about order 202-555-0143": "call about order 202-555-0143",
        f"+1 (202) 555-0143 {CARD}": "[PHONE] [CARD]",
        f"to {CARD}@10.0.0.1 now": "to [CARD] now",
        "x 10.0.0.1 " * 5_000: "x [IP] " * 5_000,
        "a" * 300_000 + " @": "a" * 300_000 + " @",
    }
    redacted_rows = sorted(
        collect_dicts(pii.redact(make_docs_df(spark, make_docs(cases)))),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in redacted_rows] == list(cases.values())


def test_context_words_adjust_confidence_score(spark):
    texts = [
        "10.0.0.1",
        "Server 10.0.0.1",
        "10.0.0.1 is the version",
        "server" + " " * 40 + "10.0.0.1",
    ]
    actual_rows = sorted(
        collect_dicts(pii.find_personal_data(make_docs_df(spark, make_docs(texts)))),
        key=lambda row: row["doc_id"],
    )
    assert [span["score"] for row in actual_rows for span in row["pii_spans"]] == [
        0.7,
        1.0,
        0.5,
        0.7,
    ]
