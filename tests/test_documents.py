"""Tests for document validation against Python's JSON parser. The malformed bodies are synthetic."""

import datetime
import json
import random
import re

import pytest
from pyspark.sql import functions as F

from feedmart import schemas
from feedmart.functions.strict_json import get_key_types
from feedmart.ingest.documents import (
    DOCUMENT_KEYS,
    NUMBER_KEYS,
    parse_responses,
    with_announced_id,
)
from tests.support.rows import document, make_df, poll, response

VALID_DOCUMENT = document(7)

CASES = {
    VALID_DOCUMENT: None,
    f" \r\n\t{VALID_DOCUMENT}\n": None,
    document(" +007 ", month=2, day=29, year=2024): None,
    document(-(2**63)): None,
    document(7, title=None, extra={"num": "x"}, items=1, broken="yes", _seal=[]): None,
    document(7, transcript="long " * 100_000): None,
    '{"num": "x", ' + VALID_DOCUMENT[1:]: None,
    VALID_DOCUMENT.replace('"num"', '"\\u006eum"').replace('"Comic 7"', "null"): None,
    document(7, title=None, extra=10**2_000): None,
    document(7, without=["link"], extra=10**2_000): "missing_key",
    document(10**2_000): "bad_number",
    None: "fetch_failed",
    "": "bad_json",
    "null": "bad_json",
    '""': "bad_json",
    f"[{VALID_DOCUMENT}]": "bad_json",
    VALID_DOCUMENT + VALID_DOCUMENT: "bad_json",
    f"{VALID_DOCUMENT},{VALID_DOCUMENT}": "bad_json",
    VALID_DOCUMENT + "]}": "bad_json",
    VALID_DOCUMENT + ',{"_seal":1}]}': "bad_json",
    '{}],"items":[{"_seal":1},' + VALID_DOCUMENT: "bad_json",
    VALID_DOCUMENT[:-1] + ",}": "bad_json",
    VALID_DOCUMENT + " // note": "bad_json",
    VALID_DOCUMENT.replace('"', "'"): "bad_json",
    VALID_DOCUMENT.replace("Comic 7", "line\nbreak"): "bad_json",
    VALID_DOCUMENT.replace('Comic 7"', "open\n"): "bad_json",
    VALID_DOCUMENT.replace(": 7", ": 07"): "bad_json",
    document(7, extra=float("nan")): "bad_json",
    "\N{ZERO WIDTH NO-BREAK SPACE}" + VALID_DOCUMENT: "bad_json",
    "{}": "missing_key",
    document("x", without=["link"]): "missing_key",
    VALID_DOCUMENT.replace('"title"', '"Title"'): "missing_key",
    document(7, without=["alt"], nested={"alt": ""}): "missing_key",
    document(None): "bad_number",
    document(7.0): "bad_number",
    document(True): "bad_number",
    document([7]): "bad_number",
    document(2**63): "bad_number",
    document("7\n"): "bad_number",
    document("\t7"): "bad_number",
    document("\N{ARABIC-INDIC DIGIT SEVEN}"): "bad_number",
    VALID_DOCUMENT.replace(": 7", ": 7e0"): "bad_number",
    VALID_DOCUMENT[:-1] + ', "num": null}': "bad_number",
    document(7, month="2", day="30"): "bad_date",
    document(7, year=0): "bad_date",
    document(7, year=10_000): "bad_date",
    document(7, month=2**32 + 1): "bad_date",
}


def parse_strict_json_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def as_integer(value):
    if type(value) is int or (
        isinstance(value, str) and re.fullmatch(" *[+-]?[0-9]+ *", value)
    ):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def expected_reject_reason(body):
    fields = parse_strict_json_object(body)
    if fields is None:
        return "fetch_failed" if body is None else "bad_json"
    if not fields.keys() >= set(DOCUMENT_KEYS):
        return "missing_key"
    numeric_fields = {key: as_integer(fields[key]) for key in NUMBER_KEYS}
    if None in numeric_fields.values():
        return "bad_number"
    try:
        datetime.date(
            numeric_fields["year"], numeric_fields["month"], numeric_fields["day"]
        )
    except (ValueError, OverflowError):
        return "bad_date"
    return None


@pytest.fixture(scope="module")
def bodies():
    """Return the bodies in CASES plus thousands of fuzzed documents with a few characters replaced, inserted or deleted."""
    rng = random.Random(3)
    fragments = [*'{}[]",:\\ \n\t0-+.eEu/', "", "null", '""', "\xe9", '"num":1,']
    original = document(
        12,
        title='A "b"\\\n\xe9',
        news=None,
        extra=[1.5, {"k": True, "k2": " v"}],
        flag=False,
    )
    fuzzed_bodies = []
    for _ in range(6_000):
        body = original
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(body) + 1)
            body = (
                body[:position]
                + rng.choice(fragments)
                + body[position + rng.randint(0, 2) :]
            )
        fuzzed_bodies.append(body)
    return [*CASES, *fuzzed_bodies]


def parse(spark, bodies):
    return parse_responses(
        make_df(spark, schemas.RESPONSES, [response(7, body=body) for body in bodies])
    ).collect()


def test_assigns_expected_reject_reasons(spark):
    assert {row["body"]: row["reason"] for row in parse(spark, CASES)} == CASES


def test_deep_nesting_and_long_keys_do_not_affect_reject_reason(spark):
    cases = {
        document(7, title=None, extra="DEEP").replace(
            '"DEEP"', "[" * 1_500 + "]" * 1_500
        ): None,
        document(
            7, title=None, alt='": ' * 30_000, **{"k\n" * 40_000: 1, "K" * 60_000: 2}
        ): None,
        document(7, **{"k" * 60_000 + "!": 1}).replace("!", "\n"): "bad_json",
    }
    assert {row["body"]: row["reason"] for row in parse(spark, cases)} == cases


def test_validation_and_field_mapping_match_python_reference(spark, bodies):
    for row in parse(spark, bodies):
        assert row["reason"] == expected_reject_reason(row["body"]), row["body"]
        assert row["raw_json"] == row["body"]
        if row["reason"]:
            assert {row[name] for name in schemas.DOCUMENT.names} == {None}
        else:
            fields = parse_strict_json_object(row["body"])
            assert (row["comic_id"], row["title"]) == (
                as_integer(fields["num"]),
                fields["title"],
            )


def test_failed_request_is_rejected_regardless_of_body(spark):
    failed_df = make_df(
        spark,
        schemas.RESPONSES,
        [response(7, error="status 500"), response(7, error="")],
    )
    assert [row["reason"] for row in parse_responses(failed_df).collect()] == [
        "fetch_failed"
    ] * 2


def test_announced_id_is_parsed_from_num_regardless_of_other_keys(spark, bodies):
    polls_df = make_df(spark, schemas.POLLS, [poll(0, body=body) for body in bodies])
    for row in with_announced_id(polls_df).collect():
        assert row["announced_id"] == as_integer(
            (parse_strict_json_object(row["body"]) or {}).get("num")
        ), row["body"]


def test_key_types_match_python_reference(spark, bodies):
    json_type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    responses_df = make_df(
        spark, schemas.RESPONSES, [response(7, body=body) for body in bodies]
    )
    for body, actual in responses_df.select(
        "body", get_key_types(F.col("body"))
    ).collect():
        fields = parse_strict_json_object(body) or {}
        expected = [
            (key, json_type_names.get(type(value), "null"))
            for key, value in fields.items()
        ]
        assert sorted(map(tuple, actual or [])) == sorted(expected), body
