"""A small synthetic dataset with far more data quality issues than real data.

Values are sampled from small pools, so ties, duplicates, reverted edits and hot keys are common.
"""

import datetime
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from feedmart import schemas
from feedmart.queries.dataset import TABLES
from tests.support.rows import at, document, poll, response

MARK, HEAD = 60, 70

_TEXTS = (
    None,
    "",
    " ",
    "Ab",
    " Ab\n",
    "ab",
    "\N{NO-BREAK SPACE}Caf\xe9 9\t",
    "\N{ZERO WIDTH SPACE}x",
    "2048",
    "a:b",
)
_FETCH_TIMES = (
    None,
    *(
        datetime.datetime.fromisoformat(f"{text}+00:00")
        for text in (
            "1969-12-31T23:59:59.999999",
            "2022-01-31T23:59:59.999999",
            "2022-02-01T00:00:00",
            "2024-06-30T23:59:59.999999",
            "2024-07-01T00:00:00",
            "2024-12-22T12:00:00",
            "2024-12-23T00:00:00",
        )
    ),
)
_UNTYPED = {
    "comic_id": (
        "7",
        "-0",
        "007",
        None,
        "9223372036854775807",
        "9223372036854775808",
        "+7",
        "7\n",
        "",
        "1.0",
    ),
    "month": ("1", "13", None, " 1"),
    "published_date": (
        "2024-02-29",
        "0001-01-01",
        None,
        "2023-02-29",
        "0000-01-01",
        "2024-2-9",
        "2024-02-29 ",
    ),
    "fetched_at": (
        "2025-01-01T00:00:00Z",
        "2025-01-01T23:59:59.5-07:30",
        None,
        "2025-01-01T00:00:00.123456+14:00",
        "2025-01-01T00:00:00.1234567Z",
        "2025-01-01T24:00:00Z",
        "2025-01-01T23:59:60Z",
        "2025-02-30T00:00:00Z",
        "2025-01-01T00:00:00",
    ),
}


def make_tables(seed):
    rng = random.Random(seed)
    tables = {
        "raw_comics": [
            _random_fetch(rng, sequence_number) for sequence_number in range(240)
        ]
        + [{"comic_id": MARK}],
        "feed_responses": [_random_response(rng) for _ in range(330)]
        + [response(comic_id, minutes=5_000) for comic_id in range(MARK + 1, HEAD + 1)],
        "head_polls": [_random_poll(rng) for _ in range(150)]
        + [
            poll(HEAD, 30 * attempt, run_id=99, attempt=attempt, known_id=HEAD)
            for attempt in range(1, 25)
        ],
        "stored_dim": [_random_dim_row(rng) for _ in range(120)],
        "stored_fact": [_random_fact_row(rng) for _ in range(120)],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    return tables | {
        "load_rows": [_random_untyped_row(rng, row_id) for row_id in range(120)]
    }


def write_dataset(dataset_dir, tables):
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, dataset_dir / f"{name}.parquet")
    return str(dataset_dir)


def _random_id(rng):
    return (
        rng.choice((5, rng.randint(-1, MARK), rng.randint(-1, MARK)))
        if rng.random() > 0.05
        else None
    )


def _random_date(rng):
    return datetime.date(
        rng.choice((2016, 2019, 2020, 2024)), rng.randint(1, 3), rng.randint(1, 4)
    )


def _random_fetch(rng, sequence_number):
    comic_id = _random_id(rng)
    date = _random_date(rng)
    text_fields = dict.fromkeys(schemas.TEXT_COLUMNS, "") | {
        "title": rng.choice(_TEXTS),
        "alt": rng.choice(_TEXTS[:3]),
    }
    fetched_at = rng.choice(_FETCH_TIMES)
    if comic_id == 5:
        date = datetime.date(2020, 1, 1)
        fetched_at = at(-rng.randrange(10**6))
        text_fields["title"] = rng.choice(_TEXTS[3:6])
    else:
        text_fields["link"] = rng.choice(
            ("", "https://feed.example/0", *[" https://feed.example/"] * 4)
        )
        text_fields["link"] += f"{rng.randint(-1, HEAD)}/"
    date_parts = {"year": date.year, "month": date.month, "day": date.day}
    payload = document(comic_id, **date_parts, **text_fields, serial=sequence_number)
    row = {
        "comic_id": comic_id,
        **date_parts,
        **text_fields,
        "published_date": date,
        "fetched_at": fetched_at,
    }
    corruptions = (
        {"year": None},
        {"published_date": None},
        {"day": 31},
        {"raw_json": str(json.loads(payload))},
    )
    return (
        row
        | {"raw_json": payload}
        | (rng.choice(corruptions) if rng.random() < 0.2 else {})
    )


def _random_response(rng):
    requested_id = rng.choice(
        (HEAD - 3, rng.randint(-1, HEAD + 4), rng.randint(MARK - 9, HEAD + 4))
    )
    valid_body = document(
        rng.choice((requested_id, f" {requested_id} ")), title=rng.choice(_TEXTS)
    )
    bodies = (
        *[valid_body] * 6,
        document(requested_id - 1),
        document(
            requested_id,
            extra=rng.choice(
                (1, "1", 1.5, True, "true", None, "null", [], "[]", {"a": '"'})
            ),
        ),
        valid_body[:-1] + ', "title": "Second", "extra": 1, "extra": " "}',
        document(requested_id, without=["news"]),
        document(requested_id, month=1.0),
        document(requested_id, month="2", day="30"),
        valid_body + " trailing",
        valid_body[:30],
        "[]",
        None,
    )
    error = "timed out" if rng.random() < 0.1 else None
    return response(
        requested_id,
        rng.choice((0, 30, 60, 1_470, 1_471, 3_000)),
        body=rng.choice(bodies),
        error=error,
    )


def _random_poll(rng):
    announced_id = rng.randint(HEAD - 5, HEAD)
    row = poll(
        announced_id,
        run_id=rng.choice((1, rng.randint(2, 30))),
        attempt=rng.choice((1, 2, 24, 25)),
    )
    row |= {
        "known_id": rng.randint(HEAD - 3, HEAD),
        "polled_at": at(30 * rng.randrange(50), rng.choice((0, 0, -1))),
    }
    corruptions = (
        {"error": "timed out"},
        {"body": "<html>"},
        {"body": '{"num": "+66"}'},
        {"body": '{"num": 1e9}'},
    )
    return row | (rng.choice(corruptions) if rng.random() < 0.2 else {})


def _random_dim_row(rng):
    date = _random_date(rng)
    row = {
        "title": rng.choice(_TEXTS),
        "transcript": rng.choice(_TEXTS[:2]),
        "published_date": date,
    }
    row |= {
        "publish_year": date.year,
        "publish_month": date.month,
        "title_letter_count": rng.choice((-1, 0, 1, 40)),
    }
    return {"comic_id": _random_id(rng)} | {
        name: value for name, value in row.items() if rng.random() > 0.1
    }


def _random_fact_row(rng):
    return {
        "comic_id": _random_id(rng),
        "views": rng.choice((None, -201, 0, 201, 777, 10_000, 10_001)),
        "review_score": rng.choice((None, 0.99, 1.0, 4.35, 10.0, 10.01)),
        "cost_eur": rng.choice((None, -5, 0, 5, 200)),
    }


def _random_untyped_row(rng, row_id):
    untyped_fields = {
        name: rng.choice(candidates if rng.random() < 0.3 else candidates[:3])
        for name, candidates in _UNTYPED.items()
    }
    return {
        "row_id": row_id,
        "batch_id": rng.choice((1, rng.randint(2, 60))),
        "title": rng.choice(_TEXTS),
    } | untyped_fields
