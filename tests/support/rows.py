"""Row builders with realistic defaults for any fields a test does not specify."""

import datetime
import json
from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow as pa

from feedmart import schemas
from feedmart.ingest.feed import LandedFeed
from feedmart.scratch import create_local_df
from feedmart.sources.tables import AppendTable

_START = datetime.datetime(2025, 1, 6, 9, tzinfo=datetime.UTC)
_serial = count(1)


def at(minutes=0, microseconds=0):
    return _START + datetime.timedelta(minutes=minutes, microseconds=microseconds)


def document(num, without=(), **changes):
    fields = {
        "num": num,
        "month": "1",
        "day": "6",
        "year": "2025",
        "title": f"Comic {num}",
    }
    fields |= (
        dict.fromkeys(("safe_title", "alt", "img", "transcript", "news", "link"), "")
        | changes
    )
    return json.dumps(
        {key: value for key, value in fields.items() if key not in without}
    )


def response(requested_id, minutes=0, **changes):
    return {
        "response_id": next(_serial),
        "requested_id": requested_id,
        "source_url": f"https://feed.example/{requested_id}/doc.json",
        "fetched_at": at(minutes),
        "body": document(requested_id),
    } | changes


def poll(announced_id, minutes=0, **changes):
    row = {
        "poll_id": next(_serial),
        "run_id": 1,
        "attempt": 1,
        "polled_at": at(minutes),
        "known_id": 0,
    }
    return row | {"body": document(announced_id)} | changes


def fetch(comic_id, title="Title", minutes=0, year=2024, **changes):
    """Build a row for the raw table."""
    date = datetime.date(year, 1, 1) if year else None
    row = {
        "comic_id": comic_id,
        "title": title,
        "year": year,
        "month": 1,
        "day": 1,
        "published_date": date,
    }
    return (
        row
        | {
            "fetched_at": at(minutes),
            "raw_json": json.dumps([title, year, str(changes)]),
        }
        | changes
    )


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts, filling missing columns with null."""
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def make_feed(spark, head_id, responses):
    return LandedFeed(
        make_df(spark, schemas.RESPONSES, responses),
        make_df(spark, schemas.POLLS, [poll(head_id)]),
    )


def make_raw_table(spark, base_dir, rows=()):
    table = AppendTable(spark, str(base_dir / "raw"), schemas.RAW)
    if rows:
        table.append(make_df(spark, schemas.RAW, rows))
    return table


def row_multiset(data, *columns):
    """Return a Counter of row tuples from a DataFrame or Arrow table. Timestamps are comparable across time zones."""
    table = (
        data
        if isinstance(data, pa.Table)
        else data.select(*(columns or ["*"])).toArrow()
    )
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def values(df, column):
    """Return a column's values in ascending order, nulls first."""
    return sorted(
        df.select(column).toArrow()[0].to_pylist(),
        key=lambda value: (value is not None, value),
    )


def list_data_files(base_dir):
    """Return the relative paths of the data files under a directory. These change whenever Spark rewrites the files."""
    relative_paths = (
        path.relative_to(base_dir) for path in Path(base_dir).rglob("*.parquet")
    )
    return {
        str(relative_path)
        for relative_path in relative_paths
        if not relative_path.parts[0].startswith("_")
    }
