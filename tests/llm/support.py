"""Helpers for building small test corpora. All text is synthetic."""

import json
import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' output or internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    *(
        "kept",
        "score",
        "predicted",
        "keep_id",
        "component_id",
        "pii_spans",
        "token_ids",
        "lang_pred",
        "n_words",
    ),
    *(
        "row",
        "id",
        "document",
        "host",
        "counts",
        "length",
        "offset",
        "wins",
        "item",
        "_spare",
        "_lane",
        "odd.name",
    ),
)


def random_text(seed, n_words, words_per_line=12):
    """Generate lines of random words in which no 5-gram is likely to repeat."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 7)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def make_doc(doc_id, text, lang="en", source="host"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text or ""),
    }


def make_docs(texts, **columns):
    return [make_doc(doc_id, text, **columns) for doc_id, text in enumerate(texts)]


# Nulls in every column, empty and very long texts, duplicate rows and duplicate IDs.
EDGE_CASE_ROWS = [
    dict.fromkeys(DOCUMENT_SCHEMA.names),
    make_doc(None, random_text("nameless", 30)),
    make_doc(1001, None),
    make_doc(1002, ""),
    make_doc(1003, " \t\n\x0b\x0c\r"),
    make_doc(1004, "Alone"),
    make_doc(
        1005,
        "Été \N{GRINNING FACE} 漢字\N{NO-BREAK SPACE}İß\x00 e\N{COMBINING ACUTE ACCENT}\x1c\x85 "
        + random_text(5, 12),
    ),
    make_doc(1006, random_text("unknown", 40), lang=None, source=None),
    *[make_doc(1007, random_text("repeated", 25))] * 2,
    make_doc(1008, random_text("first", 20)),
    make_doc(1008, random_text("second", 20)),
    make_doc(-(2**63), random_text("long", 40_000)),
]


def make_docs_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)).coalesce(
        2
    )


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


def write_corpus(folder, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def sort_rows(rows):
    """Sort dicts or tuples deterministically for order-insensitive comparison."""
    return sorted(rows, key=lambda row: json.dumps(row, sort_keys=True, default=repr))


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def held_out(doc_id, num_folds):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % num_folds == 0
