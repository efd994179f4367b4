"""Schema definitions for the feed, the raw table and the model. Every column is nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of(schema: StructType, *names: str) -> dict[str, DataType]:
    """Return a name-to-type mapping of the given columns (all by default), for use in ``schema_of``."""
    return {name: schema[name].dataType for name in names or schema.names}


TEXT_COLUMNS = ("title", "safe_title", "alt", "img_url", "transcript", "news", "link")
_TEXTS = dict.fromkeys(TEXT_COLUMNS, STRING)

# Comic fields parsed from one feed document.
DOCUMENT = schema_of(
    comic_id=LONG, month=LONG, day=LONG, year=LONG, **_TEXTS, published_date=DATE
)

# One row per fetch: the document fields plus fetch metadata.
RAW = schema_of(
    **columns_of(DOCUMENT), fetched_at=TIMESTAMP, source_url=STRING, raw_json=STRING
)

# Sort key of the fetch that produced a comic's model row, for comparison with that comic's other fetches.
LATEST_FETCH = schema_of(**columns_of(RAW, "comic_id", "fetched_at", "raw_json"))

DIMENSION = schema_of(
    comic_id=LONG,
    **_TEXTS,
    published_date=DATE,
    publish_year=LONG,
    publish_month=LONG,
    publish_day=LONG,
    title_letter_count=LONG,
)

FACT = schema_of(comic_id=LONG, views=LONG, review_score=DOUBLE, cost_eur=LONG)
MEASURES = ("views", "review_score", "cost_eur")

# Summary of a comic: its main dimension attributes and its measures.
COMIC_OVERVIEW = schema_of(
    **columns_of(
        DIMENSION, "comic_id", "title", "published_date", "title_letter_count"
    ),
    **columns_of(FACT, *MEASURES),
)

# Landed responses to requests for individual ids. Rows with the same response_id are duplicates.
RESPONSES = schema_of(
    response_id=LONG,
    requested_id=LONG,
    source_url=STRING,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
    error=STRING,
)

# Landed responses to polls for the latest document. Rows with the same poll_id are duplicates.
POLLS = schema_of(
    poll_id=LONG,
    run_id=LONG,
    attempt=INT,
    polled_at=TIMESTAMP,
    known_id=LONG,
    body=STRING,
    error=STRING,
)

# Manually prepared raw rows, with every raw column still a string.
UNTYPED_ROWS = schema_of(row_id=LONG, batch_id=LONG, **dict.fromkeys(RAW.names, STRING))

# Ids skipped by a lenient load, with the rejected response.
REJECTS = schema_of(
    requested_id=LONG, reason=STRING, response_id=LONG, error=STRING, body=STRING
)

CHECK_COUNTS = schema_of(check_name=STRING, failed_records=LONG)
