"""Queries on feed responses and on load progress relative to the feed."""

from pyspark.sql import DataFrame, SparkSession

from feedmart import schemas
from feedmart.ingest import documents, feed_health, polling, position
from feedmart.ingest.feed import get_feed_head
from feedmart.queries import shared_sql as sql
from feedmart.queries.dataset import DOCUMENT_URL, HEAD_URL, Dataset
from feedmart.sources.tables import replace_table


def parse_feed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct response into the raw schema, with a failure reason for invalid ones."""
    parsed_df = documents.parse_responses(
        Dataset(spark, folder).responses.drop("http_status").distinct()
    )
    return parsed_df.select("response_id", "requested_id", "reason", *schemas.RAW.names)


PARSE_FEED_DOCUMENTS_SQL = f"""
WITH {sql.PARSED_CTE}
SELECT response_id, requested_id, reason, {sql.RAW_COLUMNS} FROM parsed"""


def parse_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the payload of each distinct poll into a document or a failure reason."""
    parsed_df = documents.parse_polls(Dataset(spark, folder).polls.distinct())
    return parsed_df.select("poll_id", "reason", *schemas.DOCUMENT.names)


PARSE_PAYLOAD_SQL = f"SELECT poll_id, reason, document.* FROM ({sql.documents('(SELECT DISTINCT * FROM head_polls)')})"


def add_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetch timestamp, source URL and raw JSON of each valid polled document."""
    parsed_df = documents.parse_polls(Dataset(spark, folder).polls.distinct(), HEAD_URL)
    return parsed_df.filter(documents.is_valid()).select(
        "poll_id", "comic_id", "fetched_at", "source_url", "raw_json"
    )


ADD_LINEAGE_SQL = f"""
SELECT DISTINCT poll_id, document.comic_id, polled_at AS fetched_at, '{HEAD_URL}' AS source_url, body AS raw_json
FROM ({sql.documents("head_polls")}) WHERE reason IS NULL"""


def source_head(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed head: the latest id reported by the feed."""
    return get_feed_head(Dataset(spark, folder).polls)


SOURCE_HEAD_SQL = f"WITH {sql.POLLS_CTE} SELECT {sql.HEAD_ID} AS head"


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum loaded id."""
    return position.get_high_water_mark(Dataset(spark, folder).raw)


HIGH_WATER_MARK_SQL = f"SELECT {sql.mark_of('raw_comics')} AS mark"


def loaded_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct loaded ids."""
    return position.count_loaded_ids(Dataset(spark, folder).raw)


LOADED_KEY_COUNT_SQL = (
    "SELECT count(*) AS loaded_ids FROM (SELECT DISTINCT comic_id FROM raw_comics)"
)


def load_position(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high-water mark, feed head, pending id range and number of loaded ids."""
    dataset = Dataset(spark, folder)
    return position.get_load_position(dataset.raw, dataset.polls)


LOAD_POSITION_SQL = f"""
WITH {sql.POLLS_CTE}
SELECT mark, head,
    CASE WHEN head > mark THEN mark + 1 END AS first_pending_id,
    CASE WHEN head > mark THEN head END AS last_pending_id,
    greatest(head - mark, 0) AS pending_count,
    ({LOADED_KEY_COUNT_SQL}) AS loaded_ids
FROM (SELECT {sql.mark_of("raw_comics")} AS mark, {sql.HEAD_ID} AS head)"""


def pending_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids to fetch in the next incremental load."""
    dataset = Dataset(spark, folder)
    return position.find_pending_ids(dataset.raw, dataset.feed.head)


PENDING_IDS_SQL = f"WITH {sql.POLLS_CTE} {sql.select_pending_ids('raw_comics')}"


def missing_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids to backfill: all ids up to the feed head that are not loaded."""
    dataset = Dataset(spark, folder)
    return position.find_missing_ids(dataset.raw, dataset.feed.head)


MISSING_IDS_SQL = f"WITH {sql.POLLS_CTE} {sql.select_missing_ids('raw_comics')}"


def missing_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gaps in the raw table as id ranges, flagging those that require a backfill."""
    dataset = Dataset(spark, folder)
    return position.find_missing_ranges(dataset.raw, dataset.feed.head)


MISSING_ID_RANGES_SQL = f"""
WITH {sql.POLLS_CTE},
runs AS (
    SELECT requested_id, requested_id - row_number() OVER (ORDER BY requested_id) AS run
    FROM ({sql.select_missing_ids("raw_comics")})),
ranges AS (
    SELECT min(requested_id) AS first_id, max(requested_id) AS last_id, count(*) AS missing_count
    FROM runs GROUP BY run)
SELECT *, last_id < {sql.mark_of("raw_comics")} AS below_mark FROM ranges"""


def _fetch_results_sql(ids_sql: str) -> str:
    return f"""
WITH {sql.POLLS_CTE},
answers AS (
    SELECT *, count(*) OVER (PARTITION BY requested_id) AS responses FROM (SELECT DISTINCT * FROM feed_responses)
    QUALIFY row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT requested_id, 'https://feed.example/' || requested_id || '/doc.json' AS source_url,
    coalesce(responses, 0) AS responses, body,
    CASE WHEN response_id IS NULL THEN 'no_response' ELSE error END AS error, fetched_at
FROM ({ids_sql}) LEFT JOIN answers USING (requested_id)"""


def fetch_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pending id with its URL and latest landed response."""
    dataset = Dataset(spark, folder)
    return dataset.feed.fetch(
        position.find_pending_ids(dataset.raw, dataset.feed.head), DOCUMENT_URL
    )


FETCH_BY_ID_SQL = _fetch_results_sql(sql.select_pending_ids("raw_comics"))


def fetch_absent_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write a batch with the URL and latest response for each id missing from the raw table."""
    dataset = Dataset(spark, folder)
    batch_df = dataset.feed.fetch(
        position.find_missing_ids(dataset.raw, dataset.feed.head), DOCUMENT_URL
    )
    return replace_table(batch_df, dataset.output("fetched"))


FETCH_ABSENT_DOCUMENTS_SQL = _fetch_results_sql(sql.select_missing_ids("raw_comics"))


def freshness_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each polling run detected a new comic in time for its refresh to proceed."""
    return polling.get_run_outcomes(Dataset(spark, folder).polls).drop("first_new_id")


FRESHNESS_GATE_SQL = f"""
WITH {sql.POLLS_CTE},
runs AS (SELECT run_id, bool_or(attempt = 24) AS exhausted FROM polls GROUP BY run_id),
decisive AS (
    FROM polls WHERE attempt <= 24 AND coalesce(announced_id > known_id, true)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY attempt, poll_id) = 1)
SELECT run_id,
    CASE WHEN announced_id IS NOT NULL THEN 'new' WHEN poll_id IS NOT NULL THEN 'error'
         WHEN exhausted THEN 'nothing_new' ELSE 'unfinished' END AS outcome,
    attempt AS decided_attempt, polled_at AS decided_at,
    coalesce(announced_id - known_id, 0) AS new_ids, outcome = 'new' AS may_refresh
FROM runs LEFT JOIN decisive USING (run_id)"""


def fetch_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the streaks of consecutive fetch failures per id, with their recovery times."""
    return feed_health.find_failure_streaks(Dataset(spark, folder).responses)


FETCH_FAILURE_STREAKS_SQL = f"""
WITH {sql.PARSED_CTE},
counted AS (
    SELECT *, count(*) FILTER (reason IS NULL) OVER so_far AS successes, lead(fetched_at) OVER so_far AS next_at
    FROM parsed WINDOW so_far AS (PARTITION BY requested_id ORDER BY from_first))
SELECT requested_id, row_number() OVER (PARTITION BY requested_id ORDER BY successes) AS streak_no,
    count(*) AS failures, min(fetched_at) AS started_at, last(reason ORDER BY from_first) AS last_reason,
    last(next_at ORDER BY from_first) AS recovered_at
FROM counted WHERE reason IS NOT NULL GROUP BY requested_id, successes"""


def feed_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the JSON keys and value types seen in the feed over time, including unmapped keys."""
    return feed_health.detect_schema_drift(Dataset(spark, folder).responses)


FEED_SCHEMA_DRIFT_SQL = f"""
WITH members AS (
    SELECT response_id, fetched_at, unnest(keys) AS key_name, unnest(range(len(keys))) AS place,
        coalesce(json_type(unnest(items)), 'NULL') AS kind
    FROM ({sql.select_json_objects("(SELECT DISTINCT * FROM feed_responses)")})),
last_members AS (FROM members QUALIFY place = max(place) OVER (PARTITION BY response_id, key_name))
SELECT key_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    list_contains({sql.DOCUMENT_KEYS}, key_name) AS mapped
FROM last_members GROUP BY ALL"""
