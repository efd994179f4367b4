"""DuckDB CTEs and SQL fragments shared across queries."""

import datetime

RAW_COLUMNS = """comic_id, month, day, year, title, safe_title, alt, img_url, transcript, news, link,
    published_date, fetched_at, source_url, raw_json"""

LATEST_FIRST = "fetched_at DESC NULLS LAST, raw_json DESC NULLS LAST"

STAR_JOIN_CTE = "pairs AS (SELECT * FROM stored_dim JOIN stored_fact USING (comic_id))"


def trimmed(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def letters(expr: str) -> str:
    return f"len(regexp_extract_all({expr}, '[A-Za-z]'))"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def rounded_ratio(dividend: str, divisor: str) -> str:
    """Return SQL that divides two integers, rounding half away from zero to two decimal places."""
    numerator = f"({dividend})::HUGEINT"
    denominator = f"nullif({divisor}, 0)::HUGEINT"
    abs_hundredths = (
        f"(200 * abs({numerator}) + abs({denominator})) // (2 * abs({denominator}))"
    )
    return (
        f"(sign({numerator}) * sign({denominator}) * ({abs_hundredths}))::DOUBLE / 100"
    )


def concat_matching_names(conditions: dict[str, str]) -> str:
    """Return SQL for the comma-separated names of the true conditions, or null if there are none."""
    case_exprs = ", ".join(
        f"CASE WHEN {condition} THEN '{name}' END"
        for name, condition in conditions.items()
    )
    return f"nullif(concat_ws(',', {case_exprs}), '')"


KPI_AGGREGATES = f"""count(*) AS total_comics,
    {rounded_ratio("sum(views)", "count(views)")} AS avg_views,
    {rounded_ratio("sum(round(review_score * 100)::BIGINT)", "100 * count(review_score)")} AS avg_review_score,
    sum(cost_eur)::DOUBLE AS total_cost_eur"""


def select_cleaned(relation: str) -> str:
    """Return a query that cleans the raw text columns and adds the title letter count."""
    optional_columns = ("safe_title", "alt", "img_url", "transcript", "news", "link")
    blank_to_null_exprs = ", ".join(
        f"nullif({trimmed(name)}, '') AS {name}" for name in optional_columns
    )
    return f"""SELECT * REPLACE ({trimmed("title")} AS title, {blank_to_null_exprs}),
        {letters("title")} AS title_letter_count FROM {relation}"""


def latest(raw_table: str) -> str:
    """Return a subquery that selects the latest raw record per comic."""
    return f"(FROM {raw_table} QUALIFY row_number() OVER (PARTITION BY comic_id ORDER BY {LATEST_FIRST}) = 1)"


def select_dimension(raw_table: str) -> str:
    """Return a query that builds the dimension from a raw table."""
    return f"""SELECT comic_id, title, safe_title, alt, img_url, transcript, news, link, published_date,
        year AS publish_year, month AS publish_month, day AS publish_day, title_letter_count
        FROM ({select_cleaned(latest(raw_table))})"""


def earlier_dimension_cte(cutoff: datetime.datetime) -> str:
    """Return the ``earlier`` CTE: the dimension built from rows with ``fetched_at`` null or before the cutoff."""
    before_cutoff = (
        f"(FROM raw_comics WHERE coalesce(fetched_at < TIMESTAMPTZ '{cutoff}', true))"
    )
    return f"earlier AS MATERIALIZED ({select_dimension(before_cutoff)})"


def select_fingerprints(relation: str, salt: str) -> str:
    """Return a query for each ``comic_id`` and the absolute value (``size``) of its salted FarmHash fingerprint."""
    mod64 = f"% {2**64}::UHUGEINT"
    k0, k1, k2 = (
        f"{prime}::UHUGEINT"
        for prime in (0xC3A5C85C97CB3127, 0xB492B66FBE98F273, 0x9AE16A3B2F90404F)
    )

    def read_uint(offset: str, num_bytes: int = 8) -> str:
        return (
            "("
            + " + ".join(
                f"(ascii(s[{offset} + {i + 1}])::UHUGEINT << {8 * i})"
                for i in range(num_bytes)
            )
            + ")"
        )

    def mul64(left: str, right: str) -> str:
        return f"((({left}) {mod64}) * {right} {mod64})"

    def rotate_right(value: str, bits: int) -> str:
        return f"((({value}) >> {bits}) | ((({value}) << {64 - bits}) {mod64}))"

    def shift_mix(value: str) -> str:
        return f"xor({value}, {value} >> 47)"

    n = "n::UHUGEINT"
    projections = [
        f"comic_id::VARCHAR || '{salt}' AS s",
        "length(s) AS n",
        f"{k2} + {n} + {n} AS m, {read_uint('0')} AS w0, {read_uint('8')} AS w1, {read_uint('n - 8')} AS w2",
        f"CASE WHEN n <= 16 THEN (w0 + {k2}) {mod64} ELSE {mul64('w0', k1)} END AS a, {mul64('w2', 'm')} AS c",
        f"""CASE WHEN n < 4 THEN {mul64(f"{read_uint('0', 1)} + ({read_uint('n // 2', 1)} << 8)", k2)}
                 WHEN n < 8 THEN {n} + ({read_uint("0", 4)} << 3)
                 WHEN n <= 16 THEN {mul64(rotate_right("w2", 37), "m")} + a
                 ELSE {rotate_right(f"(a + w1) {mod64}", 43)} + {rotate_right("c", 30)} + {mul64(read_uint("n - 16"), k2)}
            END {mod64} AS u,
            CASE WHEN n < 4 THEN {mul64(f"{n} + ({read_uint('n - 1', 1)} << 2)", k0)}
                 WHEN n < 8 THEN {read_uint("n - 4", 4)}
                 WHEN n <= 16 THEN {mul64(rotate_right("a", 25) + " + w2", "m")}
                 ELSE a + {rotate_right(f"(w1 + {k2}) {mod64}", 18)} + c
            END {mod64} AS v""",
        f"{mul64('xor(u, v)', 'm')} AS x",
        f"{mul64('xor(v, ' + shift_mix('x') + ')', 'm')} AS y",
        f"CASE WHEN n < 4 THEN {mul64(shift_mix('xor(u, v)'), k2)} ELSE {mul64(shift_mix('y'), 'm')} END::HUGEINT AS h",
    ]
    query = f"SELECT comic_id FROM {relation}"
    for projection in projections:
        query = f"SELECT *, {projection} FROM ({query})"
    return f"SELECT comic_id, least(h, {2**64} - h) AS size FROM ({query})"


def select_fact(
    dim_table: str, views_salt: str = "_views", review_salt: str = "_review"
) -> str:
    """Return a query that builds the fact table from a dimension, whose IDs must be unique."""
    return f"""SELECT comic_id, (v.size % 10001)::BIGINT AS views,
        (100 + r.size % 901)::DOUBLE / 100 AS review_score, 5 * title_letter_count AS cost_eur
        FROM {dim_table}
        LEFT JOIN ({select_fingerprints(dim_table, views_salt)}) v USING (comic_id)
        LEFT JOIN ({select_fingerprints(dim_table, review_salt)}) r USING (comic_id)"""


def model_ctes(raw_table: str) -> str:
    """Return the ``dim`` and ``fact`` CTEs."""
    return f"dim AS MATERIALIZED ({select_dimension(raw_table)}), fact AS MATERIALIZED ({select_fact('dim')})"


MODEL_CTES = model_ctes("raw_comics")
OVERVIEW_SELECT = """SELECT dim.comic_id, title, published_date, title_letter_count, views, review_score, cost_eur
    FROM dim JOIN fact ON dim.comic_id IS NOT DISTINCT FROM fact.comic_id"""
STAGING_CTE = f"staging AS ({select_cleaned(latest('raw_comics'))})"

DOCUMENT_KEYS = "['num', 'month', 'day', 'year', 'title', 'safe_title', 'alt', 'img', 'transcript', 'news', 'link']"


def select_json_objects(
    relation: str, body_expr: str = "CASE WHEN error IS NULL THEN body END"
) -> str:
    """Return a query that adds the response body as ``text`` and, for JSON objects, its ``keys`` and ``items``."""
    return f"""SELECT *, json_keys(object) AS keys, json_extract(object, '$.*') AS items FROM (
        SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS object
        FROM (SELECT *, {body_expr} AS text FROM {relation}))"""


def _extract_text(key: str) -> str:
    return f"(items[-list_position(list_reverse(keys), '{key}')] ->> '$')"


def _extract_integer(key: str) -> str:
    return f"TRY_CAST(regexp_extract({_extract_text(key)}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)"


def documents(
    relation: str, body_expr: str = "CASE WHEN error IS NULL THEN body END"
) -> str:
    """Return a query that adds the parsed ``document`` struct, or a rejection ``reason`` if validation fails."""
    integer_fields = ", ".join(
        f"{_extract_integer(key)} AS sent_{key}"
        for key in ("num", "month", "day", "year")
    )
    text_keys = ("title", "safe_title", "alt", "img", "transcript", "news", "link")
    text_fields = ", ".join(
        f"{key.replace('img', 'img_url')} := {_extract_text(key)}" for key in text_keys
    )
    return f"""SELECT *,
        CASE WHEN sent_year BETWEEN 1 AND 9999 THEN try(make_date(sent_year, sent_month, sent_day)) END AS sent_date,
        CASE WHEN text IS NULL THEN 'fetch_failed'
             WHEN keys IS NULL THEN 'bad_json'
             WHEN NOT list_has_all(keys, {DOCUMENT_KEYS}) THEN 'missing_key'
             WHEN list_count([sent_num, sent_month, sent_day, sent_year]) < 4 THEN 'bad_number'
             WHEN sent_date IS NULL THEN 'bad_date' END AS reason,
        CASE WHEN reason IS NULL THEN struct_pack(
            comic_id := sent_num, month := sent_month, day := sent_day, year := sent_year,
            {text_fields}, published_date := sent_date) END AS document
        FROM (SELECT *, {integer_fields} FROM ({select_json_objects(relation, body_expr)}))"""


# Deduplicated, validated responses, ranked per requested ID both oldest first and newest first.
PARSED_CTE = f"""parsed AS MATERIALIZED (
    SELECT response_id, requested_id, reason, document.*, fetched_at, source_url, body AS raw_json, error,
        row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at, response_id) AS from_first,
        row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, response_id DESC) AS from_last
    FROM ({documents("(SELECT DISTINCT * FROM feed_responses)")}))"""

POLLS_CTE = f"""polls AS MATERIALIZED (
    SELECT DISTINCT poll_id, run_id, attempt, polled_at, known_id, {_extract_integer("num")} AS announced_id
    FROM ({select_json_objects("head_polls")}))"""

HEAD_ID = "(SELECT coalesce(max(announced_id), 0) FROM polls)"


def mark_of(raw_table: str) -> str:
    return f"(SELECT coalesce(max(comic_id), 0) FROM {raw_table})"


def select_pending_ids(raw_table: str) -> str:
    """Return a query for IDs above the raw table's high-water mark, up to the head ID. Requires ``POLLS_CTE``."""
    return f"SELECT unnest(range({mark_of(raw_table)}, {HEAD_ID})) + 1 AS requested_id"


def select_missing_ids(raw_table: str) -> str:
    """Return a query for IDs missing from the raw table, up to the head ID. Requires ``POLLS_CTE``."""
    return f"SELECT unnest(generate_series(1, {HEAD_ID})) AS requested_id EXCEPT SELECT comic_id FROM {raw_table}"


def select_responses(ids_query: str, rank_column: str = "from_last") -> str:
    """Return a query that left joins each ID to its parsed response and adds a ``usable`` flag."""
    return f"""SELECT *, response_id IS NOT NULL AND reason IS NULL AS usable
        FROM ({ids_query}) LEFT JOIN (FROM parsed WHERE {rank_column} = 1) USING (requested_id)"""


def strict_load_ctes(raw_table: str, name: str, rank_column: str = "from_last") -> str:
    """Return the CTEs ``<name>_answers`` (responses), ``<name>_rows`` (appended rows) and ``<name>`` (final table)."""
    return f"""{name}_answers AS MATERIALIZED ({select_responses(select_pending_ids(raw_table), rank_column)}),
        {name}_rows AS (
            SELECT {RAW_COLUMNS} FROM {name}_answers WHERE (SELECT bool_and(usable) FROM {name}_answers)),
        {name} AS MATERIALIZED (SELECT {RAW_COLUMNS} FROM {raw_table} UNION ALL FROM {name}_rows)"""


def select_failure_counts(checks: dict[str, str]) -> str:
    """Return a query for each check's name and the number of failing rows its ``FROM`` clause selects."""
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS check_name, count(*) AS failed_records FROM {from_clause}"
        for name, from_clause in checks.items()
    )


def checks_cte(dim_table: str, fact_table: str) -> str:
    """Return the ``checks`` CTE: the suite, name and failure count of each of the twelve checks."""

    def build_key_checks(table: str) -> dict[str, str]:
        return {
            "null_comic_id": f"{table} WHERE comic_id IS NULL",
            "duplicate_comic_id": f"(SELECT count(*) AS copies FROM {table} GROUP BY comic_id) WHERE copies > 1",
        }

    suites = {
        "dim": {
            **build_key_checks(dim_table),
            "null_published_date": f"{dim_table} WHERE published_date IS NULL",
            "null_title": f"{dim_table} WHERE title IS NULL",
            "invalid_title_letter_count": f"{dim_table} WHERE title_letter_count < 0",
        },
        "fact": {
            **build_key_checks(fact_table),
            "invalid_views": f"{fact_table} WHERE views NOT BETWEEN 0 AND 10000",
            "invalid_review_score": f"{fact_table} WHERE review_score NOT BETWEEN 1 AND 10",
            "invalid_cost_eur": f"{fact_table} WHERE cost_eur < 0",
        },
        "relationship": {
            "fact_row_missing_in_dim": f"{fact_table} ANTI JOIN {dim_table} USING (comic_id)",
            "invalid_cost_logic": f"{fact_table} JOIN {dim_table} USING (comic_id) WHERE cost_eur <> 5 * title_letter_count",
        },
    }
    queries = (
        f"SELECT '{suite}' AS suite, * FROM ({select_failure_counts(checks)})"
        for suite, checks in suites.items()
    )
    return f"checks AS ({' UNION ALL '.join(queries)})"
