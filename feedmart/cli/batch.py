"""CLI commands for batch jobs."""

from dataclasses import asdict
from typing import Annotated, Literal

from pyspark.sql import DataFrame, SparkSession

from feedmart import queries, schemas
from feedmart.cli.options import (
    FeedOptions,
    ModelOptions,
    OutputPath,
    PollsPath,
    RawPath,
    RejectsPath,
    ResponsesPath,
    SourceOptions,
    read_raw_table,
    get_raw_table,
    summarise,
)
from feedmart.errors import JobFailure
from feedmart.functions.arithmetic import sum_or_zero
from feedmart.ingest.polling import MAX_ATTEMPTS, POLL_SECONDS
from feedmart.ingest.position import find_missing_ranges, get_load_position
from feedmart.model import history, star
from feedmart.plans import checks, inserts, loads, maintenance, publish
from feedmart.plans import refresh as runs
from feedmart.plans.views import register_sql_objects
from feedmart.reports.forecast import backtest_cost_forecast
from feedmart.sources.json_lines import write_json_lines
from feedmart.sources.tables import replace_table, scan

MaxAttempts = Annotated[int, "how often to poll for a new id before the run fails"]
PollInterval = Annotated[int, "seconds between polls"]
RunId = Annotated[str, "a name for this run; give the same one to resume it"]
UntypedPath = Annotated[str, "the table of untyped rows"]
OptionalOutputPath = Annotated[
    str | None, "where to write the result; without it, the first rows are shown"
]
NewFetchesPath = Annotated[
    str, "the newly fetched raw rows, such as the folder of one load"
]


def fetch(
    spark: SparkSession,
    source: SourceOptions,
    raw: RawPath,
    ids: Annotated[
        Literal["pending", "absent", "loaded"],
        "the new ids, the gaps too, or the loaded ids",
    ] = "pending",
    attempts: MaxAttempts = 1,
    pause: PollInterval = POLL_SECONDS,
    run_id: Annotated[
        str | None, "a name for this fetch; give the same one to resume it"
    ] = None,
) -> None:
    """Fetch documents from the live feed and write every response body or error to the landing table."""
    raw_df = get_raw_table(spark, raw).read()
    match ids:
        case "pending":
            responses_df = source.live.fetch_pending(raw_df, attempts, pause, run_id)
        case "absent":
            responses_df = source.live.fetch_absent(raw_df, run_id)
        case "loaded":
            responses_df = source.live.fetch_loaded(raw_df, run_id)
    summarise(responses_landed=responses_df.count())


def poll_and_load(
    spark: SparkSession,
    source: SourceOptions,
    raw: RawPath,
    attempts: MaxAttempts = MAX_ATTEMPTS,
    pause: PollInterval = POLL_SECONDS,
) -> None:
    """Poll for new comics, then fetch and load all of them or report why the run failed."""
    _report_load_result(
        source.live.poll_and_load(get_raw_table(spark, raw), attempts, pause)
    )


def status(spark: SparkSession, polls: PollsPath, raw: RawPath) -> None:
    """Show the load position relative to the feed and the number of missing ids that require a backfill."""
    raw_df = get_raw_table(spark, raw).read()
    load_position = get_load_position(raw_df, scan(spark, schemas.POLLS, polls)).first()
    gaps_df = find_missing_ranges(raw_df, load_position["head"]).filter("below_mark")
    summarise(
        **load_position.asDict(),
        ids_in_gaps=gaps_df.agg(sum_or_zero("missing_count")).first()[0],
    )


def set_up(
    spark: SparkSession,
    feed: FeedOptions,
    raw: RawPath,
    model: ModelOptions,
    rejects: RejectsPath,
    head_url: Annotated[
        str | None, "the polled address, to record with the trial row"
    ] = None,
) -> None:
    """Bootstrap the pipeline: run a test insert, backfill, build the model and validate it."""
    _report_result(
        runs.set_up(
            feed.landed, get_raw_table(spark, raw), model.stored, rejects, head_url
        )
    )


def refresh(
    spark: SparkSession,
    feed: FeedOptions,
    raw: RawPath,
    model: ModelOptions,
    run_id: RunId,
) -> None:
    """Run the scheduled refresh: load new comics, rebuild the model and validate it."""
    report = runs.ScheduledRun(
        feed.landed, get_raw_table(spark, raw), model.stored, run_id
    ).run()
    summarise(**asdict(report))
    report.raise_for_failure()


def load(spark: SparkSession, feed: FeedOptions, raw: RawPath) -> None:
    """Append all comics above the high-water mark (the largest loaded id), or none if any is invalid."""
    _report_load_result(loads.load_pending(feed.landed, get_raw_table(spark, raw)))


def backfill(
    spark: SparkSession, feed: FeedOptions, raw: RawPath, rejects: RejectsPath
) -> None:
    """Append every missing comic that has a valid document and record the rest as rejects."""
    result = loads.backfill(feed.landed, get_raw_table(spark, raw), rejects)
    summarise(rows_loaded=result.load.row_count, ids_skipped=result.rejects.count())


def backfill_until_stable(
    spark: SparkSession,
    feed: FeedOptions,
    raw: RawPath,
    open_ids: Annotated[str, "where to write the ids left open"],
) -> None:
    """Repeat the backfill with each id's next response until a pass loads no rows."""
    passes_df = loads.backfill_until_stable(
        feed.landed, get_raw_table(spark, raw), open_ids
    )
    summarise(passes=[row.asDict() for row in passes_df.collect()])


def reload_edited(spark: SparkSession, responses: ResponsesPath, raw: RawPath) -> None:
    """Append the new version of each loaded comic that was edited at the source."""
    result = loads.reload_edited(
        scan(spark, schemas.RESPONSES, responses), get_raw_table(spark, raw)
    )
    summarise(rows_loaded=result.load.row_count)


def insert_rows(
    spark: SparkSession, rows: UntypedPath, raw: RawPath, rejects: RejectsPath
) -> None:
    """Append untyped rows that conform to the raw schema and write rejected rows with their errors."""
    result = inserts.insert_rows(
        scan(spark, schemas.UNTYPED_ROWS, rows), get_raw_table(spark, raw), rejects
    )
    summarise(
        rows_loaded=result.load.row_count,
        rows_rejected=result.verdicts.count() - result.load.row_count,
    )


def insert_batches(
    spark: SparkSession, rows: UntypedPath, raw: RawPath, output: OutputPath
) -> None:
    """Append each fully valid batch of untyped rows and write a validation result per batch."""
    result = inserts.insert_batches(
        scan(spark, schemas.UNTYPED_ROWS, rows), get_raw_table(spark, raw)
    )
    replace_table(result.verdicts, output)
    summarise(rows_loaded=result.load.row_count)


def export_json(spark: SparkSession, raw: RawPath, output: OutputPath) -> None:
    """Write the raw table as newline-delimited JSON."""
    write_json_lines(read_raw_table(spark, raw), output)
    summarise(written=output)


def import_json(
    spark: SparkSession, files: Annotated[str, "a folder of load files"], raw: RawPath
) -> None:
    """Atomically append newline-delimited JSON to the raw table."""
    summarise(
        rows_loaded=inserts.import_json_lines(
            files, get_raw_table(spark, raw)
        ).row_count
    )


def rebuild(spark: SparkSession, raw: RawPath, model: ModelOptions) -> None:
    """Rebuild the dimension and fact tables from the raw table, then validate them."""
    _report_result(model.stored.rebuild(read_raw_table(spark, raw)))


def merge(
    spark: SparkSession, new_fetches: NewFetchesPath, model: ModelOptions
) -> None:
    """Merge new fetches into a model that was built with --ids-per-block."""
    changes_df = model.mergeable.merge(read_raw_table(spark, new_fetches))
    summarise(**dict(changes_df.groupBy("action").count().collect()))


def compact_model(model: ModelOptions) -> None:
    """Compact the changes from previous merges into the model's base tables."""
    model.mergeable.compact()
    summarise(written=model.model)


def publish_model(raw: RawPath, model: ModelOptions) -> None:
    """Build the model and register it, the raw table and the staging view as persistent catalog objects."""
    model.named.publish(raw, model.stored.rules)
    summarise(database=model.named.database)


def refresh_years(
    spark: SparkSession,
    new_fetches: NewFetchesPath,
    dim: Annotated[str, "the dimension by year"],
) -> None:
    """Merge new fetches into a dimension partitioned by year, rewriting only the changed partitions."""
    years_df = maintenance.refresh_changed_years(
        read_raw_table(spark, new_fetches), maintenance.dimension_by_year(spark, dim)
    )
    summarise(years=[row.asDict() for row in years_df.collect()])


def compact(
    spark: SparkSession,
    raw: RawPath,
    output: OutputPath,
    archive: Annotated[str, "the superseded rows"],
    run_id: RunId,
) -> None:
    """Write a raw table containing only the latest fetches and archive the superseded rows."""
    latest_df = maintenance.compact_raw(
        read_raw_table(spark, raw),
        get_raw_table(spark, output),
        get_raw_table(spark, archive),
        run_id,
    )
    summarise(rows_kept=latest_df.count())


def write_history(spark: SparkSession, raw: RawPath, output: OutputPath) -> None:
    """Write every version of each comic with its validity interval."""
    summarise(
        versions=replace_table(
            history.build_version_history(read_raw_table(spark, raw)), output
        ).count()
    )


def check(spark: SparkSession, model: ModelOptions, output: OutputPath) -> None:
    """Run the twelve data quality checks on a model and fail if any check fails."""
    _report_result(checks.check_model(*model.dim_and_fact, output))


def check_raw(spark: SparkSession, raw: RawPath, output: OutputPath) -> None:
    """Run the eight data quality checks on the raw table and fail if any check fails."""
    _report_result(checks.check_raw(read_raw_table(spark, raw), output))


def quarantine(spark: SparkSession, model: ModelOptions, output: OutputPath) -> None:
    """Split a model into valid and quarantined rows."""
    dim_split, fact_split = checks.quarantine_model(*model.dim_and_fact, output)
    summarise(
        dim_rows_quarantined=dim_split.quarantined.count(),
        fact_rows_quarantined=fact_split.quarantined.count(),
    )


def publish_reports(
    spark: SparkSession, model: ModelOptions, output: OutputPath
) -> None:
    """Write each of the seven business reports to its own directory."""
    summarise(reports=list(publish.publish_reports(*model.dim_and_fact, output)))


def forecast(spark: SparkSession, raw: RawPath, output: OutputPath) -> None:
    """Backtest the cost forecast on the latest twelve months and compare its error with a mean baseline."""
    backtest = backtest_cost_forecast(star.staging(read_raw_table(spark, raw)))
    replace_table(backtest.months, output)
    summarise(
        forecast_error=backtest.forecast_error, baseline_error=backtest.baseline_error
    )


def query(
    spark: SparkSession,
    name: Annotated[str, "the name of a query in feedmart.queries"],
    dataset: Annotated[str, "a folder that holds the feed's tables"],
    output: OptionalOutputPath = None,
) -> None:
    """Run a named query on a dataset directory."""
    available_queries = queries.discover_queries()
    if name not in available_queries:
        raise JobFailure(
            f"there is no query {name}; choose from {', '.join(sorted(available_queries))}"
        )
    _write_or_show(available_queries[name](spark, dataset), output)


def sql(
    spark: SparkSession,
    statement: Annotated[str, "Spark SQL over dim_comic and fact_comic_metrics"],
    model: ModelOptions,
    raw: Annotated[
        str | None, "the raw table, to query raw_comics and staged_comics too"
    ] = None,
    output: OptionalOutputPath = None,
) -> None:
    """Run an ad hoc Spark SQL query against a model."""
    if model.database and model.named.is_published:
        model.named.open()
    register_sql_objects(model.stored, read_raw_table(spark, raw) if raw else None)
    _write_or_show(spark.sql(statement), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        summarise(rows=replace_table(df, output).count())
    else:
        df.show(truncate=40)


def _report_load_result(summary: loads.LoadSummary) -> None:
    summarise(status=summary.status, **asdict(summary))
    summary.raise_for_failure()


def _report_result(report: checks.CheckReport) -> None:
    summarise(failed_checks=report.failures)
    report.raise_for_failure()


COMMANDS = (
    fetch,
    poll_and_load,
    status,
    set_up,
    refresh,
    load,
    backfill,
    backfill_until_stable,
    reload_edited,
    insert_rows,
    insert_batches,
    export_json,
    import_json,
    rebuild,
    merge,
    compact_model,
    publish_model,
    refresh_years,
    compact,
    write_history,
    check,
    check_raw,
    quarantine,
    publish_reports,
    forecast,
    query,
    sql,
)
