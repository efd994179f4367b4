"""Report on how closely publication dates follow the refresh schedule."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.model.star import drop_null_ids
from feedmart.operators.per_key import count_by_key

# Monday, Wednesday and Friday in Spark's ``weekday`` numbering.
SCHEDULED_WEEKDAYS = (0, 2, 4)


def publishing_cadence(staged: DataFrame) -> DataFrame:
    """Count off-schedule comics and missed scheduled days per year, from the first publication to the last."""
    day = F.col("published_date")
    daily = count_by_key(drop_null_ids(staged).filter(day.isNotNull()), [day], "comics")
    yearly = daily.groupBy(F.year(day).alias("year")).agg(
        F.sum("comics").alias("comics"),
        F.sum(F.when(~_is_scheduled(day), F.col("comics")).otherwise(0)).alias(
            "off_schedule"
        ),
        F.count_if(_is_scheduled(day)).alias("filled_days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )

    # This unpartitioned window has only one row per year. Each row is exploded to fill the missing years after it.
    year_window = Window.orderBy("year")
    all_years_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_filled = yearly.withColumns(
        {
            "span_start": F.min("first_day").over(all_years_window),
            "span_end": F.max("last_day").over(all_years_window),
            "until_year": F.coalesce(F.lead("year").over(year_window) - 1, "year"),
        }
    ).withColumn("calendar_year", F.explode(F.sequence("year", "until_year")))

    def zero_fill(name: str) -> Column:
        return F.when(F.col("calendar_year") == F.col("year"), F.col(name)).otherwise(0)

    days = F.sequence(
        F.greatest("span_start", F.make_date("calendar_year", F.lit(1), F.lit(1))),
        F.least("span_end", F.make_date("calendar_year", F.lit(12), F.lit(31))),
    )
    scheduled_days = F.size(F.filter(days, _is_scheduled)).cast("long")
    return gap_filled.select(
        "calendar_year",
        zero_fill("comics").alias("comics"),
        zero_fill("off_schedule").alias("off_schedule_comics"),
        scheduled_days.alias("scheduled_days"),
        (scheduled_days - zero_fill("filled_days")).alias("empty_days"),
    )


def _is_scheduled(day: Column) -> Column:
    return F.weekday(day).isin(*SCHEDULED_WEEKDAYS)
