"""Read the feed from its landed responses and polls."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.ingest.documents import NO_RESPONSE, parse_responses, with_announced_id
from feedmart.operators.joins import semi_join
from feedmart.operators.per_key import earliest_per_key, latest_per_key

ID_PLACEHOLDER = "{id}"

# Sort columns that put the responses for an id in arrival order.
RESPONSE_ORDER = ("fetched_at", "response_id")


def build_document_url(template: str, comic_id: Column) -> Column:
    """Build a document URL by substituting the comic id for ``{id}`` in the template."""
    if ID_PLACEHOLDER not in template:
        raise ValueError(f"the address template {template!r} lacks {ID_PLACEHOLDER}")
    return F.replace(F.lit(template), F.lit(ID_PLACEHOLDER), comic_id.cast("string"))


def get_feed_head(polls: DataFrame) -> DataFrame:
    """Return a single row with ``head``, the maximum id announced by any poll, or 0 if there is none."""
    # Most polls return the same few documents, so deduplicate before parsing.
    distinct_results = polls.select("body", "error").distinct()
    return with_announced_id(distinct_results).agg(
        F.coalesce(F.max("announced_id"), F.lit(0)).alias("head")
    )


def get_earliest_responses(responses: DataFrame) -> DataFrame:
    """Return the earliest response for each requested id."""
    return earliest_per_key(responses, ["requested_id"], RESPONSE_ORDER)


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each requested id."""
    return latest_per_key(responses, ["requested_id"], RESPONSE_ORDER)


@dataclass(frozen=True)
class LandedFeed:
    """Landed source data for loads. Fetching is a separate job, so retrying a load sends no feed requests.

    ``answer`` selects the first or last response when an id has several.
    """

    responses: DataFrame
    polls: DataFrame
    answer: Literal["first", "last"] = "last"

    @cached_property
    def head(self) -> int:
        """The latest id available in the feed."""
        return get_feed_head(self.polls).first()["head"]

    def limited_to(self, ids: DataFrame) -> "LandedFeed":
        """Return a copy with responses filtered to these stored ids, to avoid shuffling or parsing other bodies."""
        return replace(self, responses=semi_join(self.responses, ids))

    def documents_between(self, first_id: int, last_id: int) -> DataFrame:
        """Parse the selected response for each id in the inclusive range, omitting ids without a response."""
        return parse_responses(
            self._answers().filter(F.col("requested_id").between(first_id, last_id))
        )

    def documents_for(self, ids: DataFrame) -> DataFrame:
        """Parse the selected response for each ``requested_id``. Unmatched ids get the reason ``NO_RESPONSE``."""
        parsed = parse_responses(ids.join(self._answers(), "requested_id", "left"))
        return parsed.withColumn("reason", _value_or_no_response("reason"))

    def fetch(self, ids: DataFrame, url_template: str) -> DataFrame:
        """Return the URL, response count and unparsed selected response for each ``requested_id``."""
        counts = self.responses.groupBy("requested_id").agg(
            F.count_distinct("response_id").alias("seen")
        )
        selected_responses = self._answers().join(counts, "requested_id")
        return ids.join(selected_responses, "requested_id", "left").select(
            "requested_id",
            build_document_url(url_template, F.col("requested_id")).alias("source_url"),
            F.coalesce("seen", F.lit(0)).alias("responses"),
            "body",
            _value_or_no_response("error").alias("error"),
            "fetched_at",
        )

    def _answers(self) -> DataFrame:
        return (
            get_earliest_responses(self.responses)
            if self.answer == "first"
            else get_latest_responses(self.responses)
        )


def _value_or_no_response(column: str) -> Column:
    return F.when(F.col("response_id").isNull(), NO_RESPONSE).otherwise(F.col(column))
