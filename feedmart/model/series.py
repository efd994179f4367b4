"""Comic series: the connected components of the comic link graph."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import sum_or_zero
from feedmart.ingest.feed import ID_PLACEHOLDER, build_document_url
from feedmart.model.star import KEY, drop_null_ids, expected_title_cost
from feedmart.operators.hot_keys import skew_join
from feedmart.operators.link_groups import find_root_nodes
from feedmart.scratch import materialize


def assign_comic_series(staged: DataFrame, link_template: str) -> DataFrame:
    """Return each comic with its series id (the smallest member id), series size and series cost.

    A comic links to another if its link equals the template with ``{id}`` replaced by the other's id.
    Links are treated as undirected and transitive; links to missing comics are ignored.
    """
    comics = materialize(
        drop_null_ids(staged).select(
            F.col(KEY).alias("node"),
            _extract_linked_id(link_template).alias("target"),
            expected_title_cost().alias("cost"),
        )
    )
    edges = comics.filter(F.col("target") != F.col("node")).select("node", "target")
    node_roots = find_root_nodes(
        skew_join(edges, comics.select(F.col("node").alias("target")), "target")
    )
    # The comic at the end of a chain has no outgoing edge, so add it as its own root.
    members = materialize(
        node_roots.union(node_roots.select("anchor", "anchor"))
        .distinct()
        .join(comics, "node")
    )
    series_totals = members.groupBy("anchor").agg(
        F.min("node").alias("first"),
        F.count("*").alias("size"),
        sum_or_zero("cost").alias("total"),
    )
    members_with_totals = skew_join(
        members.select("node", "anchor"), series_totals, "anchor"
    )
    return comics.join(members_with_totals, "node", "left").select(
        F.col("node").alias(KEY),
        F.coalesce("first", "node").alias("series_id"),
        F.coalesce("size", F.lit(1)).alias("series_size"),
        F.coalesce("total", "cost", F.lit(0)).alias("series_cost_eur"),
    )


def _extract_linked_id(template: str) -> Column:
    prefix_pattern = re.escape(template.partition(ID_PLACEHOLDER)[0])
    id_text = F.regexp_extract("link", rf"\A{prefix_pattern}(-?[0-9]+)", 1)
    linked_id = F.nullif(id_text, F.lit("")).try_cast("long")
    return F.when(F.col("link") == build_document_url(template, linked_id), linked_id)
