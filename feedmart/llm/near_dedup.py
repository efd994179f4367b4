"""Near-duplicate detection using an inverted-index join on MinHash signatures with prefix filtering.

Each distinct text is indexed by every (coordinate, value) of its signature. Two signatures that match in
``t`` of ``k`` coordinates must share one of the ``k - t + 1`` shortest posting lists of either. Only these
prefixes are joined; longer lists are skipped, and their collisions are counted from the candidates' signatures.

The join runs in two passes to avoid comparing all pairs in a cluster of near-duplicates. The first compares
each text with a single hub, which connects a cluster in linear time. In the second, members outside a list's
largest cluster probe the entire list to find all remaining edges. Long lists are split into tiles.

Similar texts share dozens of posting lists, so lists are merged first and each pass shuffles a text only once
per merged list.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedmart.llm.components import connected_components
from feedmart.llm.frames import (
    join_on_row_key,
    compacted,
    apply_dedup_decisions,
    positions,
    row_key,
    broadcast_or_salted_join,
    small_batches,
    stored,
    sanitize_text,
)
from feedmart.llm.minhash import (
    VALUE_BITS,
    SimilarityConfig,
    verify_candidate_pairs,
    count_collisions,
    sketch_texts,
)
from feedmart.llm.prefixes import find_prefixes
from feedmart.operators.copies import spread
from feedmart.operators.joins import broadcast_if_small
from feedmart.operators.per_key import count_by_key
from feedmart.scratch import get_shared_folder
from feedmart.sources import files

# Target shingle count for each side of a tile. A text counts as its own shingles plus a fixed overhead.
LANE_SHINGLES = 500_000
_TEXT_WEIGHT = 500


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (smallest id in the connected component) and ``kept`` (row has that id).

    Every edge is verified against the full shingle sets of both texts. A text shorter than the shingle width is
    one shingle; a null text or one without words has none and matches nothing. Null ids sort last, so
    ``component_id`` is null only if the component has no other id. Duplicate rows get the same result. Existing
    columns with the output names are overwritten, and empty input produces empty output.
    """
    decisions = _resolve_duplicates(docs, similarity, key, text)
    is_kept = F.col("row.id").eqNullSafe(F.col("component_id")).alias("kept")
    return join_on_row_key(
        docs,
        row_key(key, text),
        decisions.select("row", "n_shingles", "component_id", is_kept),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per ``mark_near_duplicates`` component, plus all rows without words.

    Ties on id are broken by row content.
    """
    decisions = _resolve_duplicates(docs, similarity, key, text).filter(
        F.col("n_shingles") > 0
    )
    return apply_dedup_decisions(docs, row_key(key, text), decisions)


def _resolve_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    @F.arrow_udf("size long, signature array<int>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return sketch_texts(batches, similarity)

    spark = docs.sparkSession
    texts = docs.select(
        row_key(key, text).alias("row"), sanitize_text(text).alias("text")
    )
    sketched = texts.select(
        "row",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        sketch("text").alias("sketch"),
    )
    with_node_ids = sketched.select(
        "row", "digest", "sketch.*", F.monotonically_increasing_id().alias("node")
    )
    with small_batches(spark), files.own_folder(
        spark, get_shared_folder(spark)
    ) as scratch_dir:
        sketches = stored(with_node_ids, files.join(scratch_dir, "sketches"))
        exact_groups = sketches.groupBy("digest").agg(
            F.min("node").alias("original"), F.count("*").alias("rows")
        )
        rows = broadcast_or_salted_join(
            sketches.drop("signature"), exact_groups, "digest", "rows", "node"
        )
        rows = compacted(rows.drop("digest"))

        dupes = rows.filter(F.col("node") != F.col("original")).select("node")
        nodes = (
            sketches.filter(F.col("size") > 0)
            .drop("digest")
            .join(broadcast_if_small(dupes), "node", "left_anti")
        )
        prefixes = stored(
            find_prefixes(nodes, rows.count(), similarity),
            files.join(scratch_dir, "suspects"),
        )
        merged_lists = _merge_posting_lists(_build_postings(prefixes, similarity))
        hub_edges = _find_verified_edges(
            _assign_to_hubs(merged_lists), prefixes, texts, similarity
        )
        other_edges = _find_verified_edges(
            _find_multi_hub_lists(merged_lists, hub_edges), prefixes, texts, similarity
        )
    return _select_survivors(rows, connected_components(hub_edges.union(other_edges)))


def _build_postings(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build a posting for each prefix list where a node may have a match, with the list's ``first`` node and ``hub``.

    A list's hub is its most central node. Short lists need a single shuffle, after which a node is dropped unless
    a neighbour in size order passes the size filter. Long lists would skew a task, so are aggregated and joined back.
    """
    postings = prefixes.select(
        "node",
        "size",
        "central",
        "n_short",
        F.posexplode("prefix").alias("place", "list"),
    )
    hub = F.max(F.struct("central", "node", "size"))
    first = F.min("node")
    size = F.col("size")
    is_short = F.col("place") < F.col("n_short")

    by_size = Window.partitionBy("list").orderBy(size)
    full_window = by_size.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_size = F.lag(size).over(by_size)
    next_size = F.lead(size).over(by_size)
    size_ok = (100 * prev_size >= similarity.percent * size) | (
        100 * size >= similarity.percent * next_size
    )
    short = postings.filter(is_short).withColumns(
        {
            "hub": hub.over(full_window),
            "first": first.over(full_window),
            "fits": size_ok,
        }
    )

    long = postings.filter(~is_short)
    list_stats = long.groupBy("list").agg(
        hub.alias("hub"), first.alias("first"), F.count("*").alias("length")
    )
    long = broadcast_or_salted_join(
        long, list_stats.filter(F.col("length") > 1), "list", "length", "node"
    )
    return short.filter("fits").drop("fits").unionByName(long.drop("length"))


def _merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Merge posting lists with the same hub and first node into a single ``list`` with one entry per node.

    Lists that share two nodes usually share the rest; grouping by hub alone would merge unrelated lists.
    Each node keeps the ``coordinates`` that identify its source lists and the ``place`` of the earliest one.
    """
    coordinate = F.shiftright("list", VALUE_BITS).cast("int")
    entries = postings.groupBy("hub", "first", "node", "size").agg(
        F.collect_list(coordinate).alias("coordinates"), F.min("place").alias("place")
    )
    return compacted(
        entries.withColumn("list", F.xxhash64("hub.node", "first")).drop("first")
    )


def _assign_to_hubs(merged_lists: DataFrame) -> DataFrame:
    """Assign each node to the hub it has the most collisions with."""
    non_hubs = merged_lists.filter(F.col("node") != F.col("hub.node"))
    collisions = non_hubs.groupBy("node", "size", "hub").agg(
        F.sum(F.size("coordinates")).alias("cnt")
    )
    assignments = compacted(
        collisions.groupBy("node", "size").agg(
            F.max(F.struct("cnt", "hub"))["hub"].alias("hub")
        )
    )
    members = assignments.select(
        F.col("hub.node").alias("list"), "node", "size", F.lit(False).alias("probing")
    )
    probes = assignments.select(
        F.col("hub.node").alias("list"), "hub.node", "hub.size", F.lit(True)
    ).distinct()
    single_list_cols = {"place": F.lit(0), "coordinates": F.array(F.lit(0))}
    return members.union(probes).withColumns(
        {"label": F.col("node"), **single_list_cols}
    )


def _find_multi_hub_lists(merged_lists: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Return the merged lists that span multiple hubs, marking nodes outside a list's largest cluster as probes."""
    labelled = merged_lists.join(hub_edges, "node", "left").withColumn(
        "label", F.coalesce("other", "node")
    )
    postings = compacted(labelled.drop("hub", "other"))
    list_stats = (
        count_by_key(postings, ["list", "label"])
        .groupBy("list")
        .agg(
            F.max(F.struct("cnt", "label")).alias("largest"),
            F.sum("cnt").alias("length"),
        )
        .filter(F.col("largest.cnt") < F.col("length"))
    )
    unresolved = broadcast_or_salted_join(
        postings, list_stats, "list", "length", "node"
    )
    return unresolved.withColumn(
        "probing", F.col("label") != F.col("largest.label")
    ).drop("largest", "length")


def _find_verified_edges(
    entries: DataFrame,
    prefixes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return verified ``(node, other)`` edges connecting the labels of all similar pairs that include a probe.

    Texts are fetched once per tile, and only for pairs with enough signature collisions.
    """
    enriched = _in_tiles(compacted(entries)).join(
        prefixes.select("node", "row", "low_bytes", "prefix"), "node"
    )
    earlier_lists = F.slice("prefix", 1, F.col("place"))
    tiles = spread(
        enriched.withColumn("earlier", earlier_lists).drop("prefix", "place"), ["tile"]
    )
    candidates = compacted(
        tiles.sortWithinPartitions("tile", "as_probe").mapInArrow(
            lambda batches: count_collisions(batches, similarity),
            f"tile long, node long, label long, {prefixes.select('row').schema.toDDL()}, partners array<long>",
        )
    )
    # Cast to the exact type of the stored rows so the join below reuses the dropDuplicates shuffle.
    texts = texts.withColumn(
        "row", F.col("row").cast(candidates.schema["row"].dataType)
    )
    matched_texts = texts.join(
        broadcast_if_small(candidates.select("row")), "row", "left_semi"
    ).dropDuplicates(["row"])
    to_verify = spread(
        candidates.join(matched_texts, "row").drop("row"), ["tile"]
    ).sortWithinPartitions("tile")
    return compacted(
        to_verify.mapInArrow(
            lambda batches: verify_candidate_pairs(batches, similarity),
            "node long, other long",
        )
    )


def _in_tiles(entries: DataFrame) -> DataFrame:
    """Hash each list's probes and members into buckets, with one ``tile`` per (probe bucket, member bucket) pair."""

    def count_buckets(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("size") + _TEXT_WEIGHT)) / LANE_SHINGLES
        ).cast("int")

    def get_bucket(count_col: str) -> Column:
        return F.pmod(F.hash("node"), F.col(count_col))

    def assign_tile(
        probe_bucket: Column, member_bucket: Column, as_probe: bool
    ) -> Column:
        return F.struct(
            F.xxhash64("list", probe_bucket, member_bucket).alias("tile"),
            F.lit(as_probe).alias("as_probe"),
        )

    bucket_counts = entries.groupBy("list").agg(
        F.count("*").alias("length"),
        count_buckets(F.col("probing")).alias("probe_lanes"),
        count_buckets(F.lit(True)).alias("lanes"),
    )
    member_tiles = F.transform(
        positions(F.col("probe_lanes")),
        lambda i: assign_tile(i, get_bucket("lanes"), False),
    )
    probed_buckets = positions(F.when(F.col("probing"), F.col("lanes")))
    probe_tiles = F.transform(
        probed_buckets, lambda i: assign_tile(get_bucket("probe_lanes"), i, True)
    )
    with_counts = broadcast_or_salted_join(
        entries, bucket_counts, "list", "length", "node"
    )
    tile_assignments = F.inline(F.concat(member_tiles, probe_tiles))
    return with_counts.select(
        "node", "size", "label", "probing", "place", "coordinates", tile_assignments
    )


def _select_survivors(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Return each distinct row with its ``copies``, ``n_shingles``, ``component_id`` and survivor flag (``wins``)."""
    sort_key = F.struct(F.col("row.id").isNull().alias("unnamed"), "row")
    exact_groups = rows.groupBy("original").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("rows")
    )
    exact_groups = compacted(
        exact_groups.join(
            components.withColumnRenamed("node", "original"), "original", "left"
        )
    )
    connected = exact_groups.filter(F.col("component").isNotNull())
    component_stats = connected.groupBy("component").agg(
        F.min("best").alias("best"), F.count("*").alias("nodes")
    )
    resolved = broadcast_or_salted_join(
        connected.drop("best"), component_stats, "component", "nodes", "original"
    )
    survivors = (
        resolved.drop("nodes")
        .unionByName(exact_groups.filter(F.col("component").isNull()))
        .drop("component")
    )

    distinct_rows = count_by_key(rows, ["row", "size", "original"], "copies")
    survivor = F.when(F.col("size") > 0, F.col("best.row")).otherwise(F.col("row"))
    return broadcast_or_salted_join(
        distinct_rows, survivors, "original", "rows", "row"
    ).select(
        "row",
        "copies",
        F.col("size").alias("n_shingles"),
        survivor["id"].alias("component_id"),
        (survivor == F.col("row")).alias("wins"),
    )
