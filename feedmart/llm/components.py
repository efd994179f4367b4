"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.llm.frames import compacted, broadcast_or_salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node in its ``component``, given ``(node, other)`` edges without self-loops.

    Neither step increases the edge count. In practice, the number of iterations is logarithmic in component size.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("least")
    edges_to_smaller = compacted(
        edges.select(F.greatest(node, neighbour), F.least(node, neighbour))
        .toDF("node", "other")
        .distinct()
    )
    while True:
        edges_to_larger = edges_to_smaller.select(
            neighbour.alias("node"), node.alias("other")
        )
        neighbour_stats = compacted(
            _aggregate_neighbours(edges_to_smaller.union(edges_to_larger))
        )
        if neighbour_stats.filter(
            (min_neighbour < node) & (F.col("degree") > 1)
        ).isEmpty():
            return neighbour_stats.select(
                node, F.least(node, min_neighbour).alias("component")
            )

        # Large star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star_input = broadcast_or_salted_join(
            edges_to_larger, neighbour_stats, "node", "degree", "other"
        )
        large_star_edges = compacted(
            large_star_input.select(
                neighbour.alias("node"), F.least(node, min_neighbour).alias("other")
            )
        )

        # Small star: connect each node and its smaller neighbours to the minimum among them.
        small_star_input = broadcast_or_salted_join(
            large_star_edges,
            _aggregate_neighbours(large_star_edges),
            "node",
            "degree",
            "other",
        )
        small_star_edges = small_star_input.select(
            F.when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
            min_neighbour.alias("other"),
        )
        edges_to_smaller = compacted(small_star_edges.distinct())


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("least"), F.count("*").alias("degree")
    )
