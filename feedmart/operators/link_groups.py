"""Connected components of a graph in which every node has at most one outgoing edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.hot_keys import skew_join
from feedmart.operators.joins import union_all
from feedmart.scratch import materialize


def find_root_nodes(edges: DataFrame) -> DataFrame:
    """Given ``(node, target)`` edges, return each source node with its root in the ``anchor`` column.

    The root is the terminal node of the path or, if the path ends in a cycle, the cycle's smallest
    node. Nodes are connected if and only if they share a root. Pointer jumping doubles the distance
    covered in each iteration, so a path of n edges takes about log2(n) joins.
    """
    null_node = F.lit(None).cast(edges.schema["node"].dataType)
    initial_state = {"least": F.col("node"), "least_in_last_hop": null_node}
    unresolved = materialize(edges.select("node", "target").withColumns(initial_state))
    terminal_nodes = (
        unresolved.select(F.col("target").alias("node"))
        .distinct()
        .join(unresolved, "node", "left_anti")
    )
    # A node is materialized for the last time when its root is resolved; later iterations only read it.
    resolved = [materialize(terminal_nodes.withColumn("anchor", F.col("node")))]
    while True:
        updated = materialize(
            _jump_pointers(unresolved, union_all([unresolved, *resolved]))
        )
        resolved.append(
            updated.filter(F.col("anchor").isNotNull()).select("node", "anchor")
        )
        unresolved = updated.filter(F.col("anchor").isNull())
        if unresolved.isEmpty():
            return union_all(resolved[1:])


def _jump_pointers(unresolved: DataFrame, nodes: DataFrame) -> DataFrame:
    """Advance each node to its target's target. The join is salted because whole trees converge on one target."""
    targets = nodes.select(
        F.col("node").alias("target"),
        F.struct("target", "least", "anchor").alias("far"),
    )
    # Two consecutive hops have the same minimum node only if they have traversed a full cycle.
    cycle_root = F.when(
        F.col("far.least") == F.col("least_in_last_hop"), F.col("far.least")
    )
    return skew_join(unresolved, targets, "target").select(
        "node",
        "far.target",
        F.least("least", "far.least").alias("least"),
        F.col("far.least").alias("least_in_last_hop"),
        F.coalesce("far.anchor", cycle_root).alias("anchor"),
    )
