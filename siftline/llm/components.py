"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020), using joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.llm.documents import size_aware_join
from siftline.workspace import Measured, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-isolated ``node`` to the representative node of its ``component``.

    Each iteration maps every node to the node with the smallest hash among itself and its neighbours. This shrinks the
    graph by a constant factor regardless of topology, so even a long chain needs only O(log n) iterations.
    """
    graph = materialize(edges_df.select("a", "b").where("a != b"))
    leader_maps: list[Measured] = []
    while graph.rows:
        adjacency_df = graph.frame.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        neighbour_hash = F.xxhash64(F.lit(len(leader_maps)), "neighbour")
        leaders = materialize(
            adjacency_df.groupBy("node").agg(
                F.min_by("neighbour", neighbour_hash).alias("leader")
            )
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(graph.frame, "a", leaders), "b", leaders
        ).where("a != b")
        graph = materialize(
            contracted_df.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        leader_maps.append(leaders)

    labels = leader_maps.pop() if leader_maps else graph
    for leaders in reversed(leader_maps):
        labels = materialize(_relabel_nodes(leaders.frame.toDF("a", "b"), "b", labels))
    return labels.frame.toDF("node", "component")


def _relabel_nodes(pairs_df: DataFrame, column: str, leaders: Measured) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    joined_df = size_aware_join(
        pairs_df, leaders.derive(leaders.frame.toDF(column, "leader")), [column], "left"
    )
    return joined_df.withColumn(column, F.coalesce("leader", column)).drop("leader")
