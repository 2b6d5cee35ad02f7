"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from seasonkeep.llm.corpus import salted_join
from seasonkeep.sources.scratch import stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edge_list`` must have two non-null columns of the same orderable type. The edge count never
    grows, and the number of iterations is logarithmic in the length of the longest path.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = stored(edges.filter("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(edges, "root").selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
        small_star = _with_min_neighbour(
            stored(large_star, "edges"), "node"
        ).selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        edges = stored(small_star.distinct(), "edges")
    return edges


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``, the smallest node that the given endpoint points to, or null if none."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "lowest")
    )
    return salted_join(edges, min_neighbours, endpoint_col, how="left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has exactly one, and no incoming edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, points)"
    )
    vertices = endpoints.groupBy("vertex").agg(
        expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return vertices.filter("tangled").count() == 0
