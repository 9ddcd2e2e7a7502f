"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drainsift.operators.lookup import lookup_join
from drainsift.workspace import checkpoint


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge of a two-column edge list in both directions, as ``node`` and ``neighbour``."""
    src_col, dst_col = edges.columns
    return edges.selectExpr(
        f"stack(2, {src_col}, {dst_col}, {dst_col}, {src_col}) AS (node, neighbour)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), until every component is a star. The edge count never grows, and a long chain converges in O(log n) steps.
    """
    edges = symmetrise_edges(edges).filter("node > neighbour").distinct()
    while not _is_star_forest(edges):
        large_star = _with_min_neighbour(symmetrise_edges(edges)).filter(
            "neighbour > node"
        )
        edges = checkpoint(
            large_star.selectExpr(
                "neighbour AS node", "smallest AS neighbour"
            ).distinct()
        )
        small_star = _with_min_neighbour(edges).selectExpr(
            "if(neighbour = smallest, node, neighbour) AS node", "smallest"
        )
        edges = checkpoint(small_star.toDF("node", "neighbour").distinct())
    return edges.selectExpr(
        "explode(array(node, neighbour)) AS node", "neighbour AS component"
    ).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a ``smallest`` column with the minimum of each edge's node and all of that node's neighbours."""
    min_node = F.least("node", F.min("neighbour")).alias("smallest")
    return lookup_join(
        edges,
        edges.groupBy("node").agg(min_node, F.count("*").alias("degree")),
        ["node"],
        "degree",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("smallest"), F.count("*").alias("degree"))
    )
    return node_stats.filter("smallest < node AND degree > 1").isEmpty()
