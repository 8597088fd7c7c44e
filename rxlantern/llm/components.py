"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col

from rxlantern.operators.skew import skew_aware_join
from rxlantern.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node of its component.

    ``links`` has the columns ``left`` and ``right``. This is the alternating algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which converges in a logarithmic
    number of iterations in practice and never increases the edge count. Edges point to the smaller
    node and are never grouped by that node alone, so a root can have any number of children.
    """
    edges = materialize(
        links.filter("left != right")
        .selectExpr("greatest(left, right) AS node", "least(left, right) AS parent")
        .distinct()
    )
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        grandparents = min_parents.toDF("parent", "grandparent")
        # Large-star: repoint each edge to its parent's minimum parent.
        large_star_edges = (
            skew_aware_join(edges, grandparents, ["parent"], "node", "left")
            .groupBy("node", coalesce("grandparent", "parent").alias("parent"))
            .agg(bool_or(col("grandparent").isNotNull()).alias("moved"))
        )
        # Small-star: keep each node's minimum parent and attach its other parents to that minimum.
        min_parent = F.min("parent").over(Window.partitionBy("node"))
        edges = materialize(
            large_star_edges.withColumn("lowest", min_parent).selectExpr(
                "if(parent = lowest, node, parent) AS node",
                "lowest AS parent",
                "moved OR parent != lowest AS moved",
            )
        )
        if not edges.filter("moved").count():
            return edges.select("node", col("parent").alias("root"))
