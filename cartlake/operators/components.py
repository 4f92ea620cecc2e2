"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014. The number of edges
never grows, and a chain of n nodes takes about log n iterations. A node's neighbors are only
aggregated and joined, never collected into a list, so nodes of any degree are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, least

from cartlake.operators.joins import lookup
from cartlake.sources.storage import materialize_with_count


def _get_min_neighbors(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbor, if any."""
    return lookup(edges, _get_min_neighbors(edges, "low"), "low").selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the smallest of those neighbors."""
    return lookup(edges, _get_min_neighbors(edges, "high"), "high").selectExpr(
        "IF(low = least, high, low) AS high",
        "least AS low",
        "moved OR low != least AS moved",
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id in its ``component``."""
    edges, changed_count = materialize_with_count(
        df.select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .filter("high != low")
        .distinct()
    )
    while changed_count:
        next_edges = _small_star(_large_star(edges))
        edges, changed_count = materialize_with_count(
            next_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved")),
            "moved",
        )
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return roots.union(edges.select("high", "low"))
