"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic in a component's size, regardless of its diameter,
and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.joins import LookupTable
from wickline.scratch import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the smallest node in its component as ``root``.

    The roots themselves are excluded.
    """
    oriented_df = edges_df.select(
        F.greatest(*edges_df.columns).alias("node"),
        F.least(*edges_df.columns).alias("root"),
    )
    current_edges_df = checkpoint(oriented_df.filter("node != root").distinct())
    while not _has_converged(current_edges_df):
        current_edges_df = checkpoint(_small_star(_large_star(current_edges_df)))
    return current_edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour_lookup = LookupTable(
        _min_neighbours(edges_df).toDF("root", "least"), ["root"], stored=True
    )
    joined_df = min_neighbour_lookup.join(edges_df, "left", spread_by="node")
    return joined_df.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = LookupTable(_min_neighbours(edges_df), ["node"], stored=True).join(
        edges_df, spread_by="root"
    )
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node has either a single edge, pointing to its root, or only incoming edges."""
    endpoints_df = edges_df.select(
        F.expr("stack(2, node, 1, root, 0) AS (name, outgoing)")
    )
    degrees_df = endpoints_df.groupBy("name").agg(
        F.sum("outgoing").alias("n_out"), F.count("*").alias("n_all")
    )
    return degrees_df.filter("n_out > 0 AND n_all > 1").isEmpty()
