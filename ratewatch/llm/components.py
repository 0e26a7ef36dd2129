"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ratewatch.llm.frames import stored
from ratewatch.operators.grouping import join_null_safe


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Roots are omitted from the ``node`` column. The iteration count is logarithmic in component
    size. Edges are only aggregated or joined, so a high-degree node never has to fit in one task.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges = stored(edges.filter(col("node") != col("root")).distinct())
    while not _has_converged(edges):
        edges = stored(_small_star(stored(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined_df = join_null_safe(edges, min_neighbours, ["root"])
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = join_null_safe(edges, min_neighbours, ["node"])
    return joined_df.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether the edges form stars, i.e. every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("is_larger", "end")
    )
    node_status = endpoints.groupBy("end").agg(
        ((F.max("is_larger") == 1) & (count("*") > 1)).alias("moves")
    )
    return node_status.filter("moves").count() == 0
