"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.llm.frames import materialize
from flagfall.operators.joins import join_lookup


def find_component_roots(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Input edges have columns ``a`` and ``b``. Root nodes get no output row of their own. Two steps
    alternate until every component is a star graph. The iteration count is logarithmic in the
    component size, and the edge count never increases (Kiveris et al., "Connected Components in
    MapReduce and Beyond", 2014). To avoid skew, no step groups by a star's centre, and the only
    join on centres is salted.
    """
    edges = undirected_edges.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")
    )
    while True:
        edges, n_edges = materialize(_link_to_min_parent(edges))
        min_parents = edges.groupBy("node").agg(F.min("parent").alias("grandparent"))
        min_parents, n_nodes = materialize(
            min_parents.withColumnRenamed("node", "parent")
        )
        with_grandparent = join_lookup(
            edges, min_parents, ["parent"], "left", narrow_rows=n_nodes
        )
        if (
            n_edges == n_nodes
            and with_grandparent.filter("grandparent IS NOT NULL").isEmpty()
        ):
            return edges.withColumnRenamed("parent", "root")
        edges = with_grandparent.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to the node's minimum parent."""
    with_min_parent = edges.withColumn(
        "least", F.min("parent").over(Window.partitionBy("node"))
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_min_parent.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()
