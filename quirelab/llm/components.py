"""Connected components of an edge list, using hooking and pointer jumping (Shiloach and Vishkin 1982)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quirelab.llm.tables import join_lookup_table
from quirelab.session import IterationCheckpointer


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given ``(low, high)`` edges, map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration hooks a node's smaller neighbours to the smallest of them and points the node at its
    grandparent. Minima are aggregated map-side and lookup joins are salted, so even a star containing a third of all
    nodes does not create a hot key. Each iteration's checkpoint is kept until the next one is written. Long chains
    converge in a logarithmic number of iterations.
    """
    edges = input_edges.select(
        F.col("high").alias("node"), F.col("low").alias("parent")
    )
    root_checkpointer = IterationCheckpointer()
    edge_checkpointer = IterationCheckpointer()
    while True:
        roots = root_checkpointer.store(
            edges.groupBy("node").agg(F.min("parent").alias("root"))
        )
        grandparents = roots.select(
            F.col("node").alias("parent"), F.col("root").alias("above")
        )
        joined = join_lookup_table(
            join_lookup_table(edges, roots, "node"), grandparents, "parent", "left"
        )
        is_min_parent = F.col("parent") == F.col("root")
        ancestor = F.coalesce("above", "parent")
        updated_edges = joined.select(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.greatest(ancestor, "root"))
            .alias("node"),
            F.when(is_min_parent, ancestor)
            .otherwise(F.least(ancestor, "root"))
            .alias("parent"),
            (~is_min_parent | F.col("above").isNotNull()).alias("changed"),
        )
        edges = edge_checkpointer.store(updated_edges)
        if edges.filter("changed").isEmpty():
            return roots
        edges = edges.filter("node != parent")
