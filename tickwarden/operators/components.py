"""Connected components by randomised contraction (Boegeholz, Brand and Todor 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwarden.operators.lookup import lookup_join
from tickwarden.sources.scratch import truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected edges ``(a, b)``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This
    removes a constant fraction of the nodes regardless of topology, so even a long chain converges
    in a logarithmic number of iterations. Each component is labelled with an arbitrary member.
    """
    labels = None
    for iteration in count():
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        mapping = truncate_lineage(
            adjacency.groupBy("node").agg(
                F.min_by("neighbour", F.xxhash64("neighbour", F.lit(iteration))).alias(
                    "component"
                )
            )
        )
        num_nodes = mapping.count()
        labels = (
            mapping
            if labels is None
            else _relabel_nodes(labels, "component", mapping, num_nodes)
        )
        edges = truncate_lineage(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mapping, num_nodes), "b", mapping, num_nodes
            )
            .filter("a != b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .distinct()
        )
        if edges.isEmpty():
            return labels


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, num_nodes: int
) -> DataFrame:
    """Replace each node in ``column`` with its component from ``mapping``, if it has one."""
    lookup_df = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_into")
    )
    return (
        lookup_join(
            df,
            lookup_df,
            (column,),
            spread_by=df.columns,
            how="left",
            table_rows=num_nodes,
        )
        .withColumn(column, F.coalesce("_into", column))
        .select(*df.columns)
    )
