"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import stored


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) for every node of (a, b) links; connected nodes share a label, itself a node.

    Each step replaces every node by the neighbour, or itself, that comes first in an order drawn
    anew, so the graph shrinks by a constant factor on average, whatever its shape. Nodes with very
    many links are combined before their shuffle, and joined as skewed keys.
    """
    edges, moves = stored(links.where("a <> b").select("a", "b").distinct(), "links"), []
    while not moves or not edges.isEmpty():
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

        def drawn(node: str) -> F.Column:
            return F.struct(F.xxhash64(node, F.lit(len(moves))).alias("draw"), F.col(node).alias("node"))

        first = (both.groupBy("a").agg(F.min(drawn("b")).alias("near"))
                 .select(F.col("a").alias("node"), F.least("near", drawn("a"))["node"].alias("near")))
        # Two moves at once: to the first neighbour, and from there to its own.
        second = first.select(F.col("node").alias("near"), F.col("near").alias("label"))
        moves.append(stored(first.join(second, "near").select("node", "label"), "moves"))
        left = moves[-1].select(F.col("node").alias("a"), F.col("label").alias("new_a"))
        right = moves[-1].select(F.col("node").alias("b"), F.col("label").alias("new_b"))
        edges = stored(edges.join(left, "a").join(right, "b").where("new_a <> new_b")
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "links")
    labels = moves[0]
    for later in moves[1:]:
        later = later.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = labels.join(later, "label", "left").select("node", F.coalesce("next", "label").alias("label"))
    return labels
