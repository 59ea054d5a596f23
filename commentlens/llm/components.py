"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node except the roots; the root is the smallest node of its component.

    ``links`` has the columns a and b. Alternates two steps until nothing changes:
    every node links its larger neighbours to its smallest one, then its smaller
    ones. Only smallest values are gathered per node, so a node with very many links
    is summed up before the shuffle.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).filter("node > root").distinct(), "links")
    last = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.col("root").cast("decimal(38,0)"))).first()
        if state == last or not state[0]:
            return edges
        last = state
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("least"))
        larger = (both.join(least, F.col("node") == F.col("at")).filter("root > node")
                  .select(F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct())
        larger = stored(larger, "links")
        least = larger.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("least"))
        smaller = larger.join(least, F.col("node") == F.col("at")).filter("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(least.select(F.col("at").alias("node"), F.col("least").alias("root")).union(smaller).distinct(), "links")
