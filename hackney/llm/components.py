"""Connected components of a graph that is only known as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hackney.sources.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node: ``node``, ``component``.

    ``links`` has two columns of whole numbers, ``a`` and ``b``.  Nodes without a link
    are not listed; repeated links, links of a node to itself and empty tables are
    fine.  Large-star and small-star steps alternate until every node points at its
    component's smallest node.  Each step is one grouping of links by node, so a node
    with very many links is read as a stream of rows and never held as one value.
    Every round is checkpointed, which keeps the plan short and survives lost executors.
    """
    checkpoint_root(links.sparkSession)
    nearest = F.min("v").over(Window.partitionBy("u"))
    state = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = state.unionAll(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.withColumn("m", F.least("u", nearest)).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = large.withColumn("m", nearest)
        state = (
            small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u <> v")
            .distinct()
            .checkpoint()
        )
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = state.select(F.col("v").alias("u"), "v").distinct()
    return state.unionAll(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))
