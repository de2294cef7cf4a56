"""Connected components of a graph whose links are rows of a table.

Every round hangs the neighbours of each node on the least of them, first the larger neighbours and
then the smaller ones, which keeps components together and roughly halves their depth.  The rounds end
when every node hangs on the least node of its component.  A node with very many links only meets
aggregates and joins, which Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housefeed.llm.texts import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``member, component`` for each node of ``links`` (two columns of node ids); a component is named
    by its least node."""
    one, two = links.columns
    a, b = F.col(one), F.col(two)
    hung = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("on")).distinct())

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "on").cast("decimal(38,0)"))).first())

    before = state(hung)
    while True:
        both = hung.unionByName(hung.select(F.col("on").alias("node"), F.col("node").alias("on")))
        least = both.groupBy(F.col("node").alias("of")).agg(F.least(F.min("on"), F.first("node")).alias("least"))
        larger = both.join(least, F.col("node") == F.col("of")).where("on > node").select(
            F.col("on").alias("node"), F.col("least").alias("on")).distinct()
        least = larger.groupBy(F.col("node").alias("of")).agg(F.min("on").alias("least"))
        smaller = larger.join(least, F.col("node") == F.col("of")).where("on != least").select(
            F.col("on").alias("node"), F.col("least").alias("on"))
        hung = checkpointed(smaller.unionByName(least.select(F.col("of").alias("node"), F.col("least").alias("on"))).distinct())
        after = state(hung)
        if after == before:
            break
        before = after
    roots = hung.select(F.col("on").alias("member")).distinct()
    return hung.select(F.col("node").alias("member"), F.col("on").alias("component")).unionByName(
        roots.withColumn("component", F.col("member")))
