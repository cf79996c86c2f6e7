"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countstar.session import materialize


def connected(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns ``a``, ``b``) its component's smallest node.

    Each pass points every node at the smallest label around it and then at that label's own
    label, so chains shorten by half or more; it ends when a pass changes nothing. A node with
    very many links costs one partial minimum per task and a join that adaptive execution
    splits. Returns ``node`` and ``component``.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    label = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        around = both.join(label.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = label.join(around, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("mid"))
        jump = label.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        after = materialize(nearer.join(jump, "mid").select("node", "old", F.least("mid", "far").alias("component")), "labels")
        label = after.select("node", "component")
        if after.where("old <> component").isEmpty():
            return label
