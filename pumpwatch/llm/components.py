"""Connected components of a link table, by label spreading in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpwatch.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a, b) with the smallest node it can reach.

    Returns (node, component).  Each round hands every node the smallest label
    among its neighbours, then follows that label to its own label, which
    halves the remaining distance; it ends when no label changes.  Only the
    count of changed labels comes to the driver.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels, F.col("b") == F.col("node"))
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        spread = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("low"))
        target = labels.select(F.col("node").alias("low"), F.col("component").alias("lower"))
        after = staged(
            spread.join(target, "low").select("node", F.col("component").alias("before"), F.col("lower").alias("component")),
            "labels",
        )
        if after.where("component <> before").isEmpty():
            return after.select("node", "component")
        labels = after.select("node", "component")
