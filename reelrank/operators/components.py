"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import new_run_dir


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet and read again: computed once, of known size."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of ``links`` (a, b).

    Every node takes the smallest component among its neighbours, then the
    component of that component, which halves the distance to the smallest
    node, until nothing changes.
    """
    folder = new_run_dir(links.sparkSession, "components")
    both = stored(links.where("a != b").select("a", "b").unionByName(links.where("a != b").select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .distinct(), f"{folder}/links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                        .select("node", F.least("node", "least").alias("component")), f"{folder}/labels-0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(labels.withColumnRenamed("node", "b"), "b")
                    .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        reached = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("via"))
        jumped = (reached.join(labels.select(F.col("node").alias("via"), F.col("component").alias("beyond")), "via")
                         .select("node", F.least("via", "beyond").alias("component"), "old"))
        labels = stored(jumped, f"{folder}/labels-{turn}")
        if not labels.where("component != old").head(1):
            return labels.select("node", "component")
        labels = labels.select("node", "component")
