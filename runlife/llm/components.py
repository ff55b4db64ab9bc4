"""Connected components of a graph of links, for groups of copies of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: (id, component).

    ``links`` has long columns a and b. Every round gives each node the smallest
    label among itself and its neighbours, then the label of that label, so the
    number of rounds grows with the logarithm of a group's width. Each round's
    labels are written to the checkpoint folder, which survives lost executors.
    Smallest labels are aggregated before the shuffle, so a node with very many
    neighbours is no single task's work. Empty links give an empty result.
    """
    edges = links.where("a <> b").select("a", "b")
    edges = edges.union(edges.select("b", "a")).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = edges.join(labels, edges.b == labels.id).groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        moved = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        step = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = (
            moved.join(step, "next", "left")
            .select("id", F.coalesce(F.least("next", "further"), "next").alias("component"), (F.col("next") < F.col("component")).alias("changed"))
            .checkpoint()
        )
        if moved.where("changed").isEmpty():
            return moved.select("id", "component")
        labels = moved.select("id", "component")
