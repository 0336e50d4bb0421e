"""Connected components of a graph of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b).

    The component is its smallest node.  Each step points every node at its
    smallest neighbour, follows the pointers to their ends, and goes on with
    the links between different ends.  Links and pointers stay distributed,
    and a node of many links only meets them in aggregates and joins that can
    be split.
    """
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        ends = _to_ends(edges.groupBy("b").agg(F.min("a").alias("to")).withColumnRenamed("b", "from")).checkpoint()
        labels = labels.join(ends, labels["component"] == ends["from"], "left").select(
            "node", F.coalesce("to", "component").alias("component")
        ).checkpoint()
        for side in ("a", "b"):
            edges = edges.join(ends, edges[side] == ends["from"], "left").withColumn(side, F.coalesce("to", side)).select("a", "b")
        edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    return labels


def _to_ends(pointers: DataFrame) -> DataFrame:
    """Follow (from, to) until ``to`` points nowhere; each pass doubles the reach."""
    while True:
        pointers = pointers.checkpoint()
        onward = pointers.select(F.col("from").alias("at"), F.col("to").alias("next"))
        moved = pointers.join(onward, F.col("to") == F.col("at"), "left")
        if moved.where("next is not null").isEmpty():
            return pointers
        pointers = moved.select("from", F.coalesce("next", "to").alias("to"))
