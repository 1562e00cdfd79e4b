"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for all nodes of edges (a, b); a component is named by its least node.

    Every node points to its least neighbour if that is less than itself, the
    pointers are followed to their ends, and the edges between different ends
    are the graph of the next round.
    """
    edges = stored(edges.select("a", "b").where("a != b").distinct(), "edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = stored(both.groupBy(F.col("a").alias("child")).agg(F.least("a", F.min("b")).alias("parent")), "parents")
        while True:
            above = parents.select(F.col("child").alias("parent"), F.col("parent").alias("next"))
            jumped = parents.join(above, "parent").select("child", F.col("next").alias("parent"), (F.col("next") != F.col("parent")).alias("moved"))
            jumped = stored(jumped, "parents")
            parents = jumped.select("child", "parent")
            if jumped.where("moved").isEmpty():
                break
        labels = _follow(labels, "component", parents)
        labels, edges = stored(labels, "labels"), _follow(_follow(edges, "a", parents), "b", parents)
        edges = stored(edges.where("a != b").distinct(), "edges")
    return labels


def _follow(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    found = rows.join(parents.withColumnRenamed("child", column), column, "left")
    return found.withColumn(column, F.coalesce("parent", column)).select(rows.columns)
