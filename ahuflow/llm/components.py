"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ahuflow.llm.tables import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: link a node's neighbours to the smallest node it knows.

    With ``larger`` the neighbours above the node move, otherwise those below it.  The
    smallest neighbour is a plain aggregate, reduced before the shuffle, and the join
    back to the edges is one that Spark can split where a node has very many edges.
    """
    if larger:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = around.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
    return moved.where("a <> b").distinct()


def _finished(edges: DataFrame) -> bool:
    """Whether every node points once, straight at a node that points nowhere."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("met")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("met"))))
                        .alias("end")).select("end.*")
    return ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("met").alias("met")) \
        .where("points > 1 or points = 1 and met = 1").isEmpty()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node that has an edge; the component is its smallest node.

    Alternates the two star steps until every node points at its smallest one; the number
    of rounds grows with the logarithm of the longest path.  Each round is written to the
    shared folder, which also cuts the lineage.  Edges with a null end and loops link
    nothing; repeated and reversed edges count once.  An empty edge table gives an empty
    result.
    """
    current = stored(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
                     .where("a is not null and b is not null and a <> b")
                     .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _finished(current):
        current = stored(_star(_star(current, True), False), "edges")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def smallest_members(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every class: the smallest ``first_id`` in its component.

    ``classes`` has one row ``(node, first_id)`` per class, with a class that no edge
    touches forming a component of its own; ``edges`` holds pairs of nodes.
    """
    linked = connected_components(edges).withColumnRenamed("node", "linked_node")
    rooted = classes.join(linked, F.col("node") == F.col("linked_node"), "left") \
        .select("node", "first_id", F.coalesce("component", "node").alias("root"))
    least = stored(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    return stored(rooted.join(least, "root").select("node", "component_id"), "labels")
